"""Live tables for message delivery: topic health metrics and deduplication."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from cartwheel.functions.times import (
    timestamp_literal,
    seconds_between,
    span,
    time_bucket,
)
from cartwheel.operators.keys import first_per_key
from cartwheel.operators.shaping import cached_batch
from cartwheel.operators.skew import lookup
from cartwheel.plans.messages import (
    OFFSET_ORDER,
    validate_messages,
    require_single_partition,
    valid_messages,
)
from cartwheel.schemas import BIGINT, INT, TEXT, TIME, columns
from cartwheel.session import cached
from cartwheel.sources.tables import VersionedTable
from cartwheel.streaming.live import LiveAggregate, LiveTable


class TopicHealth(LiveAggregate):
    """Message volume, invalid message counts and event delay metrics by arrival hour."""

    late_after = timedelta(minutes=10)
    keys = ("hour_start",)
    schema = columns(
        hour_start=TIME,
        messages=BIGINT,
        invalid=BIGINT,
        untimed=BIGINT,
        early=BIGINT,
        late=BIGINT,
        max_delay_seconds=BIGINT,
    )

    def plan(self, messages: DataFrame) -> DataFrame:
        is_valid = F.col("reason").isNull()
        arrival_time = F.col("appended_at")
        event_time = F.when(is_valid, F.col("event_time"))
        hourly_df = (
            validate_messages(messages)
            .groupBy(F.window(arrival_time, "1 hour"))
            .agg(
                F.count("*").alias("messages"),
                F.count("reason").alias("invalid"),
                F.count_if(is_valid & event_time.isNull()).alias("untimed"),
                F.count_if(arrival_time < event_time).alias("early"),
                F.count_if(arrival_time > event_time + span(self.late_after)).alias(
                    "late"
                ),
                F.max(seconds_between(event_time, arrival_time)).alias(
                    "max_delay_seconds"
                ),
            )
        )
        return hourly_df.withColumn("hour_start", F.col("window.start"))


class FirstDeliveries(LiveTable):
    """Valid messages, deduplicated by payload within one hour of arrival time.

    Only the first occurrence of a payload in each hourly bucket is a candidate for output. It is
    then checked against occurrences in adjacent buckets, from both this batch and earlier ones.
    State for earlier batches is limited to the first and last arrival per payload hash and hour.
    """

    resend_within = timedelta(hours=1)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        result_schema = columns(
            msg_partition=INT,
            msg_offset=BIGINT,
            event_time=TIME,
            event_type=TEXT,
            product_id=BIGINT,
            user_id=BIGINT,
        )
        self._passed = VersionedTable(self.location / "result", result_schema)
        state_schema = columns(digest=BinaryType(), appended_at=TIME)
        self._seen = VersionedTable(
            self.location / "seen", state_schema, sorted_by="appended_at"
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        digest = F.unhex(F.sha2("payload", 256)).alias("digest")
        valid_df = valid_messages(require_single_partition(messages))
        return valid_df.select(*self._passed.schema.names, "appended_at", digest)

    def update(self, batch_df: DataFrame, version: int) -> None:
        hour = time_bucket(F.col("appended_at"), self.resend_within)
        batch_df = batch_df.withColumns(
            {"hour": hour, "position": F.struct(*OFFSET_ORDER)}
        )
        with (
            cached(batch_df),
            cached_batch(
                first_per_key(batch_df, ["digest", "hour"], "position")
            ) as first_per_hour_df,
        ):
            occurrences_df = batch_df.select(
                "digest", "appended_at", "position"
            ).unionByName(
                self._seen_around(first_per_hour_df), allowMissingColumns=True
            )
            adjacent_df = occurrences_df.select(
                "digest",
                F.explode(F.sequence(hour - 1, hour + 1)).alias("hour"),
                F.col("appended_at").alias("copy_at"),
                F.col("position").alias("copy_position"),
            )
            is_earlier = F.coalesce(
                F.col("copy_position") < F.col("position"), F.lit(True)
            )
            is_within_window = F.abs(F.col("appended_at") - F.col("copy_at")) <= span(
                self.resend_within
            )
            candidates_df = first_per_hour_df.select(
                "digest", "hour", "appended_at", "position"
            )
            duplicates_df = lookup(
                adjacent_df, candidates_df, ["digest", "hour"], "inner"
            )
            duplicates_df = (
                duplicates_df.filter(is_earlier & is_within_window)
                .select("position")
                .distinct()
            )
            self._passed.append(
                first_per_hour_df.join(duplicates_df, "position", "left_anti"), version
            )

            arrival_bounds = F.array_distinct(
                F.array(F.min("appended_at"), F.max("appended_at"))
            )
            arrivals_df = batch_df.groupBy("digest", "hour").agg(
                arrival_bounds.alias("ends")
            )
            self._seen.append(
                arrivals_df.withColumn("appended_at", F.explode("ends")), version
            )

    def _seen_around(self, batch_df: DataFrame) -> DataFrame:
        """Read the stored arrivals within ``resend_within`` of the batch's arrival time range."""
        arrival_time = F.col("appended_at")
        margin = span(self.resend_within)
        min_time, max_time = batch_df.agg(
            F.min(arrival_time), F.max(arrival_time)
        ).first()
        is_in_range = (
            arrival_time.between(
                timestamp_literal(min_time) - margin,
                timestamp_literal(max_time) + margin,
            )
            if min_time
            else F.lit(False)
        )
        return self._seen.read().filter(is_in_range)

    def read(self) -> DataFrame:
        return self._passed.read()
