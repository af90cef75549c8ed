"""Streaming tables for user profiles, visits and cart conversions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.measures import count_type, is_type, revenue, total
from cartwheel.functions.times import span, time_bucket
from cartwheel.operators.clickstream import filter_not_null
from cartwheel.operators.days import Days
from cartwheel.operators.ordered import asof_join_forward
from cartwheel.operators.shaping import cached_batch
from cartwheel.operators.skew import lookup
from cartwheel.plans.messages import OFFSET_ORDER, valid_messages
from cartwheel.schemas import BIGINT, CART, INT, PURCHASE, TIME, TOTAL, columns
from cartwheel.sources.tables import UpsertTable, VersionedTable
from cartwheel.streaming.live import LiveAggregate, LiveTable


class UserProfiles(LiveAggregate):
    """Each user's first and last activity, last product and total spending."""

    keys = ("user_id",)
    schema = columns(
        user_id=BIGINT,
        events=BIGINT,
        purchases=BIGINT,
        revenue=TOTAL,
        first_seen=TIME,
        last_seen=TIME,
        last_product=BIGINT,
    )

    def plan(self, messages: DataFrame) -> DataFrame:
        event_order = F.when(
            F.col("event_time").isNotNull(), F.struct("event_time", *OFFSET_ORDER)
        )
        return (
            valid_messages(messages)
            .groupBy("user_id")
            .agg(
                F.count("*").alias("events"),
                count_type(PURCHASE).alias("purchases"),
                revenue().alias("revenue"),
                F.min("event_time").alias("first_seen"),
                F.max("event_time").alias("last_seen"),
                F.max_by("product_id", event_order).alias("last_product"),
            )
        )


class UserVisits(LiveTable):
    """User events sessionized into visits with a 30-minute inactivity gap, including open visits.

    Spark's session windows need a watermark, but here any late message may extend a visit or merge
    two. Instead, each micro-batch is pre-aggregated by user and 30-minute bucket, which is too
    short to contain a session gap, and these partial visits are merged with nearby stored visits.
    This also limits skew: even a crawler produces at most 48 partial visits per day.
    """

    idle = timedelta(minutes=30)
    _KEYS = ("user_id", "started_at", "ended_at")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = columns(
            user_id=BIGINT,
            started_at=TIME,
            ended_at=TIME,
            events=BIGINT,
            purchases=BIGINT,
            revenue=TOTAL,
        )
        self._visits = UpsertTable(
            self.location / "result", schema, self._KEYS, "started_at"
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        events = filter_not_null(valid_messages(messages), "event_time")
        return events.select("user_id", "event_time", "event_type", "price")

    def update(self, batch: DataFrame, version: int) -> None:
        bucket = time_bucket(F.col("event_time"), self.idle).alias("cell")
        partial_visits = batch.groupBy("user_id", bucket).agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.count("*").alias("events"),
            count_type(PURCHASE).alias("purchases"),
            revenue().alias("revenue"),
        )
        with cached_batch(partial_visits) as partial_visits:
            date_filter = Days.of(partial_visits, "started_at").meet(
                "started_at", "ended_at", self.idle
            )
            stored_visits = (
                self.read()
                .filter(date_filter)
                .join(partial_visits, "user_id", "left_semi")
            )
            intervals = partial_visits.unionByName(
                stored_visits, allowMissingColumns=True
            )
            with cached_batch(self._merge(intervals)) as visits:
                superseded = F.array_remove(
                    "replaces", F.struct("started_at", "ended_at")
                )
                keys_to_delete = visits.select("user_id", F.inline(superseded))
                self._visits.upsert(visits.drop("replaces"), version, keys_to_delete)

    def _merge(self, intervals: DataFrame) -> DataFrame:
        """Return the merged visits with new events, each listing the stored visits it ``replaces``."""
        user_window = Window.partitionBy("user_id").orderBy("started_at", "cell")
        max_prior_end = F.max("ended_at").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        starts_new_visit = F.col("started_at") > max_prior_end + span(self.idle)
        stored_interval = F.when(
            F.col("cell").isNull(), F.struct("started_at", "ended_at")
        )
        return (
            intervals.withColumn("after_break", starts_new_visit)
            .withColumn("visit", F.count_if("after_break").over(user_window))
            .groupBy("user_id", "visit")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("events").alias("events"),
                F.sum("purchases").alias("purchases"),
                total("revenue").alias("revenue"),
                F.collect_list(stored_interval).alias("replaces"),
                F.count("cell").alias("new_pieces"),
            )
            .filter("new_pieces > 0")
        )

    def read(self) -> DataFrame:
        return self._visits.read()


class CartConversions(LiveTable):
    """Each cart event with the user's first purchase of the product within the next hour, if any.

    Events may arrive out of order, so both carts and purchases are stored. Each micro-batch looks
    up only the stored events for its users, products and dates, and matches them in one as-of join.
    """

    patience = timedelta(minutes=60)
    _PAIR = ("user_id", "product_id")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        order_fields = dict(event_time=TIME, msg_offset=BIGINT, msg_partition=INT)
        fields = dict(user_id=BIGINT, product_id=BIGINT, **order_fields)
        cart_schema = columns(**fields, purchase=columns(**order_fields))
        purchase_schema = columns(**fields)
        self._carts = UpsertTable(
            self.location / "result", cart_schema, list(fields), "event_time"
        )
        self._purchases = VersionedTable(
            self.location / "purchases", purchase_schema, "event_time"
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        events = filter_not_null(
            valid_messages(messages).filter(is_type(CART, PURCHASE)), "event_time"
        )
        return events.select(*self._carts.keys, "event_type")

    def update(self, batch: DataFrame, version: int) -> None:
        with cached_batch(batch) as batch:
            date_filter = Days.of(batch, "event_time").meet(
                "event_time", margin=self.patience
            )
            carts = batch.filter(is_type(CART)).drop("event_type")
            purchases = batch.filter(is_type(PURCHASE)).drop("event_type")

            def read_matching_events(
                table: VersionedTable, new_events: DataFrame
            ) -> DataFrame:
                join_keys = new_events.select(*self._PAIR).distinct()
                return lookup(
                    table.read().filter(date_filter), join_keys, self._PAIR, "left_semi"
                )

            stored_carts = read_matching_events(self._carts, purchases).withColumn(
                "is_stored", F.lit(True)
            )
            matched = asof_join_forward(
                carts.unionByName(stored_carts, allowMissingColumns=True),
                purchases.unionByName(read_matching_events(self._purchases, carts)),
                self._PAIR,
                "event_time",
                OFFSET_ORDER,
                "found",
            )
            is_in_window = F.col("found.event_time") <= F.col("event_time") + span(
                self.patience
            )
            earliest_purchase = F.least(
                "purchase", F.when(is_in_window, F.col("found"))
            )
            purchase_changed = ~earliest_purchase.eqNullSafe(F.col("purchase"))
            changed_carts = matched.filter(
                F.col("is_stored").isNull() | purchase_changed
            )
            self._carts.upsert(
                changed_carts.withColumn("purchase", earliest_purchase), version
            )
            self._purchases.append(purchases, version)

    def read(self) -> DataFrame:
        return self._carts.read().select(
            F.col("msg_partition").alias("cart_partition"),
            F.col("msg_offset").alias("cart_offset"),
            *self._PAIR,
            F.col("event_time").alias("carted_at"),
            F.col("purchase.msg_partition").alias("purchase_partition"),
            F.col("purchase.msg_offset").alias("purchase_offset"),
            F.col("purchase.event_time").alias("purchased_at"),
        )
