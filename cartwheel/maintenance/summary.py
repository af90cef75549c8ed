"""Incrementally maintained daily totals with exact distinct user counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.measures import total
from cartwheel.functions.times import day
from cartwheel.operators.days import Days
from cartwheel.operators.keys import prefilter_by_keys
from cartwheel.operators.shaping import cached_batch
from cartwheel.operators.skew import join_null_safe
from cartwheel.schemas import BIGINT, DATE, TEXT, TOTAL, columns
from cartwheel.sources.files import Location
from cartwheel.sources.tables import UpsertTable, VersionedTable

_DATE_COLUMN = "event_date"


class DailySummary:
    """Aggregates of ``events``, ``users`` and ``price_sum`` by day and string grouping columns.

    Counts and sums are additive. Distinct counts are not, so a second table tracks the users
    already counted per day and group. An update reads both tables only for the affected days, even
    for late-arriving rows, and writes only the changed groups. Null days and groups are valid keys.
    """

    def __init__(self, location: Location, group_columns: Sequence[str]):
        self._groups = list(group_columns)
        self._keys = [_DATE_COLUMN, *group_columns]
        key_types = {_DATE_COLUMN: DATE, **dict.fromkeys(group_columns, TEXT)}
        totals_schema = columns(
            **key_types, events=BIGINT, users=BIGINT, price_sum=TOTAL
        )
        self._totals = UpsertTable(
            location / "totals", totals_schema, self._keys, sorted_by=_DATE_COLUMN
        )
        self._counted = VersionedTable(
            location / "counted_users",
            columns(**key_types, user_id=BIGINT),
            sorted_by=_DATE_COLUMN,
        )

    def read(self) -> DataFrame:
        return self._totals.read()

    def add(self, events: DataFrame, version: int) -> None:
        """Merge a batch into the summary. Versions must increase; replayed ones are skipped."""
        if version <= self._counted.version():
            return
        join_keys = [*self._keys, "user_id"]
        per_user = events.groupBy(
            day("event_time").alias(_DATE_COLUMN), *self._groups, "user_id"
        ).agg(F.count("*").alias("events"), total("price").alias("price_sum"))
        with cached_batch(per_user) as per_user:
            date_filter = Days.of(per_user, _DATE_COLUMN).hold(_DATE_COLUMN)
            counted_users = prefilter_by_keys(
                self._counted.read().filter(date_filter), per_user, "user_id"
            )
            counted_users = counted_users.withColumn("was_counted", F.lit(True))
            is_new = F.col("user_id").isNotNull() & F.col("was_counted").isNull()
            flagged_users = join_null_safe(
                per_user, counted_users, join_keys, "left"
            ).withColumn("is_new", is_new)
            deltas = flagged_users.withColumn("users", F.col("is_new").cast("long"))

            # Write totals first: until the users are committed, a retry finds the same new users.
            existing_totals = self._totals.read().filter(date_filter)
            merged_totals = (
                deltas.unionByName(existing_totals, allowMissingColumns=True)
                .groupBy(*self._keys)
                .agg(
                    F.sum("events").alias("events"),
                    F.sum("users").alias("users"),
                    total("price_sum").alias("price_sum"),
                    F.count("is_new").alias("changes"),
                )
            )
            self._totals.upsert(merged_totals.filter("changes > 0"), version)
            self._counted.append(flagged_users.filter("is_new"), version)
