"""Streaming sales metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.measures import count_type, is_type, revenue
from cartwheel.maintenance.summary import DailySummary
from cartwheel.operators.clickstream import filter_not_null, with_category
from cartwheel.operators.days import Days
from cartwheel.operators.keys import top_n_per_key
from cartwheel.operators.shaping import cached_batch
from cartwheel.plans.messages import OFFSET_ORDER, valid_messages
from cartwheel.schemas import BIGINT, CART, INT, PURCHASE, TIME, TOTAL, VIEW, columns
from cartwheel.sources.tables import UpsertTable
from cartwheel.streaming.live import LiveAggregate, LiveTable, ProductReader


class HourlySales(LiveAggregate):
    """Views, carts, purchases and revenue per hour of event time."""

    keys = ("hour_start",)
    schema = columns(
        hour_start=TIME,
        events=BIGINT,
        views=BIGINT,
        carts=BIGINT,
        purchases=BIGINT,
        revenue=TOTAL,
    )

    def plan(self, messages: DataFrame) -> DataFrame:
        events = filter_not_null(valid_messages(messages), "event_time")
        hourly_totals = events.groupBy(F.window("event_time", "1 hour")).agg(
            F.count("*").alias("events"),
            count_type(VIEW).alias("views"),
            count_type(CART).alias("carts"),
            count_type(PURCHASE).alias("purchases"),
            revenue().alias("revenue"),
        )
        return hourly_totals.withColumn("hour_start", F.col("window.start"))


class TrendingProducts(LiveTable):
    """The three most viewed products per one-hour window, sliding every 15 minutes.

    View counts are stored in a table, and each micro-batch reads only the days it affects. Counts
    never decrease, so only a window's previous top products and those in the batch need reranking.
    """

    leaders = 3

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        counts_schema = columns(period_start=TIME, product_id=BIGINT, views=BIGINT)
        ranks_schema = columns(
            period_start=TIME, position=INT, product_id=BIGINT, views=BIGINT
        )
        self._counts, self._ranks = (
            UpsertTable(self.location / name, schema, schema.names[:2], "period_start")
            for name, schema in (("counts", counts_schema), ("result", ranks_schema))
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        views = valid_messages(messages).filter(is_type(VIEW))
        window_start = F.window("event_time", "60 minutes", "15 minutes")["start"]
        return views.select(window_start.alias("period_start"), "product_id")

    def update(self, batch: DataFrame, version: int) -> None:
        if version <= self._counts.version():
            return
        keys = self._counts.keys
        with cached_batch(
            batch.groupBy(*keys).agg(F.count("*").alias("views"))
        ) as batch_counts:
            date_filter = Days.of(batch_counts, "period_start").meet("period_start")
            stored_counts = (
                self._counts.read()
                .filter(date_filter)
                .join(batch_counts, keys, "left_semi")
            )
            totals = (
                batch_counts.union(stored_counts)
                .groupBy(*keys)
                .agg(F.sum("views").alias("views"))
            )
            with cached_batch(totals) as counts:
                previous_top = (
                    self.read()
                    .filter(date_filter)
                    .join(batch_counts, "period_start", "left_semi")
                )
                candidates = counts.union(previous_top.select(*counts.columns)).groupBy(
                    *keys
                )
                self._ranks.upsert(
                    self._leaders(candidates.agg(F.max("views").alias("views"))),
                    version,
                )
                self._counts.upsert(counts, version)

    def read(self) -> DataFrame:
        return self._ranks.read()

    def _leaders(self, counts: DataFrame) -> DataFrame:
        return top_n_per_key(
            counts, ["period_start"], [F.desc("views"), "product_id"], self.leaders
        )


class CategorySales(LiveTable):
    """Daily purchases, exact distinct buyers and revenue by stored product category and price band."""

    needs_products = True

    def __init__(self, spark: SparkSession, folder: str, product_reader: ProductReader):
        super().__init__(spark, folder)
        self._products = product_reader
        self._summary = DailySummary(self.location, ["category", "rango_precio"])

    def plan(self, messages: DataFrame) -> DataFrame:
        purchases = filter_not_null(
            valid_messages(messages).filter(is_type(PURCHASE)), "event_time"
        )
        return purchases.select(
            *OFFSET_ORDER, "event_time", "product_id", "user_id", "price"
        )

    def update(self, batch: DataFrame, version: int) -> None:
        self._summary.add(
            with_category(batch, self._products(), "rango_precio"), version
        )

    def read(self) -> DataFrame:
        column_mapping = {
            "events": "purchases",
            "users": "buyers",
            "price_sum": "revenue",
        }
        return self._summary.read().withColumnsRenamed(column_mapping)
