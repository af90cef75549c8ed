"""Live tables for price changes, which the insert-only product dimension does not track."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.clickstream import filter_not_null
from cartwheel.operators.keys import prefilter_by_keys
from cartwheel.operators.ordered import with_running_aggregates
from cartwheel.operators.shaping import cached_batch
from cartwheel.plans.messages import (
    OFFSET_ORDER,
    require_single_partition,
    valid_messages,
)
from cartwheel.schemas import BIGINT, INT, PRICE, TEXT, TIME, columns
from cartwheel.sources.tables import UpsertTable, VersionedTable
from cartwheel.streaming.live import LiveAggregate, LiveTable, ProductReader


class LatestPrices(LiveAggregate):
    """The latest price per product by event time, so late data never overwrites a newer price.

    ``action`` is ``kept`` for an unchanged initial row, ``updated`` for an initial row whose price
    was since set by a message, and ``inserted`` for a product first seen in the stream.
    """

    keys = ("product_id",)
    schema = columns(product_id=BIGINT, price=PRICE, priced_at=TIME, action=TEXT)
    needs_products = True

    def __init__(self, spark: SparkSession, folder: str, read_products: ProductReader):
        """Seed the table with the prices from ``read_products`` if it is new."""
        super().__init__(spark, folder)
        initial_df = read_products().withColumns(
            {"priced_at": F.lit(None), "action": F.lit("kept")}
        )
        self.table.upsert(initial_df.orderBy("product_id"), version=1)

    def plan(self, messages: DataFrame) -> DataFrame:
        priced_df = filter_not_null(valid_messages(messages), "event_time", "price")
        return priced_df.groupBy("product_id").agg(
            F.max_by("price", F.struct("event_time", *OFFSET_ORDER)).alias("price"),
            F.max("event_time").alias("priced_at"),
        )

    def store(self, updates_df: DataFrame, version: int) -> None:
        with cached_batch(updates_df) as updates_df:
            existing_df = prefilter_by_keys(self.read(), updates_df, "product_id")
            joined_df = updates_df.join(
                existing_df.select("product_id", "action"), "product_id", "left"
            )
            action = F.when(F.col("action") != "inserted", "updated").otherwise(
                "inserted"
            )
            self.table.upsert(joined_df.withColumn("action", action), version)


class PriceDrops(LiveTable):
    """Alerts for messages priced at least 20% below the product's previous price by offset."""

    percent_left = 80

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        alert_schema = columns(
            msg_partition=INT,
            msg_offset=BIGINT,
            product_id=BIGINT,
            old_price=PRICE,
            new_price=PRICE,
        )
        self._alerts = VersionedTable(self.location / "result", alert_schema)
        state_schema = columns(product_id=BIGINT, price=PRICE)
        self._last_prices = UpsertTable(
            self.location / "last_prices",
            state_schema,
            ["product_id"],
            sorted_by="product_id",
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        priced_df = valid_messages(require_single_partition(messages)).filter(
            F.col("price") > 0
        )
        return priced_df.select(*OFFSET_ORDER, "product_id", "price")

    def update(self, batch_df: DataFrame, version: int) -> None:
        with cached_batch(batch_df) as batch_df:
            last_price = F.max_by("price", F.struct(*OFFSET_ORDER)).alias("price")
            latest_df = batch_df.groupBy("product_id").agg(last_price)
            # State rows get a null partition and offset, so they sort before the batch's messages.
            state_df = prefilter_by_keys(
                self._last_prices.read(), batch_df, "product_id"
            )
            prices_df = batch_df.unionByName(state_df, allowMissingColumns=True)
            lagged_df = with_running_aggregates(
                prices_df,
                ["product_id"],
                OFFSET_ORDER,
                lasts={"old_price": F.col("price")},
            )
            drops_df = lagged_df.filter(
                F.col("price") * 100 <= F.col("old_price") * self.percent_left
            )
            self._alerts.append(
                drops_df.withColumnRenamed("price", "new_price"), version
            )
            self._last_prices.upsert(latest_df, version)

    def read(self) -> DataFrame:
        return self._alerts.read()
