"""Predefined streaming queries. Each takes a SparkSession and a directory of input tables.

Each query replays the directory's topic dump in several micro-batches and returns the result table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators.shaping import choose_partition_count
from cartwheel.schemas import FACTS, PRODUCTS, REJECTED_MESSAGES
from cartwheel.session import new_scratch_path
from cartwheel.sources import dataset
from cartwheel.sources.star import ParquetStar
from cartwheel.streaming.delivery import FirstDeliveries, TopicHealth
from cartwheel.streaming.live import LiveTable
from cartwheel.streaming.prices import LatestPrices, PriceDrops
from cartwheel.streaming.replay import replay
from cartwheel.streaming.sales import CategorySales, HourlySales, TrendingProducts
from cartwheel.streaming.shoppers import CartConversions, UserProfiles, UserVisits


def _folder(spark: SparkSession) -> str:
    return new_scratch_path(spark, "live")


def _replay_and_read(table: LiveTable, data_dir: str) -> DataFrame:
    dump_df = dataset.messages(table.location.spark, data_dir)
    replay(dump_df, partial(table.start, partitions=choose_partition_count(dump_df)))
    return table.read()


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly views, carts, purchases and revenue by event time."""
    return _replay_and_read(HourlySales(spark, _folder(spark)), data_dir)


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed products per one-hour window, sliding every 15 minutes."""
    return _replay_and_read(TrendingProducts(spark, _folder(spark)), data_dir)


def stream_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales by main category and price band from the product dimension."""
    sales_table = CategorySales(
        spark, _folder(spark), partial(dataset.products, spark, data_dir)
    )
    return _replay_and_read(sales_table, data_dir)


def upsert_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension's prices with the latest streamed prices upserted."""
    prices_table = LatestPrices(
        spark, _folder(spark), partial(dataset.products, spark, data_dir)
    )
    return _replay_and_read(prices_table, data_dir)


def stream_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for prices at least 20% below the product's previous price."""
    return _replay_and_read(PriceDrops(spark, _folder(spark)), data_dir).drop(
        "msg_partition"
    )


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first and last activity, last product and total spend."""
    return _replay_and_read(UserProfiles(spark, _folder(spark)), data_dir)


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits with a 30-minute inactivity timeout."""
    return _replay_and_read(UserVisits(spark, _folder(spark)), data_dir)


def stream_cart_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cart event to the purchase that followed within an hour, if any."""
    conversions_df = _replay_and_read(CartConversions(spark, _folder(spark)), data_dir)
    return conversions_df.drop("cart_partition", "purchase_partition")


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate message volume, invalid messages and delays by arrival hour."""
    return _replay_and_read(TopicHealth(spark, _folder(spark)), data_dir)


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid messages, dropping duplicates redelivered within an hour."""
    return _replay_and_read(FirstDeliveries(spark, _folder(spark)), data_dir).drop(
        "msg_partition"
    )
