"""Entry points for reports. Each takes a SparkSession and a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cartwheel.plans import batch
from cartwheel.reports import affinity, prices, reach, sales, sessions, users
from cartwheel.session import checkpoint_as_table
from cartwheel.sources.dataset import read_export_rows, facts, products

# The day after the last load into the stored star schema.
REPORT_DATE = date(2025, 3, 31)


def sales_by_category_and_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw exports into events, purchases, users and revenue by main category and price band."""
    events = batch.enrich(batch.valid_rows(read_export_rows(spark, data_dir)))
    return sales.sales_by_category_and_band(events, "row_seq")


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic, new visitors, buyers and revenue."""
    return sales.daily_kpis(facts(spark, data_dir))


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up purchases, buyers and revenue to every level of the category hierarchy."""
    return sales.category_revenue_rollup(
        facts(spark, data_dir), products(spark, data_dir)
    )


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views, cart additions, purchases and revenue for every stored product."""
    return sales.product_performance(facts(spark, data_dir), products(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per week and main category."""
    return sales.top_products_per_category(
        facts(spark, data_dir), products(spark, data_dir)
    )


def brand_share_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's weekly revenue, category share and week-over-week change."""
    return sales.brand_share_weekly(facts(spark, data_dir), products(spark, data_dir))


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign their ABC classification."""
    return sales.product_revenue_classes(facts(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's prices with their validity periods."""
    return prices.price_history(facts(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles for view, cart and purchase events per main category."""
    return prices.price_quantiles(facts(spark, data_dir), products(spark, data_dir))


def price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how view-to-cart conversion varies with price per main category."""
    return prices.price_sensitivity(facts(spark, data_dir), products(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return a table with one row per shopping session."""
    return checkpoint_as_table(sessions.session_summary(facts(spark, data_dir)))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered funnel from view to cart to purchase per main category."""
    return sessions.conversion_funnel(facts(spark, data_dir), products(spark, data_dir))


def abandoned_carts(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find cart additions that were not followed by a purchase within a day."""
    as_of_time = datetime.combine(as_of, datetime.min.time())
    return sessions.abandoned_carts(facts(spark, data_dir), as_of_time)


def purchase_last_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each purchase to the buyer's last view of the product within a 7-day lookback."""
    return sessions.purchase_last_view(facts(spark, data_dir))


def common_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common sequences of actions in a session."""
    return sessions.common_session_paths(facts(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users from each weekly cohort who return in later weeks."""
    return users.cohort_retention(facts(spark, data_dir))


def user_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return users.rfm_scores(facts(spark, data_dir), as_of)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, trailing 7-day and trailing 28-day active user counts."""
    return users.rolling_active_users(facts(spark, data_dir))


def burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with at least 20 events in a minute."""
    return users.burst_users(facts(spark, data_dir))


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facts for a deterministic 10% sample of users."""
    return users.sample_users(facts(spark, data_dir))


def _materialize_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    sketches = reach.build_daily_sketches(
        facts(spark, data_dir), products(spark, data_dir)
    )
    return checkpoint_as_table(sketches)


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate visitors per main category by day, week and month from stored daily sketches."""
    return reach.estimate_category_reach(_materialize_sketches(spark, data_dir))


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the visitor overlap for each pair of main categories."""
    return reach.estimate_category_overlap(_materialize_sketches(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs purchased in the same session, with their lift."""
    return affinity.find_co_purchased_pairs(facts(spark, data_dir))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs whose viewer sets have a high Jaccard similarity."""
    return affinity.find_similar_products(facts(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of categories frequently carted or purchased in the same session."""
    return affinity.find_frequent_itemsets(
        facts(spark, data_dir), products(spark, data_dir)
    )
