"""Model entry points. Each takes a SparkSession and a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.models import carts, recommendations, traffic, users
from cartwheel.sources.dataset import facts, products

# Hold out the last two weeks of stored data so predictions can be compared with actual outcomes.
CUTOFF = date(2025, 3, 17)


def cart_conversion_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the in-session conversion probability and outcome for cart events from the cutoff on."""
    return carts.predict_cart_conversion(
        facts(spark, data_dir), products(spark, data_dir), cutoff
    )


def user_return_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each user's probability of returning within two weeks of the cutoff, with the outcome."""
    return users.predict_user_return(facts(spark, data_dir), cutoff)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by shopping behaviour."""
    return users.user_segments(facts(spark, data_dir))


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten unseen products per user based on interactions before the cutoff."""
    return recommendations.recommend(
        facts(spark, data_dir), products(spark, data_dir), cutoff
    )


def forecast_category_traffic(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return forecast and actual daily views per main category for two weeks from the cutoff."""
    return traffic.forecast_views(
        facts(spark, data_dir), products(spark, data_dir), cutoff
    )


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each session for anomalies in event rate, product diversity and purchase activity."""
    return traffic.score_session_anomalies(
        facts(spark, data_dir), products(spark, data_dir)
    )
