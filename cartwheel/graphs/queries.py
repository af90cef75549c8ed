"""Built-in graph queries. Each takes a Spark session and a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from cartwheel.graphs import communities, components, walks
from cartwheel.sources.dataset import facts


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the graph of browsing transitions."""
    return walks.pagerank(facts(spark, data_dir))


def purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that browsing from each product leads to a purchase."""
    return walks.purchase_reach(facts(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts linked by shared session tokens."""
    return components.linked_accounts(facts(spark, data_dir))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of products that shoppers browse together."""
    return communities.product_communities(facts(spark, data_dir))
