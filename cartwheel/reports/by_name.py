"""A Spark SQL report that accesses the star schema only by table name."""

from pyspark.sql import DataFrame, SparkSession

# Grouping sets count each day's products, users and prices paid in one pass, so each task
# pre-aggregates its facts to a few narrow rows per set. Matched join keys are never null, so the
# null pattern identifies the grouping set.
DAILY_COVERAGE_SQL = """
WITH joined_facts AS (
    SELECT to_date(event_time) AS event_date, product_id, user_id,
        CASE WHEN event_type = 'purchase' THEN fact_eventos.price END AS paid
    FROM fact_eventos JOIN dim_productos USING (product_id) JOIN dim_usuarios USING (user_id)
),
counted AS (
    SELECT event_date, product_id, user_id, paid, count(*) AS facts
    FROM joined_facts
    GROUP BY GROUPING SETS ((event_date, product_id), (event_date, user_id), (event_date, paid))
),
matched AS (
    SELECT event_date, sum(facts) FILTER (WHERE user_id IS NOT NULL) AS joined,
        count(product_id) AS products, count(user_id) AS users,
        sum(paid * facts) FILTER (WHERE paid IS NOT NULL) AS revenue
    FROM counted
    GROUP BY event_date
),
days AS (SELECT to_date(event_time) AS event_date, count(*) AS facts FROM fact_eventos GROUP BY 1)
SELECT days.event_date, facts, coalesce(joined, 0) AS joined, coalesce(products, 0) AS products,
    coalesce(users, 0) AS users, CAST(coalesce(revenue, 0) AS DECIMAL(22, 2)) AS revenue
FROM days LEFT JOIN matched ON days.event_date <=> matched.event_date
"""


def daily_coverage(spark: SparkSession) -> DataFrame:
    """Count daily facts in the current database and summarize those matching both dimensions."""
    return spark.sql(DAILY_COVERAGE_SQL)
