"""User reports: retention, active users, RFM scores, bot detection and sampling.

Window functions here run over one row per user and day or week, so the date range bounds the size
of each partition.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.measures import count_type, is_type, ratio, total
from cartwheel.functions.times import (
    timestamp_literal,
    day,
    span,
    time_bucket,
    week_start,
)
from cartwheel.operators.clickstream import filter_not_null
from cartwheel.operators.ordered import with_running_aggregates
from cartwheel.operators.skew import lookup
from cartwheel.schemas import PURCHASE, TOTAL
from cartwheel.session import checkpoint, checkpoint_as_table

_NUM_SCORE_BUCKETS = 5


def _filter_user_activity(facts: DataFrame) -> DataFrame:
    return filter_not_null(facts, "user_id", "event_time")


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute weekly retention, grouping users into cohorts by their first active week."""
    user_weeks = (
        _filter_user_activity(facts)
        .select("user_id", week_start("event_time").alias("week"))
        .distinct()
    )
    cohort_week = F.min("week").over(Window.partitionBy("user_id"))
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    return (
        user_weeks.withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_since)
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", ratio("active_users", "cohort_size"))
    )


def rolling_active_users(
    facts: DataFrame, periods: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count exact distinct users over the trailing ``periods`` (in days) ending on each active day.

    A user's active day covers the dates until their next one, so on any date the user is counted
    once, by their latest active day. Only the counts per day and gap are exploded across dates.
    """
    max_period = max(periods)
    user_days = (
        _filter_user_activity(facts)
        .select("user_id", day("event_time").alias("active_on"))
        .distinct()
    )
    next_active_day = F.lead("active_on").over(
        Window.partitionBy("user_id").orderBy("active_on")
    )
    days_covered = F.least(F.datediff(next_active_day, "active_on"), F.lit(max_period))
    age = F.col("age")
    return (
        user_days.withColumn("stands_for", days_covered)
        .groupBy("active_on", "stands_for")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("stands_for") - 1)))
        .groupBy(F.date_add("active_on", age).alias("event_date"))
        .agg(
            F.min(age).alias("age"),
            *(
                F.sum(F.when(age < n, F.col("count"))).alias(f"users_{n}d")
                for n in periods
            ),
        )
        .filter(age == 0)
        .drop("age")
    )


def rfm_scores(facts: DataFrame, as_of: date) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value before ``as_of`` from 1 to 5.

    A score is the buyer's quintile, based on the number of buyers with a strictly worse value. Only
    the lower bound of each score is collected to the driver, so ties get the same score.
    """
    purchases = _filter_user_activity(facts).filter(
        is_type(PURCHASE) & (F.col("event_time") < timestamp_literal(as_of))
    )
    buyers = checkpoint_as_table(
        purchases.groupBy("user_id").agg(
            F.datediff(F.lit(as_of), F.max(day("event_time"))).alias("recency_days"),
            F.count_distinct(day("event_time")).alias("frequency"),
            total("price").alias("monetary"),
        )
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    values = buyers.select(
        *(metric.cast(TOTAL).alias(name) for name, metric in metrics.items())
    )
    values = values.unpivot([], list(metrics), "score", "merit")
    counts = checkpoint(values.groupBy("score", "merit").count())
    ranked = with_running_aggregates(
        counts, ["score"], ["merit"], sums={"worse": F.col("count")}
    )
    quintile = F.expr(
        f"int({_NUM_SCORE_BUCKETS} * worse div {max(buyers.count(), 1)}) + 1"
    ).alias("level")
    thresholds = (
        ranked.groupBy("score", quintile).agg(F.min("merit").alias("merit")).collect()
    )

    scores = {}
    for name, metric in metrics.items():
        levels_met = [
            F.when(metric >= row.merit, row.level)
            for row in thresholds
            if row.score == name
        ]
        scores[name] = F.array_max(F.array(F.lit(1), *levels_met))
    return buyers.withColumns(scores)


def burst_users(
    facts: DataFrame, period: timedelta = timedelta(seconds=60), threshold: int = 20
) -> DataFrame:
    """Return users with at least ``threshold`` events in any ``period``, with their peak window.

    A sliding window overlaps at most two fixed time buckets, so one of them must hold at least half
    the threshold. A plain count per bucket therefore filters out nearly all users. For the rest, a
    window's event count is the difference between the running counts at its boundaries.
    """
    activity = _filter_user_activity(facts)
    event_time = F.col("event_time")
    bucket_counts = activity.groupBy("user_id", time_bucket(event_time, period)).count()
    candidates = checkpoint(
        bucket_counts.filter(F.col("count") * 2 >= threshold)
        .select("user_id")
        .distinct()
    )
    timeline = activity.select("user_id", "evento_id", event_time, "event_type")
    timeline = checkpoint(
        lookup(timeline, candidates, ["user_id"], "left_semi")
        .groupBy("user_id", event_time)
        .agg(F.count("*").alias("events"), count_type(PURCHASE).alias("purchases"))
    )
    is_start = F.col("is_start")
    boundaries = timeline.withColumn(
        "is_start", F.explode(F.lit([True, False]))
    ).withColumn(
        "moment", F.when(is_start, event_time).otherwise(event_time + span(period))
    )
    running_counts = with_running_aggregates(
        boundaries,
        ["user_id"],
        ["moment", "is_start"],
        {"before": F.when(is_start, F.col("events"))},
    )
    window_counts = running_counts.groupBy(
        "user_id", event_time, "events", "purchases"
    ).agg((F.max("before") - F.min("before")).alias("in_period"))
    peaks = window_counts.groupBy("user_id").agg(
        F.max("in_period").alias("peak_events"),
        F.min_by(event_time, F.struct(-F.col("in_period"), event_time)).alias(
            "peak_start"
        ),
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
    )
    return peaks.filter(F.col("peak_events") >= threshold)


def sample_users(facts: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all facts for a deterministic sample of users, based only on a seeded hash of the ID."""
    user_hash = F.shiftrightunsigned(F.xxhash64("user_id", F.lit(seed)), 32)
    return filter_not_null(facts, "user_id").filter(user_hash < fraction * 2**32)
