"""User retention prediction and behavioural segmentation."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.measures import count_type
from cartwheel.functions.times import timestamp_literal, day
from cartwheel.models.classifier import MAX_ITERATIONS, fit_and_score
from cartwheel.operators.clickstream import has_session, filter_not_null
from cartwheel.schemas import CART, PURCHASE, VIEW
from cartwheel.session import checkpoint_as_table

_RETURN_FEATURES = (
    "recency",
    "tenure",
    "active_days",
    "recent_days",
    "events",
    "purchases",
)
_SEGMENT_FEATURES = ("views", "carts", "purchases", "sessions")
# Half-life of the exponential decay applied to each active day's weight.
_HALF_LIFE_DAYS = 14


def _build_user_snapshot(daily_activity: DataFrame, as_of: date) -> DataFrame:
    """Build user features from activity before ``as_of`` and a ``returned`` label from the rest."""
    age_days = F.datediff(F.lit(as_of), "day")
    is_historical = age_days > 0

    def when_historical(value: Column) -> Column:
        return F.when(is_historical, value)

    users = daily_activity.groupBy("user_id").agg(
        F.log1p(F.min(when_historical(age_days))).alias("recency"),
        F.log1p(F.max(when_historical(age_days))).alias("tenure"),
        F.log1p(F.count_if(is_historical)).alias("active_days"),
        F.log1p(F.sum(when_historical(F.pow(0.5, age_days / _HALF_LIFE_DAYS)))).alias(
            "recent_days"
        ),
        F.log1p(F.sum(when_historical(F.col("events")))).alias("events"),
        F.log1p(F.sum(when_historical(F.col("purchases")))).alias("purchases"),
        F.bool_or(~is_historical).alias("returned"),
    )
    return filter_not_null(users, "recency")


def predict_user_return(
    facts: DataFrame, cutoff: date, horizon: timedelta = timedelta(days=14)
) -> DataFrame:
    """Score users active before ``cutoff`` and label whether they ``returned`` within ``horizon``.

    The model is trained on a snapshot taken one horizon before the cutoff.
    """
    activity = filter_not_null(facts, "user_id").filter(
        F.col("event_time") < timestamp_literal(cutoff + horizon)
    )
    daily_activity = checkpoint_as_table(
        activity.groupBy("user_id", day("event_time").alias("day")).agg(
            F.count("*").alias("events"), count_type(PURCHASE).alias("purchases")
        )
    )
    history = daily_activity.filter(F.col("day") < F.lit(cutoff))
    train_df = checkpoint_as_table(_build_user_snapshot(history, cutoff - horizon))
    scored = fit_and_score(
        train_df,
        "returned",
        _RETURN_FEATURES,
        _build_user_snapshot(daily_activity, cutoff),
    )
    return scored.select("user_id", "returned", "score")


def user_segments(
    facts: DataFrame, num_segments: int = 5, num_restarts: int = 3
) -> DataFrame:
    """Return each user's view, cart, purchase and session counts with an assigned ``segment``.

    Runs k-means on standardised log counts and keeps the lowest-cost restart. Many users have
    identical counts, so it trains on the distinct feature vectors, weighted by frequency.
    """
    session = F.when(has_session(), F.col("user_session")).alias("session")
    event_types = dict(zip(_SEGMENT_FEATURES, (VIEW, CART, PURCHASE)))
    users = checkpoint_as_table(
        filter_not_null(facts, "user_id")
        .groupBy("user_id", session)
        .agg(
            *(
                count_type(event_type).alias(name)
                for name, event_type in event_types.items()
            )
        )
        .groupBy("user_id")
        .agg(
            *(F.sum(name).alias(name) for name in event_types),
            F.count("session").alias("sessions"),
        )
    )
    weighted_points = checkpoint_as_table(users.groupBy(*_SEGMENT_FEATURES).count())
    if weighted_points.isEmpty():
        return users.withColumn("segment", F.lit(0))

    stddevs = users.agg(
        *(F.stddev_pop(F.log1p(name)) for name in _SEGMENT_FEATURES)
    ).first()
    scaled_features = {
        f"scaled_{name}": F.log1p(name) / (stddev or 1.0)
        for name, stddev in zip(_SEGMENT_FEATURES, stddevs)
    }
    assembler = VectorAssembler(inputCols=list(scaled_features), outputCol="features")
    train_df = assembler.transform(weighted_points.withColumns(scaled_features))
    # The default solver fails when there are fewer distinct points than segments.
    k_means = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        tol=0.01,
        solver="row",
    )
    k_means.setMaxIter(MAX_ITERATIONS)
    models = [
        k_means.fit(train_df, {k_means.seed: seed}) for seed in range(num_restarts)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    segmented_users = best_model.transform(
        assembler.transform(users.withColumns(scaled_features))
    )
    return segmented_users.select(*users.columns, "segment")
