"""Forecast views per category and detect anomalous sessions."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.measures import count_type, is_type, revenue
from cartwheel.functions.times import timestamp_literal, day, seconds_between
from cartwheel.operators.clickstream import (
    SESSION_KEYS,
    filter_session_events,
    join_category_to_totals,
    with_category,
)
from cartwheel.schemas import CART, PURCHASE, VIEW
from cartwheel.session import checkpoint_as_table

_DAYS_PER_WEEK = 7
_TYPICAL, _RARE = 0.5, 0.9
# Floor each signal's spread at log(2), a doubling, so a rare first purchase is not an anomaly.
_MIN_SPREAD = float(np.log(2))


def forecast_views(
    facts: DataFrame,
    products: DataFrame,
    cutoff: date,
    horizon_days: int = 14,
    half_life_days: float = 35,
) -> DataFrame:
    """Return daily ``forecast`` and ``actual`` views per main category, starting at ``cutoff``.

    Small categories are too noisy to estimate their own trend or weekly seasonality, so the overall
    daily total is forecast and then allocated by category share. All history is used, with weights
    that decay exponentially with a half-life of ``half_life_days``.
    """
    views = facts.filter(
        is_type(VIEW)
        & (F.col("event_time") < timestamp_literal(cutoff + timedelta(horizon_days)))
    )
    views = views.withColumn("ahead", F.datediff(day("event_time"), F.lit(cutoff)))
    daily_views = checkpoint_as_table(
        join_category_to_totals(views.groupBy("product_id", "ahead").count(), products)
        .groupBy("category", "ahead")
        .agg(F.sum("count").alias("views"))
    )
    day_offset = F.col("ahead")
    history = daily_views.filter(day_offset < 0)
    daily_totals = dict(history.groupBy(day_offset).sum("views").collect())
    total_forecast = _extrapolate(daily_totals, horizon_days, half_life_days)

    latest_offset = max(daily_totals, default=0)
    weighted_views = F.sum(
        F.col("views") * F.pow(2.0, (day_offset - latest_offset) / half_life_days)
    )
    weighted_total = sum(
        count * 2 ** ((n - latest_offset) / half_life_days)
        for n, count in daily_totals.items()
    )
    shares = history.groupBy("category").agg(
        (weighted_views / (weighted_total or 1)).alias("share")
    )
    category_days = shares.select(
        "*", F.posexplode(F.lit(total_forecast)).alias("ahead", "shop")
    )
    return category_days.join(daily_views, ["category", "ahead"], "left").select(
        "category",
        F.date_add(F.lit(cutoff), day_offset).alias("event_date"),
        F.coalesce("views", F.lit(0)).alias("actual"),
        (F.col("share") * F.col("shop")).alias("forecast"),
    )


def _extrapolate(
    daily_totals: dict[int, int], horizon_days: int, half_life_days: float
) -> list[float]:
    """Forecast from day 0 using the weekly trend and day-of-week seasonality of earlier totals.

    Seasonality uses a weighted median to stay robust to one-day spikes such as a sale. Empty weeks
    are ignored, and the rest are weighted by volume, so sparse weeks have little influence.
    """
    week_offsets = np.unique([n // _DAYS_PER_WEEK for n in daily_totals])
    if not week_offsets.size:
        return [0.0] * horizon_days
    weeks = np.array(
        [
            [daily_totals.get(n * _DAYS_PER_WEEK + d, 0) for d in range(_DAYS_PER_WEEK)]
            for n in week_offsets
        ],
        float,
    )
    levels = weeks.mean(axis=1)
    weights = levels * 2 ** (
        (week_offsets - week_offsets[-1]) * _DAYS_PER_WEEK / half_life_days
    )
    seasonal_ratios = weeks / levels[:, None]
    seasonality = np.array(
        [_weighted_median(ratios, weights) for ratios in seasonal_ratios.T]
    )

    mean_offset = np.average(week_offsets, weights=weights)
    mean_level = np.average(levels, weights=weights)
    variance = np.average((week_offsets - mean_offset) ** 2, weights=weights)
    # Add (0.5 weeks)^2 to the variance to damp the slope when the history is short.
    slope = np.average((week_offsets - mean_offset) * levels, weights=weights) / (
        variance + 0.25
    )
    future_days = np.arange(horizon_days)
    trend = mean_level + slope * (
        (future_days - _DAYS_PER_WEEK // 2) / _DAYS_PER_WEEK - mean_offset
    )
    return (np.maximum(trend, 0) * seasonality[future_days % _DAYS_PER_WEEK]).tolist()


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    cumulative_weights = np.cumsum(weights[order])
    return values[order][
        np.searchsorted(cumulative_weights, cumulative_weights[-1] / 2)
    ]


def score_session_anomalies(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Score each session for unusually high event rate, product diversity and purchase activity.

    Each signal is log-transformed, centred on its median and scaled by the distance from the median
    to the 90th percentile, which is robust to a small share of bots. ``score`` is the L2 norm of
    the positive deviations, and ``main_signal`` names the largest.
    """
    per_product = (
        filter_session_events(facts)
        .groupBy(*SESSION_KEYS, "product_id")
        .agg(
            F.count("*").alias("events"),
            count_type(CART).alias("carts"),
            count_type(PURCHASE).alias("purchases"),
            revenue().alias("revenue"),
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
        )
    )
    duration_minutes = (
        F.coalesce(seconds_between(F.min("started_at"), F.max("ended_at")), F.lit(0))
        / 60
    )
    sessions = checkpoint_as_table(
        with_category(per_product, products, like=facts)
        .groupBy(*SESSION_KEYS)
        .agg(
            F.sum("events").alias("events"),
            ((F.sum("events") - 1) / (duration_minutes + 1)).alias("events_per_minute"),
            F.count("product_id").alias("products"),
            F.size(F.collect_set("category")).alias("categories"),
            F.sum("carts").alias("carts"),
            F.sum("purchases").alias("purchases"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )
    measures = [name for name in sessions.columns if name not in SESSION_KEYS]
    signals = {name: F.log1p(F.greatest(name, F.lit(0))) for name in measures}
    signal_quantiles = sessions.agg(
        *(F.percentile_approx(x, [_TYPICAL, _RARE]) for x in signals.values())
    )

    deviations = {}
    for (name, value), quantiles in zip(signals.items(), signal_quantiles.first()):
        median, p90 = quantiles or (0.0, 0.0)
        spread = max(p90 - median, _MIN_SPREAD)
        deviations[name] = F.greatest(value - median, F.lit(0.0)) / spread
    named_deviations = (
        F.struct(x.alias("excess"), F.lit(name).alias("name"))
        for name, x in deviations.items()
    )
    max_deviation = F.greatest(*named_deviations)
    return sessions.withColumns(
        {
            "score": F.sqrt(
                sum(deviation * deviation for deviation in deviations.values())
            ),
            "main_signal": F.when(max_deviation["excess"] > 0, max_deviation["name"]),
        }
    )
