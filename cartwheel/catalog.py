"""Registry of the built-in queries and live tables available from the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartwheel.graphs import queries as graphs
from cartwheel.maintenance import queries as maintenance
from cartwheel.models import queries as models
from cartwheel.plans import queries as plans
from cartwheel.quality import queries as quality
from cartwheel.reports import queries as reports
from cartwheel.streaming import queries as streaming
from cartwheel.streaming.delivery import FirstDeliveries, TopicHealth
from cartwheel.streaming.live import LiveTable
from cartwheel.streaming.prices import LatestPrices, PriceDrops
from cartwheel.streaming.sales import CategorySales, HourlySales, TrendingProducts
from cartwheel.streaming.shoppers import CartConversions, UserProfiles, UserVisits

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, streaming, quality, maintenance, reports, graphs, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

LIVE_TABLES: dict[str, type[LiveTable]] = {
    "hourly_sales": HourlySales,
    "trending_products": TrendingProducts,
    "category_sales": CategorySales,
    "latest_prices": LatestPrices,
    "price_drops": PriceDrops,
    "user_profiles": UserProfiles,
    "user_visits": UserVisits,
    "cart_conversions": CartConversions,
    "topic_health": TopicHealth,
    "first_deliveries": FirstDeliveries,
}
