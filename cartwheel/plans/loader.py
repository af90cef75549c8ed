"""Star schema loader shared by the batch and streaming routes."""

import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.keys import first_per_key
from cartwheel.operators.numbering import number_rows_by_run
from cartwheel.operators.shaping import get_min_rows_per_task
from cartwheel.schemas import FACT_SCHEMA, PRODUCT_SCHEMA, PRODUCTS, USERS
from cartwheel.session import cached, run_concurrently
from cartwheel.sources.star import Star
from cartwheel.sources.tables import LoadTable

log = logging.getLogger(__name__)

_PRODUCT_FIELDS = (
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "unrounded_price",
)


@dataclass(frozen=True)
class Route:
    """Route-specific transformations and quarantine table, used after validation."""

    describe_product: Callable[[DataFrame], DataFrame]
    label_event: Callable[[DataFrame], DataFrame]
    rejects: Callable[[DataFrame], DataFrame]
    quarantine: str


@dataclass(frozen=True)
class LoadReport:
    load_id: str
    facts_added: int = 0
    rows_rejected: int = 0
    products_added: int = 0
    users_added: int = 0
    already_loaded: bool = False

    @property
    def rows_read(self) -> int:
        return self.facts_added + self.rows_rejected

    @classmethod
    def total(cls, reports: Sequence["LoadReport"]) -> "LoadReport":
        """Combine load reports into one. An empty sequence is reported as already loaded."""
        return cls(
            " ".join(report.load_id for report in reports),
            sum(report.facts_added for report in reports),
            sum(report.rows_rejected for report in reports),
            sum(report.products_added for report in reports),
            sum(report.users_added for report in reports),
            all(report.already_loaded for report in reports),
        )


def filter_accepted(checked: DataFrame) -> DataFrame:
    """Return the events that have no rejection ``reason``."""
    return checked.filter(F.col("reason").isNull()).drop("reason", "refused")


def build_product_rows(events: DataFrame, route: Route, order: str) -> DataFrame:
    """Build one dimension row per product, taking all attributes from its first valid event."""
    first_events = first_per_key(
        events.select(*_PRODUCT_FIELDS, order), ["product_id"], order
    )
    return route.describe_product(first_events).select(*PRODUCT_SCHEMA.names)


def build_user_rows(events: DataFrame) -> DataFrame:
    return events.select("user_id").distinct()


def build_fact_rows(events: DataFrame, route: Route) -> DataFrame:
    """Build one fact row per numbered event, without deduplicating."""
    return route.label_event(events).select(*FACT_SCHEMA.names)


def load_events(
    star: Star,
    load_id: str,
    route: Route,
    checked: DataFrame,
    run_keys: Sequence[str],
    before_writing: Callable[[], None] = lambda: None,
    is_cached: bool = False,
) -> LoadReport:
    """Quarantine rejected events, insert new products and users, then append the facts.

    The input is parsed once. Only the dimensions are shuffled, after map-side aggregation.
    ``run_keys`` names the columns that define arrival order (see ``number_rows_by_run``).
    ``before_writing`` is called after the input has been read. Set ``is_cached`` if the events are
    already cached.

    Facts are written last and mark the load as complete. This preserves referential integrity,
    lets a rerun complete an interrupted load, and makes rerunning a completed load a no-op.
    """
    star.create()
    if star.has_load(load_id):
        log.info("Load %s has finished before", load_id)
        return LoadReport(load_id, already_loaded=True)

    with nullcontext() if is_cached else cached(checked):
        events, event_count = number_rows_by_run(
            filter_accepted(checked), run_keys, "evento_id"
        )
        before_writing()
        writes = (
            lambda: _quarantine_rejects(
                route.rejects(checked), star.quarantine[route.quarantine], load_id
            ),
            lambda: star.insert_absent(
                PRODUCTS, build_product_rows(events, route, "evento_id"), load_id
            ),
            lambda: star.insert_absent(
                USERS, build_user_rows(filter_accepted(checked)), load_id
            ),
        )
        if star.one_write_at_a_time:
            rows_rejected, products_added, users_added = (write() for write in writes)
        else:
            rows_rejected, products_added, users_added = run_concurrently(
                star.spark, *writes
            )
        star.append_facts(
            _limit_output_files(build_fact_rows(events, route), event_count),
            event_count,
            load_id,
        )

    report = LoadReport(
        load_id, event_count, rows_rejected, products_added, users_added
    )
    log.log(logging.WARNING if rows_rejected else logging.INFO, "%s", report)
    return report


def _quarantine_rejects(rejects: DataFrame, quarantine: LoadTable, load_id: str) -> int:
    row_count = rejects.count()
    if row_count:
        quarantine.append(_limit_output_files(rejects, row_count), load_id)
    return row_count


def _limit_output_files(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce based on row count to avoid writing many small files."""
    return df.coalesce(row_count // get_min_rows_per_task(df.sparkSession) + 1)
