"""Batch ingestion route for CSV exports, where all fields arrive as strings.

Unparseable prices and categories become null, while event type and time are strictly validated.
Unknown values are filled with placeholders.
"""

from collections.abc import Mapping, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import labels, parsing
from cartwheel.operators.numbering import number_rows_by_run
from cartwheel.operators.ordered import SLICE_COLUMN, range_partition_and_sort
from cartwheel.operators.shaping import prevent_recomputation
from cartwheel.plans import contents
from cartwheel.plans.loader import LoadReport, Route, filter_accepted, load_events
from cartwheel.schemas import (
    BIGINT,
    EVENT_FIELDS,
    FACTS,
    MAX_TYPE_LENGTH,
    NO_BRAND,
    NO_CATEGORY,
    PRODUCTS,
    REJECTED_ROWS,
    TEXT,
    TOP_PRICE_BAND,
    UNKNOWN_INTERACTION,
    USERS,
    columns,
)
from cartwheel.session import cached
from cartwheel.sources.blocks import DIGEST_BLOCK_BYTES, SPLIT_KEYS
from cartwheel.sources.csv import (
    OPEN_QUOTE,
    CsvFile,
    attach_digests,
    read_hashed_rows,
    list_paths_excluding_stamps,
    extract_records,
    scan_csv,
    total_bytes,
)
from cartwheel.sources.star import Star
from cartwheel.sources.tables import create_small_df

ORIGIN = "batch"
# A load caches its parsed rows on the executors, so a large directory is split into several loads.
LOAD_BYTES_PER_CORE = 2**30
# Smaller inputs have too few blocks to use all cores, so they are parsed separately in finer splits.
ONE_PASS_BYTES = 8 * DIGEST_BLOCK_BYTES
RELOAD_SUFFIX = "-minute-times"
_TEXT_FIELDS = ("event_type", "category_code", "brand", "user_session")
_LOAD_SUMMARY_SCHEMA = columns(
    file_name=TEXT,
    rows_read=BIGINT,
    facts_added=BIGINT,
    products_added=BIGINT,
    users_added=BIGINT,
    total_facts=BIGINT,
    total_products=BIGINT,
    total_users=BIGINT,
)


def parse_event_time(text: Column, repair_minutes: bool = False) -> Column:
    """Parse an export timestamp as UTC. ``repair_minutes`` treats omitted seconds as zero."""
    text = parsing.strip_zone_suffix(text)
    return parsing.parse_utc_time(
        parsing.add_zero_seconds(text) if repair_minutes else text
    )


@cache
def _build_validation_steps(repair_minutes: bool) -> tuple[dict[str, Column], ...]:
    """Build the projections for numeric strings, parsed values to validate, and output columns."""
    numeric_strings = {
        "_price_text": parsing.decimal_text(F.col("price")),
        "_category_text": parsing.decimal_text(F.col("category_id")),
    }
    parsed_cols = {
        "_time": parse_event_time(F.col("event_time"), repair_minutes),
        "_product": parsing.parse_truncated_id(F.col("product_id")),
        "_user": parsing.parse_truncated_id(F.col("user_id")),
        "_price": parsing.parse_price(F.col("_price_text")),
        "_unrounded": parsing.parse_unrounded_price(F.col("_price_text")),
    }
    is_number = F.col("_unrounded").isNotNull() | parsing.is_not_finite(F.trim("price"))
    price_overflows = F.col("_price").isNull() & is_number
    reason = (
        F.when(F.col(OPEN_QUOTE), OPEN_QUOTE)
        .when(parsing.empty_as_null(F.col("event_type")).isNull(), "no_type")
        .when(F.col("_time").isNull(), "bad_time")
        .when(F.col("_product").isNull(), "bad_product")
        .when(F.col("_user").isNull(), "bad_user")
        .when((F.length("event_type") > MAX_TYPE_LENGTH) | price_overflows, "too_wide")
    )
    output_cols = {
        "event_time": F.col("_time"),
        "product_id": F.col("_product"),
        "category_id": parsing.parse_wide_id(F.col("_category_text")),
        "price": F.col("_price"),
        "user_id": F.col("_user"),
        **{name: parsing.empty_as_null(F.col(name)) for name in _TEXT_FIELDS},
        "unrounded_price": F.col("_unrounded"),
        "reason": reason,
        "refused": F.when(reason.isNotNull(), F.struct(*EVENT_FIELDS)),
    }
    return numeric_strings, parsed_cols, output_cols


def check_rows(raw: DataFrame, repair_minutes: bool = False) -> DataFrame:
    """Parse the nine event fields and validate each row. Other columns pass through.

    Adds ``unrounded_price``, the rejection ``reason`` (null for valid rows) and, for rejected
    rows, a ``refused`` struct containing the nine raw fields.
    """
    numeric_strings, parsed_cols, output_cols = _build_validation_steps(repair_minutes)
    if OPEN_QUOTE not in raw.columns:
        raw = raw.withColumn(OPEN_QUOTE, F.lit(False))
    parsed = prevent_recomputation(
        raw.withColumns(numeric_strings).withColumns(parsed_cols), *parsed_cols
    )
    return parsed.withColumns(output_cols).drop(
        *numeric_strings, *parsed_cols, OPEN_QUOTE
    )


def valid_rows(raw: DataFrame, repair_minutes: bool = False) -> DataFrame:
    """Return the parsed rows that pass validation."""
    return filter_accepted(check_rows(raw, repair_minutes))


def rejected_rows(checked: DataFrame) -> DataFrame:
    """Return rejected rows with their rejection reason and raw event fields."""
    rejected = checked.filter(F.col("reason").isNotNull()).drop(
        *EVENT_FIELDS, "unrounded_price"
    )
    return rejected.select("*", "refused.*").drop("refused")


def recover_minute_time_rows(raw: DataFrame) -> DataFrame:
    """Return the parsed rows that pass validation only with ``repair_minutes``."""
    lacks_seconds = parsing.lacks_seconds(
        parsing.strip_zone_suffix(F.col("event_time"))
    )
    return valid_rows(raw.filter(lacks_seconds), repair_minutes=True)


def describe_product(events: DataFrame) -> DataFrame:
    """Add derived product columns to valid rows. Null prices map to the top price band."""
    category_code = labels.fill_unknown(F.col("category_code"), NO_CATEGORY)
    return events.withColumns(
        {
            "category_code": category_code,
            **labels.category_levels(category_code),
            "brand": labels.fill_unknown(F.col("brand"), NO_BRAND),
            "brand_clean": labels.clean_brand(F.col("brand")),
            "rango_precio": labels.price_band(F.col("unrounded_price"), TOP_PRICE_BAND),
        }
    )


def label_event(events: DataFrame) -> DataFrame:
    """Add derived fact columns to valid rows. Unknown event types get a default label."""
    return events.withColumns(
        {
            "tipo_interaccion": labels.interaction_label(
                F.col("event_type"), UNKNOWN_INTERACTION
            ),
            "es_compra": labels.purchase_flag(F.col("event_type")),
            "origen_flujo": F.lit(ORIGIN),
        }
    )


def enrich(events: DataFrame) -> DataFrame:
    """Add all derived product and fact columns to valid rows."""
    return label_event(describe_product(events))


def preview(events: DataFrame, order: str, count: int = 10) -> DataFrame:
    """Return the first ``count`` valid rows, with unrounded prices, for inspection before loading."""
    price = F.col("unrounded_price").alias("price")
    selected = events.select(
        order, "event_time", "event_type", "product_id", "user_id", price
    )
    return selected.orderBy(order).limit(count)


ROUTE = Route(describe_product, label_event, rejected_rows, REJECTED_ROWS)


def load_csv(
    path: str,
    star: Star,
    load_id: str | None = None,
    repair_minutes: bool = False,
    multi_line: bool = False,
    split_bytes: int | None = None,
    trust_stamps: bool = False,
) -> LoadReport:
    """Load a CSV file, directory or glob into a star schema, ordered by file name and line.

    Without a ``load_id``, input is deduplicated by content, even if files are touched, copied,
    renamed or replaced: a rerun resumes interrupted loads and ingests only new bytes.
    ``trust_stamps`` skips files whose name, size and modification time are unchanged since they
    were loaded. With a ``load_id``, all files form a single idempotent load.

    Content is identified by its digest. For at least ``ONE_PASS_BYTES`` of single-line records,
    digests are computed while parsing; only files whose size matches another's are hashed up front.

    Input files are never modified. Raises before any write if a header is invalid or an interrupted
    load is missing files; all other errors also propagate to the caller. ``multi_line`` and
    ``split_bytes`` are passed to ``scan_csv``.
    """
    if load_id and star.has_load(load_id):
        return LoadReport(load_id, already_loaded=True)
    spark = star.spark
    skip_unchanged = trust_stamps and not load_id
    paths = (
        list_paths_excluding_stamps(spark, path, contents.loaded_stamps(star))
        if skip_unchanged
        else [path]
    )
    one_pass = not multi_line and total_bytes(spark, paths) >= ONE_PASS_BYTES
    scan = scan_csv(spark, paths, multi_line, split_bytes, digests=not one_pass)
    files = scan.all_files()
    num_cores = spark.sparkContext.defaultParallelism
    if load_id:
        loads = [(load_id, files)]
    else:
        star.create()
        files = contents.with_needed_digests(star, files) if one_pass else files
        loads = contents.pending_loads(star, files, LOAD_BYTES_PER_CORE * num_cores)

    def claim_files(name: str, group: Sequence[CsvFile]) -> None:
        scan.assert_unchanged(group)
        contents.claim(star, name, group)

    def write_group(
        name: str | None, group: Sequence[CsvFile], checked: DataFrame
    ) -> LoadReport:
        name = name or contents.load_name(group)
        return load_events(
            star,
            name,
            ROUTE,
            checked,
            SPLIT_KEYS,
            partial(claim_files, name, group),
            one_pass,
        )

    def load_group(name: str | None, group: Sequence[CsvFile]) -> LoadReport:
        if not one_pass:
            return write_group(
                name, group, check_rows(scan.rows_of(group), repair_minutes)
            )
        # Each file produces at least one partition; coalesce so small files share a task.
        max_tasks = 2 * max(
            num_cores, sum(file.size for file in group) // DIGEST_BLOCK_BYTES
        )
        hashed = check_rows(read_hashed_rows(spark, group), repair_minutes).coalesce(
            max_tasks
        )
        with cached(hashed):
            return write_group(
                name, attach_digests(hashed, group), extract_records(hashed)
            )

    return LoadReport.total([load_group(name, group) for name, group in loads])


def import_csv(
    spark: SparkSession, path: str, target: str, split_bytes: int = 2**26
) -> DataFrame:
    """Convert a large CSV export with multiline quoted values to a new Parquet table.

    The table contains the nine event fields as strings and a 1-based ``record_no``. Values are not
    trimmed or validated. Each task reads at most about ``split_bytes`` of the file.
    """
    with cached(scan_csv(spark, path, True, split_bytes).all_rows()) as rows:
        records = number_rows_by_run(rows, SPLIT_KEYS, "record_no")[0].select(
            "record_no", *EVENT_FIELDS
        )
        records.write.parquet(target)
    return spark.read.schema(records.schema).parquet(target)


def reload_minute_times(star: Star, load_id: str) -> LoadReport:
    """Reprocess rows that an earlier load rejected only because their timestamp omits seconds.

    The original export is not needed because the quarantine stores the raw fields. Rows remain in
    quarantine for auditing, and reruns are idempotent.
    """
    if not star.has_load(load_id):
        raise ValueError(f"the star has no finished load {load_id}")
    quarantined = (
        star.quarantine[REJECTED_ROWS]
        .read_with_loads()
        .filter(F.col("load_id") == load_id)
    )
    raw = range_partition_and_sort(quarantined.select(*EVENT_FIELDS), EVENT_FIELDS)
    checked = check_rows(raw, repair_minutes=True).filter(F.col("reason").isNull())
    return load_events(
        star, f"{load_id}{RELOAD_SUFFIX}", ROUTE, checked, [SLICE_COLUMN]
    )


def load_exports(paths: Mapping[str, str], star: Star, **options: bool) -> DataFrame:
    """Load named exports sequentially with ``load_csv`` and return a summary row for each.

    Totals are counted from the target tables after each load to expose missing or duplicate rows.
    """
    summary_rows = []
    for name, path in paths.items():
        report = load_csv(path, star, name, **options)
        added_counts = report.facts_added, report.products_added, report.users_added
        total_counts = (star.read(table).count() for table in (FACTS, PRODUCTS, USERS))
        summary_rows.append((name, report.rows_read, *added_counts, *total_counts))
    return create_small_df(star.spark, summary_rows, _LOAD_SUMMARY_SCHEMA)
