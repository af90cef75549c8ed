"""Command-line interface. Exits with 0 on success and 1 if a load or a file failed."""

import argparse
import inspect
import json
import logging
import sys
import threading
from collections.abc import Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.catalog import LIVE_TABLES, QUERIES
from cartwheel.maintenance import dimensions, facts, mending, retention
from cartwheel.maintenance.undo import undo_load
from cartwheel.plans import batch, publish
from cartwheel.plans.mirror import Mirror
from cartwheel.quality import reconcile
from cartwheel.schemas import FACTS, PRODUCTS, STAR_SCHEMAS
from cartwheel.session import build_session
from cartwheel.sources import dataset, sql_catalog
from cartwheel.sources.blocks import SPLIT_KEYS
from cartwheel.sources.csv import scan_csv
from cartwheel.sources.database import DatabaseStar
from cartwheel.sources.files import make_archive_policy
from cartwheel.sources.jdbc import Database
from cartwheel.sources.star import ParquetStar, Star
from cartwheel.sources.topic import FolderTopic, KafkaTopic, Topic
from cartwheel.streaming.landing import LandingFolder
from cartwheel.streaming.load import start_stream_load
from cartwheel.streaming.merge import OrderedLoad

Arguments = argparse.Namespace


def _star(spark: SparkSession, args: Arguments) -> Star:
    if not args.star.startswith("jdbc:"):
        return ParquetStar(spark, args.star)
    if not args.quarantine:
        raise SystemExit(
            "a database star needs --quarantine, a folder for refused input"
        )
    return DatabaseStar(spark, args.star, _load_jdbc_properties(args), args.quarantine)


def _load_jdbc_properties(args: Arguments) -> dict[str, str]:
    return json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}


def _open_existing_star(spark: SparkSession, args: Arguments) -> Star:
    """Open a star schema, raising if it is missing so a mistyped location is not taken as empty."""
    star = _star(spark, args)
    if isinstance(star, ParquetStar) and not star.facts.exists():
        raise FileNotFoundError(f"{args.star} holds no star")
    if isinstance(star, DatabaseStar) and not star.database.has_table(FACTS):
        raise ValueError("the database holds no star")
    return star


def _csv_options(args: Arguments) -> dict:
    names = ("repair_minutes", "multi_line", "split_bytes")
    return {name: getattr(args, name) for name in names}


def _topic(spark: SparkSession, args: Arguments) -> Topic:
    if args.kafka:
        return KafkaTopic(spark, args.kafka, args.topic)
    return FolderTopic(spark, args.topic)


def _trigger_options(args: Arguments) -> dict:
    return (
        {"availableNow": True}
        if args.once
        else {"processingTime": f"{args.every} seconds"}
    )


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def _read_ordered_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid rows of CSV files, with their input order in an ``arrival`` column."""
    arrival = F.struct(*SPLIT_KEYS, F.monotonically_increasing_id().alias("row"))
    return batch.valid_rows(
        scan_csv(spark, path).all_rows().withColumn("arrival", arrival)
    )


def create(spark: SparkSession, args: Arguments) -> None:
    """Create any missing star schema tables."""
    _star(spark, args).create()


def import_tables(spark: SparkSession, args: Arguments) -> None:
    """Initialize a Parquet star schema from table dumps."""
    star = ParquetStar(spark, args.folder)
    for table in STAR_SCHEMAS:
        star.import_table(table, dataset.read_star_table(spark, args.data, table))


def preview(spark: SparkSession, args: Arguments) -> None:
    """Show the first ten cleaned rows of CSV exports."""
    first_rows = batch.preview(_read_ordered_exports(spark, args.csv), "arrival")
    first_rows.drop("arrival").show(truncate=False)


def load(spark: SparkSession, args: Arguments) -> None:
    """Load CSV exports into the star schema."""
    star = _star(spark, args)
    options = _csv_options(args)
    print(
        batch.load_csv(
            args.csv, star, args.load_id, trust_stamps=args.trust_stamps, **options
        )
    )


def convert(spark: SparkSession, args: Arguments) -> None:
    """Convert a large multiline CSV export to a Parquet table of numbered records."""
    print(batch.import_csv(spark, args.csv, args.folder).count(), "records")


def undo(spark: SparkSession, args: Arguments) -> None:
    """Roll back a load from the star schema."""
    print(undo_load(_open_existing_star(spark, args), args.load_id))


def erase(spark: SparkSession, args: Arguments) -> None:
    """Erase the listed users, or users with no events since a cutoff date."""
    star = _open_existing_star(spark, args)
    archive_policy = make_archive_policy(args.archive)
    if args.users:
        print(
            retention.erase_users(star, spark.read.parquet(args.users), archive_policy)
        )
    else:
        print(retention.erase_inactive(star, args.since, archive_policy))


def mend(spark: SparkSession, args: Arguments) -> None:
    """Reconcile facts with a topic's full log, inserting missing rows and deleting extra ones."""
    events = mending.mend_from_log(
        _topic(spark, args).read(), _open_existing_star(spark, args)
    )
    _write_or_show(events.filter("facts_before <> facts_after"), args)


def mirror(spark: SparkSession, args: Arguments) -> None:
    """Replicate a database star schema to a folder, or update the replica incrementally."""
    if args.all_products and not args.archive:
        raise SystemExit(
            "--all-products needs --archive, a folder for the replaced files"
        )
    database = Database(
        spark, args.database, _load_jdbc_properties(args), args.connections
    )
    replicator = Mirror(database, ParquetStar(spark, args.folder))
    if args.archive:
        print(replicator.sync(make_archive_policy(args.archive), args.all_products))
    else:
        print(replicator.refresh())


def expose(spark: SparkSession, args: Arguments) -> None:
    """Register the tables of a Parquet star schema in the session's SQL catalog."""
    sql_catalog.register_external_tables(ParquetStar(spark, args.folder), args.database)


def recover(spark: SparkSession, args: Arguments) -> None:
    """Reload rows that an earlier load rejected only because their timestamps lack seconds."""
    print(batch.reload_minute_times(_star(spark, args), args.load_id))


def history(spark: SparkSession, args: Arguments) -> None:
    """List loads with their fact and reject counts, most recent first."""
    _write_or_show(
        reconcile.per_load(_open_existing_star(spark, args)).orderBy(F.desc("last_id")),
        args,
    )


def watch(spark: SparkSession, args: Arguments) -> int:
    """Watch a landing folder and load each export as it arrives."""
    star = _star(spark, args)
    archive_policy = make_archive_policy(args.archive)
    options = _csv_options(args)
    landing = LandingFolder(
        args.folder, args.name, star, archive_policy, args.settle, **options
    )
    if args.once:
        return int(any(result.error for result in landing.poll()))
    landing.watch(threading.Event(), args.every)
    return 0


def consume(spark: SparkSession, args: Arguments) -> None:
    """Stream a topic's messages into the star schema."""
    topic = _topic(spark, args)
    star = _star(spark, args)
    # Spark's file source would read a folder's entire backlog in one micro-batch.
    if args.partitions or not (args.kafka or args.by_arrival):
        partitions = range(args.partitions or 1)
        loader = OrderedLoad(topic, partitions, star, args.batch_limit, args.checkpoint)
        if args.once or args.ended:
            loader.work_off(args.ended)
        else:
            loader.follow(threading.Event(), args.every)
        return
    ordering = topic.in_order, args.by_arrival
    query = start_stream_load(
        topic.read_stream(), star, args.checkpoint, *ordering, **_trigger_options(args)
    )
    query.awaitTermination()


def republish(spark: SparkSession, args: Arguments) -> None:
    """Publish the fact table to a topic as events."""
    star = _star(spark, args)
    events = publish.facts_to_events(star.read(FACTS), star.read(PRODUCTS))
    publish.publish_events(events, _topic(spark, args))


def live(spark: SparkSession, args: Arguments) -> None:
    """Keep a live table up to date from a topic."""
    table_cls = LIVE_TABLES[args.table]
    if table_cls.needs_products and not args.data:
        raise SystemExit(
            f"{args.table} needs --data, a folder with the product dimension"
        )
    extra_args = (
        [partial(dataset.products, spark, args.data)]
        if table_cls.needs_products
        else []
    )
    table = table_cls(spark, args.folder, *extra_args)
    messages = _topic(spark, args).read_stream()
    table.start(messages, args.partitions, **_trigger_options(args)).awaitTermination()
    _write_or_show(table.read(), args)


def repair(spark: SparkSession, args: Arguments) -> None:
    """Repair the dimension tables in place."""
    star = _open_existing_star(spark, args)
    if args.compact and not isinstance(star, ParquetStar):
        raise SystemExit("--compact is for a Parquet star")
    if args.harmonize:
        print(
            dimensions.harmonize_products(star).filter("changed").count(),
            "products harmonized",
        )
    if args.orphans:
        print(dimensions.repair_orphans(star).count(), "placeholders added")
    if args.fill_from:
        events = _read_ordered_exports(spark, args.fill_from)
        print(
            dimensions.backfill_product_attributes(star, events, "arrival").count(),
            "products filled",
        )
    if args.compact:
        print(
            sum(table.compact() for table in star.dimensions.values()), "folders merged"
        )


def export(spark: SparkSession, args: Arguments) -> None:
    """Export the facts partitioned by day and print the output path."""
    facts_df = dataset.facts(spark, args.data)
    if args.wide:
        table = facts.export_wide_events(
            facts_df, dataset.products(spark, args.data), args.folder
        )
    else:
        table = facts.compact(facts_df, args.folder)
    print(table.current_path())


def run(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in query on a folder of tables."""
    query = QUERIES[args.query]
    _, _, *date_params = inspect.signature(query).parameters
    if args.date and not date_params:
        raise SystemExit(f"{args.query} takes no --date")
    _write_or_show(query(spark, args.data, *([args.date] if args.date else [])), args)


def _parser() -> argparse.ArgumentParser:
    parent_parsers = (argparse.ArgumentParser(add_help=False) for _ in range(6))
    star_option, star_positional, topic, trigger, output, csv = parent_parsers
    csv.add_argument(
        "--repair-minutes", action="store_true", help="accept times such as 10:15Z"
    )
    csv.add_argument(
        "--multi-line", action="store_true", help="quoted values may hold line breaks"
    )
    csv.add_argument(
        "--split-bytes", type=int, help="cut such files up; quotes must be strict"
    )
    star_option.add_argument(
        "--star", required=True, help="a folder, or a jdbc: address"
    )
    star_positional.add_argument("star", help="a folder, or a jdbc: address")
    for parent in (star_option, star_positional):
        parent.add_argument(
            "--jdbc-properties", type=Path, help="JSON file of such properties"
        )
        parent.add_argument(
            "--quarantine", help="a database star's folder for refused input"
        )
    topic.add_argument(
        "--topic", required=True, help="a folder, or with --kafka a topic name"
    )
    topic.add_argument("--kafka", metavar="SERVERS", help="bootstrap servers")
    trigger.add_argument(
        "--once", action="store_true", help="take what is there, then stop"
    )
    trigger.add_argument("--every", type=int, default=10, metavar="SECONDS")
    output.add_argument(
        "--output", help="write Parquet to this new folder instead of showing rows"
    )

    parser = argparse.ArgumentParser(prog="cartwheel", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not name one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "list", help="List the ready-made queries and the live tables."
    )

    def add_command(
        name: str, action, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=action.__doc__, parents=parents)
        subparser.set_defaults(action=action)
        return subparser

    add_command("create", create, star_option)

    sub = add_command("import", import_tables)
    sub.add_argument("data", help="folder with the three dumped tables")
    sub.add_argument("folder", help="the new star")

    add_command("preview", preview).add_argument(
        "csv", help="a file, folder or pattern"
    )

    sub = add_command("load", load, star_option, csv)
    sub.add_argument("csv", help="a file, folder or pattern")
    sub.add_argument("--load-id", help="a star takes each id once")
    sub.add_argument(
        "--trust-stamps", action="store_true", help="skip files that look unchanged"
    )

    sub = add_command("convert", convert)
    sub.add_argument("csv", help="the file")
    sub.add_argument("folder", help="the new table")

    add_command("undo", undo, star_option).add_argument(
        "load_id", help="as shown by load or history"
    )

    sub = add_command("erase", erase, star_option)
    user_filter = sub.add_mutually_exclusive_group(required=True)
    user_filter.add_argument("--since", type=date.fromisoformat, help="the cutoff")
    user_filter.add_argument(
        "--users", metavar="TABLE", help="Parquet with a column user_id"
    )
    sub.add_argument(
        "--archive", required=True, help="the folder that replaced files move to"
    )

    add_command("mend", mend, star_positional, topic, output)

    sub = add_command("mirror", mirror)
    sub.add_argument("database", help="a jdbc: address")
    sub.add_argument("folder", help="the copy")
    sub.add_argument(
        "--archive", help="also follow undos and erasures; replaced files move here"
    )
    sub.add_argument(
        "--jdbc-properties", type=Path, help="JSON file of connection properties"
    )
    sub.add_argument(
        "--all-products", action="store_true", help="also follow repaired products"
    )
    sub.add_argument("--connections", type=int, default=4)

    sub = add_command("expose", expose)
    sub.add_argument("folder", help="the star")
    sub.add_argument("database", help="its name in the catalog")

    add_command("recover", recover, star_option).add_argument(
        "load_id", help="as shown by history"
    )
    add_command("history", history, star_positional, output)

    sub = add_command("watch", watch, star_option, trigger, csv)
    sub.add_argument("folder")
    sub.add_argument("name", help="the file name or pattern to load")
    sub.add_argument(
        "--settle", type=float, default=3.0, help="seconds that a file must rest"
    )
    sub.add_argument(
        "--archive", required=True, help="the folder that loaded files move to"
    )

    sub = add_command("consume", consume, star_option, topic, trigger)
    sub.add_argument(
        "--checkpoint", required=True, help="folder for the stream's position"
    )
    sub.add_argument(
        "--by-arrival", action="store_true", help="order each batch by broker time"
    )
    sub.add_argument(
        "--partitions", type=int, help="merge this many partitions into one order"
    )
    sub.add_argument(
        "--batch-limit", type=int, default=50_000_000, help="messages, when merging"
    )
    sub.add_argument(
        "--ended", action="store_true", help="when merging, hold nothing back"
    )

    add_command("publish", republish, star_option, topic)

    sub = add_command("live", live, topic, trigger, output)
    sub.add_argument("table", choices=LIVE_TABLES)
    sub.add_argument("folder", help="where the table and its position are kept")
    sub.add_argument(
        "--data", help="a star or folder of tables, if the table needs products"
    )
    sub.add_argument(
        "--partitions", type=int, help="state partitions, fixed at the first start"
    )

    sub = add_command("repair", repair, star_positional)
    sub.add_argument(
        "--harmonize", action="store_true", help="make unknown values null"
    )
    sub.add_argument(
        "--orphans", action="store_true", help="add the keys that only facts know"
    )
    sub.add_argument(
        "--compact", action="store_true", help="merge the folders of small loads"
    )
    sub.add_argument(
        "--fill-from", metavar="CSV", help="fill missing brands and categories"
    )

    sub = add_command("export", export)
    sub.add_argument("data", help="a star or folder of tables")
    sub.add_argument("folder")
    sub.add_argument(
        "--wide", action="store_true", help="add each fact's product attributes"
    )

    sub = add_command("run", run, output)
    sub.add_argument("query", choices=QUERIES, metavar="query")
    sub.add_argument("data", help="a star or folder of tables")
    sub.add_argument(
        "--date", type=date.fromisoformat, help="a report's date or a model's cutoff"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, job in {**QUERIES, **LIVE_TABLES}.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartwheel").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        return args.action(spark, args) or 0
    except (ValueError, OSError) as error:
        print(f"cartwheel: {error}", file=sys.stderr)
        return 1
