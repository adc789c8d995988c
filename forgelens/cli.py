"""Command-line interface for loading and maintaining a store and running plans."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.analytics import reports
from forgelens.functions.hours import DEFAULT_WINDOW, HourWindow
from forgelens.functions.logins import BOT_PATTERNS
from forgelens.ingest import catch_up
from forgelens.ingest.loader import Loader, ingest_archive
from forgelens.ingest.normalize import Normalizer
from forgelens.ingest.progress import add_feed_placeholders, find_pending_hours
from forgelens.ingest.repair import repair_store
from forgelens.plans.catalog import PLANS
from forgelens.session import build_session
from forgelens.sources.datasets import open_tables
from forgelens.sources.downloads import download
from forgelens.sources.hour_files import read_hour_files
from forgelens.store import bots, layout, promoted
from forgelens.store.scratch import scratch_scope
from forgelens.store.versions import Store
from forgelens.streaming.following import FolderWatcher
from forgelens.streaming.loading import FILES_PER_BATCH, file_loading
from forgelens.tables import (
    ACTIVITY_TABLES,
    FILE_FETCHES,
    LOADER_TABLES,
    MANIFEST,
    FEED_WATERMARKS,
)


def _window(text: str) -> HourWindow:
    start, _, end = text.partition("/")
    return HourWindow(datetime.fromisoformat(start), datetime.fromisoformat(end))


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


# Keyword arguments for ``add_argument``, keyed by parameter type.
_OPTION_TYPES = {
    int: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "X"},
    str | None: {"metavar": "TEXT"},
    Sequence[str]: {"type": lambda text: text.split(","), "metavar": "A,B,..."},
    datetime: {"type": datetime.fromisoformat, "metavar": "TIME"},
    timedelta: {"type": _hours, "metavar": "HOURS"},
    HourWindow: {"type": _window, "metavar": "START/END"},
}


def _get_fetches(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.files:
        return read_hour_files(spark, args.files, args.window, args.feed_id)
    if args.fetches:
        return spark.read.schema(FILE_FETCHES.schema).parquet(args.fetches)
    feed = spark.range(args.feed_id, args.feed_id + 1).toDF("feed_id")
    manifest = (
        Store(spark, args.store).read(MANIFEST).filter(F.col("feed_id") == args.feed_id)
    )
    pending_hours = find_pending_hours(
        add_feed_placeholders(manifest, feed), args.window, datetime.now(UTC)
    )
    return download(pending_hours, args.url)


def _build_loader(args: argparse.Namespace) -> Loader:
    return Loader(Normalizer(bot_patterns=args.bot_patterns))


def _open_existing_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    store = Store(spark, args.store)
    if not store.latest_version():
        raise FileNotFoundError(f"{args.store} is not a store")
    return store


def ingest(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Load all readable data from the hourly files in a window."""
    store = Store(spark, args.store)
    return asdict(
        ingest_archive(
            _get_fetches(spark, args), store, args.window, _build_loader(args)
        )
    )


def resume(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Resume each feed from its watermark, stopping at the first hour without a complete file."""
    store = Store(spark, args.store)
    return catch_up.resume(
        _get_fetches(spark, args), store, args.window, args.as_of, _build_loader(args)
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill hours whose files were missing, truncated or corrupt and are now complete."""
    store = Store(spark, args.store)
    return catch_up.backfill(
        _get_fetches(spark, args), store, args.window, _build_loader(args)
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Load hourly files as they arrive or are replaced, resuming where the last run stopped."""
    store = Store(spark, args.store)
    loader = _build_loader(args)
    max_files = args.files_per_batch
    if args.files:
        watcher = FolderWatcher(
            args.files, args.window, loader, args.feed_id, max_files
        )
        query = watcher.start(store, args.interval)
    else:
        max_files = FILES_PER_BATCH if max_files is None else max_files
        reader = spark.readStream.schema(FILE_FETCHES.schema).option(
            "maxFilesPerTrigger", max_files
        )
        job = file_loading(args.window, loader, name=f"file_loading_{args.feed_id}")
        query = job.start(reader.parquet(args.fetches), store, args.interval)
    query.awaitTermination()
    return _get_store_status(store)


def adopt(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Create a store from existing tables, leaving their data files in place."""
    source_snapshot = open_tables(
        spark, args.location, *ACTIVITY_TABLES, *LOADER_TABLES
    )
    if not source_snapshot.tables:
        raise FileNotFoundError(f"{args.location} has no tables to start from")
    Store.copy_of(source_snapshot, args.store)
    return status(spark, args)


def publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the five standard reports to the store."""
    return reports.compute_control_totals(
        reports.publish_reports(_open_existing_store(spark, args))
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Compact tables fragmented by many small loads."""
    store = _open_existing_store(spark, args)
    snapshot = store.snapshot()
    if missing := set(args.tables) - set(snapshot.tables):
        raise FileNotFoundError(
            f"{args.store} has no table {', '.join(sorted(missing))}"
        )
    fragmented_tables = [
        name for name, contents in snapshot.tables.items() if len(contents.parts) > 1
    ]
    for name in args.tables or fragmented_tables:
        layout.compact(store, snapshot.table(name))
    return status(spark, args)


def promote(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Promote a payload field to a column of the event table, for existing and future events."""
    field = promoted.PayloadField(args.column, args.path, args.kind)
    promoted.promote_fields(_open_existing_store(spark, args), [field])
    return status(spark, args)


def reflag(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply a new list of bot patterns to stored events and all future loads."""
    return bots.reflag_bots(_open_existing_store(spark, args), args.bot_patterns)


def repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Repair the commit, contribution and funnel tables from the stored payloads."""
    return repair_store(_open_existing_store(spark, args)).filter(
        "inserted > 0 OR removed > 0"
    )


def status(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Show a store's tables, files by status, watermarks, running totals and latest micro-batch."""
    return _get_store_status(_open_existing_store(spark, args))


def _get_store_status(store: Store) -> dict:
    snapshot = store.snapshot()
    watermark_stats = snapshot.read(FEED_WATERMARKS).agg(
        F.count("*").alias("feeds"),
        F.min("mark").alias("oldest"),
        F.max("mark").alias("newest"),
    )
    return {
        "version": snapshot.version,
        "rows": {
            name: snapshot.read(name).count()
            for name in sorted(snapshot.tables)
            if name[0] != "_"
        },
        "files": dict(snapshot.read(MANIFEST).groupBy("status").count().collect()),
        "marks": watermark_stats.toArrow().to_pylist()[0],
        **snapshot.properties,
    }


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL with the location's tables and reports registered as temporary views."""
    snapshot = open_tables(spark, args.location)
    for name in snapshot.tables:
        snapshot.read(name).createOrReplaceTempView(name)
    return spark.sql(args.statement)


def _run_plan(
    plan: Callable, spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    param_names = list(inspect.signature(plan).parameters)[1:]
    return plan(spark, **{name: getattr(args, name) for name in param_names})


def _add_command(
    subparsers, handler: Callable, *positionals: str, like: Callable | None = None
):
    command_func = like or handler
    summary = inspect.getdoc(command_func)
    parser = subparsers.add_parser(
        command_func.__name__, help=summary, description=summary
    )
    parser.set_defaults(run=handler)
    for name in positionals:
        parser.add_argument(name)
    if inspect.signature(command_func).return_annotation is DataFrame:
        parser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        parser.add_argument(
            "--output", metavar="PATH", help="write all rows there as Parquet"
        )
    return parser


def _add_loading_command(subparsers, handler: Callable):
    parser = _add_command(subparsers, handler, "store")
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--files", metavar="FOLDER", help="a folder of hour files"
    )
    source_group.add_argument(
        "--fetches", metavar="PATH", help="a Parquet table of fetches"
    )
    if handler is not stream:
        source_group.add_argument(
            "--url", help="where to download the pending hour files from"
        )
    parser.add_argument(
        "--feed-id", type=int, default=0, help="the feed of that folder or URL"
    )
    parser.add_argument("--window", default=DEFAULT_WINDOW, **_OPTION_TYPES[HourWindow])
    parser.add_argument(
        "--bot-patterns", default=BOT_PATTERNS, **_OPTION_TYPES[Sequence[str]]
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, with one command per job and one ``run`` subcommand per plan.

    Each plan's parameters are exposed as options.
    """
    parser = argparse.ArgumentParser(prog="forgelens", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    _add_loading_command(subparsers, ingest)
    _add_loading_command(subparsers, backfill)
    _add_loading_command(subparsers, resume).add_argument(
        "--as-of",
        help="load only hours that were over by then",
        **_OPTION_TYPES[datetime],
    )
    stream_parser = _add_loading_command(subparsers, stream)
    stream_parser.add_argument(
        "--interval",
        help='keep running and look for files this often, as in "30 seconds"',
    )
    stream_parser.add_argument("--files-per-batch", **_OPTION_TYPES[int])
    _add_command(subparsers, repair, "store")
    _add_command(subparsers, adopt, "store", "location")
    _add_command(subparsers, publish, "store")
    _add_command(subparsers, status, "store")
    _add_command(subparsers, compact, "store").add_argument(
        "--tables",
        nargs="+",
        default=[],
        help="by default, all that have several parts",
    )
    _add_command(subparsers, promote, "store", "column", "path").add_argument(
        "kind", choices=promoted.EXTRACTORS_BY_KIND
    )
    _add_command(subparsers, reflag, "store").add_argument(
        "--bot-patterns", required=True, **_OPTION_TYPES[Sequence[str]]
    )
    _add_command(subparsers, sql, "location", "statement")

    run_parser = subparsers.add_parser(
        "run", help="Run a plan on a store or a folder of tables."
    )
    plan_subparsers = run_parser.add_subparsers(required=True, metavar="PLAN")
    for plan in PLANS.values():
        plan_parser = _add_command(
            plan_subparsers, partial(_run_plan, plan), "location", like=plan
        )
        for parameter in list(inspect.signature(plan).parameters.values())[2:]:
            flag = parameter.name.replace("_", "-")
            option_kwargs = _OPTION_TYPES[parameter.annotation]
            plan_parser.add_argument(
                f"--{flag}", default=parameter.default, **option_kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then clean up its scratch data once the result is shown or written."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("forgelens").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    with scratch_scope():
        try:
            result = args.run(spark, args)
        except FileNotFoundError as error:
            parser.exit(1, f"{parser.prog}: {error}\n")
        if isinstance(result, dict):
            print(json.dumps(result, indent=2, default=str))
        elif args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.show, truncate=80)
