"""Command-line interface. A scheduler runs one command per job; the exit status is 1 if the data is rejected."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from viewledger.core.setup import import_tables
from viewledger.errors import DataError, RawDateNotFound
from viewledger.extract.api import ApiClient, HttpTransport
from viewledger.extract.fetch import fetch_pages
from viewledger.functions.dates import days_between
from viewledger.marts.definitions import MARTS
from viewledger.marts.publish import register_mart_views, read_mart
from viewledger.plans.backfill import backfill
from viewledger.plans.daily import StepResult, failed_step, replay_date, run_daily
from viewledger.plans.rebuild import rebuild_core
from viewledger.quality.gates import ExpectedSize
from viewledger.quality.settings import QualityConfig, GateSettings
from viewledger.schemas import CHANNEL_SCOPE, CORE_TABLES, NAMED_RULES, Table
from viewledger.session import build_session
from viewledger.sources.array_files import read_array_files
from viewledger.sources.files import HadoopFileSystem
from viewledger.sources.folder import FolderSource
from viewledger.sources.raw_archive import RawArchive
from viewledger.sources.store import GRACE_PERIOD, Store, open_tables
from viewledger.sources.views import register_tables
from viewledger.streaming import activity, channels, facts, file_quality, pages
from viewledger.streaming.runner import StreamConfig

logger = logging.getLogger(__name__)

API_KEY_ENV_VAR = "VIEWLEDGER_API_KEY"

QUERY_PACKAGES = (
    "plans",
    "extract",
    "sources",
    "staging",
    "core",
    "marts",
    "quality",
    "analytics",
    "models",
    "streaming",
)
# Maps each streaming job name to its entry point and output table.
STREAM_JOBS = {
    "facts": (facts.upsert_facts, facts.LIVE_FACTS),
    "channels": (channels.track_channels, channels.LIVE_CHANNELS),
    "channel-totals": (channels.total_channels, channels.CHANNEL_TOTALS),
    "file-quality": (file_quality.check_files, file_quality.FILE_VERDICTS),
    "video-activity": (activity.track_videos, activity.VIDEO_ACTIVITY),
    "enriched-videos": (pages.enrich_videos, pages.ENRICHED_VIDEOS),
    "error-rates": (pages.watch_error_rates, pages.ERROR_RATES),
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return options.run(spark or build_session(), options) or 0
    except DataError as error:
        logger.error("%s", error)
        return 1


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the `(spark, data_dir)` query functions from each package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"{__package__}.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and "data_dir" in inspect.signature(function).parameters
    }


def _fetch(spark: SparkSession, options: Namespace) -> None:
    """Call the API for every channel in scope and log the responses."""
    if API_KEY_ENV_VAR not in os.environ:
        raise SystemExit(
            f"put the API key in the environment variable {API_KEY_ENV_VAR}"
        )
    api = ApiClient(HttpTransport(options.base_url, os.environ[API_KEY_ENV_VAR]))
    scope = _read_seed_table(spark, options.scope, CHANNEL_SCOPE)
    fetch_pages(scope, api, Store(spark, options.pages), options.connections)


def _daily(spark: SparkSession, options: Namespace) -> int:
    """Run or resume the daily pipeline for a date, from API pages to marts."""
    source = open_tables(spark, options.pages)
    size = (
        None
        if options.min_videos is None
        else ExpectedSize(source.read(CHANNEL_SCOPE), options.min_videos)
    )
    run_kwargs = {
        "run_time": options.run_time,
        "database": options.database,
        **_build_run_kwargs(spark, options, size),
    }
    return _report_results(run_daily(spark, options.date, pages=source, **run_kwargs))


def _replay(spark: SparkSession, options: Namespace) -> int:
    """Replay the pipeline for a date, from its raw file to marts."""
    run_kwargs = {
        "run_time": options.run_time,
        "database": options.database,
        **_build_run_kwargs(spark, options),
    }
    return _report_results(replay_date(spark, options.date, **run_kwargs))


def _backfill(spark: SparkSession, options: Namespace) -> int:
    """Backfill the core tables for a range of archived dates."""
    results = backfill(
        spark, options.first, options.last, **_build_run_kwargs(spark, options)
    )
    for run_date, result in results.items():
        print(json.dumps({"date": run_date.isoformat(), **asdict(result)}))
    return int(any(result.failed_step for result in results.values()))


def _rebuild(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the core tables from the full raw archive, replacing their contents."""
    archive = RawArchive(spark, options.raw)
    if not archive.versions():
        raise RawDateNotFound(
            f"{options.raw} has no raw files, and rebuilding from it would empty core"
        )
    rebuild_core(archive.read_all(), Store(spark, options.warehouse))


def _import_core(spark: SparkSession, options: Namespace) -> None:
    """Initialize the core layer from existing dimension and fact tables."""
    source = FolderSource(spark, options.data)
    warehouse = Store(spark, options.warehouse)
    paths = {table: source.path(table) for table in CORE_TABLES}
    dfs_by_table = {table: spark.read.parquet(path) for table, path in paths.items()}
    if options.in_place:
        warehouse.attach(paths)
    else:
        import_tables(warehouse, dfs_by_table, datetime.now(UTC))


def _import_raw(spark: SparkSession, options: Namespace) -> None:
    """Import JSON array files into the raw archive."""
    raw_df, missing_dates = read_array_files(
        spark, options.pattern, days_between(options.first, options.last)
    )
    record_count = RawArchive(spark, options.raw).write_dates(raw_df)
    print(
        json.dumps(
            {
                "records": record_count,
                "missing_dates": [day.isoformat() for day in missing_dates],
            }
        )
    )


def _mart(spark: SparkSession, options: Namespace) -> None:
    """Show or export a published mart."""
    mart = next(mart for mart in MARTS if mart.name == options.name)
    _show_or_export(read_mart(Store(spark, options.warehouse), mart), options.output)


def _expose(spark: SparkSession, options: Namespace) -> None:
    """Register the published marts as Spark catalog views, which later runs keep up to date."""
    register_mart_views(Store(spark, options.warehouse), options.database)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Show or export the result of a SQL query on the tables of a store."""
    store = Store(spark, options.root)
    register_tables(store)
    for _, sink in STREAM_JOBS.values():
        if store.has(sink.table):
            sink.read(store).createOrReplaceTempView(sink.table.name)
    _show_or_export(spark.sql(options.statement), options.output)


def _queries(spark: SparkSession, options: Namespace) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name:40}{inspect.getdoc(query).splitlines()[0]}")


def _query(spark: SparkSession, options: Namespace) -> None:
    """Show or export the result of a built-in query."""
    query = discover_queries()[options.name]
    if options.date and "run_date" not in inspect.signature(query).parameters:
        raise SystemExit(f"{options.name} takes no date")
    _show_or_export(
        query(
            spark, options.data, **({"run_date": options.date} if options.date else {})
        ),
        options.output,
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on a landing folder."""
    job, _ = STREAM_JOBS[options.job]
    job(
        spark,
        options.landing,
        options.root,
        StreamConfig(options.every, options.files_per_batch),
    ).awaitTermination()


def _unused(spark: SparkSession, options: Namespace) -> None:
    """List store folders that are no longer referenced by any table, view or recent query."""
    for folder in Store(
        spark, options.root, timedelta(hours=options.grace_hours)
    ).unused_folders():
        print(folder)


def _build_run_kwargs(
    spark: SparkSession, options: Namespace, size: ExpectedSize | None = None
) -> dict:
    rules = (
        _read_seed_table(spark, options.rules, NAMED_RULES) if options.rules else None
    )
    gate_configs = (
        json.loads(HadoopFileSystem(spark, options.gates).read_text(options.gates))
        if options.gates
        else {}
    )
    gate_settings = {
        gate: GateSettings.from_json(config) for gate, config in gate_configs.items()
    }
    return {
        "raw": options.raw,
        "warehouse": options.warehouse,
        "checks": QualityConfig(size, rules, **gate_settings),
    }


def _read_seed_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a manually maintained seed table from CSV (with a header) or Parquet and conform it to the schema."""
    return table.conform(
        spark.read.csv(path, header=True)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )


def _report_results(results: Sequence[StepResult]) -> int:
    for result in results:
        print(json.dumps(asdict(result)))
    return int(failed_step(results) is not None)


def _show_or_export(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    date_spec = {"type": date.fromisoformat, "help": "YYYY-MM-DD"}
    arguments = {
        "date": date_spec,
        "first": date_spec,
        "last": date_spec,
        "job": {"choices": STREAM_JOBS},
        "statement": {"help": "Spark SQL"},
        "--date": date_spec,
        "--rules": {
            "help": "Parquet or .csv table of further checks for the gates, like quality_rules"
        },
        "--gates": {
            "help": "JSON file with other bounds and further SQL checks, by gate"
        },
        "--database": {
            "help": "database of Spark's catalog for the marts' views; the warehouse remembers it"
        },
        "--grace-hours": {
            "type": float,
            "default": GRACE_PERIOD / timedelta(hours=1),
            "help": "time left to open queries",
        },
        "--scope": {
            "required": True,
            "help": "Parquet or .csv table with a channel_id column",
        },
        "--base-url": {
            "required": True,
            "help": "address of the API, without the endpoint",
        },
        "--connections": {
            "type": int,
            "help": "requests open at a time (default: one per core)",
        },
        "--pages": {"required": True, "help": "location of one day's API pages"},
        "--raw": {"required": True, "help": "location of the raw archive"},
        "--warehouse": {
            "required": True,
            "help": "location of staging, core and the marts",
        },
        "--run-time": {
            "type": datetime.fromisoformat,
            "help": "default: 14:00 UTC; a new one reruns the day",
        },
        "--min-videos": {
            "type": int,
            "help": "also require this many videos, and exactly the channels in scope",
        },
        "--data": {
            "required": True,
            "help": "a folder of <table>.parquet; reports also take a warehouse",
        },
        "--in-place": {
            "action": "store_true",
            "help": "read the files where they are; they must never change",
        },
        "--pattern": {"required": True, "help": "path or glob with {date} in it"},
        "--output": {
            "help": "new Parquet folder to write instead of showing the first rows"
        },
        "--landing": {
            "required": True,
            "help": "folder with one subfolder of Parquet files per table",
        },
        "--root": {"required": True, "help": "location of the store"},
        "--every": {
            "help": "keep running and look for files this often, e.g. '1 minute'"
        },
        "--files-per-batch": {"type": int},
    }
    parser = argparse.ArgumentParser(prog="viewledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *arg_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arguments[arg_name])
        return subparser

    add_command("fetch", _fetch, "--scope", "--base-url", "--pages", "--connections")
    pipeline_args = ("--raw", "--warehouse", "--rules", "--gates")
    add_command(
        "daily",
        _daily,
        "date",
        "--pages",
        *pipeline_args,
        "--run-time",
        "--database",
        "--min-videos",
    )
    add_command("replay", _replay, "date", *pipeline_args, "--run-time", "--database")
    add_command("backfill", _backfill, "first", "last", *pipeline_args)
    add_command("rebuild", _rebuild, "--raw", "--warehouse")
    add_command("import-core", _import_core, "--data", "--warehouse", "--in-place")
    add_command("import-raw", _import_raw, "first", "last", "--pattern", "--raw")
    add_command("mart", _mart, "--warehouse", "--output").add_argument(
        "name", choices=[mart.name for mart in MARTS]
    )
    add_command("expose", _expose, "--warehouse").add_argument(
        "--database", required=True, **arguments["--database"]
    )
    add_command("sql", _sql, "statement", "--root", "--output")
    add_command("queries", _queries)
    query_parser = add_command("query", _query, "--data", "--date", "--output")
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    add_command(
        "stream", _stream, "job", "--landing", "--root", "--every", "--files-per-batch"
    )
    add_command("unused", _unused, "--root", "--grace-hours")
    return parser
