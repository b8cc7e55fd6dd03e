"""Command-line interface. Exit codes: 0 success, 1 failed check or file, 2 rejected job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from chartledger.jobs import (
    catch_up,
    control,
    exports,
    questions,
    schedule,
    transform,
    upkeep,
)
from chartledger.jobs.ingest import ingest_folder
from chartledger.jobs.quality_runs import run_quality_gate
from chartledger.jobs.refresh import refresh_from_folder
from chartledger.jobs.writes import (
    ConstraintError,
    register_external_table,
    compact_table,
)
from chartledger.model import (
    CURRENT,
    FEED,
    FIELDS,
    HISTORY,
    LOOKUP_REQUESTS,
    MARTS,
    RAW,
    REGISTRY_TABLES,
    STRATEGIES,
)
from chartledger.plans import lookups
from chartledger.quality.spec import Rule, load_bundled_rules, load_rules_from_yaml
from chartledger.queries.catalog import discover_queries
from chartledger.session import get_spark_session
from chartledger.sources.csv import audit_headers
from chartledger.sources.csv_folder import read_headers, records_of_files, stream_files
from chartledger.sources.store import ConcurrentWriteError, Store, UnknownTableError
from chartledger.sources.tables import (
    SchemaError,
    read_table,
    require_columns,
    stream_table,
    table_path,
)
from chartledger.streaming import arrivals
from chartledger.streaming.marts import STREAMING_CURRENT, STREAMING_HISTORY

log = logging.getLogger(__name__)

HANDLED_ERRORS = (
    control.StrategyError,
    questions.NoRequestsError,
    ConstraintError,
    ConcurrentWriteError,
    SchemaError,
    UnknownTableError,
)
EXIT_REJECTED = 2

TABLES = {table.name: table for table in REGISTRY_TABLES}

# Single-mart loads from the raw table that bypass the control table.
LOADS = {
    "rebuild-current": transform.rebuild_current,
    "merge-current": transform.merge_current,
    "upsert-current": transform.upsert_current,
    "append-versions": transform.append_linked_versions,
}

# Loads that also take the current mart and reject new versions with no matching patient in it.
LINKED_LOADS = {
    "rebuild-history": transform.rebuild_history,
    "merge-history": transform.merge_history,
    "merge-delta-history": transform.merge_delta_history,
}

MAINTENANCE_TASKS = {
    "compact-history": upkeep.compact_history,
    "repair-intervals": upkeep.repair_intervals,
    "golden-records": upkeep.build_golden_records,
}

FEED_STREAMS = {
    "current": STREAMING_CURRENT.follow,
    "history": STREAMING_HISTORY.follow,
    "distinct-records": arrivals.keep_distinct_records,
    "hourly-rejects": arrivals.watch_rejects,
}

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("chartledger").setLevel(logging.INFO)
    options.spark = spark or get_spark_session()
    if "store" in options:
        options.store = Store(options.spark, options.store)
    try:
        return options.run(options) or 0
    except HANDLED_ERRORS as error:
        log.error("%s", error)
        return EXIT_REJECTED


def _setup(options: Options) -> None:
    """Create the missing tables and default strategies."""
    control.set_up(options.store)


def _register_table(options: Options) -> None:
    """Register existing Parquet files as a table without copying them."""
    register_external_table(options.store, TABLES[options.table], options.path)


def _check_headers(options: Options) -> int:
    """Show the CSV files in a folder that fail header validation, and why."""
    audit_df = audit_headers(read_headers(options.spark, options.folder), FIELDS)
    invalid_df = audit_df.filter("NOT readable").select(
        "file_name", "missing_columns", "extra_columns"
    )
    _print(invalid_df, options)
    return 0 if invalid_df.isEmpty() else 1


def _ingest(options: Options) -> int:
    """Overwrite the raw table with the accepted records from a folder of CSV files."""
    return ingest_folder(options.store, options.folder).exit_code


def _transform(options: Options) -> None:
    """Load both marts from the raw table using the strategies in the control table."""
    transform.transform(options.store)


def _refresh(options: Options) -> int:
    """Set up, ingest and transform in one run."""
    return refresh_from_folder(options.store, options.folder).ingestion.exit_code


def _set_strategy(options: Options) -> None:
    """Set a mart's load strategy for future runs."""
    control.set_strategies(options.store, {TABLES[options.mart]: options.strategy})


def _load(options: Options) -> None:
    """Load one mart from the raw table using the given load method."""
    store = options.store
    raw_df = store.read(store.table(RAW.name))
    if options.way in LINKED_LOADS:
        LINKED_LOADS[options.way](store, raw_df, parents=store.read(CURRENT))
    else:
        LOADS[options.way](store, raw_df)


def _load_snapshots(options: Options) -> None:
    """Load pending snapshots from a data folder's feed, resuming any interrupted run."""
    control.set_up(options.store)
    catch_up.refresh_snapshots(options.store, _read_feed(options))


def _refresh_weekly(options: Options) -> None:
    """Refresh from a data folder's feed once for each full week since the last run."""
    schedule.refresh_weekly(options.store, _read_feed(options), _today())


def _run_report(options: Options) -> None:
    """Run a read-only report against a store."""
    requests_df = None
    if options.requests:
        require_columns(options.spark, options.requests, LOOKUP_REQUESTS)
        requests_df = options.spark.read.parquet(options.requests)
    ctx = questions.ReportContext(
        options.store, _load_rules(options), _today(), requests_df
    )
    _write_or_show(ctx.ask(options.question), options)


def _run_quality_checks(options: Options) -> int:
    """Run data quality checks on the raw table and both marts."""
    summary = run_quality_gate(options.store, _load_rules(options)).first()
    if summary.rules_failed:
        log.info(
            "for the records, run: chartledger ask %s failed_test", options.store.root
        )
    print(f"{summary.rules_passed} rules passed, {summary.rules_failed} failed")
    return summary.exit_code


def _stream_ingest(options: Options) -> None:
    """Stream CSV files from a folder into the raw table, appending each file once."""
    files_df = stream_files(options.spark, options.folder)
    arrivals.ingest_files(
        options.store, files_df, options.every, records_of_files
    ).awaitTermination()


def _stream_feed(options: Options) -> None:
    """Stream a data folder's feed into a target table."""
    feed_df = stream_table(options.spark, options.data_dir, FEED)
    FEED_STREAMS[options.target](
        options.store, feed_df, options.every
    ).awaitTermination()


def _stream_lookups(options: Options) -> None:
    """Stream a data folder's point-in-time lookup requests against the stored history."""
    store = options.store
    requests_df = stream_table(options.spark, options.data_dir, LOOKUP_REQUESTS)
    history_df = store.read(store.table(HISTORY.name))
    arrivals.answer_requests(
        store, requests_df, history_df, options.every
    ).awaitTermination()


def _run_maintenance(options: Options) -> None:
    """Compact the history, repair its intervals or build golden records."""
    MAINTENANCE_TASKS[options.job](options.store)


def _purge(options: Options) -> None:
    """Delete patients missing from the latest snapshot of a data folder's feed."""
    upkeep.purge_absent_patients(options.store, _read_feed(options))


def _compact(options: Options) -> None:
    """Compact a table's appended parts into a single part."""
    compact_table(options.store, options.store.table(options.table))


def _list_unused(options: Options) -> None:
    """List folders no longer referenced by any published table."""
    for folder in options.store.unused_folders():
        print(folder)


def _export(options: Options) -> None:
    """Export the marts to a new folder."""
    if options.resources:
        exports.export_resources(options.store, options.folder, _today())
    else:
        exports.export_documents(options.store, options.folder)


def _show(options: Options) -> None:
    """Show the first rows of a table, or the row counts of all tables."""
    store = options.store
    if options.table:
        _print(store.read(store.table(options.table)), options)
    else:
        for name in store.table_names():
            print(f"{name}\t{store.count(store.table(name))}")


def _show_patient(options: Options) -> None:
    """Show one patient's current row and history, or the versions valid as of a date."""
    history_df = options.store.read(HISTORY)
    if options.as_of:
        _print(
            lookups.get_patient_versions_as_of(
                history_df, options.number, options.as_of, _today()
            ),
            options,
        )
    else:
        _print(
            lookups.get_patient_record(options.store.read(CURRENT), options.number),
            options,
        )
        _print(lookups.get_patient_history(history_df, options.number), options)


def _query(options: Options) -> None:
    """Run a predefined query on a data folder."""
    _write_or_show(
        discover_queries()[options.name](options.spark, options.data_dir), options
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chartledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    arg_specs = {
        "store": {"help": "the folder of the store"},
        "folder": {},
        "path": {"help": "a Parquet file or folder"},
        "data_dir": {"help": "a folder that holds tables as <name>.parquet"},
        "number": {"help": "an insurance number, exactly as stored"},
        "mart": {"choices": [mart.name for mart in MARTS]},
        "strategy": {"choices": STRATEGIES},
        "way": {"choices": [*LOADS, *LINKED_LOADS]},
        "job": {"choices": MAINTENANCE_TASKS},
        "target": {"choices": FEED_STREAMS},
        "name": {
            "choices": sorted(discover_queries()),
            "metavar": "name",
            "help": "%(choices)s",
        },
        "question": {"choices": questions.REPORTS},
        "--requests": {
            "help": "a Parquet table of lookup requests, for the questions on patients"
        },
        "--spec": {"type": Path, "help": "a YAML spec in place of the bundled one"},
        "--every": {"help": 'keep running at this interval, such as "5 minutes"'},
        "--resources": {
            "action": "store_true",
            "help": "as standard Patient resources",
        },
        "--as-of": {"type": date.fromisoformat, "metavar": "DAY"},
        "--output": {"help": "write the result to this new Parquet folder"},
        "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
    }

    def add_command(
        name: str, handler: Callable, *arg_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
        return subparser

    add_command("setup", _setup, "store")
    add_command("adopt", _register_table, "store", "path").add_argument(
        "table", choices=TABLES
    )
    add_command("check-headers", _check_headers, "folder", "--rows")
    add_command("ingest", _ingest, "store", "folder")
    add_command("transform", _transform, "store")
    add_command("refresh", _refresh, "store", "folder")
    add_command("set-strategy", _set_strategy, "store", "mart", "strategy")
    add_command("load", _load, "store", "way")
    add_command("load-snapshots", _load_snapshots, "store", "data_dir")
    add_command("refresh-weekly", _refresh_weekly, "store", "data_dir")
    add_command(
        "ask",
        _run_report,
        "store",
        "question",
        "--requests",
        "--spec",
        "--output",
        "--rows",
    )
    add_command("test", _run_quality_checks, "store", "--spec")
    add_command("stream-ingest", _stream_ingest, "store", "folder", "--every")
    add_command("stream-feed", _stream_feed, "store", "data_dir", "target", "--every")
    add_command("stream-lookups", _stream_lookups, "store", "data_dir", "--every")
    add_command("upkeep", _run_maintenance, "store", "job")
    add_command("purge", _purge, "store", "data_dir")
    add_command("compact", _compact, "store").add_argument("table")
    add_command("unused", _list_unused, "store")
    add_command("export", _export, "store", "folder", "--resources")
    add_command("show", _show, "store", "--rows").add_argument("table", nargs="?")
    add_command("patient", _show_patient, "store", "number", "--as-of", "--rows")
    add_command("query", _query, "name", "data_dir", "--output", "--rows")
    return parser


def _read_feed(options: Options) -> DataFrame:
    require_columns(options.spark, table_path(options.data_dir, FEED), FEED)
    return read_table(options.spark, options.data_dir, FEED)


def _load_rules(options: Options) -> list[Rule]:
    return (
        load_rules_from_yaml(options.spec.read_text("utf-8"))
        if options.spec
        else load_bundled_rules()
    )


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        _print(df, options)


def _print(df: DataFrame, options: Options) -> None:
    df.show(options.rows, truncate=False)


def _today() -> date:
    return datetime.now(UTC).date()
