"""Command-line interface. See ``python -m lidwise --help``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable
from datetime import datetime

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from lidwise.operators.closures import Closures
from lidwise.plans.ebullition import queries as ebullition
from lidwise.plans.emissions import queries as emissions
from lidwise.plans.extraction import job, resume, sessions
from lidwise.plans.extraction import queries as extraction
from lidwise.plans.extraction.lookup import Lookup
from lidwise.plans.extraction.periods import BUFFER_SECONDS
from lidwise.plans.flux import queries as flux
from lidwise.plans.ingest import importing, loading
from lidwise.plans.ingest import queries as ingest
from lidwise.plans.models import queries as models
from lidwise.plans.quality import queries as quality
from lidwise.plans.stages import queries as stages
from lidwise.schemas import TABLE_TYPES
from lidwise.scratch import CHECKPOINT_DIR_KEY, materialize
from lidwise.session import start_session
from lidwise.sinks.formats import FORMATS
from lidwise.sinks.store import Store, Table
from lidwise.sources.database import load_database_readings
from lidwise.sources.exports import ExportFolder
from lidwise.sources.logger_text import read_logger_files
from lidwise.sources.tables import conform_to_schema, load_readings
from lidwise.streaming import boards, events
from lidwise.streaming.ingest import start_dedupe, start_logger_ingest
from lidwise.streaming.runner import read_parquet_stream

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        extraction,
        ingest,
        quality,
        flux,
        ebullition,
        models,
        emissions,
        stages,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    "logger_ingest": start_logger_ingest,
    "dedupe": start_dedupe,
    "session_summary": boards.start_session_summary,
    "minute_means": boards.start_minute_means,
    "chamber_state": boards.start_chamber_state,
    "active_periods": events.start_active_periods,
    "closure_flux": events.start_closure_flux,
    "bubble_alerts": events.start_bubble_alerts,
}


def main(argv: list[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query in QUERIES.items():
            print(f"{name:<30}{query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("lidwise").setLevel(logging.INFO)
    # Spark logs a stack trace per failed task, which would obscure the actual error message.
    spark_conf = {"spark.log.level": "WARN" if args.verbose else "FATAL"}
    if args.scratch:
        spark_conf[CHECKPOINT_DIR_KEY] = args.scratch
    spark = start_session(args.master, spark_conf)
    try:
        args.command(spark, args)
    except (ValueError, OSError, PySparkException) as error:
        print(f"lidwise: {str(error).strip()}", file=sys.stderr)
        return 1
    return 0


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    result = job.extract(
        _readings(spark, args),
        args.output,
        pairing=args.pairing,
        formats=args.formats,
        row_exports=args.row_exports,
        buffer_seconds=args.buffer_seconds,
        logger_headers=args.logger_headers,
    )
    result.chamber_totals.orderBy("chamber_id").show(args.show, truncate=False)
    print(
        "{sessions} sessions, {rows} rows, {chambers} chambers".format(**result.totals)
    )


def _bundles(spark: SparkSession, args: argparse.Namespace) -> None:
    session_rows_df = sessions.build_session_rows(
        Closures(_readings(spark, args)), in_ranges=True
    )
    resume.export_bundles(
        session_rows_df, args.output, args.stop_after_chamber, args.wave_ends
    )
    resume.get_bundle_progress(spark, args.output).orderBy("chamber_id").show(args.show)


def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    folder = ExportFolder(spark, args.output)
    folder.require_manifest()
    files_df = folder.files()
    invalid_df = materialize(folder.damaged(files_df))
    if count := invalid_df.count():
        invalid_df.select("file", "problem").orderBy("file").show(
            args.show, truncate=False
        )
        raise ValueError(f"{count} of {files_df.count()} files are missing or changed")
    print(f"All {files_df.count()} files are as they were exported")


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    imported_tables = importing.import_database(spark, args.database, args.output)
    profile_df = importing.profile_columns(spark, imported_tables)
    _save_or_show(profile_df.orderBy("relation_name", "column_no"), args)


def _lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    lookup = Lookup(args.chamber, args.from_time, args.to_time)
    if args.database:
        matched_df = lookup.in_database(spark, args.database, args.table)
    elif args.store:
        store = Store(spark, args.store)
        matched_df = lookup.in_store(store, _get_stored_table(store, args.table))
    else:
        matched_df = lookup.in_table(
            spark.read.load(args.readings, args.format, header="true")
        )
    _save_or_show(matched_df, args)


def _readings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.database:
        return load_database_readings(spark, args.database, args.table)
    if args.logger_files:
        return job.readings_from_lines(
            read_logger_files(spark, args.logger_files), args.output
        )
    return load_readings(spark, args.readings, args.format, header="true")


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    lines_df = read_logger_files(spark, args.logger_files)
    loading.load_lines(Store(spark, args.store), lines_df)
    file_names_df = lines_df.select("file_id", "file_name").distinct()
    audit_df = file_names_df.join(loading.audit_files(lines_df), "file_id").drop(
        "file_id"
    )
    audit_df.orderBy("file_name").show(args.show, truncate=False)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    query = QUERIES[args.query]
    writes_files = len(inspect.signature(query).parameters) > 2
    if args.output and not writes_files:
        raise ValueError(
            f"{args.query} writes no files of its own; use --save for its result"
        )
    df = (
        query(spark, args.tables, args.output)
        if writes_files
        else query(spark, args.tables)
    )
    _save_or_show(df, args)


def _table(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(spark, args.store)
    table = _get_stored_table(store, args.name)
    if args.compact:
        store.compact(table)
    _save_or_show(store.read(table), args)


def _get_stored_table(store: Store, name: str) -> Table:
    tables = store.tables()
    if name not in tables:
        raise ValueError(
            f"No table {name} in {store.folder.uri}, which has {sorted(tables)}"
        )
    return tables[name]


def _save_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.show, truncate=False)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    table = "logger_lines" if args.stream == "logger_ingest" else "readings"
    inputs = [read_parquet_stream(spark, args.inbox, table)]
    if args.stream == "closure_flux":
        if not args.chambers:
            raise ValueError("closure_flux needs --chambers")
        inputs.append(
            conform_to_schema(
                spark.read.parquet(args.chambers), TABLE_TYPES["chambers"]
            )
        )
    STREAMS[args.stream](
        *inputs, Store(spark, args.store), args.every
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lidwise", description="Jobs on gas chamber readings."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.set_defaults(command=handler)
        sub.add_argument("--master", help="Spark master, if not given to spark-submit")
        sub.add_argument("--scratch", metavar="DIR", help=f"sets {CHECKPOINT_DIR_KEY}")
        sub.add_argument(
            "--verbose", action="store_true", help="show Spark's own warnings"
        )
        sub.add_argument(
            "--show", type=int, default=50, metavar="ROWS", help="rows to print"
        )
        return sub

    def add_source_args(
        sub: argparse.ArgumentParser, extra_flag: str, extra_help: str
    ) -> None:
        source = sub.add_mutually_exclusive_group(required=True)
        source.add_argument("--readings", metavar="PATH", help="a table of readings")
        source.add_argument("--database", metavar="FILE", help="a DuckDB file")
        source.add_argument(extra_flag, metavar="DIR", help=extra_help)
        sub.add_argument(
            "--format", default="parquet", help="the file format of --readings"
        )
        sub.add_argument(
            "--table", default="readings", help="the table or view to read"
        )

    def add_source_and_output_args(sub: argparse.ArgumentParser) -> None:
        add_source_args(sub, "--logger-files", "a folder of raw logger text")
        sub.add_argument("--output", default="chamber_data", metavar="DIR")

    sub = add_command("extract", _extract, "cut readings into sessions and export them")
    add_source_and_output_args(sub)
    sub.add_argument("--pairing", choices=job.PAIRINGS, default="own")
    sub.add_argument("--formats", nargs="+", choices=FORMATS, default=list(FORMATS))
    sub.add_argument("--row-exports", nargs="*", choices=job.ROW_EXPORTS)
    sub.add_argument("--buffer-seconds", type=float, default=BUFFER_SECONDS)
    sub.add_argument(
        "--logger-headers", action="store_true", help="TIMESTAMP, ChamberID, ..."
    )

    sub = add_command(
        "bundles", _bundles, "export chamber bundles, continuing an earlier attempt"
    )
    add_source_and_output_args(sub)
    sub.add_argument("--stop-after-chamber", type=int, metavar="ID")
    sub.add_argument("--wave-ends", type=int, nargs="+", default=(), metavar="ID")

    sub = add_command(
        "verify", _verify, "check the files of an output folder against its manifest"
    )
    sub.add_argument("--output", default="chamber_data", metavar="DIR")

    sub = add_command(
        "lookup", _lookup, "fetch one chamber's readings between two times"
    )
    sub.add_argument("chamber", type=int)
    sub.add_argument("from_time", type=datetime.fromisoformat)
    sub.add_argument("to_time", type=datetime.fromisoformat)
    add_source_args(sub, "--store", "a store that a load or a stream keeps")
    sub.add_argument("--save", metavar="PATH", help="write the readings as Parquet")

    sub = add_command(
        "import", _import, "copy every table and view of a database file to Parquet"
    )
    sub.add_argument("--database", required=True, metavar="FILE")
    sub.add_argument("--output", required=True, metavar="DIR")
    sub.add_argument(
        "--save", metavar="PATH", help="write the column counts as Parquet"
    )

    sub = add_command("load", _load, "load raw logger text into a store")
    sub.add_argument("--logger-files", required=True, metavar="DIR")
    sub.add_argument("--store", required=True, metavar="DIR")

    sub = add_command("run", _run, "run a query on a folder of tables")
    sub.add_argument(
        "query", choices=QUERIES, metavar="QUERY", help="one of those in 'list'"
    )
    sub.add_argument("--tables", required=True, metavar="DIR")
    sub.add_argument(
        "--output", metavar="DIR", help="for the query's exports, tables or models"
    )
    sub.add_argument("--save", metavar="PATH", help="write the result as Parquet")

    sub = add_command(
        "stream", _stream, "keep a store current from Parquet files that arrive"
    )
    sub.add_argument("stream", choices=STREAMS)
    sub.add_argument("--inbox", required=True, metavar="DIR")
    sub.add_argument("--store", required=True, metavar="DIR")
    sub.add_argument(
        "--chambers", metavar="PATH", help="the chambers table, for closure_flux"
    )
    sub.add_argument(
        "--every", metavar="INTERVAL", help="such as '1 minute'; else runs once"
    )

    sub = add_command(
        "table", _table, "read a table that a load or a stream keeps in a store"
    )
    sub.add_argument("name")
    sub.add_argument("--store", required=True, metavar="DIR")
    sub.add_argument(
        "--compact", action="store_true", help="first merge its small files"
    )
    sub.add_argument("--save", metavar="PATH", help="write the table as plain Parquet")

    subparsers.add_parser("list", help="list the queries").set_defaults(command=None)
    return parser
