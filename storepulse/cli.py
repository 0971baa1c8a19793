"""Command-line interface for the weekly refresh, streaming jobs and predefined queries."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from storepulse.functions.months import MONTH_NAMES
from storepulse.jobs.refresh import weekly_refresh
from storepulse.plans.catalog import QUERIES
from storepulse.plans.defaults import publish
from storepulse.session import start_session
from storepulse.sources.recognition import Recognition, detect_file_names
from storepulse.sources.settings import HeaderMap
from storepulse.sources.sheets import (
    DEALS,
    KPIS,
    LEADS,
    RESULTS,
    SHEETS,
    VISITS,
    ExportError,
)
from storepulse.sources.uploads import UPLOAD_SCHEMA
from storepulse.storage.table_set import (
    NotPublishedError,
    TableSet,
    TableWrite,
    json_write,
)
from storepulse.streaming import alerts, attribution, leads
from storepulse.streaming.ingest import start_ingest
from storepulse.streaming.runtime import read_parquet_stream
from storepulse.streaming.zones import start_zone_refresh
from storepulse.thresholds import DEFAULT_THRESHOLDS, Thresholds

_SHEETS_BY_TABLE = {sheet.table: sheet for sheet in SHEETS}
_STREAMS = {
    "funnel": (leads.start_funnel, (LEADS, VISITS)),
    "weekly_leads": (leads.start_weekly_leads, (LEADS,)),
    "market_profile": (leads.start_market_profile, (LEADS,)),
    "rep_alerts": (alerts.start_rep_alerts, (KPIS,)),
    "activity_alerts": (alerts.start_activity_alerts, (RESULTS,)),
    "visit_deal_matches": (attribution.start_visit_deal_matches, (VISITS, DEALS)),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 for invalid or missing input, 2 for a usage error."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28} {inspect.getdoc(query)}")
        return 0
    if args.command in ("query", "stream"):
        job = QUERIES[args.name] if args.command == "query" else _STREAMS[args.name][0]
        for option in (
            _get_tuning_options(args).keys() - inspect.signature(job).parameters.keys()
        ):
            parser.error(f"{args.name} doesn't take --{option.replace('_', '-')}")
    try:
        args.run(start_session(args.master), args)
    except (ExportError, NotPublishedError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _load_header_map(spark: SparkSession, args: argparse.Namespace) -> HeaderMap:
    if args.header_map:
        return HeaderMap.from_table(spark.read.parquet(args.header_map))
    return HeaderMap.standard()


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    header_map = _load_header_map(spark, args)
    file_names = dict(args.file_name)
    if args.recognise:
        file_names = detect_file_names(spark, args.input, header_map) | file_names
    summary = weekly_refresh(
        spark,
        args.input,
        args.output,
        args.run_date,
        file_names,
        args.thresholds or DEFAULT_THRESHOLDS,
        header_map=header_map,
        months=args.months,
        single_document=args.single_document,
    )
    summary.show(truncate=False)


def _run_recognise(spark: SparkSession, args: argparse.Namespace) -> None:
    recognition = Recognition.of_folder(
        spark, args.input, _load_header_map(spark, args)
    )
    if args.output:
        publish("file_names", json_write(recognition.complete_folders()), args.output)
    files = recognition.files().drop("file_id", "zona", "semana").orderBy("archivo")
    files.show(files.count(), truncate=False)


def _get_tuning_options(args: argparse.Namespace) -> dict[str, object]:
    options = {"thresholds": args.thresholds, "run_date": args.run_date}
    return {name: value for name, value in options.items() if value}


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = QUERIES[args.name]
    options = _get_tuning_options(args)
    if "output" in inspect.signature(query).parameters:
        result = query(spark, args.tables, output=args.output, **options)
    else:
        result = query(spark, args.tables, **options)
        if args.output:
            result = publish(args.name, TableWrite(result), args.output)
    result.show(truncate=60)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    start, sheets = _STREAMS[args.name]
    streams = (
        read_parquet_stream(spark, f"{args.inbox}/{sheet.table}", sheet.schema)
        for sheet in sheets
    )
    start(
        *streams, output=args.output, every=args.every, **_get_tuning_options(args)
    ).awaitTermination()


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    files = read_parquet_stream(spark, f"{args.inbox}/export_files", UPLOAD_SCHEMA)
    sheet = _SHEETS_BY_TABLE[args.table]
    start_ingest(
        files, _load_header_map(spark, args), sheet, args.output, args.every
    ).awaitTermination()


def _zones(spark: SparkSession, args: argparse.Namespace) -> None:
    files = read_parquet_stream(spark, f"{args.inbox}/export_files", UPLOAD_SCHEMA)
    header_map = _load_header_map(spark, args)
    thresholds = args.thresholds or DEFAULT_THRESHOLDS
    start_zone_refresh(
        files, header_map, args.output, thresholds, args.every
    ).awaitTermination()


def _run_locate(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = TableSet(spark, args.output)
    print(
        *(tables.folders(args.table) if args.table else tables.unused_folders()),
        sep="\n",
    )


def _load_thresholds(path: str) -> Thresholds:
    try:
        return Thresholds(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_file_assignment(text: str) -> tuple[str, str]:
    table, separator, file_name = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected TABLE=FILE")
    return table, file_name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="storepulse", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    commands = parser.add_subparsers(dest="command", required=True)

    tuning = argparse.ArgumentParser(add_help=False)
    tuning.add_argument(
        "--thresholds", type=_load_thresholds, help="JSON file with limits to change"
    )
    tuning.add_argument("--run-date", type=date.fromisoformat, help="YYYY-MM-DD")

    headers = argparse.ArgumentParser(add_help=False)
    headers.add_argument("--header-map", help="Parquet table of other header spellings")

    streaming = argparse.ArgumentParser(add_help=False)
    streaming.add_argument(
        "--inbox", required=True, help="folder with one subfolder per table"
    )
    streaming.add_argument(
        "--output", required=True, help="where to keep tables and checkpoint"
    )
    streaming.add_argument(
        "--every", help="such as '1 minute'; by default, catch up and stop"
    )

    refresh = commands.add_parser(
        "refresh", parents=[tuning, headers], help="run the weekly job"
    )
    refresh.add_argument(
        "--input", required=True, help="folder with the five CSV exports"
    )
    refresh.add_argument(
        "--output", required=True, help="where to publish the dashboard"
    )
    refresh.add_argument(
        "--file-name",
        type=_parse_file_assignment,
        action="append",
        default=[],
        metavar="TABLE=FILE",
        help="an export under another name, such as crm_leads=leads.csv",
    )
    refresh.add_argument(
        "--recognise", action="store_true", help="find exports by their headers"
    )
    refresh.add_argument("--months", nargs=12, default=MONTH_NAMES, metavar="NAME")
    refresh.add_argument(
        "--single-document", action="store_true", help="also as one JSON text"
    )
    refresh.set_defaults(run=_run_refresh)

    recognise = commands.add_parser(
        "recognise", parents=[headers], help="tell what files hold"
    )
    recognise.add_argument(
        "--input", required=True, help="folder with CSV files of any names"
    )
    recognise.add_argument(
        "--output", help="where to publish the five names, if all are found"
    )
    recognise.set_defaults(run=_run_recognise)

    commands.add_parser("list", help="list the ready-made queries")

    query = commands.add_parser(
        "query", parents=[tuning], help="run a ready-made query"
    )
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("--tables", required=True, help="folder with the Parquet tables")
    query.add_argument("--output", help="where to publish the result")
    query.set_defaults(run=_run_query)

    stream = commands.add_parser(
        "stream", parents=[tuning, streaming], help="keep a table current"
    )
    stream.add_argument("name", choices=_STREAMS)
    stream.set_defaults(run=_run_stream)

    ingest = commands.add_parser(
        "ingest", parents=[streaming, headers], help="load files as they arrive"
    )
    ingest.add_argument("table", choices=_SHEETS_BY_TABLE)
    ingest.set_defaults(run=_run_ingest)

    zones = commands.add_parser(
        "zones", parents=[streaming, headers], help="refresh zones on upload"
    )
    zones.add_argument(
        "--thresholds", type=_load_thresholds, help="JSON file with limits to change"
    )
    zones.set_defaults(run=_zones)

    locate = commands.add_parser(
        "locate", help="print the folders of a published table"
    )
    locate.add_argument(
        "table", nargs="?", help="leave out for the folders no longer in use"
    )
    locate.add_argument("--output", required=True, help="where it was published")
    locate.set_defaults(run=_run_locate)
    return parser
