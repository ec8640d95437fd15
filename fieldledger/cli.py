"""Command-line interface: ``python -m fieldledger <command>``."""

import argparse
import inspect
import logging
import os
import time
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from fieldledger.catalogue import (
    JOBS,
    REPORTS,
    STREAMS,
    parameters,
    get_description,
    parse_parameters,
)
from fieldledger.errors import (
    LedgerError,
    SettingsError,
    IncompleteOutputError,
    UnknownNameError,
)
from fieldledger.jobs.daily import run_daily_export, share_bundle
from fieldledger.jobs.exports import export_rejects, named_report_export
from fieldledger.jobs.snapshots import open_snapshot, write_snapshot
from fieldledger.plans.reports.by_name import BUILT_IN_REPORTS_DIR
from fieldledger.session import build_session
from fieldledger.sinks.bundles import Bundle, open_bundle
from fieldledger.sinks.datasets import (
    CHUNK_ROWS,
    ExportOptions,
    format_dated_name,
    write_dataset,
)
from fieldledger.sinks.delivery import SharedDrive, deliver
from fieldledger.sinks.formats import FORMATS
from fieldledger.sinks.notices import MailServer, NoticeSettings
from fieldledger.sources import ParquetSource, Source
from fieldledger.sources.database import DatabaseSettings, DatabaseSource
from fieldledger.streaming.runner import Pace

log = logging.getLogger("fieldledger")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    given = _build_parser().parse_args(argv)
    if given.command == "list":
        print(_format_catalogue())
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    start_time = time.monotonic()
    try:
        given.run(spark or build_session(), given)
    except LedgerError as exc:
        log.error("%s", exc)
        return 1
    log.info("total run time: %.1f s", time.monotonic() - start_time)
    return 0


def _cmd_daily(spark: SparkSession, given: argparse.Namespace) -> None:
    handler = _build_delivery_handler(given)
    source = _build_source(spark, given)
    options = _build_export_options(given)
    handler(
        run_daily_export(spark, source, given.out, given.date, options, given.strict)
    )
    if not given.strict:
        export_rejects(source, given.out, given.date, options)


def _cmd_deliver(spark: SparkSession, given: argparse.Namespace) -> None:
    _build_delivery_handler(given)(open_bundle(spark, given.bundle))


def _cmd_verify(spark: SparkSession, given: argparse.Namespace) -> None:
    open_bundle(spark, given.bundle).verify()
    log.info("%s agrees with its manifest", given.bundle)


def _cmd_snapshot(spark: SparkSession, given: argparse.Namespace) -> None:
    write_snapshot(
        _build_source(spark, given), given.out, given.date, _build_export_options(given)
    )


def _cmd_sql(spark: SparkSession, given: argparse.Namespace) -> None:
    report_args = given.name, given.reports, given.postgresql, given.strict
    named_report_export(
        spark,
        _build_source(spark, given),
        given.out,
        given.date,
        _build_export_options(given),
        *report_args,
    )


def _cmd_run(spark: SparkSession, given: argparse.Namespace) -> None:
    function = _lookup_function(given.name, REPORTS | JOBS)
    params = inspect.signature(function).parameters
    if given.strict and "strict" not in params:
        raise SettingsError(f"{given.name} has no strict mode")

    options = _build_export_options(
        given, params["options"].default if "options" in params else ExportOptions()
    )
    kwargs = {
        "folder": given.out,
        "day": given.date,
        "options": options,
        "strict": given.strict,
    }
    kwargs |= parse_parameters(function, given.set)
    result = function(
        spark,
        _build_source(spark, given),
        **{name: kwargs[name] for name in kwargs if name in params},
    )
    if given.name in REPORTS:
        write_dataset(
            result, given.out, format_dated_name(given.name, given.date), options
        )


def _cmd_stream(spark: SparkSession, given: argparse.Namespace) -> None:
    try:
        _lookup_function(given.name, STREAMS)(
            spark, given.tables, given.out, Pace(interval=given.every)
        )
    except IncompleteOutputError:
        log.info("no file has arrived yet")


def _format_catalogue() -> str:
    lines = []
    for heading, functions in {
        "Reports (run)": REPORTS,
        "Jobs (run)": JOBS,
        "Streams (stream)": STREAMS,
    }.items():
        lines.append(f"{heading}:")
        for name, function in functions.items():
            usage = "".join(
                f" [--set {parameter}={default}]"
                for parameter, default in parameters(function).items()
            )
            lines.append(f"  {name:32}{get_description(function)}{usage}")
    return "\n".join(lines)


def _lookup_function(name: str, functions: dict[str, Callable]) -> Callable:
    if name not in functions:
        raise UnknownNameError(
            f"this command does not know {name!r}; see the list command"
        )
    return functions[name]


def _build_delivery_handler(given: argparse.Namespace) -> Callable[[Bundle], object]:
    """Build the callback for a completed bundle. Settings are read eagerly to fail fast before a long export."""
    if not given.notify:
        return lambda bundle: deliver(bundle, given.drive) if given.drive else None
    if not given.drive or not os.environ.get("DRIVE_URL"):
        raise SettingsError("--notify needs --drive and DRIVE_URL")
    drive = SharedDrive(given.drive, os.environ["DRIVE_URL"])
    notice_settings = NoticeSettings.from_environment()
    mail_server = MailServer.from_environment()
    return lambda bundle: share_bundle(bundle, drive, notice_settings, mail_server.send)


def _build_source(spark: SparkSession, given: argparse.Namespace) -> Source:
    if given.tables:
        return ParquetSource(spark, given.tables)
    if given.snapshot:
        return open_snapshot(spark, given.snapshot)
    return DatabaseSource(spark, DatabaseSettings.from_environment())


def _build_export_options(
    given: argparse.Namespace, defaults: ExportOptions = ExportOptions()
) -> ExportOptions:
    file_format = FORMATS.get(given.format, defaults.file_format)
    return replace(
        defaults,
        file_format=file_format,
        chunk_rows=given.chunk_rows,
        archive=given.archive,
    )


def _build_export_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--tables", metavar="FOLDER", help="read <relation>.parquet from this folder"
    )
    source_group.add_argument("--snapshot", metavar="FOLDER", help="read a snapshot")
    source_group.add_argument(
        "--database",
        action="store_true",
        help="read the database named by the DB_* variables",
    )
    parser.add_argument(
        "--out",
        required=True,
        metavar="FOLDER",
        help="where to write; created if missing",
    )
    parser.add_argument(
        "--date",
        type=date.fromisoformat,
        default=date.today(),
        help="YYYY-MM-DD (default: today)",
    )
    parser.add_argument(
        "--format", choices=FORMATS, help="the type of the files (usually parquet)"
    )
    parser.add_argument(
        "--chunk-rows", type=int, default=CHUNK_ROWS, help="the most rows in one file"
    )
    parser.add_argument(
        "--archive",
        metavar="FOLDER",
        help="where replaced exports go (default: <out>/_replaced)",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    export = _build_export_parser()
    strict = argparse.ArgumentParser(add_help=False)
    strict.add_argument(
        "--strict", action="store_true", help="fail on unreadable uids, ages and labels"
    )
    notify = argparse.ArgumentParser(add_help=False)
    notify.add_argument(
        "--notify",
        action="store_true",
        help="e-mail the link once the bundle is on the drive",
    )

    parser = argparse.ArgumentParser(
        prog="fieldledger",
        description="Reports and exports of a farm support programme.",
    )
    commands = parser.add_subparsers(required=True, dest="command", metavar="command")

    daily = commands.add_parser(
        "daily",
        parents=[export, strict, notify],
        help="export both reports as one bundle",
    )
    daily.add_argument(
        "--drive",
        metavar="FOLDER",
        help="also deliver the bundle to this shared folder",
    )
    daily.set_defaults(run=_cmd_daily)

    delivery = commands.add_parser(
        "deliver",
        parents=[notify],
        help="deliver a finished bundle, or resume doing so",
    )
    delivery.add_argument("bundle", help="the bundle's folder")
    delivery.add_argument(
        "--drive", required=True, metavar="FOLDER", help="the shared folder"
    )
    delivery.set_defaults(run=_cmd_deliver)

    verify = commands.add_parser(
        "verify", help="check a stored bundle or snapshot against its manifest"
    )
    verify.add_argument("bundle", help="its folder")
    verify.set_defaults(run=_cmd_verify)

    snapshot = commands.add_parser(
        "snapshot", parents=[export], help="back up the source relations"
    )
    snapshot.set_defaults(run=_cmd_snapshot)

    sql = commands.add_parser(
        "sql",
        parents=[export, strict],
        help="export a report that is kept as a SQL file",
    )
    sql.add_argument("name", help="the file's name without .sql")
    sql.add_argument(
        "--reports",
        default=BUILT_IN_REPORTS_DIR,
        metavar="FOLDER",
        help="where the SQL files are",
    )
    sql.add_argument(
        "--postgresql",
        action="store_true",
        help="read the file in the source database's spelling",
    )
    sql.set_defaults(run=_cmd_sql)

    run = commands.add_parser(
        "run", parents=[export, strict], help="run one report or job"
    )
    run.add_argument("name", help="as shown by the list command")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change one of its parameters",
    )
    run.set_defaults(run=_cmd_run)

    stream = commands.add_parser(
        "stream", help="keep a table current while files arrive"
    )
    stream.add_argument("name", help="as shown by the list command")
    stream.add_argument(
        "--tables",
        required=True,
        metavar="FOLDER",
        help="where files arrive in <relation>.parquet",
    )
    stream.add_argument(
        "--out",
        required=True,
        metavar="FOLDER",
        help="this stream's own table and checkpoint",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, looking for files every '10 minutes' or so",
    )
    stream.set_defaults(run=_cmd_stream)

    commands.add_parser("list", help="name the reports, jobs and streams")
    return parser
