"""Command-line interface: ``python -m percase JOB --source FOLDER [options]``."""

from __future__ import annotations

import argparse
import inspect
import tomllib
import typing
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from percase.catalog import COMMANDS, STAGES, TOPICS, MAINTENANCE_JOBS, Job
from percase.config import ReportConfig
from percase.plans.database import DatabaseTable, snapshot_tables
from percase.session import start_session
from percase.sources.file_folders import read_document_folder, read_export_folder
from percase.sources.jdbc import Connection
from percase.sources.tables import Tables
from percase.storage.folders import Location
from percase.streaming import Feed

# Tables that can be loaded from raw file folders: table name -> (file kinds, reader).
RAW_FILE_SOURCES = {
    "labor_documents": (("payroll", "goals"), read_document_folder),
    "time_exports": (("timecard", "daily_pay"), read_export_folder),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(format_job_list())
    elif args.command == "snapshot":
        _run_snapshot(start_session(args.master), args)
    else:
        _run_job(start_session(args.master), COMMANDS[args.command], args)


def format_job_list() -> str:
    """Format all jobs by topic, each with the first line of its docstring."""
    width = max(map(len, COMMANDS))
    topics = TOPICS | {
        "One stage, on stored or edited files": list(STAGES.values()),
        "Corrections, backfills and publications": list(MAINTENANCE_JOBS.values()),
    }
    sections = [
        "\n".join(
            [
                topic,
                *[f"  {job.__name__:{width}}  {_get_job_summary(job)}" for job in jobs],
            ]
        )
        for topic, jobs in topics.items()
    ]
    return "\n\n".join(sections)


def _get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set one"
    )

    parser = argparse.ArgumentParser(
        "percase", description="Run 'percase list' to see the jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    subparsers.add_parser("list", help="show all jobs")
    snapshot = subparsers.add_parser(
        "snapshot",
        parents=[session_parser],
        help="copy source tables out of a SQL database",
    )
    snapshot.add_argument(
        "--database", type=Path, required=True, help="a TOML file naming them"
    )
    snapshot.add_argument("--output", required=True, help="the source folder to fill")
    for name, job in COMMANDS.items():
        job_parser = subparsers.add_parser(
            name,
            parents=[session_parser],
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_shared_options(job_parser, job)
        _add_job_options(job_parser, job)
    return parser


def _add_shared_options(parser: argparse.ArgumentParser, job: Job) -> None:
    job_params = inspect.signature(job).parameters
    if "source" in job_params:
        parser.add_argument("--source", help="the folder of the source tables")
        for kind in (kind for kinds, _ in RAW_FILE_SOURCES.values() for kind in kinds):
            parser.add_argument(
                _to_cli_flag(f"{kind}_files"),
                metavar="FOLDER",
                help=f"read {kind} files from this folder",
            )
    if "output" in job_params:
        parser.add_argument(
            "--output", required=True, help="the folder that the job writes into"
        )
    if "config" in job_params:
        parser.add_argument("--config", type=Path, help="a TOML file of business rules")
        parser.add_argument("--as-of", type=date.fromisoformat, help="default: today")
    if "feed" in job_params:
        parser.add_argument(
            "--inbox", help="where new files land; default: replay the source"
        )
        parser.add_argument(
            "--inbox-expires",
            action="store_true",
            help="allow old files to leave the inbox",
        )
        parser.add_argument(
            "--interval", help="keep running, and look for files this often"
        )
        parser.add_argument("--files-per-batch", type=int, default=Feed.files_per_batch)
    parser.add_argument(
        "--save", metavar="PATH", help="store the result as a new Parquet table"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    hints = typing.get_type_hints(job)
    for name, default in (job.__kwdefaults__ or {}).items():
        arg_type = next(iter(typing.get_args(hints[name])), hints[name])
        if arg_type is bool:
            parser.add_argument(_to_cli_flag(name), action="store_true")
            continue
        parser.add_argument(
            _to_cli_flag(name),
            type=date.fromisoformat if arg_type is date else arg_type,
            nargs="*" if typing.get_origin(hints[name]) is Sequence else None,
            default=default,
            help="default: %(default)s",
        )


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _run_job(spark: SparkSession, job: Job, args: argparse.Namespace) -> None:
    job_kwargs = {name: getattr(args, name) for name in job.__kwdefaults__ or {}}
    if "source" in args:
        job_kwargs["source"] = _tables(spark, args)
    if "output" in args:
        job_kwargs["output"] = args.output
    if "config" in args:
        job_kwargs["config"] = _build_config(args)
    if "inbox" in args:
        feed_args = args.inbox, args.files_per_batch, args.interval
        job_kwargs["feed"] = Feed(*feed_args, inbox_expires=args.inbox_expires)
    result = job(spark, **job_kwargs)
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.schema(result.schema).parquet(args.save)
    result.show(args.show, truncate=False)


def _build_config(args: argparse.Namespace) -> ReportConfig:
    config = ReportConfig(as_of=date.today())
    if args.config:
        config = config.updated_from_toml(args.config.read_text(encoding="utf-8"))
    return replace(config, as_of=args.as_of or config.as_of)


def _tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Load the source tables, with each raw file folder overriding stored rows of its kind."""
    tables = Tables(spark, args.source)
    for name, (kinds, read_folder) in RAW_FILE_SOURCES.items():
        folders = {
            kind: folder for kind in kinds if (folder := getattr(args, f"{kind}_files"))
        }
        if not folders:
            continue
        dfs = [read_folder(spark, folder, kind) for kind, folder in folders.items()]
        if args.source and Location(spark, tables.path(name)).exists():
            dfs.append(tables[name].filter(~F.col("file_kind").isin(*folders)))
        tables = tables.replacing(**{name: reduce(DataFrame.unionByName, dfs)})
    return tables


def _run_snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = tomllib.loads(args.database.read_text(encoding="utf-8"))
    connection = Connection(settings["url"], settings.get("options", {}))
    table_specs = {
        name: DatabaseTable(**table) for name, table in settings["tables"].items()
    }
    snapshot_tables(spark, connection, table_specs, args.output)
