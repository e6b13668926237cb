"""Feature-adoption analytics from the command line."""

import argparse
import inspect
import re
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tierwise.plans import TOPICS, get_jobs
from tierwise.publishing import run_from_csv
from tierwise.session import build_session
from tierwise.settings import Settings, SettingsError, read_toml
from tierwise.sources.store import TableStore, UnknownTableError
from tierwise.sources.tables import SchemaError
from tierwise.streaming.csv_ingest import start_csv_ingest_stream, summarise_ingest

# Options that only some jobs accept.
JOB_OPTIONS = ("out_dir", "ordered", "runs", "retention_days", "steps", "limit_seconds")

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print or save its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return
    if args.command == "run":
        job_params = inspect.signature(get_jobs()[args.job]).parameters
        for option in _get_job_options(args).keys() - job_params.keys():
            parser.error(f"{args.job} does not take --{option.replace('_', '-')}")
    try:
        result_df = args.action(build_session(args.master), args)
    except (AnalysisException, SchemaError, SettingsError, UnknownTableError) as error:
        parser.exit(1, f"{error}\n")
    if args.save:
        write_options = CSV_OPTIONS if args.format == "csv" else {}
        result_df.write.save(args.save, args.format, **write_options)
    else:
        result_df.show(args.rows, truncate=40)


def _list_jobs() -> None:
    for topic in TOPICS:
        print(topic)
        for name, job in get_jobs(topic).items():
            print(f"  {name:30}{inspect.getdoc(job).splitlines()[0]}")


def _get_job_options(args: argparse.Namespace) -> dict[str, object]:
    return {
        name: getattr(args, name)
        for name in JOB_OPTIONS
        if getattr(args, name) is not None
    }


def _resolve_settings(args: argparse.Namespace) -> Settings:
    """Load the settings file, if given, and apply command-line overrides."""
    config = read_toml(args.settings) if args.settings else {}
    Settings.parse(args.data_dir, config)
    for override in args.set:
        if not (match := re.fullmatch(r"(events|users|tiers)\.(\w+)=(.*)", override)):
            raise SettingsError(f"--set takes SECTION.NAME=VALUE, not {override}")
        section, name, value = match.groups()
        is_number = section == "tiers" and value.isdecimal()
        config.setdefault(section, {})[name] = int(value) if is_number else value
    return Settings.parse(
        args.data_dir, config | ({"as_of": args.as_of} if args.as_of else {})
    )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return get_jobs()[args.job](
        spark, _resolve_settings(args), **_get_job_options(args)
    )


def _run_from_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    funnel_df = run_from_csv(args.events, args.users, TableStore(spark, args.out_dir))
    return funnel_df.orderBy("power_user_rank", "feature")


def _watch_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = TableStore(spark, args.out_dir)
    start_csv_ingest_stream(
        args.inbox, store, interval=args.interval
    ).awaitTermination()
    return summarise_ingest(store).orderBy("file_name")


def _read_stored_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return TableStore(spark, args.out_dir).read(args.table)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--master", help="Spark master, such as local[8]")
    common_parser.add_argument(
        "--rows", type=int, default=20, help="rows to print (default 20)"
    )
    common_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new folder instead"
    )
    common_parser.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )

    parser = argparse.ArgumentParser(prog="tierwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run a job over a data folder"
    )
    run_parser.add_argument(
        "job", choices=get_jobs(), metavar="job", help="a name from the list command"
    )
    run_parser.add_argument(
        "data_dir", help="folder with the input tables as NAME.parquet"
    )
    run_parser.add_argument(
        "--out-dir", help="folder for the tables that the job stores"
    )
    run_parser.add_argument(
        "--ordered", action="store_true", default=None, help="sort a core report"
    )
    run_parser.add_argument(
        "--settings", metavar="FILE", help="TOML file with mappings and thresholds"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="SECTION.NAME=VALUE",
        help="one setting, such as events.time=ts, events.keep_type=click or tiers.power_uses=40",
    )
    run_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="ignore uses after this date"
    )
    run_parser.add_argument(
        "--runs", nargs="+", metavar="FILE", help="a settings file per configured run"
    )
    run_parser.add_argument(
        "--retention-days", type=int, help="idle days after which a user is erased"
    )
    run_parser.add_argument(
        "--steps", nargs="+", metavar="FEATURE", help="the features of a workflow"
    )
    run_parser.add_argument(
        "--limit-seconds", type=int, help="the time allowed for a workflow"
    )
    run_parser.set_defaults(action=_run_job)

    from_csv_parser = subparsers.add_parser(
        "from-csv",
        parents=[common_parser],
        help="import two CSV exports and publish tiers and the funnel",
    )
    from_csv_parser.add_argument("events", help="event CSV file, or folder of them")
    from_csv_parser.add_argument("users", help="user CSV file, or folder of them")
    from_csv_parser.add_argument("out_dir")
    from_csv_parser.set_defaults(action=_run_from_csv)

    watch_csv_parser = subparsers.add_parser(
        "watch-csv",
        parents=[common_parser],
        help="import the event CSV files that are new in a folder",
    )
    watch_csv_parser.add_argument("inbox")
    watch_csv_parser.add_argument("out_dir")
    watch_csv_parser.add_argument(
        "--interval", help='keep watching at this pace, such as "1 minute"'
    )
    watch_csv_parser.set_defaults(action=_watch_csv)

    show_parser = subparsers.add_parser(
        "show", parents=[common_parser], help="print or export a stored table"
    )
    show_parser.add_argument("out_dir")
    show_parser.add_argument("table")
    show_parser.set_defaults(action=_read_stored_table)
    return parser
