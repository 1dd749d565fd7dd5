"""The command line: keep a warehouse up to date, query it, follow a stream, or run any job by name."""

import argparse
import inspect
import json
from collections.abc import Sequence
from dataclasses import asdict, fields

from pyspark.sql import DataFrame, SparkSession

from clickloom.catalog import (
    STREAMING_JOBS,
    discover_jobs,
    accepts_output_dir,
    bind_account_keys,
)
from clickloom.config import SITE_TIME_ZONE, AccountKeys
from clickloom.plans.environment import (
    account_keys_from_environment,
    run_from_environment,
    get_env_setting,
)
from clickloom.plans.warehouse import FLAT_TABLE, Warehouse
from clickloom.session import build_session
from clickloom.sources.scratch import release_scratch
from clickloom.sources.shards import read_export, resolve_run_day
from clickloom.sources.tables import Output
from clickloom.streaming.feeds import read_landing, run_available_now


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session, then clean up intermediate results."""
    arguments = parse_args(argv)
    if arguments.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name}: {inspect.getdoc(job)}")
        return
    spark = build_session(arguments.master)
    try:
        arguments.action(spark, arguments)
    finally:
        release_scratch(spark)
        spark.stop()


def parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse the command line. The result's `action` is the handler, called as `action(spark, arguments)`."""
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="the folder of the published tables"
    )
    warehouse_parser.add_argument(
        "--flat-table",
        default=get_env_setting("flat_table", FLAT_TABLE),
        help="the flat table's name",
    )
    site_parser = argparse.ArgumentParser(add_help=False)
    for name, key in asdict(account_keys_from_environment()).items():
        site_parser.add_argument(
            f"--{name.replace('_', '-')}-key",
            dest=name,
            default=key,
            help=f"the parameter for {name}",
        )
    export_parser = argparse.ArgumentParser(
        add_help=False, parents=[warehouse_parser, site_parser]
    )
    export_parser.add_argument(
        "--export",
        required=True,
        help="the nested export: a table, or a path with {day} in it",
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, show the first rows",
    )

    parser = argparse.ArgumentParser(prog="clickloom", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name the jobs and say what each does.")

    def add_command(
        name: str, action, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__
        )
        command_parser.set_defaults(action=action)
        return command_parser

    daily_parser = add_command("daily", _run_daily, export_parser)
    daily_parser.add_argument(
        "--run-date", help="the shard as YYYYMMDD; yesterday by default"
    )
    daily_parser.add_argument(
        "--time-zone", default=SITE_TIME_ZONE, help="where it has to be yesterday"
    )
    daily_parser.add_argument(
        "--strict",
        action="store_true",
        help="refuse a shard that has an unreadable event date",
    )
    add_command("scheduled", _run_scheduled)
    add_command("catch-up", _run_backfill, export_parser)
    add_command("superseded", _list_superseded, warehouse_parser)
    add_command("sql", _run_sql, warehouse_parser, output_parser).add_argument(
        "statement"
    )
    stream_parser = add_command("stream", _stream, site_parser)
    stream_parser.add_argument("table", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "--landing", required=True, help="the folder in which Parquet files land"
    )
    stream_parser.add_argument(
        "--tables",
        required=True,
        help="the folder for the stream's tables and checkpoint",
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '15 minutes'"
    )
    run_parser = add_command("run", _run, output_parser, site_parser)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    run_parser.add_argument(
        "--tables", help="the folder in which to keep the tables that the job writes"
    )

    arguments = parser.parse_args(argv)
    if (
        arguments.command == "run"
        and arguments.tables
        and not accepts_output_dir(discover_jobs()[arguments.job])
    ):
        parser.error(f"{arguments.job} keeps no tables; use --output for its result")
    return arguments


def _run_daily(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load one shard and publish the fact, both marts and the company dimension."""
    day = resolve_run_day(arguments.run_date, zone=arguments.time_zone)
    report = _open_warehouse_for_load(spark, arguments).run_day(
        arguments.export, day, strict=arguments.strict
    )
    print(json.dumps(asdict(report)))


def _run_scheduled(spark: SparkSession, _arguments: argparse.Namespace) -> None:
    """Run the daily job as the CLICKLOOM_ environment variables describe it."""
    print(json.dumps(asdict(run_from_environment(spark))))


def _run_backfill(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load every shard that the warehouse lacks and publish all tables."""
    warehouse = _open_warehouse_for_load(spark, arguments)
    changed = warehouse.catch_up(
        read_export(spark, arguments.export, skip=warehouse.flat.days())
    )
    print(json.dumps({"changed": changed}))


def _list_superseded(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Name the folders of the warehouse that no current table uses."""
    for path in Warehouse(
        spark, arguments.warehouse, flat_table=arguments.flat_table
    ).superseded():
        print(path)


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Query the tables of the warehouse with Spark SQL."""
    Warehouse(
        spark, arguments.warehouse, flat_table=arguments.flat_table
    ).create_views()
    _write_or_show(spark.sql(arguments.statement), arguments.output)


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Take the files that have landed into a table, each exactly once."""
    job, schema = STREAMING_JOBS[arguments.table]
    job = bind_account_keys(job, _build_account_keys(arguments))
    writer = job(
        read_landing(spark, arguments.landing, schema), Output(spark, arguments.tables)
    )
    if arguments.every:
        writer.trigger(processingTime=arguments.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run one job on a folder of input tables."""
    options = {"output_dir": arguments.tables} if arguments.tables else {}
    job = bind_account_keys(
        discover_jobs()[arguments.job], _build_account_keys(arguments)
    )
    _write_or_show(job(spark, arguments.data, **options), arguments.output)


def _build_account_keys(arguments: argparse.Namespace) -> AccountKeys:
    return AccountKeys(
        *(getattr(arguments, field.name) for field in fields(AccountKeys))
    )


def _open_warehouse_for_load(
    spark: SparkSession, arguments: argparse.Namespace
) -> Warehouse:
    return Warehouse(
        spark, arguments.warehouse, _build_account_keys(arguments), arguments.flat_table
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)
