"""Run the consumer or any single job from the command line."""

import argparse
import inspect
import json
from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from tellerline.jobs import discover_jobs
from tellerline.ledger.relational import RelationalBooks
from tellerline.session import build_session
from tellerline.settings import FraudSettings
from tellerline.sources.database import Database
from tellerline.sources.message_streams import file_stream, kafka_stream
from tellerline.streaming.consumer import start_consumer
from tellerline.streaming.runner import BATCH_LENGTH


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.job]
    options = {
        "output": arguments.output,
        "as_of": arguments.as_of,
        "settings": _build_fraud_settings(arguments),
    }
    job_kwargs = {name: value for name, value in options.items() if value is not None}
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{arguments.job} takes no {' or '.join(sorted(unsupported))}")
    result = job(build_session(), arguments.tables, **job_kwargs)
    if arguments.result:
        result.write.parquet(arguments.result)
    else:
        result.show()


def _consume(arguments: argparse.Namespace) -> None:
    spark = build_session()
    if arguments.kafka:
        stream_df = kafka_stream(spark, *arguments.kafka)
    else:
        stream_df = file_stream(spark, arguments.files, arguments.file_format)
    trigger_interval = None if arguments.once else arguments.batch_length
    settings = _build_fraud_settings(arguments) or FraudSettings()
    source = (
        _connect_database(spark, arguments) if arguments.database else arguments.tables
    )
    start_consumer(
        stream_df, source, arguments.output, trigger_interval, settings
    ).awaitTermination()


def _create_database(arguments: argparse.Namespace) -> None:
    RelationalBooks(_connect_database(build_session(), arguments)).create_tables(
        arguments.tables
    )


def _connect_database(spark: SparkSession, arguments: argparse.Namespace) -> Database:
    """Connect and fail fast if unreachable, since a mistyped URL would look like an outage and park every message."""
    properties = (
        json.loads(arguments.jdbc_options.read_text()) if arguments.jdbc_options else {}
    )
    database = Database(
        spark, arguments.database, properties, text_type=arguments.text_type
    )
    if not database.answers():
        raise SystemExit("the database does not answer")
    return database


def _build_fraud_settings(arguments: argparse.Namespace) -> FraudSettings | None:
    options = {
        field.name: getattr(arguments, field.name) for field in fields(FraudSettings)
    }
    overrides = {name: value for name, value in options.items() if value is not None}
    return FraudSettings(**overrides) if overrides else None


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    fraud_group = common_parser.add_argument_group("fraud settings")
    for field in fields(FraudSettings):
        option = "--" + field.name.replace("_", "-")
        fraud_group.add_argument(
            option, type=float, metavar="X", help=f"default {field.default}"
        )
    jdbc_parser = argparse.ArgumentParser(add_help=False)
    jdbc_parser.add_argument(
        "--jdbc-options",
        type=Path,
        help="JSON file with the user, password and other options",
    )
    jdbc_parser.add_argument(
        "--text-type", default="TEXT", help="the database's type for text of any length"
    )
    tables_kwargs = {
        "help": "folder with <table>.parquet for each of the bank's tables"
    }
    database_kwargs = {
        "metavar": "URL",
        "help": "JDBC URL of the database that holds the bank's tables",
    }

    parser = argparse.ArgumentParser("tellerline", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="name all jobs").set_defaults(command=_list_jobs)

    run = commands.add_parser(
        "run", parents=[common_parser], help="run one job to its end"
    )
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument("--tables", required=True, **tables_kwargs)
    run.add_argument(
        "--result",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    run.add_argument("--output", help="folder of the tables that the job maintains")
    run.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="instant of a point-in-time report, in UTC",
    )
    run.set_defaults(command=_run_job)

    create = commands.add_parser(
        "create-database",
        parents=[jdbc_parser],
        help="copy the tables to an empty database",
    )
    create.add_argument("--tables", required=True, **tables_kwargs)
    create.add_argument("--database", required=True, **database_kwargs)
    create.set_defaults(command=_create_database)

    consume = commands.add_parser(
        "consume",
        parents=[common_parser, jdbc_parser],
        help="run the always-on consumer",
    )
    ledger_group = consume.add_mutually_exclusive_group(required=True)
    ledger_group.add_argument("--tables", **tables_kwargs)
    ledger_group.add_argument("--database", **database_kwargs)
    source_group = consume.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--files", help="folder or glob in which files of deliveries appear"
    )
    source_group.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"))
    consume.add_argument("--file-format", default="parquet")
    consume.add_argument(
        "--output", required=True, help="folder of the books and the saved position"
    )
    consume.add_argument("--batch-length", default=BATCH_LENGTH)
    consume.add_argument(
        "--once", action="store_true", help="stop after what has arrived so far"
    )
    consume.set_defaults(command=_consume)
    return parser
