"""Command-line interface for full ETL runs, single jobs, streams and warehouse SQL queries."""

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import total
from tillstar.operators.sizes import tune_shuffle_partitions
from tillstar.plans.catalog import register_views
from tillstar.plans.full_run import run_etl
from tillstar.plans.settings import RunSettings
from tillstar.session import build_session
from tillstar.storage import files
from tillstar.storage.tables import Load
from tillstar.streaming.runner import StreamSettings
from tillstar.warehouse.loader import DataError
from tillstar.warehouse.maintenance import recover_lines
from tillstar.warehouse.star import Warehouse, is_warehouse

BATCH_PACKAGES = (
    "plans",
    "sources",
    "sinks",
    "quality",
    "staging",
    "normalized",
    "warehouse",
    "reports",
    "models",
)

# Returns a session tuned to a directory's data size. Spark starts only after argument validation.
SessionFactory = Callable[[str | None], SparkSession]


class UsageError(Exception):
    pass


def find_jobs(*packages: str) -> dict[str, Callable]:
    """Return the public functions of each package's `jobs` module, keyed by name."""
    modules = (import_module(f"tillstar.{package}.jobs") for package in packages)
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)

    def get_session(data_dir: str | None) -> SparkSession:
        session = spark or build_session(options.master)
        if data_dir:
            tune_shuffle_partitions(session, files.total_size(session, data_dir))
        return session

    try:
        return options.command(options, get_session)
    except UsageError as error:
        parser.error(str(error))


def _list(options: Namespace, session: SessionFactory) -> int:
    for command, packages in (("job", BATCH_PACKAGES), ("stream", ["streaming"])):
        for name, job in find_jobs(*packages).items():
            print(f"{command} {name}: {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run(options: Namespace, session: SessionFactory) -> int:
    try:
        settings = RunSettings.from_json(
            os.path.expandvars(options.settings.read_text("utf-8"))
        )
        load = Load(options.name) if options.name else Load()
    except (OSError, TypeError, ValueError) as error:
        raise UsageError(error) from error
    try:
        result = run_etl(session(settings.csv_folder), settings, load)
    except DataError as error:
        print(error)
        error.offending.show(truncate=False)
        return 1
    for source in result.sources.values():
        source.report.show(options.rows, truncate=False)
    result.summary.show()
    result.inventory().show()
    return 1 if result.lacks_input() else 0


def _job(options: Namespace, session: SessionFactory) -> int:
    job_kwargs = {"target": options.target} if options.target else {}
    job = _resolve_job(BATCH_PACKAGES, options.name, options.data_dir, **job_kwargs)
    return _output_result(
        job(session(options.data_dir), options.data_dir, **job_kwargs), options
    )


def _sql(options: Namespace, session: SessionFactory) -> int:
    spark = _open_warehouse(options, session).spark
    register_views(spark, options.target)
    return _output_result(spark.sql(options.query), options)


def _recover(options: Namespace, session: SessionFactory) -> int:
    recovered_df = recover_lines(_open_warehouse(options, session), Load())
    recovered_df.agg(
        F.count("*").alias("lines"), total("total_price").alias("revenue")
    ).show()
    return 0


def _open_warehouse(options: Namespace, session: SessionFactory) -> Warehouse:
    spark = session(options.target)
    if not is_warehouse(spark, options.target):
        raise UsageError(f"nothing has been loaded into {options.target}")
    return Warehouse(spark, options.target)


def _output_result(result_df: DataFrame, options: Namespace) -> int:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)
    return 0


def _stream(options: Namespace, session: SessionFactory) -> int:
    checkpoint_dir = files.join(options.target, "checkpoints", options.name)
    job_args = (
        options.target,
        StreamSettings(checkpoint_dir, options.interval),
        *options.inbox,
    )
    _resolve_job(["streaming"], options.name, *job_args)(
        session(None), *job_args
    ).awaitTermination()
    return 0


def _resolve_job(
    packages: Sequence[str], name: str, *args: object, **kwargs: object
) -> Callable:
    """Look up a job by name and check that it accepts a session followed by the given arguments."""
    job = find_jobs(*packages).get(name)
    if job is None:
        raise UsageError(f"nothing is called {name}; try `list`")
    try:
        inspect.signature(job).bind(None, *args, **kwargs)
    except TypeError as error:
        raise UsageError(f"{name}: {error}") from error
    return job


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillstar", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="name all jobs and streams").set_defaults(
        command=_list
    )

    run_parser = subparsers.add_parser(
        "run", help="load all sources into the warehouse"
    )
    run_parser.set_defaults(command=_run)
    run_parser.add_argument(
        "settings", type=Path, help="JSON file; $NAME stands for that variable"
    )
    run_parser.add_argument(
        "--name", help="of this delivery; give it again to resume a stopped run"
    )

    job_parser = subparsers.add_parser("job", help="run one job")
    job_parser.set_defaults(command=_job)
    job_parser.add_argument("name")
    job_parser.add_argument(
        "data_dir", help="data folder, or for reports on the star a warehouse"
    )
    job_parser.add_argument("--target", help="folder for the tables that the job keeps")

    sql_parser = subparsers.add_parser(
        "sql", help="query a warehouse's tables; 'SHOW VIEWS' names them"
    )
    sql_parser.set_defaults(command=_sql)
    sql_parser.add_argument("target")
    sql_parser.add_argument("query")

    recover_parser = subparsers.add_parser(
        "recover", help="load the sales whose parts came in several runs"
    )
    recover_parser.set_defaults(command=_recover)
    recover_parser.add_argument("target")

    for subparser in (job_parser, sql_parser):
        subparser.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
    for subparser in (run_parser, job_parser, sql_parser):
        subparser.add_argument(
            "--rows", type=int, default=50, help="rows to show of a result"
        )

    stream_parser = subparsers.add_parser(
        "stream", help="follow folders in which Parquet files arrive"
    )
    stream_parser.set_defaults(command=_stream)
    stream_parser.add_argument("name")
    stream_parser.add_argument("inbox", nargs="+")
    stream_parser.add_argument(
        "--target", required=True, help="folder for its tables and its progress"
    )
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, stop once caught up"
    )
    return parser
