"""Run a corpus job on a data directory and write the result as Parquet."""

from argparse import ArgumentParser

from tillstar.llm.jobs import JOBS
from tillstar.operators.sizes import tune_shuffle_partitions
from tillstar.session import build_session
from tillstar.storage import files


def main() -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = ArgumentParser(prog="tillstar.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    options = parser.parse_args()
    spark = build_session(options.master)
    tune_shuffle_partitions(spark, files.total_size(spark, options.data_dir))
    jobs[options.job](spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
