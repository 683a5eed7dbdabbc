"""Run one corpus job and write its result as a new Parquet table."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tradespan.llm.jobs import JOBS
from tradespan.workspace import Scratch


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job. The master and other Spark settings come from ``spark-submit`` or Spark's defaults."""
    parser = argparse.ArgumentParser(
        prog="python -m tradespan.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="name", metavar="JOB", required=True)
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0].replace("%", "%%")
        )
        job_parser.add_argument("source", help="a folder of <table>.parquet")
        job_parser.add_argument("result", help="a new folder for the result")
        if name == "token_file_index":
            job_parser.add_argument("output", help="a new folder for the token files")
    args = vars(parser.parse_args(argv))
    job = JOBS[args.pop("name")]
    result_path = args.pop("result")
    spark = (
        SparkSession.builder.appName("tradespan.llm")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    with Scratch(spark):
        job(spark, **args).write.parquet(result_path)


if __name__ == "__main__":
    main()
