"""Run one of the text reports on a folder of Parquet tables, and write its result to a new Parquet folder."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from featureworks.llm.queries import REPORTS
from featureworks.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected report."""
    reports = {report.__name__.replace("_", "-"): report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="python -m featureworks.llm", description=__doc__
    )
    parser.add_argument("report", choices=reports)
    parser.add_argument(
        "--data", required=True, help="the folder that holds <table>.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder, on storage that all executors reach",
    )
    args = parser.parse_args(argv)
    spark = spark or build_session(f"featureworks {args.report}")
    reports[args.report](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
