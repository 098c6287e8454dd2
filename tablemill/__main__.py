"""Run one job on a file or folder: ``python -m tablemill <job> <path> --out <folder>``."""

import argparse
import json
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tablemill.plans import jobs
from tablemill.plans.service import JobService


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job and print its result table and summary. Return 1 on invalid input."""
    args = vars(_build_parser().parse_args(argv))
    job_type, path, file_format, output_dir, nodes = (
        args.pop(name) for name in ("job_type", "path", "format", "out", "nodes")
    )
    builder = SparkSession.builder.appName("tablemill").config(
        "spark.ui.enabled", False
    )
    spark = builder.getOrCreate()
    try:
        result = JobService(spark, output_dir, nodes).submit_path(
            path, job_type(**args), file_format
        )
    except (AnalysisException, ValueError) as error:
        print(f"tablemill: {error}", file=sys.stderr)
        return 1
    result.table().show(n=1000, truncate=40)
    print(json.dumps(result.summary(), ensure_ascii=False, indent=2))
    print(f"Saved in {result.folder}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tablemill", description="Run one job on a data set."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(name: str, job_type: type[jobs.Job]) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job_type.__doc__.split("\n")[0].replace("%", "%%")
        )
        subparser.set_defaults(job_type=job_type)
        subparser.add_argument(
            "path", help="a csv, txt, json, pdf or parquet file or folder"
        )
        subparser.add_argument(
            "--out", required=True, help="the folder for results and statuses"
        )
        subparser.add_argument(
            "--format", help="the format, if the extension does not tell it"
        )
        subparser.add_argument(
            "--nodes", type=int, help="the cluster size to file the timing under"
        )
        return subparser

    add_command("statistics", jobs.StatisticsJob)
    kmeans = add_command("kmeans", jobs.KMeansJob)
    kmeans.add_argument("--columns", nargs="+")
    kmeans.add_argument("-k", type=int, default=jobs.DEFAULT_K)
    linear = add_command("linear", jobs.LinearRegressionJob)
    tree = add_command("tree", jobs.DecisionTreeJob)
    for regression in (linear, tree):
        regression.add_argument("--target", required=True)
        regression.add_argument("--features", nargs="+", required=True)
    tree.add_argument("--max-depth", type=int, default=jobs.DEFAULT_DEPTH)
    tree.add_argument(
        "--max-bins", type=int, help="try only this many quantiles per feature"
    )
    tree.add_argument(
        "--key", help="a column that decides the split, instead of chance"
    )
    add_command("itemsets", jobs.ItemsetsJob).add_argument(
        "--columns", nargs="+", required=True
    )
    return parser


if __name__ == "__main__":
    sys.exit(main())
