"""Command-line interface: ``python -m ogive list`` and ``python -m ogive run JOB DATA_DIR OUTPUT_DIR``."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ogive.plans import Job, get_all_jobs
from ogive.session import build_session
from ogive.sources.outputs import JobOutputs


def run_job(spark: SparkSession, job: Job, data_dir: str, output_dir: str) -> DataFrame:
    """Run a job and write its main output as ``result``, alongside any other outputs the job writes."""
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result = (
        job(spark, data_dir, output_dir) if accepts_output_dir else job(spark, data_dir)
    )
    return JobOutputs(spark, output_dir).write("result", result)


def main(
    arguments: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """List, describe or run the built-in jobs."""
    jobs = jobs or get_all_jobs()
    args = _parser(list(jobs)).parse_args(arguments)
    if args.command == "list":
        for name, job in sorted(jobs.items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "describe":
        print(inspect.getdoc(jobs[args.job]))
    else:
        logging.basicConfig(format="%(levelname)s %(message)s")
        logging.getLogger("ogive").setLevel(logging.INFO)
        result = run_job(
            build_session(args.master), jobs[args.job], args.data_dir, args.output_dir
        )
        result.show(args.show)


def _parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ogive", description=main.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and its purpose")
    describe_parser = subparsers.add_parser(
        "describe", help="say what a job does and stores"
    )
    run_parser = subparsers.add_parser("run", help="run a job and store its results")
    for subparser in (describe_parser, run_parser):
        subparser.add_argument("job", choices=job_names, metavar="job")
    run_parser.add_argument("data_dir", help="the folder of the input Parquet tables")
    run_parser.add_argument(
        "output_dir", help="the folder for the results; earlier versions in it are kept"
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    return parser


if __name__ == "__main__":
    main()
