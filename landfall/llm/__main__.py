"""Run a corpus job on a directory of tables: ``python -m landfall.llm JOB --data FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from landfall.llm import jobs
from landfall.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either write its result to Parquet or show the first rows."""
    parser = argparse.ArgumentParser(
        "landfall.llm",
        epilog="\n".join(f"{name:<23}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument(
        "--data", required=True, help="a folder of tables named <table>.parquet"
    )
    parser.add_argument("--out", help="a new Parquet dataset for the result")
    args = parser.parse_args(argv)
    result = JOBS[args.job](
        SparkSession.getActiveSession() or build_session(), args.data
    )
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
