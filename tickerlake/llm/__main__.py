"""Command-line entry point: `python -m tickerlake.llm JOB DATA_DIR RESULT_DIR`."""

import argparse
import inspect
from collections.abc import Sequence

from tickerlake.llm import jobs
from tickerlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="tickerlake.llm", description="Run one corpus job."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if (
            job.__module__ == jobs.__name__
            and "data_dir" in inspect.signature(job).parameters
        ):
            subparser = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            subparser.set_defaults(job=job)
            subparser.add_argument("data_dir", help="the folder of input tables")
            subparser.add_argument("result_dir", help="a new folder for the result")
    args = parser.parse_args(argv)
    args.job(build_session(), args.data_dir).write.parquet(args.result_dir)


if __name__ == "__main__":
    main()
