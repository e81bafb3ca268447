"""Command-line interface: ``python -m tillroll.llm JOB DATA_DIR OUT_DIR``."""

import argparse
import inspect

from tillroll.llm import jobs
from tillroll.session import build_session
from tillroll.sources.outputs import OutputFolder


def main() -> None:
    """Run one corpus job and write its result under the job's name."""
    parser = argparse.ArgumentParser(
        prog="tillroll.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__:
            subparser = subparsers.add_parser(
                name, help=inspect.getdoc(job).replace("%", "%%")
            )
            subparser.set_defaults(job=job)
            subparser.add_argument("data_dir", help="folder of the input tables")
            subparser.add_argument("out_dir", help="folder for the result")
    options = parser.parse_args()
    with build_session() as spark:
        OutputFolder(spark, options.out_dir).write(
            options.job.__name__, options.job(spark, options.data_dir)
        )


if __name__ == "__main__":
    main()
