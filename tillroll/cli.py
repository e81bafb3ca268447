"""Command-line interface: ``python -m tillroll JOB INPUT_DIR OUTPUT_DIR``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillroll import plans, streaming
from tillroll.operators.churn import DEFAULT_BOOSTING_PARAMS, Boosting
from tillroll.operators.cleaning import DEFAULT_RULES, CleaningRules
from tillroll.session import build_session
from tillroll.sources.outputs import OutputFolder
from tillroll.streaming.runner import Pace

Job = Callable[..., DataFrame]

# CLI options for each job parameter. An option named after its parameter takes its default from the job signature.
_OPTIONS = {
    "source": {
        "sales_dir": {
            "metavar": "DIR",
            "help": "output folder of clean_sales to start from, instead of cleaning",
        },
        "min_price": {
            "type": float,
            "default": DEFAULT_RULES.min_price,
            "help": "lowest price that is a sale",
        },
        "fence_multiplier": {
            "type": float,
            "default": DEFAULT_RULES.fence_multiplier,
            "help": "price cap, in IQRs",
        },
    },
    "pace": {
        "files_per_batch": {
            "type": int,
            "metavar": "N",
            "help": "limit on a micro-batch",
        },
        "poll_every": {
            "metavar": "INTERVAL",
            "help": 'keep running, e.g. "30 seconds"',
        },
    },
    "boosting": {
        "trees": {
            "type": int,
            "default": DEFAULT_BOOSTING_PARAMS.trees,
            "help": "size of the classifier",
        },
        "max_train_rows": {
            "type": int,
            "default": DEFAULT_BOOSTING_PARAMS.max_train_rows,
            "help": "sample size for a trial",
        },
    },
    "snapshot": {
        "snapshot": {
            "type": datetime.fromisoformat,
            "help": "moment at which to measure customers",
        }
    },
    "scores": {"scores": {"type": int, "help": "number of levels of each RFM score"}},
    "ks": {
        "ks": {
            "type": int,
            "nargs": "+",
            "metavar": "K",
            "help": "numbers of clusters to compare",
        }
    },
    "horizon": {"horizon": {"type": int, "help": "months to forecast"}},
    "anomaly_multiplier": {
        "anomaly_multiplier": {"type": float, "help": "limits of a normal day, in IQRs"}
    },
    "churn_days": {
        "churn_days": {
            "type": int,
            "help": "days of silence after which a customer has churned",
        }
    },
    "model_dir": {
        "model_dir": {
            "metavar": "DIR",
            "help": "saved churn model to score with, instead of training",
        }
    },
}


def _get_parameter_names(job: Job) -> list[str]:
    return list(inspect.signature(job).parameters)


def find_jobs() -> dict[str, Job]:
    """Return all jobs by name: public functions in ``plans`` and ``streaming`` whose first parameter is ``spark``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(import_module(module_info.name)).items():
                is_local_function = (
                    inspect.isfunction(member) and member.__module__ == module_info.name
                )
                is_public = "._" not in f"{module_info.name}.{name}"
                if (
                    is_local_function
                    and is_public
                    and _get_parameter_names(member)[:1] == ["spark"]
                ):
                    jobs[name] = member
    return jobs


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Retail customer analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in find_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        reads_csv = "csv_dir" in _get_parameter_names(job)
        subparser.add_argument(
            "input_dir",
            help=f"folder of the {'CSV exports' if reads_csv else 'input tables'}",
        )
        subparser.add_argument(
            "output_dir", help="folder for the job's tables, models and checkpoints"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=10,
            metavar="ROWS",
            help="rows of the result to print",
        )
        for parameter in inspect.signature(job).parameters.values():
            for option, option_kwargs in _OPTIONS.get(parameter.name, {}).items():
                default_kwargs = (
                    {"default": parameter.default} if option == parameter.name else {}
                )
                subparser.add_argument(
                    f"--{option.replace('_', '-')}", **option_kwargs, **default_kwargs
                )
    return parser


def _resolve_argument(parameter: str, options: argparse.Namespace) -> object:
    match parameter:
        case "source":
            rules = CleaningRules(options.min_price, options.fence_multiplier)
            return plans.Shop(options.input_dir, options.sales_dir, rules)
        case "data_dir" | "csv_dir":
            return options.input_dir
        case "out_dir":
            return options.output_dir
        case "pace":
            return Pace(options.files_per_batch, options.poll_every)
        case "boosting":
            return Boosting(trees=options.trees, max_train_rows=options.max_train_rows)
    return getattr(options, parameter)


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the selected job, writing its result under the job's name unless it writes its own output."""
    job = options.job
    result_df = job(
        spark,
        *[
            _resolve_argument(parameter, options)
            for parameter in _get_parameter_names(job)[1:]
        ],
    )
    if "out_dir" in _get_parameter_names(job):
        return result_df
    return OutputFolder(spark, options.output_dir).write(job.__name__, result_df)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the job and print the first rows of its result."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s", datefmt="%H:%M:%S")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    with build_session() as spark:
        result_df = run(spark, options)
        if options.show:
            result_df.show(
                options.show, truncate=40, vertical=len(result_df.columns) > 14
            )
