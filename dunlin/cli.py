"""Command-line interface: `dunlin <job> --input <folder> --output <folder>`."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from dunlin import plans, streaming
from dunlin.errors import InputError
from dunlin.models.settings import FULL_BUDGET, QUICK_BUDGET, TrainingBudget
from dunlin.session import build_session
from dunlin.sources.storage import Location
from dunlin.streaming.runner import TriggerConfig

JOBS: dict[str, Callable] = {
    name: getattr(package, name)
    for package in (plans, streaming)
    for name in package.__all__
}


def parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


# Maps each job parameter to its CLI flag and argparse keyword arguments.
OPTIONS = {
    "model_dir": ("--model", {"help": "folder of the saved model"}),
    "profile_table": ("--profile", {"help": "the stored customer profile"}),
    "cutoffs": (
        "--cutoffs",
        {
            "type": date.fromisoformat,
            "nargs": "+",
            "help": "rebuild only these snapshots",
        },
    ),
    "keywords": ("--keywords", {"nargs": "+", "help": "the words to look for"}),
    "limit": ("--limit", {"type": int, "help": "the calls allowed within the span"}),
    "within": ("--hours", {"type": parse_hours, "help": "the length of the span"}),
    "spend": ("--spend", {"type": float, "help": "the money available for actions"}),
    "seed": ("--seed", {"type": int, "help": "the seed of the shuffle"}),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return the exit code: 0 on success, 1 on invalid input."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("dunlin").setLevel(logging.INFO)
    spark = build_session(f"dunlin {args.job}", dict(args.conf))
    try:
        _run_job(spark, args)
    except InputError as error:
        print(f"dunlin: {error}", file=sys.stderr)
        return 1
    return 0


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    parameters = inspect.signature(job).parameters
    options = {name: value for name, value in vars(args).items() if value is not None}

    def apply_overrides(
        defaults: TrainingBudget | TriggerConfig,
    ) -> TrainingBudget | TriggerConfig:
        return replace(
            defaults,
            **{
                field.name: options[field.name]
                for field in fields(defaults)
                if field.name in options
            },
        )

    options |= {
        "budget": apply_overrides(
            QUICK_BUDGET if options.get("quick") else FULL_BUDGET
        ),
        "pace": apply_overrides(TriggerConfig()),
    }
    result = job(
        spark, **{name: value for name, value in options.items() if name in parameters}
    )
    if isinstance(result, DataFrame):
        if "output_dir" not in parameters:
            result = (Location(spark, args.output_dir) / args.job).write_table(result)
        if args.show:
            result.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dunlin", description="Borrower profiles and recovery scoring on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description),
            inspect.signature(job),
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, signature: inspect.Signature) -> None:
    parser.add_argument(
        "--input", dest="data_dir", required=True, help="folder of the input tables"
    )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output", dest="output_dir", required=True, help="folder for the results"
        )
        parser.add_argument(
            "--show",
            type=int,
            metavar="ROWS",
            help="print this many rows of the result",
        )
    parser.add_argument(
        "--conf",
        type=parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    for name, (option, kwargs) in OPTIONS.items():
        if name in signature.parameters:
            required = signature.parameters[name].default is inspect.Parameter.empty
            parser.add_argument(option, dest=name, required=required, **kwargs)
    if "budget" in signature.parameters:
        budget_group = parser.add_argument_group("training budget")
        budget_group.add_argument(
            "--quick",
            action="store_true",
            help="start from the quick budget, not the full one",
        )
        for field in fields(TrainingBudget):
            help_text = (
                f"full {field.default}, quick {getattr(QUICK_BUDGET, field.name)}"
            )
            budget_group.add_argument(
                f"--{field.name.replace('_', '-')}",
                type=int,
                metavar="N",
                help=help_text,
            )
    if "pace" in signature.parameters:
        parser.add_argument(
            "--files-per-batch",
            type=int,
            metavar="N",
            help="files of each table in a micro-batch",
        )
        parser.add_argument(
            "--poll-interval",
            help='keep running and look for files this often, such as "1 minute"',
        )
