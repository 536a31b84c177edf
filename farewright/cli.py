"""Command-line interface. See ``python -m farewright --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farewright.catalog import get_all_jobs, get_job_summary
from farewright.plans.ingestion.deliveries import DeliveredQuotes
from farewright.plans.modelling.presets import GRID_SETTINGS, MODELS, StudyConfig
from farewright.plans.modelling.studies import run_study
from farewright.plans.serving.batch import score_feed, train_model
from farewright.session import build_session
from farewright.sources.text_lines import read_lines
from farewright.sources.versions import publish_table
from farewright.streaming.runner import TriggerConfig


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job on the tables in a data folder."""
    job = get_all_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    options = {}
    if args.every:
        if "pace" not in job_params:
            raise SystemExit(
                f"--every applies to streams, and {args.job} is a batch job"
            )
        options["pace"] = TriggerConfig(interval=args.every)
    if "output_dir" in job_params:
        return job(spark, args.data, output_dir=args.output, **options)
    result = job(spark, args.data)
    return publish_table(result, args.output) if args.output else result


def _run_study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run an end-to-end fare study on quote CSV files, showing sample input and scored rows."""
    provided_args = {
        name: value for name, value in vars(args).items() if value is not None
    }
    grid = {
        name: provided_args[name] for name in GRID_SETTINGS if name in provided_args
    }
    overrides = {
        name: provided_args[name] for name in _STUDY_OPTIONS if name in provided_args
    }
    config = StudyConfig.of(args.family, grid=grid or None, **overrides)
    return run_study(spark, config, args.input, args.output, args.separator).summary


def _load_deliveries(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load new files from a delivery folder, parsing each with its own header."""
    deliveries = DeliveredQuotes(spark, args.output)
    deliveries.load(read_lines(spark, args.input))
    return deliveries.quotes()


def _train_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a model on the quote history and save it."""
    print(train_model(spark, args.data, args.model, MODELS[args.family]))


def _score_quotes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score the quote feed with a saved model."""
    return score_feed(spark, args.data, args.model, args.output)


_PATH_ARG_HELP = {
    "data": "folder of the input tables",
    "input": "a CSV file or a folder of them",
    "model": "folder of the saved model",
    "output": "folder to write to",
}

_STUDY_OPTIONS = {
    "features": {"nargs": "+", "metavar": "COLUMN", "help": "what the models read"},
    "train_share": {"type": float, "help": "part of the rows to train on"},
    "fit_share": {
        "type": float,
        "help": "part of the training rows that the hold-out fits on",
    },
    "folds": {"type": int, "help": "number of cross-validation folds"},
}


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="farewright", description="Airfare modelling on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the jobs that 'run' knows.")

    def add_command(
        name: str, action: object, *path_args: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for path_arg in path_args:
            command.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        command.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        return command

    run = add_command("run", _run_job, "data")
    run.add_argument(
        "job", choices=get_all_jobs(), metavar="job", help="a name given by 'list'"
    )
    run.add_argument("--output", help=_PATH_ARG_HELP["output"])
    run.add_argument(
        "--every", metavar="INTERVAL", help="keep a stream running, e.g. '1 minute'"
    )

    study = add_command("study", _run_study, "input", "output")
    study.add_argument("family", choices=MODELS)
    study.add_argument("--separator", default=",", help="the character between fields")
    for name, options in _STUDY_OPTIONS.items():
        study.add_argument(_to_cli_flag(name), **options)
    for name in GRID_SETTINGS:
        study.add_argument(
            _to_cli_flag(name), type=int, nargs="+", metavar="N", help="values to try"
        )

    add_command("load", _load_deliveries, "input", "output")
    add_command("train", _train_model, "data", "model").add_argument(
        "family", choices=MODELS
    )
    add_command("score", _score_quotes, "data", "model", "output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in get_all_jobs().items():
            print(f"{name:30}{get_job_summary(job)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("farewright").setLevel(logging.INFO)
    result = args.action(build_session(args.local), args)
    if result is not None and args.show:
        result.show(args.show)
