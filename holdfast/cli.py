"""Command-line interface. See `python -m holdfast --help`."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from holdfast.catalog import JOBS
from holdfast.contract import SchemaError
from holdfast.operators.quality import QualityGateError
from holdfast.operators.scoring import ModelUnavailable
from holdfast.plans.training.jobs import ApprovalRequired
from holdfast.plans.workflow.stages import (
    REBUILD_STAGES,
    RESCORE_STAGES,
    UnknownStage,
    run_stages,
)
from holdfast.session import build_session
from holdfast.sources.files import load_deliveries
from holdfast.sources.tables import read_table
from holdfast.sources.warehouse import MissingTable, Warehouse

# Errors with self-explanatory messages, reported without a stack trace.
EXPECTED_ERRORS = (
    ApprovalRequired,
    MissingTable,
    ModelUnavailable,
    QualityGateError,
    SchemaError,
    UnknownStage,
)


def _option(text: str) -> tuple[str, Any]:
    """Parse NAME=VALUE, decoding the value as JSON and falling back to a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, metavar="DIR", help="the folder of input tables"
    )
    common_parser.add_argument(
        "--master", help="the Spark master; leave out under spark-submit"
    )
    common_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )

    parser = argparse.ArgumentParser(
        prog="holdfast", description="Customer-churn jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--out",
        metavar="DIR",
        help="the warehouse; the result is kept there as results/JOB",
    )
    run_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep a streaming job running, such as '1 minute'",
    )
    run_parser.add_argument(
        "--set",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job's option",
    )

    stages_parser = subparsers.add_parser(
        "stages",
        parents=[common_parser],
        help="run the workflow, or some of its stages",
    )
    stages_parser.add_argument(
        "names",
        nargs="*",
        metavar="STAGE",
        help=", ".join(stage.__name__ for stage in REBUILD_STAGES),
    )
    stages_parser.add_argument(
        "--out", required=True, metavar="DIR", help="the warehouse"
    )
    stages_parser.add_argument(
        "--exported-model",
        action="store_true",
        help="score with model_terms; train nothing",
    )

    load_parser = subparsers.add_parser(
        "load",
        parents=[common_parser],
        help="add a folder's CSV files to extract_files",
    )
    load_parser.add_argument("folder")
    return parser


def _accepts_option(job_name: str, option: str) -> bool:
    return option in inspect.signature(JOBS[job_name]).parameters


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    options = {
        name: getattr(arguments, name)
        for name in ("out", "every")
        if _accepts_option(arguments.job, name)
    }
    result_df = JOBS[arguments.job](
        spark, arguments.data, **options | dict(arguments.set)
    )
    return (
        Warehouse(spark, arguments.out).publish(f"results/{arguments.job}", result_df)
        if arguments.out
        else result_df
    )


def _run_stages(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    workflow = RESCORE_STAGES if arguments.exported_model else REBUILD_STAGES
    return run_stages(
        spark, arguments.data, arguments.out, arguments.names, workflow
    ).orderBy("call_no", "stage_no")


def _load(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    load_deliveries(spark, arguments.folder, arguments.data)
    return read_table(spark, arguments.data, "extract_files").drop("csv_text")


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, job in JOBS.items():
            print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")
        return

    if (
        arguments.command == "run"
        and arguments.every
        and not _accepts_option(arguments.job, "every")
    ):
        parser.error(
            f"--every applies to streaming jobs, and {arguments.job} isn't one"
        )
    if arguments.command == "run" and (
        unknown := [
            n for n, _ in arguments.set if not _accepts_option(arguments.job, n)
        ]
    ):
        parser.error(f"{arguments.job} has no options {unknown}")

    handler = {"run": _run_job, "stages": _run_stages, "load": _load}[arguments.command]
    try:
        handler(build_session(arguments.master), arguments).show(
            arguments.show, truncate=40
        )
    except EXPECTED_ERRORS as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.exit(
            1,
            f"{parser.prog}: there is no input at {error.getMessageParameters()['path']}\n",
        )
