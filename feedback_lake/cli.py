"""Command-line interface: `python -m feedback_lake <job> --option value ...`.

Each job's options are derived from its function signature, and its report is printed as JSON.
"""

import argparse
import inspect
import sys
import typing
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedback_lake.errors import LakeError
from feedback_lake.jobs import (
    checkpoint_run,
    gold,
    incremental,
    landing,
    metadata_subset,
    raw_to_risk,
    releases,
    reports,
    samples,
    scoring,
    silver,
    training,
    training_sets,
    transform,
)
from feedback_lake.session import build_session
from feedback_lake.sources.storage import to_json
from feedback_lake.streaming import entry_points as streams

JOBS = (
    samples.head_sample,
    samples.segment_sample,
    metadata_subset.metadata_subset,
    landing.land_bronze,
    landing.audit_files,
    silver.bronze_to_silver,
    silver.register_silver,
    silver.check_silver,
    transform.transform_reviews,
    reports.export_analysis,
    gold.silver_to_gold,
    gold.check_gold,
    training.check_splits,
    training.train_low_rating,
    training.train_star_rating,
    releases.release_model,
    releases.roll_back_model,
    scoring.score_reviews,
    reports.export_product_risk,
    checkpoint_run.checkpoint_run,
    checkpoint_run.gather_evidence,
    raw_to_risk.raw_to_risk,
    incremental.merge_reviews,
    incremental.merge_products,
    incremental.refresh_product_monthly,
    incremental.refresh_lake,
    incremental.compact_table,
    training_sets.version_training_set,
    training_sets.restore_training_set,
    streams.stream_ingest,
    streams.stream_gate,
    streams.stream_monthly,
    streams.stream_follow_up,
    streams.stream_alerts,
    streams.stream_bursts,
    streams.stream_monitor,
)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if arg_type is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=arg_type, required=True)
    else:
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help="default: %(default)s"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="feedback-lake", description="Run a review-lake job."
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit status: 0 on success, 1 if a check failed."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    spark = SparkSession.getActiveSession() or build_session(master)
    try:
        sys.stdout.write(to_json(job(spark, **options)))
    except LakeError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
