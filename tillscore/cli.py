"""Command-line interface for the batch and streaming jobs."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillscore.errors import MissingInputError, TillscoreError
from tillscore.models.base import MAX_TRAINING_ROWS
from tillscore.models.registry import PRODUCTION, ModelRegistry
from tillscore.models.segments import SEGMENT_COUNT
from tillscore.operators.profiles import ProfileSpec
from tillscore.operators.selection import MIN_VARIANCE
from tillscore.plans import scoring
from tillscore.plans.bundle import run_bundle_training
from tillscore.plans.defaults import run_default_label_job
from tillscore.plans.end_to_end import STAGES, run_all_stages
from tillscore.plans.features import run_feature_job, run_profile_job
from tillscore.plans.ingest import run_ingest_job
from tillscore.plans.labels import run_label_job
from tillscore.plans.refresh import run_refresh_job
from tillscore.plans.training import run_training_job
from tillscore.schema import CUSTOMER_ID_COL
from tillscore.session import job_session, create_local_dataframe
from tillscore.sources.scratch import temporary_tables
from tillscore.sources.tables import read_table, read_transactions, write_table
from tillscore.streaming.base import ServingJob
from tillscore.streaming.customers import Rescorer, RfmTracker, StatisticsTracker
from tillscore.streaming.ingest import ExportLoader
from tillscore.streaming.serving import LookupResponder, RequestMonitor, RequestScorer

_PATH_HELP = {
    "exports": "a CSV export, or a folder of them",
    "transactions": "transactions, as Parquet or headed CSV",
    "deliveries": "new and corrected transactions, with delivery_id and received_at",
    "features": "the feature table, as Parquet or headed CSV",
    "labeled-features": "the labelled feature table, as Parquet or headed CSV",
    "requests": "a table of JSON requests, in a column named body",
    "lookups": "a table with a customer_id column",
    "repayments": "the repayment ledger, one row per instalment",
    "registry": "the model registry",
    "local-copy": "a stored model that serves if the registry has no production version",
    "landing": "the folder in which new files arrive",
    "output": "the folder to write",
}

# Maps each streaming job name to its class and the constructor inputs that follow the session and output directory.
_STREAMING_JOBS = {
    "exports": (ExportLoader, ()),
    "statistics": (StatisticsTracker, ()),
    "rfm": (RfmTracker, ("transactions",)),
    "rescore": (Rescorer, ("transactions", "registry")),
    "requests": (RequestScorer, ("registry",)),
    "monitor": (RequestMonitor, ("registry",)),
    "lookups": (LookupResponder, ("features", "registry")),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job. On a ``TillscoreError``, print a one-line message and return exit status 1."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillscore").setLevel(logging.INFO)
    try:
        with job_session() as spark, temporary_tables(spark):
            if args.pop("multi_line", False) and args["transactions"]:
                args["transactions"] = read_transactions(
                    spark, args["transactions"], multi_line=True
                )
            args.pop("run")(spark, **args)
    except TillscoreError as error:
        print(f"tillscore: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillscore", description="Credit-risk scoring from shop transactions."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *paths: str, optional: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        summary = handler.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for path in (*paths, *optional):
            subparser.add_argument(
                f"--{path}",
                required=path in paths,
                metavar="PATH",
                help=_PATH_HELP[path],
            )
        if "transactions" in (*paths, *optional):
            subparser.add_argument(
                "--multi-line",
                action="store_true",
                help="the CSV has line breaks inside quotes",
            )
        return subparser

    run_cmd = add_command("run", run_all_stages, "transactions", "output")
    run_cmd.add_argument(
        "--only",
        choices=STAGES,
        help="run this stage alone, even if it has finished before",
    )
    add_command("ingest", run_ingest_job, "exports", "output")
    features_cmd = add_command("features", run_feature_job, "transactions", "output")
    features_cmd.add_argument(
        "--min-variance",
        type=float,
        default=MIN_VARIANCE,
        help="drop features that vary less",
    )
    labels_cmd = add_command(
        "labels", run_label_job, "transactions", "features", "output"
    )
    labels_cmd.add_argument(
        "--snapshot",
        type=datetime.fromisoformat,
        help="the time that recency is measured to",
    )
    labels_cmd.add_argument(
        "--segments", type=int, default=SEGMENT_COUNT, help="the number of clusters"
    )
    labels_cmd.add_argument(
        "--strict-times", action="store_true", help="fail on an unreadable time"
    )
    labels_cmd.add_argument(
        "--fitted-on", metavar="PATH", help="reuse the segments of this labelled table"
    )
    train_cmd = add_command("train", run_training_job, "labeled-features", "output")
    train_cmd.add_argument(
        "--exclude", nargs="+", default=(), metavar="COLUMN", help="columns to withhold"
    )
    train_cmd.add_argument(
        "--select-by",
        choices=("roc_auc", "cv_score"),
        default="roc_auc",
        help="what picks the winner",
    )
    bundle_cmd = add_command(
        "train-bundle", run_bundle_training, "transactions", "registry"
    )
    for cmd in (run_cmd, train_cmd):
        cmd.add_argument(
            "--max-training-rows",
            type=int,
            default=MAX_TRAINING_ROWS,
            help="rows that trees grow on",
        )
    for cmd_with_times in (run_cmd, features_cmd, labels_cmd, bundle_cmd):
        cmd_with_times.add_argument(
            "--time-layouts",
            nargs="+",
            default=(),
            metavar="LAYOUT",
            help="such as %%d.%%m.%%Y",
        )
    profiles_cmd = add_command("profiles", run_profile_job, "transactions", "output")
    profiles_cmd.add_argument(
        "--spec",
        type=_read_spec,
        metavar="FILE",
        help="key, aggregates, popularity and favourites",
    )
    defaults_cmd = add_command(
        "defaults", run_default_label_job, "repayments", "output"
    )
    defaults_cmd.add_argument(
        "--reporting-time",
        type=datetime.fromisoformat,
        required=True,
        help="ignore what is later",
    )
    promote_cmd = add_command("promote", _promote, "registry")
    promote_cmd.add_argument("version", type=int)
    promote_cmd.add_argument("--stage", default=PRODUCTION)

    add_scoring_command = partial(add_command, optional=["local-copy"])
    add_scoring_command(
        "score", scoring.run_table_scoring, "features", "registry", "output"
    )
    add_scoring_command(
        "score-requests", scoring.run_request_scoring, "requests", "registry", "output"
    )
    score_txn_cmd = add_scoring_command(
        "score-transactions",
        scoring.run_transaction_scoring,
        "transactions",
        "registry",
        "output",
    )
    score_txn_cmd.add_argument(
        "--fitted-on",
        metavar="PATH",
        help="reuse the scaling and levels of this feature table",
    )
    add_command(
        "score-bundle", scoring.run_bundle_scoring, "transactions", "registry", "output"
    )
    add_scoring_command(
        "score-lookups", _store_lookups, "lookups", "features", "registry", "output"
    )
    add_scoring_command("show", _show_scores, "features", "registry").add_argument(
        "customer_ids", nargs="+"
    )
    add_command(
        "refresh", run_refresh_job, "deliveries", "output", optional=["transactions"]
    )

    stream_inputs = ["transactions", "features", "registry", "local-copy"]
    stream_cmd = add_command(
        "stream", _run_stream, "landing", "output", optional=stream_inputs
    )
    stream_cmd.add_argument("job", choices=_STREAMING_JOBS)
    stream_cmd.add_argument(
        "--interval", help='keep running, with a batch this often, such as "1 minute"'
    )
    stream_cmd.add_argument(
        "--switch-model",
        action="store_true",
        help="go on with the model that now serves",
    )
    return parser


def _read_spec(path: str) -> ProfileSpec:
    try:
        return ProfileSpec(**json.loads(Path(path).read_text()))
    except (OSError, TillscoreError) as error:
        raise argparse.ArgumentTypeError(error) from error


def _promote(spark: SparkSession, registry: str, version: int, stage: str) -> None:
    """Move a registered model version to a stage (production by default)."""
    ModelRegistry(spark, registry).set_stage(version, stage)


def _store_lookups(spark: SparkSession, output: str, **inputs: str | None) -> None:
    """Score a table of customer lookups and write one response per row."""
    write_table(scoring.run_lookups(spark, **inputs), output)


def _show_scores(
    spark: SparkSession,
    customer_ids: list[str],
    features: str,
    registry: str,
    local_copy: str | None,
) -> None:
    """Print the scores for the given customer IDs."""
    features_df = read_table(spark, features, "the feature table", [CUSTOMER_ID_COL])
    ids_df = create_local_dataframe(
        spark, [{"asked_for": raw_id} for raw_id in customer_ids], "asked_for string"
    )
    lookups_df = ids_df.withColumn(
        CUSTOMER_ID_COL,
        F.col("asked_for").try_cast(features_df.schema[CUSTOMER_ID_COL].dataType),
    )
    scoring.run_lookups(spark, lookups_df, features_df, registry, local_copy).drop(
        CUSTOMER_ID_COL
    ).show(len(customer_ids), False)


def _run_stream(
    spark: SparkSession,
    job: str,
    landing: str,
    output: str,
    interval: str | None,
    switch_model: bool,
    **paths: str | None,
) -> None:
    """Run a streaming job over the files in a landing directory, resuming from its checkpoint."""
    job_class, required_inputs = _STREAMING_JOBS[job]
    if missing := [f"--{name}" for name in required_inputs if paths[name] is None]:
        raise MissingInputError(f"The {job} stream needs {' and '.join(missing)}")
    loaders = {
        "transactions": lambda path: read_transactions(spark, path),
        "features": lambda path: read_table(
            spark, path, "the feature table", [CUSTOMER_ID_COL]
        ),
        "registry": lambda path: ModelRegistry(spark, path).load_serving(
            paths["local_copy"]
        ),
    }
    job_kwargs = (
        {"switch_model": switch_model} if issubclass(job_class, ServingJob) else {}
    )
    stream = job_class(
        spark,
        output,
        *(loaders[name](paths[name]) for name in required_inputs),
        **job_kwargs,
    )
    source_df = (
        stream.read_csv_feed(landing)
        if isinstance(stream, ExportLoader)
        else stream.read_feed(landing)
    )
    stream.start(source_df, interval).awaitTermination()
