"""End-to-end pipeline from raw transactions to customer scores, run as resumable stages."""

import hashlib
import logging
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscore.errors import MissingInputError
from tillscore.functions.scores import score_columns
from tillscore.models.base import MAX_TRAINING_ROWS
from tillscore.models.registry import ModelRegistry
from tillscore.models.tuning import GRID, Candidate
from tillscore.operators.rfm import RFM_COLUMNS
from tillscore.operators.splits import with_split
from tillscore.plans.features import run_feature_job
from tillscore.plans.labels import run_label_job
from tillscore.plans.training import REGISTRY, run_training_job
from tillscore.schema import CUSTOMER_ID_COL, LABEL_COL, PROBABILITY_COL
from tillscore.sources import commits, files
from tillscore.sources.csv_files import read_csv
from tillscore.sources.scratch import materialize, temporary_tables
from tillscore.sources.tables import (
    Source,
    compute_fingerprint,
    read_table,
    read_transactions,
)

STAGES = ("features", "labels", "training", "scores")

_BEST_MODEL_FILE = "winner.json"

logger = logging.getLogger(__name__)


def run_all_stages(
    spark: SparkSession,
    transactions: Source,
    output: str,
    only: str | None = None,
    grid: Sequence[Candidate] = GRID,
    max_training_rows: int = MAX_TRAINING_ROWS,
    time_layouts: Sequence[str] = (),
) -> list[str]:
    """Run the feature, label, training and scoring stages in order, skipping those that are up to date.

    Each stage commits under ``output/<stage>`` and records its lineage, so a change to its input data or settings
    reruns it and all downstream stages. ``only`` runs a single stage even if it is up to date. Returns the names of
    the stages that ran.
    """
    features_path, labels_path, training_path, _ = (
        f"{output}/{stage}" for stage in STAGES
    )
    settings = {
        "features": (
            compute_fingerprint(spark, transactions, "the transactions"),
            list(time_layouts),
        ),
        "training": (list(grid), max_training_rows),
    }
    digests = {
        stage: hashlib.sha256(repr(settings.get(stage)).encode()).hexdigest()[:16]
        for stage in STAGES
    }
    pending = get_pending_stages(spark, output, digests)
    if only is not None:
        if only not in STAGES:
            raise ValueError(
                f"Unknown stage {only!r}; the stages are {', '.join(STAGES)}"
            )
        if only in pending[1:]:
            raise MissingInputError(
                f"The {only} stage needs the {pending[0]} stage to finish at {output}"
            )
        pending = [only]

    def run_training_stage(path: str) -> None:
        # The run key is stable across retries of this commit, so an interrupted run is resumed rather than repeated.
        last_commit = commits.get_latest_commit(spark, training_path)
        run_key = f"{_get_upstream_version(spark, output, 'training')}{digests['training']}-{last_commit.number + 1 if last_commit else 0}"
        run = run_training_job(
            spark,
            labels_path,
            training_path,
            grid,
            max_training_rows=max_training_rows,
            run_key=run_key,
        )
        files.write_json(
            spark,
            f"{path}/{_BEST_MODEL_FILE}",
            {"run_id": run.run_id, "model_version": run.model_version},
        )

    get_transactions = cache(lambda: read_transactions(spark, transactions))
    stage_runners = {
        "features": lambda path: run_feature_job(
            spark, get_transactions(), path, time_layouts=time_layouts
        ),
        "labels": lambda path: run_label_job(
            spark, get_transactions(), features_path, path, time_layouts=time_layouts
        ),
        "training": run_training_stage,
        "scores": lambda path: _score_with_best_model(
            spark, labels_path, training_path
        ).write.parquet(path),
    }
    with temporary_tables(spark):
        for stage in pending:
            logger.info("Running the %s stage", stage)
            lineage = _get_upstream_version(spark, output, stage) + digests[stage]
            logger.info(
                "Stored at %s",
                commits.add(
                    spark, f"{output}/{stage}", stage_runners[stage], note=lineage
                ).folder,
            )
    return pending


def get_pending_stages(
    spark: SparkSession, output: str, digests: dict[str, str] | None = None
) -> list[str]:
    """Return the first stage that is missing or stale (its input or settings changed), and all downstream stages."""
    for index, stage in enumerate(STAGES):
        commit = commits.get_latest_commit(spark, f"{output}/{stage}")
        if not (
            commit
            and commit.note.startswith(
                _get_upstream_version(spark, output, stage)
                + (digests or {}).get(stage, "")
            )
        ):
            return list(STAGES[index:])
    return []


def load_scores(spark: SparkSession, output: str) -> DataFrame:
    """Load the scores of a completed pipeline run."""
    if pending := get_pending_stages(spark, output):
        raise MissingInputError(
            f"The run at {output} has not finished its {pending[0]} stage"
        )
    return read_table(spark, f"{output}/scores", "the scores")


def _get_upstream_version(spark: SparkSession, output: str, stage: str) -> str:
    """Return an identifier for the upstream stage's latest output, or an empty string for the first stage."""
    index = STAGES.index(stage)
    return (
        commits.get_latest_commit(spark, f"{output}/{STAGES[index - 1]}").names[-1]
        + "-"
        if index
        else ""
    )


def _score_with_best_model(
    spark: SparkSession, labels_path: str, training_path: str
) -> DataFrame:
    run = files.read_json(
        spark,
        f"{commits.resolve_data_path(spark, training_path)}/{_BEST_MODEL_FILE}",
        "the winning model",
    )
    best_model = (
        ModelRegistry(spark, f"{training_path}/{REGISTRY}")
        .load(run["model_version"])
        .model
    )
    scored = materialize(
        best_model.predict(read_csv(spark, labels_path)).select(
            CUSTOMER_ID_COL, *RFM_COLUMNS, LABEL_COL, PROBABILITY_COL
        )
    )
    unlabeled = scored.filter(F.col(LABEL_COL).isNull())
    return (
        with_split(scored)
        .unionByName(unlabeled, allowMissingColumns=True)
        .select(
            CUSTOMER_ID_COL,
            *RFM_COLUMNS,
            LABEL_COL,
            "is_test",
            F.lit(best_model.model_type).alias("model_type"),
            *score_columns(F.col(PROBABILITY_COL)),
        )
    )
