"""Model persistence: a versioned model registry, and standalone local copies used as a fallback.

The registry is a table with one row per version. ``weights`` lists the ordered input signature and, for a
logistic model, its coefficients. Tree ensemble and preprocessing artifacts are stored in the directory given by
``files``. That path is relative to the registry, so a registry can be moved.
"""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillscore.errors import MissingInputError, TillscoreError
from tillscore.models.base import Classifier
from tillscore.models.logistic import LogisticModel
from tillscore.models.trees import ENSEMBLE_CLASSES, TreeModel
from tillscore.session import create_local_dataframe
from tillscore.sources import commits, files
from tillscore.sources.versioned import VersionedTable

PRODUCTION = "Production"
STAGING = "Staging"

SOURCE_REGISTRY = "registry"
SOURCE_LOCAL_COPY = "local copy"

_REGISTRY_SCHEMA = """model_version bigint, stage string, created_at timestamp_ntz, intercept double,
              weights array<struct<feature: string, weight: double>>, model_type string, files string,
              has_recipe boolean, run_key string"""
_ENTRY_FILE = "model.json"
_ARTIFACTS_PREFIX = "files/"

# Callback that saves a model's preprocessing artifacts to the given directory.
PreprocessingSaver = Callable[[str], None]

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelVersion:
    """A loaded model with its source and, if it has one, its preprocessing directory."""

    version: int
    stage: str | None
    model: Classifier
    source: str
    recipe_folder: str | None = None


class ModelRegistry:
    """Model registry stored at ``path``. A registry that is a plain Parquet table is read-only."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._table = VersionedTable(
            spark, f"{path}/versions", "model_version", keep_history=True
        )

    def versions(self) -> DataFrame:
        """Return one row per version, or an empty DataFrame if the registry does not exist."""
        if self._is_plain_table():
            return self.spark.read.schema(_REGISTRY_SCHEMA).parquet(self.path)
        if self._table.version() is None:
            return create_local_dataframe(self.spark, [], _REGISTRY_SCHEMA)
        return self._table.read()

    def copy_to(self, path: str) -> "ModelRegistry":
        """Create a writable shallow copy of the registry. Existing artifacts are read from their original location."""
        target = ModelRegistry(self.spark, path)
        source_path = files.qualify_path(self.spark, self.path)
        is_relative = F.col("files").startswith(_ARTIFACTS_PREFIX)
        absolute_path = F.when(
            is_relative, F.concat(F.lit(f"{source_path}/"), "files")
        ).otherwise(F.col("files"))
        target._table.replace(self.versions().withColumn("files", absolute_path))
        return target

    def next_version(self) -> int:
        """Return the version number for the next registered model."""
        return (self.versions().agg(F.max("model_version")).collect()[0][0] or 0) + 1

    def version_of(self, run_key: str) -> int | None:
        """Return the version registered with ``run_key``, if any."""
        row = self.versions().filter(F.col("run_key") == run_key).first()
        return row and row.model_version

    def register(
        self,
        model: Classifier,
        save_preprocessing: PreprocessingSaver | None = None,
        run_key: str | None = None,
    ) -> int:
        """Register a model and its optional preprocessing as a new version, without promoting it to a stage."""
        self._require_writable()
        version = self.next_version()
        artifact_dir = f"{_ARTIFACTS_PREFIX}{version}-{uuid.uuid4().hex}"
        entry = _store(
            model, version, f"{self.path}/{artifact_dir}", save_preprocessing
        )
        entry |= {
            "created_at": datetime.now(timezone.utc).replace(tzinfo=None),
            "files": artifact_dir,
            "run_key": run_key,
        }
        self._table.upsert(
            create_local_dataframe(self.spark, [entry], _REGISTRY_SCHEMA)
        )
        return version

    def set_stage(self, version: int, stage: str | None) -> None:
        """Move a version to a stage, such as ``PRODUCTION``."""
        self._require_writable()
        entry_df = self.versions().filter(F.col("model_version") == version)
        if entry_df.isEmpty():
            raise MissingInputError(
                f"The registry at {self.path} has no version {version}"
            )
        self._table.upsert(entry_df.withColumn("stage", F.lit(stage).cast("string")))

    def load(self, version: int) -> ModelVersion:
        """Load the given version, regardless of its stage."""
        if (
            model_version := self._load_first(
                self.versions().filter(F.col("model_version") == version)
            )
        ) is None:
            raise MissingInputError(
                f"The registry at {self.path} has no version {version}"
            )
        return model_version

    def load_all(self) -> list[ModelVersion]:
        """Load all versions, oldest first."""
        return [self._load_row(row) for row in sorted(self.versions().collect())]

    def load_newest(self, stage: str) -> ModelVersion | None:
        """Load the latest version in ``stage``, if any."""
        return self._load_first(self.versions().filter(F.col("stage") == stage))

    def load_serving(self, local_copy_path: str | None = None) -> ModelVersion:
        """Load the latest production version, falling back to the local copy and then to the latest version."""
        serving = self._load_first(
            self.versions(), F.col("stage").eqNullSafe(PRODUCTION).desc()
        )
        if serving is None or serving.stage != PRODUCTION:
            if local_copy_path is not None and commits.get_latest_commit(
                self.spark, local_copy_path
            ):
                serving = load_local_copy(self.spark, local_copy_path)
        if serving is None:
            searched_paths = (
                self.path
                if local_copy_path is None
                else f"{self.path} or {local_copy_path}"
            )
            raise MissingInputError(
                f"Cannot find a model to score with at {searched_paths}"
            )
        logger.info(
            "Serving model version %d from the %s", serving.version, serving.source
        )
        return serving

    def _load_first(
        self, versions_df: DataFrame, *sort_cols: Column
    ) -> ModelVersion | None:
        row = versions_df.orderBy(*sort_cols, F.desc("model_version")).first()
        return row and self._load_row(row)

    def _load_row(self, row: Row) -> ModelVersion:
        artifact_dir = (
            f"{self.path}/{row.files}"
            if row.files and row.files.startswith(_ARTIFACTS_PREFIX)
            else row.files
        )
        return _restore_model_version(row.asDict(True), artifact_dir, SOURCE_REGISTRY)

    def _is_plain_table(self) -> bool:
        return any(
            name.endswith(".parquet")
            for name in files.list_names(self.spark, self.path)
        )

    def _require_writable(self) -> None:
        if self._is_plain_table():
            raise TillscoreError(
                f"{self.path} is a plain table of versions; use copy_to for a writable registry"
            )


def save_local_copy(
    spark: SparkSession,
    model: Classifier,
    version: int,
    path: str,
    save_preprocessing: PreprocessingSaver | None = None,
) -> None:
    """Save a standalone model copy as a fallback for the registry. It supersedes earlier copies at ``path``."""

    def write_model(artifact_dir: str) -> None:
        files.write_json(
            spark,
            f"{artifact_dir}/{_ENTRY_FILE}",
            _store(model, version, artifact_dir, save_preprocessing),
        )

    commits.add(spark, path, write_model)


def load_local_copy(spark: SparkSession, path: str) -> ModelVersion:
    """Load a model written by ``save_local_copy``, even if its directory has since been moved."""
    artifact_dir = commits.resolve_data_path(spark, path)
    return _restore_model_version(
        files.read_json(spark, f"{artifact_dir}/{_ENTRY_FILE}", "the model"),
        artifact_dir,
        SOURCE_LOCAL_COPY,
    )


def _store(
    model: Classifier,
    version: int,
    artifact_dir: str,
    save_preprocessing: PreprocessingSaver | None,
) -> dict:
    entry = {
        "model_version": version,
        "stage": None,
        "model_type": model.model_type,
        "has_recipe": bool(save_preprocessing),
    }
    if save_preprocessing:
        save_preprocessing(artifact_dir)
    if isinstance(model, LogisticModel):
        weights = [
            {"feature": name, "weight": weight}
            for name, weight in model.weights.items()
        ]
        return {**entry, "intercept": model.intercept, "weights": weights}
    model.ensemble.save(f"{artifact_dir}/ensemble")
    return {
        **entry,
        "intercept": 0.0,
        "weights": [{"feature": name, "weight": None} for name in model.features],
    }


def _restore_model_version(
    entry: dict, artifact_dir: str | None, source: str
) -> ModelVersion:
    terms = [
        (term["feature"], term["weight"])
        for term in entry["weights"]
        if term is not None
    ]
    if entry["model_type"] in ENSEMBLE_CLASSES:
        ensemble = ENSEMBLE_CLASSES[entry["model_type"]].load(
            f"{artifact_dir}/ensemble"
        )
        model = TreeModel(
            entry["model_type"], [feature for feature, _ in terms], ensemble
        )
    else:
        model = LogisticModel.from_terms(entry["intercept"], terms)
    return ModelVersion(
        entry["model_version"],
        entry["stage"],
        model,
        source,
        artifact_dir if entry["has_recipe"] else None,
    )
