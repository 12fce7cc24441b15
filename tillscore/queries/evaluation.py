"""Queries that evaluate the logged test predictions of past training runs."""

from pyspark.sql import DataFrame, SparkSession

from tillscore.operators import evaluation
from tillscore.sources.tables import load_table

_MODEL_KEY_COLUMNS = ("run_id", "model_type")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall and F1 per run and model type."""
    return evaluation.confusion_metrics(
        _load_labeled_predictions(spark, data_dir), _MODEL_KEY_COLUMNS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC per run and model type."""
    return evaluation.area_under_roc(
        _load_labeled_predictions(spark, data_dir), _MODEL_KEY_COLUMNS
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC per run and model type within guaranteed bounds, without sorting the predictions."""
    return evaluation.bounded_area_under_roc(
        _load_labeled_predictions(spark, data_dir), _MODEL_KEY_COLUMNS
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve per run and model type, dropping redundant points."""
    return evaluation.roc_points(
        _load_labeled_predictions(spark, data_dir), _MODEL_KEY_COLUMNS
    )


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model type with the highest test ROC-AUC in each run."""
    return evaluation.best_families(roc_auc(spark, data_dir), ["run_id"])


def experiment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the results table from logged predictions, with all five metrics per run and model type."""
    return evaluation.model_quality(
        _load_labeled_predictions(spark, data_dir), _MODEL_KEY_COLUMNS
    ).drop("rows", "mean_probability")


def _load_labeled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions_df = load_table(spark, data_dir, "run_predictions")
    return evaluation.with_labels(
        predictions_df, load_table(spark, data_dir, "labeled_features")
    )


def metrics_sql(relation: str, group_by: str) -> str:
    """Build DuckDB SQL for the threshold metrics of rows with a ``probability`` and a label."""
    return f"""
        SELECT {group_by}, count(*) FILTER (probability > 0.5 AND is_high_risk = 1) AS tp,
               count(*) FILTER (probability > 0.5 AND is_high_risk = 0) AS fp,
               count(*) FILTER (probability <= 0.5 AND is_high_risk = 1) AS fn,
               count(*) FILTER (probability <= 0.5 AND is_high_risk = 0) AS tn,
               (tp + tn) / count(*) AS accuracy, tp / greatest(tp + fp, 1) AS precision,
               tp / greatest(tp + fn, 1) AS recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
        FROM {relation} GROUP BY {group_by}"""


def roc_auc_sql(relation: str, group_by: str) -> str:
    """Build DuckDB SQL that computes ROC-AUC using the rank-sum formula."""
    return f"""
        SELECT {group_by}, count(*) FILTER (is_high_risk = 1) AS positives, count(*) - positives AS negatives,
               (sum(middle_rank * is_high_risk) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
                   AS roc_auc
        FROM (SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS middle_rank
              FROM {relation} WINDOW ascending AS (PARTITION BY {group_by} ORDER BY probability))
        GROUP BY {group_by}"""


_LABELED_PREDICTIONS_SQL = """(
    SELECT run_id, model_type, probability, is_high_risk FROM run_predictions JOIN labeled_features USING (customer_id)
    WHERE isfinite(probability) AND is_high_risk IN (0, 1))"""

THRESHOLD_METRICS_SQL = metrics_sql(_LABELED_PREDICTIONS_SQL, "run_id, model_type")

ROC_AUC_SQL = roc_auc_sql(_LABELED_PREDICTIONS_SQL, "run_id, model_type")

RUN_RESULTS_SQL = f"""
SELECT * EXCLUDE (positives, negatives)
FROM ({THRESHOLD_METRICS_SQL}) JOIN ({ROC_AUC_SQL}) USING (run_id, model_type)"""

ROC_POINTS_SQL = f"""
WITH steps AS (
    SELECT run_id, model_type, probability AS threshold,
           count(*) FILTER (is_high_risk = 0) AS across, count(*) FILTER (is_high_risk = 1) AS up
    FROM {_LABELED_PREDICTIONS_SQL} GROUP BY ALL
), kept AS (
    SELECT run_id, model_type, threshold, CAST(sum(across) OVER falling AS BIGINT) AS fp,
           CAST(sum(up) OVER falling AS BIGINT) AS tp,
           fp / sum(across) OVER model AS fpr, tp / sum(up) OVER model AS tpr
    FROM steps
    WINDOW model AS (PARTITION BY run_id, model_type),
           falling AS (PARTITION BY run_id, model_type ORDER BY threshold DESC)
    QUALIFY sum(across) OVER model > 0 AND sum(up) OVER model > 0
        AND (row_number() OVER falling = 1 OR [across, up] IS DISTINCT FROM lead([across, up]) OVER falling)
)
SELECT run_id, model_type, row_number() OVER (PARTITION BY run_id, model_type ORDER BY threshold DESC) AS point,
       threshold, fp, tp, fpr, tpr
FROM kept
UNION ALL SELECT DISTINCT run_id, model_type, 0, NULL, 0, 0, 0, 0 FROM kept"""

BEST_MODEL_TYPES_SQL = f"""
SELECT run_id,
       first(model_type ORDER BY roc_auc DESC,
             list_position(['logistic', 'random_forest', 'boosted_trees'], model_type) NULLS LAST, model_type)
           AS model_type,
       max(roc_auc) AS roc_auc, count(*) AS families
FROM ({ROC_AUC_SQL}) WHERE roc_auc > 0 GROUP BY run_id"""
