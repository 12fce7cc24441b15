"""Queries that monitor registered models: stability, cutoffs, challengers, fairness, reason codes and drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscore.functions.names import feature_names
from tillscore.models.registry import STAGING
from tillscore.operators import monitoring
from tillscore.operators.encoding import INDICATOR_PREFIX
from tillscore.operators.requests import prepare_request_inputs
from tillscore.operators.splits import filter_labeled
from tillscore.queries.evaluation import roc_auc_sql, metrics_sql
from tillscore.queries.evidence import BIN_SQL, decile_edges_sql
from tillscore.queries.scoring import (
    VALIDATED_REQUESTS_SQL,
    SERVING_MODEL_SQL,
    probabilities_sql,
)
from tillscore.queries.shared import FEATURE_VALUES_SQL, open_registry
from tillscore.sources.tables import load_table


def registry_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every registered model version on the labelled customers."""
    labeled_df = filter_labeled(load_table(spark, data_dir, "labeled_features"))
    return monitoring.backtest(labeled_df, open_registry(spark, data_dir).load_all())


def score_cutoff_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who would be approved at each score cutoff, and how many of them are high risk."""
    labeled_df = filter_labeled(load_table(spark, data_dir, "labeled_features"))
    return monitoring.build_cutoff_table(
        labeled_df, open_registry(spark, data_dir).load_serving().model
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the serving model's predicted and observed high-risk rates per 10-point score band."""
    labeled_df = filter_labeled(load_table(spark, data_dir, "labeled_features"))
    return monitoring.compute_calibration(
        labeled_df, open_registry(spark, data_dir).load_serving().model
    )


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the decisions that promoting the staged model would change; return no rows if none is staged."""
    registry = open_registry(spark, data_dir)
    features_df = load_table(spark, data_dir, "labeled_features")
    champion = registry.load_serving()
    challenger = registry.load_newest(STAGING)
    comparison_df = features_df.filter(F.lit(challenger is not None))
    return monitoring.count_decision_changes(
        comparison_df, champion.model, (challenger or champion).model
    )


def segment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the serving model's approval and error rates across product and channel segments."""
    labeled_df = filter_labeled(load_table(spark, data_dir, "labeled_features"))
    indicator_columns = [
        name for name in labeled_df.columns if name.startswith(INDICATOR_PREFIX)
    ]
    return monitoring.audit_segments(
        labeled_df,
        open_registry(spark, data_dir).load_serving().model,
        indicator_columns,
    )


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that raise each declined customer's score most, to explain disputed decisions."""
    features_df = load_table(spark, data_dir, "labeled_features")
    return monitoring.get_refusal_reasons(
        features_df, open_registry(spark, data_dir).load_serving().model
    )


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index (PSI) between the training data and valid requests."""
    training_df = load_table(spark, data_dir, "labeled_features")
    model_features = open_registry(spark, data_dir).load_serving().model.features
    valid_requests_df = prepare_request_inputs(
        load_table(spark, data_dir, "prediction_requests"), model_features
    ).filter("error IS NULL")
    return monitoring.compute_population_stability(
        training_df,
        valid_requests_df,
        [name for name in feature_names(training_df) if name in model_features],
    )


_SCORED_SQL = probabilities_sql(FEATURE_VALUES_SQL, "customer_id, is_high_risk")

BACKTEST_SQL = f"""
WITH outcomes AS (
    FROM ({probabilities_sql(FEATURE_VALUES_SQL, "customer_id, is_high_risk", "model_versions")})
    WHERE is_high_risk IN (0, 1)
)
SELECT model_version, stage, customers, mean_probability, accuracy, precision, recall, f1, roc_auc
FROM (SELECT model_version, stage, count(*) AS customers, avg(probability) AS mean_probability
      FROM outcomes GROUP BY ALL)
JOIN ({metrics_sql("outcomes", "model_version")}) USING (model_version)
JOIN ({roc_auc_sql("outcomes", "model_version")}) USING (model_version)"""

CUTOFFS_SQL = f"""
SELECT cutoff, count(*) FILTER (score <= cutoff) AS approved,
       count(*) FILTER (score <= cutoff AND is_high_risk = 1) AS approved_high_risk,
       approved / count(*) AS approval_rate, approved_high_risk / nullif(approved, 0) AS bad_rate
FROM (SELECT is_high_risk, floor(probability * 100) AS score, unnest(range(101)) AS cutoff
      FROM ({_SCORED_SQL}) WHERE is_high_risk IN (0, 1))
GROUP BY cutoff"""

CALIBRATION_SQL = f"""
SELECT least(CAST(floor(probability * 100) AS BIGINT) // 10, 9) * 10 AS lowest_score, count(*) AS customers,
       avg(probability) AS predicted_rate, avg(is_high_risk) AS observed_rate,
       avg((probability - is_high_risk) ** 2) AS brier_score
FROM ({_SCORED_SQL}) WHERE is_high_risk IN (0, 1) GROUP BY 1"""

_STAGING_MODEL_SQL = (
    "(FROM model_versions WHERE stage = 'Staging' ORDER BY model_version DESC LIMIT 1)"
)

DECISION_CHANGES_SQL = f"""
SELECT if(champion.probability > 0.5, 'High', 'Low') AS champion_category,
       if(challenger.probability > 0.5, 'High', 'Low') AS challenger_category, count(*) AS customers,
       count(*) FILTER (is_high_risk = 1) AS high_risk, count(*) FILTER (is_high_risk = 0) AS low_risk,
       avg(champion.probability) AS champion_probability, avg(challenger.probability) AS challenger_probability
FROM ({_SCORED_SQL}) champion
JOIN ({probabilities_sql(FEATURE_VALUES_SQL, "customer_id", _STAGING_MODEL_SQL)}) challenger USING (customer_id)
GROUP BY 1, 2"""

SEGMENT_RATES_SQL = f"""
WITH members AS (
    SELECT customer_id, feature AS segment, value = 1 AS member FROM ({FEATURE_VALUES_SQL})
    WHERE starts_with(feature, 'cat__')
    UNION ALL SELECT customer_id, 'all', true FROM labeled_features
), rates AS (
    SELECT segment, count(*) FILTER (member AND is_high_risk IN (0, 1)) AS customers,
           avg(CAST(probability <= 0.5 AS INT)) FILTER (member AND is_high_risk IN (0, 1)) AS approval_rate,
           avg(CAST(probability > 0.5 AS INT)) FILTER (member AND is_high_risk = 1) AS tpr,
           avg(CAST(probability > 0.5 AS INT)) FILTER (member AND is_high_risk = 0) AS fpr
    FROM members JOIN ({_SCORED_SQL}) USING (customer_id) GROUP BY segment
)
SELECT segment, customers, approval_rate,
       approval_rate / (SELECT nullif(approval_rate, 0) FROM rates WHERE segment = 'all') AS approval_ratio, tpr, fpr
FROM rates"""

REFUSAL_REASONS_SQL = f"""
WITH weights AS (
    SELECT feature, sum(weight) FILTER (isfinite(weight)) AS weight
    FROM (SELECT unnest(weights, recursive := true) FROM {SERVING_MODEL_SQL}) GROUP BY feature
), contributions AS (
    SELECT customer_id, feature,
           weight * (coalesce(value, 0) - avg(coalesce(value, 0)) OVER (PARTITION BY feature)) AS contribution
    FROM ({FEATURE_VALUES_SQL}) JOIN weights USING (feature)
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY contribution DESC, feature) AS reason_rank,
       feature, contribution
FROM contributions JOIN ({_SCORED_SQL}) USING (customer_id)
WHERE probability > 0.5 AND contribution > 0 QUALIFY reason_rank <= 3"""

DRIFT_SQL = f"""{VALIDATED_REQUESTS_SQL},
training AS (
    SELECT feature, coalesce(value, 0) AS value FROM ({FEATURE_VALUES_SQL}) SEMI JOIN accepted USING (feature)
), counts AS (
    SELECT feature, {BIN_SQL} AS bin, count(*) FILTER (live) AS live_rows, count(*) FILTER (NOT live) AS training_rows,
           sum(value) FILTER (live) AS live_sum, sum(value) FILTER (NOT live) AS training_sum
    FROM (SELECT *, false AS live FROM training
          UNION ALL SELECT feature, value, true FROM accepted JOIN prediction_requests USING (request_id))
    JOIN ({decile_edges_sql("training")}) USING (feature) GROUP BY 1, 2
), shares AS (
    SELECT *, (live_rows + 0.5) / sum(live_rows + 0.5) OVER (PARTITION BY feature) AS live_share,
           (training_rows + 0.5) / sum(training_rows + 0.5) OVER (PARTITION BY feature) AS training_share
    FROM counts
)
SELECT feature, sum(training_sum) / sum(training_rows) AS training_mean, sum(live_sum) / sum(live_rows) AS request_mean,
       sum((live_share - training_share) * ln(live_share / training_share)) AS psi
FROM shares GROUP BY feature"""
