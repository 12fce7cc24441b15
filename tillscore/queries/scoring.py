"""Queries that score customers, lookups and JSON requests with the production model."""

from pyspark.sql import DataFrame, SparkSession

from tillscore.operators.requests import extract_feature_values, get_rejected_requests
from tillscore.plans.scoring import (
    run_lookups,
    run_request_scoring,
    run_table_scoring,
    run_transaction_scoring,
)
from tillscore.queries.features import FEATURE_TABLE_SQL
from tillscore.queries.labels import RFM_SQL
from tillscore.queries.shared import FEATURE_VALUES_SQL, open_registry, stacked_sql
from tillscore.sources.scratch import work_folder
from tillscore.sources.tables import load_table, get_table_path


def score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer in the feature table and return the stored scores."""
    features = load_table(spark, data_dir, "labeled_features")
    return run_table_scoring(
        spark,
        features,
        get_table_path(data_dir, "model_versions"),
        work_folder(spark, "scores"),
    )


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a response for every customer lookup, flagging customers that are not found."""
    lookups = load_table(spark, data_dir, "customer_lookups").drop("requested_at")
    features = load_table(spark, data_dir, "labeled_features")
    return run_lookups(
        spark, lookups, features, get_table_path(data_dir, "model_versions")
    )


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the current customers directly from their transactions and return the stored scores."""
    transactions = load_table(spark, data_dir, "raw_transactions")
    output = work_folder(spark, "scores")
    return run_transaction_scoring(
        spark, transactions, get_table_path(data_dir, "model_versions"), output
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, coerce and score the logged requests and return the stored responses."""
    requests = load_table(spark, data_dir, "prediction_requests").drop("received_at")
    return run_request_scoring(
        spark,
        requests,
        get_table_path(data_dir, "model_versions"),
        work_folder(spark, "responses"),
    )


def parse_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse request feature values as numbers, flagging those that silently defaulted to 0."""
    return extract_feature_values(load_table(spark, data_dir, "prediction_requests"))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that fail validation against the serving model's signature, with error details."""
    signature = open_registry(spark, data_dir).load_serving().model.features
    return get_rejected_requests(
        load_table(spark, data_dir, "prediction_requests"), signature
    )


SERVING_MODEL_SQL = """(
    FROM model_versions ORDER BY stage IS NOT DISTINCT FROM 'Production' DESC, model_version DESC LIMIT 1)"""

SCORE_COLUMNS_SQL = """
    CAST(floor(probability * 100) AS BIGINT) AS credit_score,
    CASE WHEN probability > 0.5 THEN 'High' WHEN probability <= 0.5 THEN 'Low' END AS risk_category"""


def probabilities_sql(
    values_sql: str, key: str, models_sql: str = SERVING_MODEL_SQL
) -> str:
    """Build DuckDB SQL for each model's ``probability`` per key, from ``(key, feature, value)`` rows."""
    return f"""
        SELECT {key}, model_version, stage,
               1 / (1 + exp(-intercept - coalesce(sum(term ORDER BY feature), 0))) AS probability
        FROM (SELECT *,
                     value * list_sum([w.weight FOR w IN weights IF w.feature = feature AND isfinite(w.weight)]) AS term
              FROM (SELECT *, unnest((SELECT list(model) FROM {models_sql} model), max_depth := 2) FROM ({values_sql})))
        GROUP BY {key}, model_version, stage, intercept"""


def customer_scores_sql(values_sql: str) -> str:
    """Build DuckDB SQL for the serving model's scores, from ``(customer_id, feature, value)`` rows."""
    return f"""
        SELECT customer_id, model_version, probability AS risk_probability, {SCORE_COLUMNS_SQL}
        FROM ({probabilities_sql(values_sql, "customer_id")})"""


def with_rfm_sql(features_sql: str, rfm_sql: str) -> str:
    """Build DuckDB SQL that unions long-format features with the unpivoted RFM metrics."""
    unpivoted_sql = stacked_sql(
        f"({rfm_sql})", "['frequency', 'monetary', 'recency']", keep="customer_id"
    )
    return f"FROM ({features_sql}) UNION ALL FROM ({unpivoted_sql})"


TABLE_SCORES_SQL = customer_scores_sql(FEATURE_VALUES_SQL)

TRANSACTION_SCORES_SQL = customer_scores_sql(with_rfm_sql(FEATURE_TABLE_SQL, RFM_SQL))

LOOKUP_SCORES_SQL = f"""
SELECT lookup_id, customer_id, model_version IS NOT NULL AS found, risk_probability, credit_score, risk_category
FROM customer_lookups LEFT JOIN ({TABLE_SCORES_SQL}) USING (customer_id)"""

VALIDATED_REQUESTS_SQL = rf"""
WITH bodies AS (
    SELECT request_id, CASE WHEN json_type(features) = 'OBJECT' THEN features END AS features
    FROM (SELECT DISTINCT request_id, CASE WHEN json_valid(body) THEN body END -> '$.features' AS features
          FROM prediction_requests)
), members AS (
    SELECT request_id, member.key AS feature,
           CASE WHEN member.type = 'BOOLEAN' THEN CAST(member.value = 'true' AS DOUBLE)
                WHEN regexp_full_match(member.value ->> '$',
                                       '(?i) *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *|[+-]?inf(inity)?')
                THEN coalesce(try_cast(member.value ->> '$' AS DOUBLE), 'inf') END AS number
    FROM bodies, LATERAL json_each(features) member
    QUALIFY row_number() OVER (PARTITION BY request_id, member.key ORDER BY member.id DESC) = 1
), faults AS (
    SELECT request_id, features IS NOT NULL AS well_formed,
           (SELECT list_distinct([w.feature FOR w IN weights]) FROM {SERVING_MODEL_SQL}) AS signature,
           coalesce(given, []) AS given, coalesce(infinite, []) AS infinite
    FROM bodies LEFT JOIN (
        SELECT request_id, list(feature) AS given, list(feature) FILTER (isinf(number)) AS infinite
        FROM members GROUP BY request_id
    ) USING (request_id)
), checked AS (
    SELECT request_id, well_formed, infinite, [name FOR name IN signature IF name NOT IN given] AS missing,
           [name FOR name IN given IF name NOT IN signature] AS unknown,
           CASE WHEN NOT well_formed THEN 'malformed' WHEN missing <> [] THEN 'missing'
                WHEN unknown <> [] THEN 'unknown' WHEN infinite <> [] THEN 'not_finite' END AS error
    FROM faults
), accepted AS (
    SELECT request_id, feature, coalesce(number, 0) AS value FROM checked LEFT JOIN members USING (request_id)
    WHERE error IS NULL
), answered AS (
    SELECT request_id, error, probability, round_even(probability * 10000, 0) / 10000 AS risk_probability,
           {SCORE_COLUMNS_SQL}
    FROM checked LEFT JOIN ({probabilities_sql("FROM accepted", "request_id")}) USING (request_id)
)"""

REQUEST_VALUES_SQL = f"""{VALIDATED_REQUESTS_SQL}
SELECT request_id, feature, CASE WHEN number IS NULL THEN 0 WHEN isfinite(number) THEN number END AS value,
       number IS NULL AS defaulted
FROM prediction_requests JOIN members USING (request_id)"""

REJECTIONS_SQL = f"""{VALIDATED_REQUESTS_SQL}
SELECT request_id, error,
       CASE WHEN well_formed AND missing <> [] THEN array_to_string(list_sort(missing), ',') END AS missing_features,
       CASE WHEN unknown <> [] THEN array_to_string(list_sort(unknown), ',') END AS unknown_features,
       CASE WHEN infinite <> [] THEN array_to_string(list_sort(infinite), ',') END AS infinite_features
FROM prediction_requests JOIN checked USING (request_id) WHERE error IS NOT NULL"""

RESPONSES_SQL = f"""{VALIDATED_REQUESTS_SQL}
SELECT request_id, risk_probability, credit_score, risk_category, error
FROM prediction_requests JOIN answered USING (request_id)"""
