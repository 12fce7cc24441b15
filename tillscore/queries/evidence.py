"""Queries for the weight of evidence (WoE) and information value of decile-binned features."""

from pyspark.sql import DataFrame, SparkSession

from tillscore.functions.names import feature_names
from tillscore.operators.binning import Bins
from tillscore.operators.evidence import (
    encode_woe,
    compute_woe_by_bin,
    compute_information_values,
)
from tillscore.operators.splits import filter_labeled
from tillscore.queries.shared import FEATURE_VALUES_SQL
from tillscore.sources.tables import load_table

_BIN_COLUMNS = ("feature", "bin", "lower_edge", "upper_edge", "good", "bad", "woe")


def woe_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact decile bins and their WoE."""
    labeled_df = filter_labeled(load_table(spark, data_dir, "labeled_features"))
    return compute_woe_by_bin(
        labeled_df, Bins.exact(labeled_df, feature_names(labeled_df))
    ).select(*_BIN_COLUMNS)


def approx_woe_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``woe_bins`` using approximate quantiles, which find the bin edges in a single scan."""
    labeled_df = filter_labeled(load_table(spark, data_dir, "labeled_features"))
    return compute_woe_by_bin(
        labeled_df, Bins.approximate(labeled_df, feature_names(labeled_df))
    ).select(*_BIN_COLUMNS)


def woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every customer's features using bins and WoE values fitted on the labelled customers."""
    features_df = load_table(spark, data_dir, "labeled_features")
    bins = Bins.exact(filter_labeled(features_df), feature_names(features_df))
    return encode_woe(
        features_df, bins, compute_woe_by_bin(filter_labeled(features_df), bins)
    )


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's information value and flag those above the selection threshold."""
    labeled_df = filter_labeled(load_table(spark, data_dir, "labeled_features"))
    return compute_information_values(
        compute_woe_by_bin(
            labeled_df, Bins.exact(labeled_df, feature_names(labeled_df))
        )
    )


def decile_edges_sql(relation: str) -> str:
    """Build DuckDB SQL that lists the decile ``edges`` of each ``feature`` in a long-format table."""
    return f"""
        SELECT feature,
               coalesce(list_sort(list_distinct([sorted[(k * n + 9) // 10] FOR k IN range(1, 10)])), []) AS edges
        FROM (SELECT feature, list(value ORDER BY value NULLS LAST) AS sorted, count(value) AS n
              FROM {relation} GROUP BY feature)"""


BIN_SQL = "CASE WHEN value IS NULL THEN -1 ELSE len([edge FOR edge IN edges IF edge < value]) END"

_WOE_SQL = f"""
WITH stacked AS ({FEATURE_VALUES_SQL}),
labeled AS (FROM stacked WHERE is_high_risk IN (0, 1)),
cuts AS ({decile_edges_sql("labeled")}),
counts AS (
    SELECT feature, edges, {BIN_SQL} AS bin,
           count(*) FILTER (is_high_risk = 0) AS good, count(*) FILTER (is_high_risk = 1) AS bad
    FROM labeled JOIN cuts USING (feature) GROUP BY ALL
), evidence AS (
    SELECT *, (good + 0.5) / sum(good + 0.5) OVER (PARTITION BY feature) AS good_share,
           (bad + 0.5) / sum(bad + 0.5) OVER (PARTITION BY feature) AS bad_share, ln(good_share / bad_share) AS woe
    FROM counts
)"""

WOE_BINS_SQL = f"""{_WOE_SQL}
SELECT feature, bin, CASE WHEN bin > 0 THEN edges[bin] END AS lower_edge,
       CASE WHEN bin >= 0 THEN edges[bin + 1] END AS upper_edge, good, bad, woe
FROM evidence"""

WOE_ENCODED_SQL = f"""{_WOE_SQL}
SELECT customer_id, feature, bin, coalesce(woe, 0) AS woe
FROM (SELECT customer_id, feature, {BIN_SQL} AS bin FROM stacked JOIN cuts USING (feature))
LEFT JOIN evidence USING (feature, bin)"""

INFORMATION_VALUES_SQL = f"""{_WOE_SQL}
SELECT feature, count(*) AS bins, sum((good_share - bad_share) * woe) AS iv, iv > 0.02 AS selected
FROM evidence GROUP BY feature"""
