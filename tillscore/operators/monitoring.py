"""Model governance: backtests, cutoffs, champion/challenger comparisons, fairness, reason codes and drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscore.errors import UnusableDataError
from tillscore.functions.names import column_sql, feature_names, with_sanitised_names
from tillscore.functions.numbers import double_sql, fill_non_finite_sql
from tillscore.functions.scores import (
    MAX_SCORE,
    credit_score,
    exceeds_risk_threshold,
    risk_category,
)
from tillscore.models.base import Classifier, predict_with_models
from tillscore.models.logistic import LogisticModel
from tillscore.models.registry import ModelVersion
from tillscore.operators.binning import Bins
from tillscore.operators.evaluation import model_quality, threshold_metrics
from tillscore.operators.evidence import with_log_ratio
from tillscore.operators.reshape import fill_missing_series, series_name
from tillscore.operators.statistics import compute_column_moments
from tillscore.schema import CUSTOMER_ID_COL, LABEL_COL, PROBABILITY_COL
from tillscore.session import create_local_dataframe

MAX_REFUSAL_REASONS = 3
BAND_WIDTH = 10


def backtest(labeled_df: DataFrame, versions: Sequence[ModelVersion]) -> DataFrame:
    """Evaluate every model version on the same labelled customers."""
    scored_df = predict_with_models(
        labeled_df,
        {entry.version: entry.model for entry in versions},
        "model_version",
        [LABEL_COL],
    )
    scored_df = scored_df.withColumn(
        "model_version", F.col("model_version").cast("long")
    )
    metrics_df = model_quality(scored_df, ["model_version"]).withColumnRenamed(
        "rows", "customers"
    )
    stages = [
        {"model_version": entry.version, "stage": entry.stage} for entry in versions
    ]
    return (
        create_local_dataframe(
            labeled_df.sparkSession, stages, "model_version bigint, stage string"
        )
        .join(metrics_df.drop("tp", "fp", "fn", "tn"), "model_version", "left")
        .fillna(0, ["customers", "accuracy", "precision", "recall", "f1"])
    )


def build_cutoff_table(labeled_df: DataFrame, model: Classifier) -> DataFrame:
    """Compute approvals and the bad rate for each cutoff from 0 to 100, approving scores at or below the cutoff."""
    score_counts = (
        model.predict(labeled_df)
        .groupBy(credit_score(F.col(PROBABILITY_COL)).alias("score"))
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col(LABEL_COL) == 1).alias("risky"),
        )
    )
    placeholder_df = create_local_dataframe(
        labeled_df.sparkSession,
        [{"score": 0}],
        "score bigint, customers bigint, risky bigint",
    )
    is_approved = F.col("score") <= F.col("cutoff")
    approved_count, bad_count = (
        F.coalesce(F.sum(F.when(is_approved, F.col(name))), F.lit(0))
        for name in ("customers", "risky")
    )
    return (
        score_counts.union(placeholder_df)
        .withColumn(
            "cutoff", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(MAX_SCORE)))
        )
        .groupBy("cutoff")
        .agg(
            approved_count.alias("approved"),
            bad_count.alias("approved_high_risk"),
            F.try_divide(approved_count, F.sum("customers")).alias("approval_rate"),
            F.try_divide(bad_count, approved_count).alias("bad_rate"),
        )
    )


def compute_calibration(
    labeled_df: DataFrame, model: Classifier, band_width: int = BAND_WIDTH
) -> DataFrame:
    """Compute the predicted and observed high-risk rates and the Brier score for each score band."""
    probability = F.col(PROBABILITY_COL)
    label = F.col(LABEL_COL)
    band = F.floor(
        F.least(credit_score(probability), F.lit(MAX_SCORE - 1)) / band_width
    )
    return (
        model.predict(labeled_df)
        .groupBy((band * band_width).alias("lowest_score"))
        .agg(
            F.count("*").alias("customers"),
            F.avg(probability).alias("predicted_rate"),
            F.avg(label).alias("observed_rate"),
            F.avg((probability - label) ** 2).alias("brier_score"),
        )
    )


def count_decision_changes(
    features_df: DataFrame, champion: Classifier, challenger: Classifier
) -> DataFrame:
    """Count customers by their champion and challenger risk categories."""
    scored_df = challenger.predict(
        champion.predict(features_df, "champion"), "challenger"
    )
    roles = ("champion", "challenger")
    return scored_df.groupBy(
        *(risk_category(F.col(role)).alias(f"{role}_category") for role in roles)
    ).agg(
        F.count("*").alias("customers"),
        F.count_if(F.col(LABEL_COL) == 1).alias("high_risk"),
        F.count_if(F.col(LABEL_COL) == 0).alias("low_risk"),
        *(F.avg(role).alias(f"{role}_probability") for role in roles),
    )


def audit_segments(
    labeled_df: DataFrame, model: Classifier, indicator_cols: Sequence[str]
) -> DataFrame:
    """Compute approval and error rates overall (segment ``all``) and for the rows where each indicator column is 1."""
    segments = ["all", *indicator_cols]
    membership_sql = ", ".join(
        ["true", *(f"{column_sql(name)} = 1" for name in indicator_cols)]
    )
    members_df = (
        with_sanitised_names(model.predict(labeled_df))
        .selectExpr(
            LABEL_COL,
            PROBABILITY_COL,
            f"posexplode(array({membership_sql})) AS (series, member)",
        )
        .filter("member")
    )
    counts_df = fill_missing_series(
        members_df.groupBy("series").agg(*threshold_metrics()), segments
    ).fillna(0)
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    approval_rate = F.try_divide(fn + tn, tp + fp + fn + tn)
    all_segments_window = Window.partitionBy(F.col("series") >= 0).orderBy("series")
    return counts_df.select(
        series_name(segments).alias("segment"),
        (tp + fp + fn + tn).alias("customers"),
        approval_rate.alias("approval_rate"),
        F.try_divide(
            approval_rate, F.first(approval_rate).over(all_segments_window)
        ).alias("approval_ratio"),
        F.try_divide(tp, tp + fn).alias("tpr"),
        F.try_divide(fp, fp + tn).alias("fpr"),
    )


def get_refusal_reasons(
    features_df: DataFrame, model: LogisticModel, max_reasons: int = MAX_REFUSAL_REASONS
) -> DataFrame:
    """Return the features that raise each declined customer's log-odds most relative to the average customer."""
    if not isinstance(model, LogisticModel):
        raise UnusableDataError(
            f"Reasons need a logistic model, not {model.model_type}; see explain_scores"
        )
    feature_cols = sorted(set(model.features) & set(feature_names(features_df)))
    means = {
        row.column_name: row.mean or 0.0
        for row in compute_column_moments(features_df, feature_cols, fill=0.0).collect()
    }
    negated_contributions_sql = ", ".join(
        f"{double_sql(model.weights[name])} * ({double_sql(means[name])} - {fill_non_finite_sql(name, 0.0)})"
        for name in feature_cols
    )
    declined_df = with_sanitised_names(model.predict(features_df)).filter(
        exceeds_risk_threshold(F.col(PROBABILITY_COL))
    )
    # Sorting ascending on (-contribution, feature index) puts the largest contribution first and breaks ties by name.
    reasons = F.transform(
        F.expr(f"array({negated_contributions_sql})").cast("array<double>"),
        lambda value, index: F.struct(value.alias("lowered"), index.alias("series")),
    )
    return (
        declined_df.select(
            CUSTOMER_ID_COL,
            F.posexplode(F.slice(F.sort_array(reasons), 1, max_reasons)).alias(
                "place", "reason"
            ),
        )
        .select(CUSTOMER_ID_COL, "place", "reason.*")
        .filter("lowered < 0")
        .select(
            CUSTOMER_ID_COL,
            (F.col("place") + 1).cast("long").alias("reason_rank"),
            series_name(feature_cols).alias("feature"),
            (-F.col("lowered")).alias("contribution"),
        )
    )


def compute_population_stability(
    training_df: DataFrame, live_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Compute each feature's training and live means and its population stability index (PSI).

    The bins are the training deciles. Missing values are treated as 0.
    """
    bins = Bins.exact(training_df, feature_cols, fill=0.0)
    combined_df = (
        bins.stack(training_df, fill=0.0)
        .withColumnRenamed("value", "training")
        .unionByName(
            bins.stack(live_df, fill=0.0).withColumnRenamed("value", "live"),
            allowMissingColumns=True,
        )
    )
    counts_df = combined_df.groupBy("series", "bin").agg(
        *(
            F.count(dataset).alias(f"{dataset}_rows")
            for dataset in ("training", "live")
        ),
        *(F.sum(dataset).alias(f"{dataset}_sum") for dataset in ("training", "live")),
    )
    return (
        with_log_ratio(counts_df, "live_rows", "training_rows")
        .groupBy("series")
        .agg(
            F.try_divide(F.sum("training_sum"), F.sum("training_rows")).alias(
                "training_mean"
            ),
            F.try_divide(F.sum("live_sum"), F.sum("live_rows")).alias("request_mean"),
            F.sum("divergence").alias("psi"),
        )
        .filter("request_mean IS NOT NULL")
        .select(
            series_name(feature_cols).alias("feature"),
            "training_mean",
            "request_mean",
            "psi",
        )
    )
