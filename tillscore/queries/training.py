"""Queries for train/test splitting, classifier training and tuning, and model publishing."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscore.functions.names import feature_names
from tillscore.functions.scores import exceeds_risk_threshold
from tillscore.models.base import Classifier, predict_with_models, build_training_set
from tillscore.models.explanations import explain_scores
from tillscore.models.logistic import LogisticFitSpec, fit_logistic, fit_logistic_models
from tillscore.models.registry import ModelRegistry, save_local_copy
from tillscore.models.scorecard import Scorecard
from tillscore.models.trees import BOOSTED, FOREST
from tillscore.models.tuning import (
    GRID,
    LOGISTIC,
    PENALTIES,
    Candidate,
    fit_candidate,
    tune,
)
from tillscore.operators.evaluation import area_under_roc
from tillscore.operators.history import apply_deliveries
from tillscore.operators.rfm import RFM_COLUMNS
from tillscore.operators.splits import filter_labeled, with_split
from tillscore.plans.bundle import run_bundle_training
from tillscore.plans.end_to_end import run_all_stages, load_scores
from tillscore.plans.out_of_time import predict_out_of_time
from tillscore.plans.scoring import run_bundle_scoring
from tillscore.plans.training import run_training_job
from tillscore.queries.shared import open_registry
from tillscore.schema import CUSTOMER_ID_COL, LABEL_COL, PROBABILITY_COL
from tillscore.session import run_concurrently, create_local_dataframe
from tillscore.sources.scratch import work_folder
from tillscore.sources.tables import load_table, write_table

BASELINE = Candidate(LOGISTIC, c=1.0)
DEEP_FOREST = Candidate(FOREST, max_depth=10, trees=100)
SHALLOW_BOOSTING = Candidate(BOOSTED, max_depth=3, trees=50)

# Sources of target leakage: the RFM metrics that define the proxy label, and two features that closely track them.
LEAKING_FEATURES = (*RFM_COLUMNS, "num__amount_count", "num__transaction_year_max")

logger = logging.getLogger(__name__)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 20% of labelled customers to a reproducible test set with exact stratification by label."""
    return _load_split(spark, data_dir).select(CUSTOMER_ID_COL, LABEL_COL, "is_test")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training customers to three stratified folds; test customers have no fold."""
    return _load_split(spark, data_dir).select(CUSTOMER_ID_COL, LABEL_COL, "fold")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each labelled customer's risk with regularised logistic regression, the interpretable baseline."""
    return _fit_and_predict(_load_split(spark, data_dir), BASELINE)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each labelled customer's risk with a random forest of 100 trees of maximum depth 10."""
    return _fit_and_predict(_load_split(spark, data_dir), DEEP_FOREST)


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each labelled customer's risk with 50 gradient-boosted trees of maximum depth 3."""
    return _fit_and_predict(_load_split(spark, data_dir), SHALLOW_BOOSTING)


def tree_score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature Shapley values for each customer's ``boosted_trees`` score."""
    features = load_table(spark, data_dir, "labeled_features")
    return explain_scores(
        features, _fit_on_split(with_split(features), SHALLOW_BOOSTING)
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression coefficients and odds ratios for each regularisation setting in the tuning grid."""
    labeled = filter_labeled(load_table(spark, data_dir, "labeled_features"))
    training_set = build_training_set(labeled, feature_names(labeled))
    models = fit_logistic_models(training_set, [LogisticFitSpec(c) for c in PENALTIES])
    terms = [
        {"c": c, "term": term, "coefficient": coefficient}
        for c, model in zip(PENALTIES, models)
        for term, coefficient in [
            ("intercept", model.intercept),
            *model.weights.items(),
        ]
    ]
    coefficients = create_local_dataframe(
        spark, terms, "c double, term string, coefficient double"
    )
    return coefficients.withColumn("odds_ratio", F.exp("coefficient"))


def leak_free_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression predictions with and without ``LEAKING_FEATURES`` to measure target leakage."""
    split_df = _load_split(spark, data_dir)
    training_set = build_training_set(split_df, _get_feature_columns(split_df))
    full_model, reduced_model = fit_logistic_models(
        training_set, [LogisticFitSpec(), LogisticFitSpec(exclude=LEAKING_FEATURES)]
    )
    test_predictions = predict_with_models(
        split_df.filter("is_test"),
        {"all": full_model, "reduced": reduced_model},
        "inputs",
        [LABEL_COL],
    )
    for row in area_under_roc(test_predictions, ["inputs"]).collect():
        logger.info("Test ROC-AUC with %s inputs: %s", row.inputs, row.roc_auc)
    predictions = reduced_model.predict(
        full_model.predict(split_df, "probability_all"), "probability_reduced"
    )
    return predictions.select(
        CUSTOMER_ID_COL, LABEL_COL, "is_test", "probability_all", "probability_reduced"
    )


def woe_logistic_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a weight-of-evidence scorecard, write it as a readable table and return each labelled customer's risk."""
    split_df = _load_split(spark, data_dir)
    scorecard = Scorecard.fit(split_df, _get_feature_columns(split_df))
    write_table(scorecard.as_table(spark), output or work_folder(spark, "scorecard"))
    feature_count = F.lit(len(scorecard.features)).cast("long").alias("features_used")
    return scorecard.predict(split_df).select(
        CUSTOMER_ID_COL, LABEL_COL, "is_test", feature_count, PROBABILITY_COL
    )


def out_of_time_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's current risk label from their features as of 90 days earlier."""
    return predict_out_of_time(load_table(spark, data_dir, "raw_transactions"))


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold AUCs for all eleven candidates, flagging and refitting the best in each model family."""
    split_df = _load_split(spark, data_dir)
    training_set = build_training_set(split_df, _get_feature_columns(split_df))
    results_by_family = tune(training_set)
    trials = [
        {
            "candidate": GRID.index(trial.candidate) + 1,
            **asdict(trial.candidate),
            **{f"auc_fold_{fold}": auc for fold, auc in enumerate(trial.fold_aucs)},
            "cv_score": trial.cv_score,
            "is_best": trial is result.winner,
        }
        for result in results_by_family.values()
        for trial in result.trials
    ]
    schema_ddl = """candidate bigint, model_type string, c double, max_depth bigint, trees bigint,
                 auc_fold_0 double, auc_fold_1 double, auc_fold_2 double, cv_score double, is_best boolean"""
    return create_local_dataframe(spark, trials, schema_ddl)


def training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run tuning, evaluation and registration, and return the stored results, one row per model family."""
    labeled = load_table(spark, data_dir, "labeled_features")
    return run_training_job(spark, labeled, work_folder(spark, "training")).results


def transactions_to_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature, labelling, training and scoring stages in order, and return the stored scores."""
    output = work_folder(spark, "run")
    run_all_stages(spark, load_table(spark, data_dir, "raw_transactions"), output)
    return load_scores(spark, output)


def model_bundle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a model with its preprocessor, then score historical and current transactions with the saved bundle."""
    history = load_table(spark, data_dir, "raw_transactions")
    work_dir = work_folder(spark, "bundle")
    current = apply_deliveries(
        history, load_table(spark, data_dir, "incoming_transactions")
    )
    labels = run_bundle_training(spark, history, f"{work_dir}/registry").labels

    def score_dataset(dataset: str, transactions: DataFrame) -> DataFrame:
        scores = run_bundle_scoring(
            spark, transactions, f"{work_dir}/registry", f"{work_dir}/{dataset}"
        )
        return scores.withColumn("dataset", F.lit(dataset))

    history_scores, current_scores = run_concurrently(
        spark,
        lambda: score_dataset("history", history),
        lambda: score_dataset("current", current),
    )
    inputs = F.col("inputs")
    product_freq_feature = "num__product_id_mean_freq"
    return (
        history_scores.join(labels, CUSTOMER_ID_COL, "left")
        .unionByName(current_scores, allowMissingColumns=True)
        .select(
            "dataset",
            CUSTOMER_ID_COL,
            LABEL_COL,
            inputs["recency"].cast("long").alias("recency"),
            F.coalesce(inputs[product_freq_feature], F.lit(0.0)).alias(
                product_freq_feature
            ),
            "risk_probability",
            "credit_score",
            "risk_category",
        )
    )


def publish_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a release: publish a new model to a copy of the registry, then score with the reloaded serving model.

    In the ``registry`` scenario the production version must keep serving. In ``fallback`` the registry is
    unavailable, so the new model's local copy is used and must reproduce the in-memory model's probabilities.
    """
    features = load_table(spark, data_dir, "labeled_features")
    work_dir = work_folder(spark, "release")
    training_set = build_training_set(filter_labeled(features), feature_names(features))
    model = fit_logistic(training_set)
    registry = open_registry(spark, data_dir).copy_to(f"{work_dir}/registry")
    save_local_copy(spark, model, registry.register(model), f"{work_dir}/local")

    def score_scenario(scenario: str, registry_path: str) -> DataFrame:
        serving = ModelRegistry(spark, registry_path).load_serving(f"{work_dir}/local")
        return model.predict(
            serving.model.predict(features, "risk_probability"), "fitted_probability"
        ).select(
            F.lit(scenario).alias("scenario"),
            CUSTOMER_ID_COL,
            F.lit(serving.version).cast("long").alias("model_version"),
            "risk_probability",
            "fitted_probability",
        )

    return score_scenario("registry", registry.path).union(
        score_scenario("fallback", f"{work_dir}/absent")
    )


def _load_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_split(load_table(spark, data_dir, "labeled_features"))


def _get_feature_columns(split_df: DataFrame) -> list[str]:
    return feature_names(split_df.drop("is_test", "fold"))


def _fit_on_split(split_df: DataFrame, candidate: Candidate) -> Classifier:
    training_set = build_training_set(split_df, _get_feature_columns(split_df))
    return fit_candidate(training_set, candidate)


def _fit_and_predict(split_df: DataFrame, candidate: Candidate) -> DataFrame:
    prediction = (
        exceeds_risk_threshold(F.col(PROBABILITY_COL)).cast("long").alias("prediction")
    )
    return (
        _fit_on_split(split_df, candidate)
        .predict(split_df)
        .select(CUSTOMER_ID_COL, LABEL_COL, "is_test", PROBABILITY_COL, prediction)
    )
