"""Tests for model persistence, serving version selection and fallback."""

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.samples import make_production_version
from tillscore.errors import MissingInputError, TillscoreError
from tillscore.functions.names import feature_names
from tillscore.models.base import build_training_set
from tillscore.models.logistic import LogisticModel
from tillscore.models.registry import (
    PRODUCTION,
    ModelRegistry,
    load_local_copy,
    save_local_copy,
)
from tillscore.models.trees import BOOSTED, FOREST, fit_trees
from tillscore.operators.requests import extract_feature_values, build_responses
from tillscore.operators.scoring import compute_customer_scores
from tillscore.operators.splits import filter_labeled
from tillscore.queries.scoring import TABLE_SCORES_SQL
from tillscore.queries.shared import open_registry
from tillscore.queries.training import publish_and_reload_model
from tillscore.sources.tables import load_table
from tillscore.streaming.replay import replay_in_batches
from tillscore.streaming.serving import RequestScorer

MODEL = LogisticModel(0.1 + 0.2, {"z": 1e-300, "a": -2.5})


def test_serving_prefers_production_then_local_copy_then_latest_version(
    spark, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    local_path = str(tmp_path / "local")

    def get_serving_info():
        serving_version = registry.load_serving(local_path)
        return serving_version.version, serving_version.source

    with pytest.raises(MissingInputError, match="registry or .*local"):
        get_serving_info()
    assert [registry.register(MODEL), registry.register(MODEL)] == [1, 2]
    assert get_serving_info() == (2, "registry")
    save_local_copy(spark, MODEL, 9, local_path)
    assert get_serving_info() == (9, "local copy")
    registry.set_stage(1, PRODUCTION)
    assert get_serving_info() == (1, "registry")
    assert (
        registry.load_serving().model == MODEL
        and registry.load_serving().model.features == ["z", "a"]
    )
    with pytest.raises(MissingInputError, match="no version 5"):
        registry.set_stage(5, PRODUCTION)


def test_plain_table_registry_must_be_copied_before_registering(
    spark, data_dir, tmp_path
):
    source_registry = open_registry(spark, data_dir)
    with pytest.raises(TillscoreError, match="copy_to"):
        source_registry.register(MODEL)
    copied_registry = source_registry.copy_to(str(tmp_path))
    version = copied_registry.register(MODEL)
    assert version == source_registry.next_version()
    assert_same_rows(
        copied_registry.versions().where(f"model_version < {version}"),
        source_registry.versions(),
    )
    assert copied_registry.load_all()[-1].stage is None


@pytest.mark.parametrize("family", [FOREST, BOOSTED])
def test_reloaded_ensemble_scores_identically(spark, awkward_dir, tmp_path, family):
    features_df = load_table(spark, awkward_dir, "labeled_features")
    training_set = build_training_set(
        filter_labeled(features_df), ["recency", "monetary"]
    )
    model = fit_trees(training_set, family, trees=3, max_depth=2)
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    save_local_copy(spark, model, registry.register(model), str(tmp_path / "local"))
    moved = ModelRegistry(
        spark, str((tmp_path / "registry").rename(tmp_path / "moved"))
    )
    copied = moved.copy_to(str(tmp_path / "copy"))
    for reloaded in (
        moved.load_serving(),
        copied.load_serving(),
        load_local_copy(spark, str(tmp_path / "local")),
    ):
        assert_same_rows(
            reloaded.model.predict(features_df), model.predict(features_df), tolerance=0
        )


def test_ensemble_supports_request_scoring_and_score_filters(
    spark, small_dir, tmp_path, capsys
):
    df, requests_df = (
        load_table(spark, small_dir, name)
        for name in ("labeled_features", "prediction_requests")
    )
    model = fit_trees(
        build_training_set(filter_labeled(df), feature_names(df)),
        FOREST,
        trees=3,
        max_depth=2,
    )
    compute_customer_scores(df, make_production_version(model)).where(
        "credit_score > 50"
    ).explain()
    assert capsys.readouterr().out.count("Generate") == 1

    responses_df = build_responses(requests_df, model)
    streamed_df = replay_in_batches(
        lambda: RequestScorer(spark, str(tmp_path), make_production_version(model)),
        requests_df,
    )
    assert_same_rows(streamed_df.drop("model_version"), responses_df)
    pivoted_df = (
        extract_feature_values(requests_df)
        .groupBy("request_id")
        .pivot("feature", model.features)
        .max("value")
    )
    expected_df = model.predict(pivoted_df).select("request_id", "probability")
    accepted = (
        responses_df.where("error IS NULL").join(expected_df, "request_id").toPandas()
    )
    assert len(accepted) > 50 and accepted.risk_probability.values == pytest.approx(
        accepted.probability, abs=1e-4
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_publishing_does_not_promote_and_local_copy_matches_fitted_model(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    result_df = publish_and_reload_model(spark, folder)
    production = run_sql(TABLE_SCORES_SQL, folder).select(
        "customer_id, model_version, risk_probability"
    )
    assert_same_rows(
        result_df.where("scenario = 'registry'").select(*production.columns),
        production.fetchall(),
    )
    fallback = result_df.where("scenario = 'fallback'").toPandas()
    assert set(fallback.model_version) == {open_registry(spark, folder).next_version()}
    assert len(fallback) == len(production) and fallback.risk_probability.equals(
        fallback.fitted_probability
    )
