"""Tests for alternative timestamp formats, profile specs and models bundled with their preprocessing."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql
from tests.samples import INF, make_df
from tillscore.cli import main
from tillscore.errors import MissingInputError, TillscoreError
from tillscore.models.stages import CustomerProfiler
from tillscore.operators.profiles import ProfileSpec, build_customer_profiles
from tillscore.plans.bundle import run_bundle_training
from tillscore.plans.scoring import run_bundle_scoring, run_transaction_scoring
from tillscore.queries.features import FEATURE_TABLE_SQL, PROFILES_SQL
from tillscore.queries.ingestion import MERGED_TRANSACTIONS_SQL
from tillscore.queries.labels import RFM_SQL
from tillscore.queries.streams import MERGED_RFM_SQL
from tillscore.queries.training import model_bundle_job
from tillscore.sources.tables import load_table


def test_custom_profile_is_written_as_standard_csv(spark, tmp_path):
    rows = [
        ("a", 1.0, "x"),
        ("a", 2.0, "y"),
        ("a", 2.0, "y"),
        ("a", 1.0, None),
        ("a", INF, None),
        ("b", None, None),
    ]
    sales_df = make_df(
        spark,
        "shop string, price double, item string",
        [*rows, ("c", 7.0, "x"), (None, 9.0, "x")],
    )
    sales_df.write.parquet(input_path := str(tmp_path / "sales"))
    aggregates = {"price": ["median", "min", "nunique"], "item": ["nunique"]}
    spec = {
        "key": "shop",
        "aggregates": aggregates,
        "popularity": ["item", "absent"],
        "favourites": ["item"],
    }
    (tmp_path / "spec.json").write_text(json.dumps(spec))
    cli_args = [
        "--transactions",
        input_path,
        "--spec",
        str(tmp_path / "spec.json"),
        "--output",
        str(tmp_path / "out"),
    ]
    assert main(["profiles", *cli_args]) == 0
    output_df = spark.read.csv(str(tmp_path / "out"), header=True, inferSchema=True)
    expected = [
        ("a", 1.5, 1.0, 2, 2, 7 / 3, "y"),
        ("b", 0.0, 0.0, 0, 0, 0.0, "0"),
        ("c", 7.0, 7.0, 1, 1, 3.0, "x"),
    ]
    assert (
        output_df.columns
        == "shop price_median price_min price_nunique item_nunique item_mean_freq item".split()
    )
    assert_same_rows(output_df, expected)

    CustomerProfiler(ProfileSpec(**spec)).save(str(tmp_path / "stage"))
    assert_same_rows(
        CustomerProfiler.load(str(tmp_path / "stage")).transform(sales_df), expected
    )
    with pytest.raises(MissingInputError, match="weight"):
        build_customer_profiles(sales_df, ProfileSpec("shop", {"weight": ["sum"]}))
    with pytest.raises(TillscoreError, match="'average'"):
        ProfileSpec("shop", {"price": ["average"]})


def test_bundle_model_is_optimal_and_not_refitted_on_new_transactions(spark, small_dir):
    def query_by_customer(sql):
        return run_sql(sql, small_dir).df().set_index("customer_id").sort_index()

    result = (
        model_bundle_job(spark, small_dir)
        .toPandas()
        .set_index(["dataset", "customer_id"])
        .sort_index()
    )
    history = result.loc["history"]
    current = result.loc["current"]
    features = query_by_customer(FEATURE_TABLE_SQL).pivot(
        columns="feature", values="value"
    )
    inputs = features.join(query_by_customer(RFM_SQL).drop(columns="snapshot"))
    has_label = history.is_high_risk.notna()
    # At the loss minimum, the weights equal the residual-weighted sum of the inputs, and the residuals sum to 0.
    residuals = (history.is_high_risk - history.risk_probability)[has_label]
    margins = inputs.fillna(0).astype(float) @ (
        inputs[has_label].T.astype(float) @ residuals
    )
    unsaturated_probs = history.risk_probability[
        history.risk_probability.between(1e-9, 1 - 1e-9)
    ]
    assert (
        np.log(unsaturated_probs / (1 - unsaturated_probs)) - margins
    ).std() < 1e-2 and abs(residuals.sum()) < 1e-5

    assert current.is_high_risk.isna().all()
    assert (
        current.recency.fillna(-1).tolist()
        == query_by_customer(MERGED_RFM_SQL).recency.fillna(-1).tolist()
    )
    mean_train_freq_sql = f"""
        SELECT customer_id, coalesce(avg(n), 0) AS mean FROM ({MERGED_TRANSACTIONS_SQL})
        LEFT JOIN (SELECT product_id, count(*) AS n FROM raw_transactions GROUP BY 1) USING (product_id)
        WHERE customer_id IS NOT NULL GROUP BY 1"""
    train_freqs = query_by_customer(PROFILES_SQL).product_id_mean_freq
    expected = (
        query_by_customer(mean_train_freq_sql)["mean"] - train_freqs.mean()
    ) / train_freqs.std(ddof=0)
    pd.testing.assert_series_equal(
        current.num__product_id_mean_freq, expected, check_names=False
    )


def test_moved_bundle_is_self_contained_and_reports_missing_inputs(
    spark, awkward_dir, tmp_path
):
    raw_df = load_table(spark, awkward_dir, "raw_transactions")
    output = str(tmp_path / "scores")
    run_bundle_training(spark, raw_df, str(tmp_path / "before"))
    registry = str((tmp_path / "before").rename(tmp_path / "after"))
    expected = (
        run_bundle_scoring(spark, raw_df, registry, output)
        .where("customer_id > 20")
        .drop("inputs")
        .collect()
    )
    # Null out the other rows' customer and product IDs. This keeps the snapshot but would change a refitted scaler.
    masked_cols = {
        name: F.expr(f"IF(customer_id > 20, {name}, NULL)")
        for name in ("customer_id", "product_id")
    }
    assert_same_rows(
        run_transaction_scoring(
            spark, raw_df.withColumns(masked_cols), registry, output
        ),
        expected,
    )
    with pytest.raises(MissingInputError, match="product_id"):
        run_bundle_scoring(spark, raw_df.drop("product_id"), registry, output)
    with pytest.raises(MissingInputError, match="without its preprocessing"):
        run_bundle_scoring(
            spark, raw_df, f"{awkward_dir}/model_versions.parquet", output
        )
