"""Tests that iterative jobs return the same rows when shuffle output and cached blocks are lost between passes."""

import pytest

from tests.compare import assert_same_rows
from tillscore.queries.evidence import woe_bins
from tillscore.queries.ingestion import ingest_transaction_files
from tillscore.queries.labels import rfm_kmeans
from tillscore.queries.training import logistic_regression


def simulate_executor_loss(spark) -> None:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "query", [ingest_transaction_files, woe_bins, rfm_kmeans, logistic_regression]
)
def test_results_are_unchanged_by_executor_loss_after_each_collect(
    spark, small_dir, monkeypatch, query
):
    baseline_df = query(spark, small_dir)
    original_collect = type(baseline_df).collect

    def collect_with_executor_loss(df):
        rows = original_collect(df)
        simulate_executor_loss(spark)
        return rows

    monkeypatch.setattr(type(baseline_df), "collect", collect_with_executor_loss)
    assert_same_rows(query(spark, small_dir), baseline_df)
