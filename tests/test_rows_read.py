"""Tests for the number of input rows that jobs scan, as measured from the Spark event log."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.event_log import rows_scanned, count_rows_for_path
from tests.samples import make_arrow_table, make_df, make_production_version
from tillscore.models.logistic import LogisticModel
from tillscore.operators.history import TransactionHistory, apply_deliveries
from tillscore.operators.joins import BROADCAST_BYTES_KEY
from tillscore.operators.profiles import build_customer_profiles
from tillscore.plans import refresh
from tillscore.plans.refresh import CustomerStore
from tillscore.schema import DELIVERIES_SCHEMA, TRANSACTIONS_SCHEMA
from tillscore.session import session_settings
from tillscore.sources import commits, files
from tillscore.sources.tables import load_table
from tillscore.streaming.customers import Rescorer
from tillscore.streaming.replay import replay_in_batches
from tillscore.streaming.serving import LookupResponder

MODEL = make_production_version(
    LogisticModel(0.0, {"recency": 0.01, "num__product_id_mean_freq": 1.0})
)
HISTORY_ROWS = 300_000


def test_single_row_delivery_scans_small_fraction_of_history(spark, tmp_path):
    generated_df = spark.range(0, HISTORY_ROWS, 1, 4).selectExpr(
        "id AS transaction_id",
        "id % 5000 AS customer_id",
        "id % 997 AS product_id",
        "id % 7 AS provider_id",
        "double(id % 11) AS txn_value",
        "string(date_add(date'2025-01-01', int(id / 5000))) AS transaction_start_time",
    )
    history_df = make_df(spark, TRANSACTIONS_SCHEMA, []).unionByName(
        generated_df, allowMissingColumns=True
    )
    job = Rescorer(spark, str(tmp_path / "job"), history_df, MODEL)
    landing_dir = tmp_path / "landing"
    # Reassign a customer's latest transaction to another customer and product, the most expensive kind of update.
    update = dict(
        delivery_id=1,
        received_at=0,
        transaction_id=HISTORY_ROWS - 9,
        customer_id=17,
        product_id=5,
    )
    landing_dir.mkdir()
    pq.write_table(
        make_arrow_table(DELIVERIES_SCHEMA, [update]), landing_dir / "delivery.parquet"
    )
    with rows_scanned(spark, tmp_path / "log") as scan_counts:
        job.start(job.read_feed(str(landing_dir))).awaitTermination()
    assert 0 < count_rows_for_path(scan_counts, "/history/") < 0.05 * HISTORY_ROWS
    assert scan_counts.total() < 0.35 * HISTORY_ROWS

    recomputed_df = build_customer_profiles(
        apply_deliveries(history_df, make_df(spark, DELIVERIES_SCHEMA, [update]))
    )
    assert_same_rows(CustomerStore(spark, job.output).profiles(), recomputed_df)


@pytest.mark.parametrize("broadcast_bytes", ["-1", "1000000"])
def test_large_delivery_defers_purchase_aggregation_until_next_small_delivery(
    spark, awkward_dir, tmp_path, monkeypatch, broadcast_bytes
):
    history_df, incoming_df = (
        load_table(spark, awkward_dir, f"{name}_transactions")
        for name in ("raw", "incoming")
    )
    bulk_df = incoming_df.filter("delivery_id % 5 > 0")
    store = CustomerStore(spark, str(tmp_path), measures=False)
    store.history.start(history_df)
    store.refresh()
    store.history.merge(bulk_df)
    with monkeypatch.context() as patch, session_settings(
        spark, {BROADCAST_BYTES_KEY: broadcast_bytes}
    ):
        patch.setattr(refresh, "_RECOUNT_ROWS", 0)
        store.refresh()
    assert commits.get_latest_commit(spark, str(tmp_path / "purchases")).version == 0
    assert_same_rows(
        store.profiles(), build_customer_profiles(apply_deliveries(history_df, bulk_df))
    )

    store.history.merge(incoming_df)
    store.refresh()
    assert commits.get_latest_commit(spark, str(tmp_path / "purchases")).version == 2
    assert_same_rows(
        store.profiles(),
        build_customer_profiles(apply_deliveries(history_df, incoming_df)),
    )


def test_history_reads_avoid_shuffle_join_after_inserting_new_ids(
    spark, tmp_path, capsys
):
    history = TransactionHistory(spark, str(tmp_path))
    history.start(spark.range(100).selectExpr("id AS transaction_id", "0 AS amount"))
    metadata = ["timestamp_ntz'2025-01-01' AS received_at", "id AS delivery_id"]
    history.merge(
        spark.range(2_000)
        .filter("id = 0 OR id > 98")
        .selectExpr("id transaction_id", "1 amount", *metadata)
    )
    with session_settings(spark, {BROADCAST_BYTES_KEY: "1000"}):
        current_df = history.read()
        retracted_df = history.changes(0, 1).filter("sign < 0")
    current_df.explain()
    retracted_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert_same_rows(
        current_df, [(txn_id, int(not 0 < txn_id < 99)) for txn_id in range(2_000)]
    )
    assert_same_rows(retracted_df, [(0, 0, -1), (99, 0, -1)])


def test_lookup_stream_scores_customers_once(spark, awkward_dir, tmp_path):
    df = load_table(spark, awkward_dir, "labeled_features")
    with rows_scanned(spark, tmp_path / "log") as scan_counts:
        job_factory = partial(LookupResponder, spark, str(tmp_path / "job"), df, MODEL)
        responses_df = replay_in_batches(
            job_factory, load_table(spark, awkward_dir, "customer_lookups"), portions=2
        )
    assert (
        count_rows_for_path(scan_counts, "labeled_features") == df.count()
        and responses_df.filter(F.col("found")).count() > 0
    )


def test_get_latest_commit_avoids_full_commit_log_scan(spark, tmp_path, monkeypatch):
    (tmp_path / "_commits").mkdir()
    for i in range(1_000):
        (tmp_path / "_commits" / str(i)).write_text(
            f'{{"version": {2 * i}, "names": ["x"], "note": null}}'
        )
    accessed_paths, locate = [], files.locate
    monkeypatch.setattr(
        files,
        "locate",
        lambda session, path: accessed_paths.append(path) or locate(session, path),
    )
    assert commits.get_latest_commit(spark, str(tmp_path)).version == 1_998
    assert len(accessed_paths) < 25 and str(tmp_path / "_commits") not in accessed_paths
