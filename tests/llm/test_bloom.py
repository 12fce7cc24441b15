"""Tests comparing Bloom filter joins with regular joins."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.samples import make_df
from tillscore.llm.bloom import BloomFilter, bloom_join
from tillscore.operators.joins import BROADCAST_BYTES_KEY
from tillscore.session import session_settings


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_matches_regular_join_on_edge_case_keys_of_narrower_type(spark, how):
    ids = [None, 0, 0, *range(-500, 500)]
    left_df = make_df(
        spark,
        "slot string, doc_id int, bits long",
        [("a", doc_id, 1) for doc_id in ids],
    )
    right_df = make_df(
        spark,
        "doc_id long, note string",
        [(doc_id, "b") for doc_id in (None, 0, *range(-600, 600, 6))],
    )
    actual = bloom_join(left_df, right_df, ["doc_id"], how)
    expected = left_df.join(right_df, "doc_id", how)
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual, expected)


def test_false_positive_rate_is_low(spark):
    filtered_df = BloomFilter.of(spark.range(0, 100_000, 100), ["id"]).passing(
        spark.range(100_000)
    )
    assert 1_000 <= filtered_df.count() < 1_100


def test_overloaded_filter_respects_size_limit_without_false_negatives(spark):
    with session_settings(spark, {BROADCAST_BYTES_KEY: "3200"}):
        bloom = BloomFilter.of(spark.range(0, 100_000, 10), ["id"])
    assert bloom.slots.count() == 100
    assert (
        bloom.passing(spark.range(100_000)).filter(F.col("id") % 10 == 0).count()
        == 10_000
    )
