"""Test tiled top-k vector search against a brute-force sort of all scores."""

import numpy as np
import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import with_clashing_columns
from tests.samples import INF, NAN, make_df
from tillscore.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from tillscore.llm.vector_search import top_inner_products


def make_vectors_df(spark, rows, element_type="long"):
    return with_clashing_columns(
        make_df(spark, f"vec_id long, embedding array<{element_type}>", rows)
    )


def brute_force_top_k(queries, corpus, k):
    for query_id, query in queries:
        scores = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(
            sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k], 1
        ):
            yield query_id, rank, vec_id, score


def test_matches_sql_on_sample_data(spark, data_dir):
    assert_matches_sql(nearest_vectors(spark, data_dir), NEAREST_VECTORS_SQL, data_dir)


@pytest.mark.parametrize(
    ("kind", "scale"), [("long", 1), ("double", 0.5), ("long", 2**29 + 1)]
)
def test_tie_breaking_is_consistent_across_tiles_and_merge_levels(spark, kind, scale):
    rows = list(
        enumerate(
            (np.random.default_rng(0).integers(-1, 2, (150, 3)) * scale).tolist(), -20
        )
    )
    result_df = top_inner_products(
        make_vectors_df(spark, rows[::4], kind),
        make_vectors_df(spark, rows, kind),
        7,
        tile_rows=16,
        fan_in=3,
    )
    assert_same_rows(result_df, brute_force_top_k(rows[::4], rows, 7), tolerance=0)


def test_ignores_invalid_rows_and_duplicate_ids(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [3.0]), (3, [0.0, 1.0, 9.0])]
    ignored_rows = [
        (1, [1.0, 2.0]),
        (2, [4.0]),
        (None, [9.0]),
        (4, None),
        (5, [None]),
        (6, [NAN]),
        (7, [1.0, -INF]),
    ]
    df = make_vectors_df(spark, valid_rows + ignored_rows, "double")
    assert_same_rows(
        top_inner_products(df, df), brute_force_top_k(valid_rows, valid_rows, 10)
    )


def test_empty_vectors_score_zero_and_overflowing_scores_are_clamped(spark):
    result_df = top_inner_products(
        make_vectors_df(spark, [(0, [2**62])]),
        make_vectors_df(spark, [(1, [8]), (2, []), (3, [-8])]),
    )
    assert_same_rows(
        result_df, [(0, 1, 1, 2**63 - 1), (0, 2, 2, 0), (0, 3, 3, -(2**63))]
    )


def test_empty_queries_or_corpus_return_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1])])
    assert (
        top_inner_products(empty_df, single_row_df).count()
        == top_inner_products(single_row_df, empty_df).count()
        == 0
    )
