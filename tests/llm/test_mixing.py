"""Tests comparing source targets with iterative redistribution, and samples with their inclusion probabilities."""

from collections import Counter
from itertools import cycle

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents_df, read_table_rows, split_words
from tests.samples import NAN, make_df
from tillscore.llm.mixing import (
    MixBudget,
    allocate_copies,
    assign_cyclic_weights,
    mix_documents,
)
from tillscore.llm.queries import source_mix

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        remaining_words, remaining_weight = sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights[s] for s in sizes if s not in capped)
        targets = {
            source: remaining_words * weights[source] / remaining_weight
            for source in sizes
            if source not in capped
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in targets
                if targets[source] > 3 * sizes[source]
            }
        ):
            return capped | targets
        capped |= newly_capped


def test_matches_reference_targets_on_sample_data(spark, data_dir):
    rows = read_table_rows(data_dir, "documents", "doc_id", "text", "source")
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes, dict(zip(sorted(sizes), cycle([5, 2, 1]))))
    allocation = source_mix(spark, data_dir)
    expected = [
        (doc_id, len(split_words(text)), sizes[source], float(targets[source]))
        for doc_id, text, source in rows
    ]
    assert_same_rows(
        allocation.select("doc_id", "size", "source_size", "target"), expected
    )
    for row in allocation.collect():
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, rel=0.06)


def test_edge_case_rows_with_excess_redistributed_twice(spark, as_if_large):
    rows = [
        (1, "a b", ""),
        (1, "a b", ""),
        (2, None, "A"),
        (3, "x " * 50, "B"),
        (None, "a", "a"),
        (4, " ", "a"),
    ]
    rows += [
        (5, "x " * 400, None),
        *((doc_id, "x " * 10, "é") for doc_id in range(10, 110)),
    ]
    docs = make_documents_df(spark, rows)
    weights = assign_cyclic_weights(docs, [5, 2, 1])
    expected_weights = {"": 5.0, "A": 2.0, "B": 1.0, "a": 5.0, "é": 2.0, None: 1.0}
    assert_same_rows(weights, expected_weights.items())

    allocation = allocate_copies(docs, weights).collect()
    targets = reference_targets(
        {"": 4, "A": 0, "B": 50, "a": 1, "é": 1_000, None: 400}, expected_weights
    )
    assert {row.source: row.target for row in allocation} == pytest.approx(targets)
    assert_same_rows(
        [(row.doc_id, row.copies) for row in allocation if row.source != "é"],
        [(1, 3), (1, 3), (2, 0), (3, 3), (None, 3), (4, 0), (5, 1)],
    )
    assert sum(row.copies for row in allocation if row.source == "é") == round(
        targets["é"] / 10
    )


def test_inclusion_probability_is_proportional_to_size_and_capped_at_one(spark):
    rows = [(doc_id, "x " * (10, 40)[doc_id % 2], "s") for doc_id in range(2_000)] + [
        (-1, "x " * 200_000, "s")
    ]
    docs = make_documents_df(spark, rows)
    weights = make_df(spark, WEIGHTS_SCHEMA, [("s", 1.0)])
    # The long document leaves a budget of 17,000 words: 10% of the 10-word documents and 40% of the 40-word ones.
    budget = MixBudget(share=217_000 / 250_000)
    allocation = allocate_copies(docs, weights, budget)
    assert_same_rows(
        allocation.groupBy("size").sum("copies"), [(10, 100), (40, 400), (200_000, 1)]
    )

    mixed_docs = mix_documents(docs.repartition(7), weights, budget)
    assert mixed_docs.columns == [*docs.columns, "copy"]
    assert_same_rows(
        mixed_docs.select("doc_id", "copy"),
        allocation.filter("copies = 1").selectExpr("doc_id", "0"),
    )
    reseeded_allocation = allocate_copies(
        docs, weights, MixBudget(budget.share, seed=1)
    )
    assert reseeded_allocation.exceptAll(allocation).count() > 100


def test_excludes_unweighted_sources_and_numbers_copies(spark):
    docs = make_documents_df(
        spark, [(1, "a", "kept"), (2, "b " * 9, "unlisted"), (3, "c", "broken")]
    )
    mixed_docs = mix_documents(
        docs,
        make_df(
            spark, WEIGHTS_SCHEMA, [("kept", 1.0), ("broken", NAN), ("absent", 1.0)]
        ),
    )
    assert_same_rows(mixed_docs.select("doc_id", "copy"), [(1, 0), (1, 1), (1, 2)])


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_input_or_null_text(spark, rows):
    docs = make_documents_df(spark, rows)
    assert_same_rows(
        allocate_copies(docs, assign_cyclic_weights(docs, [1])),
        [(1, None, 0, 0, 0.0, 0)][: len(rows)],
    )
