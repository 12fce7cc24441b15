"""Tests comparing the Chosen Path similarity join with a brute-force all-pairs search."""

import random
from itertools import combinations

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    make_documents_df,
    replace_random_words,
    random_text,
    read_table_rows,
    split_words,
)
from tests.samples import make_df
from tillscore.llm.components import EDGE_SCHEMA, connected_components
from tillscore.llm.near_duplicates import (
    ChosenPathConfig,
    cluster_near_duplicates,
    remove_near_duplicates,
)
from tillscore.llm.queries import near_duplicate_components
from tillscore.session import session_settings


def brute_force_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(rows, config: ChosenPathConfig) -> list[tuple]:
    def extract_shingles(text):
        words = split_words(ascii_lower(text))
        width = config.shingle_words
        return {
            " ".join(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
            if words
        }

    def meets_jaccard_threshold(left, right):
        return (overlap := len(left & right)) and 100 * overlap >= config.percent * (
            len(left) + len(right) - overlap
        )

    shingles = {doc_id: extract_shingles(text) for doc_id, text in rows}
    component_ids = brute_force_components(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if meets_jaccard_threshold(shingles[a], shingles[b])
        ],
    )
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, _ in rows
    ]


def test_matches_brute_force_on_sample_data(spark, data_dir):
    expected = brute_force_near_duplicates(
        read_table_rows(data_dir, "documents", "doc_id", "text"),
        ChosenPathConfig(shingle_words=4),
    )
    assert_same_rows(near_duplicate_components(spark, data_dir), expected)


def test_similarity_threshold_boundary(spark):
    # Each shorter document has 80 or 79 shingles, a subset of the 100 in its longer counterpart.
    rows = [(2 * n, random_text(n, 104)) for n in range(400)] + [
        (2 * n + 1, random_text(n, 84 - n % 2)) for n in range(400)
    ]
    duplicates = (
        cluster_near_duplicates(make_documents_df(spark, rows))
        .filter("NOT kept")
        .select("doc_id", "component_id")
    )
    assert_same_rows(duplicates, [(2 * n + 1, 2 * n) for n in range(0, 400, 2)])


def test_clusters_much_larger_than_leaf_size(spark):
    base = random_text("base", 200)
    hub = random_text("hub", 100)
    chain = random_text("chain", 400).split()
    boilerplate = random_text("b", 40)
    texts = [replace_random_words(base, n, n % 6) for n in range(150)] + [base] * 150
    texts += [replace_random_words(hub, n, 2) for n in range(80)] + [hub]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        f"{boilerplate} {replace_random_words(random_text(n // 2, 60), n, 1)}"
        for n in range(200)
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    config = ChosenPathConfig(leaf_size=24)
    assert_same_rows(
        cluster_near_duplicates(make_documents_df(spark, rows), config),
        brute_force_near_duplicates(rows, config),
    )


def test_edge_case_rows(spark, as_if_large):
    long_text = random_text(0, 150_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "A b",
        "a\tB",
        "b a",
        "É",
        "é",
        "a b a",
        long_text,
        replace_random_words(long_text, 0, 500),
    ]
    rows = [*enumerate(texts), (4, "A b"), (5, "a\tB")]
    config = ChosenPathConfig(leaf_size=200)
    actual = cluster_near_duplicates(
        make_documents_df(spark, [*rows, (None, "a b")]), config
    )
    assert_same_rows(
        actual, [*brute_force_near_duplicates(rows, config), (None, 1, None, True)]
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_keeps_one_row_per_cluster_and_preserves_columns(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("as_if_large")
    text = random_text(0, 200)
    expected_rows = [
        (1, text, "first"),
        (3, None, None),
        (4, None, None),
        (None, text, "no id"),
    ]
    docs = make_documents_df(
        spark,
        [
            *expected_rows,
            (1, text, "first"),
            (2, replace_random_words(text, 0, 1), "second"),
        ],
    ).select("source", "*")
    docs = docs.toDF("origin", *docs.columns[1:])
    deduplicated_docs = remove_near_duplicates(docs)
    assert deduplicated_docs.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_docs.drop("origin"), make_documents_df(spark, expected_rows)
    )


def test_empty_input(spark):
    assert remove_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_higher_recall_requires_more_trees_and_lower_sketch_threshold(percent):
    low_recall = ChosenPathConfig(percent=percent, recall=0.9)
    high_recall = ChosenPathConfig(percent=percent, recall=0.999999)
    assert (
        1 <= low_recall.trees <= high_recall.trees
        and (1 - percent / 100) ** high_recall.trees <= 1e-6
    )
    assert high_recall.min_agreements <= low_recall.min_agreements <= 1.28 * percent


def test_connected_components_of_path_star_and_random_graphs_across_partitions(spark):
    rng = random.Random(0)
    path = rng.sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(100, 400)), (5, 5)]
    edges += [
        (rng.randrange(1_000, 1_100), rng.randrange(1_000, 1_100)) for _ in range(60)
    ]
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = connected_components(make_df(spark, EDGE_SCHEMA, edges))
    assert_same_rows(
        actual,
        [
            (node, component_id)
            for node, component_id in expected.items()
            if node != component_id
        ],
    )
