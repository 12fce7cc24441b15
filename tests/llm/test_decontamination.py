"""Tests comparing the prefix-filtered join with a brute-force sliding-window search on synthetic benchmark items."""

import random
import re

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    make_documents_df,
    random_text,
    with_clashing_columns,
)
from tests.samples import make_df
from tillscore.llm.decontamination import (
    OverlapConfig,
    detect_contamination,
    without_contaminated,
)
from tillscore.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap


def make_benchmark_df(spark, items):
    return with_clashing_columns(make_df(spark, "item_id long, text string", items))


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(rows, items, overlap):
    def is_match(window, candidate):
        width = min(overlap.shingle_words, len(window))
        shingle_matches = [
            window[i : i + width] == candidate[i : i + width]
            for i in range(len(window) - width + 1)
        ]
        return sum(shingle_matches) >= overlap.min_containment * len(shingle_matches)

    windows = [
        (item_id, words[start : start + overlap.window_words])
        for item_id, text in items
        if (words := split_words(text))
        for start in range(max(len(words) - overlap.window_words, 0) + 1)
    ]
    for doc_id, text in rows:
        words, matched_positions, item_ids = split_words(text), set(), set()
        for item_id, window in windows:
            for start in range(len(words) - len(window) + 1):
                if is_match(window, words[start : start + len(window)]):
                    matched_positions.update(range(start, start + len(window)))
                    item_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_positions
        ), sorted(item_ids - {None})


def assert_equals_brute_force(spark, rows, items, overlap):
    actual = detect_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), overlap
    ).collect()
    expanded_rows = [
        (*row[:3], [pos for span in row.spans for pos in range(*span)], row.item_ids)
        for row in actual
    ]
    assert_same_rows(expanded_rows, brute_force_contamination(rows, items, overlap))


def test_matches_sql_on_sample_data(spark, data_dir):
    assert_matches_sql(
        benchmark_overlap(spark, data_dir), BENCHMARK_OVERLAP_SQL, data_dir
    )


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(7, 3), OverlapConfig(9, 2, min_containment=0.75)], ids=str
)
def test_small_vocabulary_with_frequent_shingles(spark, as_if_large, overlap):
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(60))))
        for doc_id in range(50)
    ]
    items = [
        (item_id, " ".join(rng.choices("abc", k=rng.randrange(5, 16))))
        for item_id in range(12)
    ]
    assert_equals_brute_force(spark, rows, items, overlap)


def test_edge_case_rows(spark):
    item = "One, two; THREE four_five six\nseven (eight) nine 10 Élan"
    items = [(2, item), (2, item), (10, item.lower()), (3, "İx Ünï")]
    items += [(None, "solo"), (4, None), (5, "?!"), (6, "a a a"), (7, "ΟΔΟΣ straße")]
    texts = [item, item.upper(), "one two three four five six seven eight nine"]
    texts += ["İX-Ünï ünï", "a solo a a a a", "", None, "ΟΔΟΣ'Straße", "οδος strasse"]
    rows = [
        *enumerate(texts),
        (0, item),
        (1, "solo"),
        (None, item),
        (None, "a\u00a0solo \U0001f381"),
    ]
    assert_equals_brute_force(spark, rows, items, OverlapConfig())


def test_long_texts_are_not_truncated(spark):
    item = random_text("item", 5_000)
    docs = make_documents_df(
        spark,
        [
            (1, f"{random_text(1, 200_000)} {item}"),
            (2, random_text(2, 200_000)),
            (3, None),
            (3, None),
        ],
    )
    benchmark_df = make_benchmark_df(spark, [(7, item)])
    actual = detect_contamination(docs, benchmark_df).filter("doc_id = 1").first()
    assert tuple(actual) == (1, 205_000, 5_000, [(200_000, 205_000)], [7])
    clean_docs = without_contaminated(docs, benchmark_df)
    assert clean_docs.dtypes == docs.dtypes
    assert_same_rows(clean_docs, docs.filter("doc_id > 1"))


@pytest.mark.parametrize("overlap", [OverlapConfig(), OverlapConfig(3, 5)], ids=str)
def test_detects_passages_around_block_boundary(spark, overlap):
    item = random_text("item", 11)
    rows = [
        (
            offset,
            f"{random_text(offset, offset)} {item} {random_text(-offset, offset % 3)}",
        )
        for offset in (0, 1, *range(243, 259))
    ]
    assert_equals_brute_force(spark, rows, [(1, item), (2, item.split()[-1])], overlap)


def test_drops_rows_by_text_not_id_when_broadcast_is_disabled(spark, as_if_large):
    clean_rows = [(1, "clean"), (1, "clean"), (None, "clean"), (2, None)]
    docs = make_documents_df(
        spark, [*clean_rows, (1, "a leak"), (None, "a leak"), (3, "Leak!")]
    )
    assert_same_rows(
        without_contaminated(docs, make_benchmark_df(spark, [(1, "leak")])),
        make_documents_df(spark, clean_rows),
    )


def test_empty_inputs(spark):
    assert_equals_brute_force(spark, [], [(1, "a")], OverlapConfig())
    assert_equals_brute_force(spark, [(1, "a")], [], OverlapConfig())
