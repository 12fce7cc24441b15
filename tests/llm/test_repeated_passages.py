"""Test sparse suffix array deduplication against a brute-force sliding-window reference."""

import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    random_text,
    read_table_rows,
    split_words,
)
from tillscore.llm.queries import deduplicated_passages
from tillscore.llm.repeated_passages import (
    PassageConfig,
    extract_repeated_passages,
    remove_repeated_passages,
)
from tillscore.session import session_settings


def assert_equals_brute_force(result_df, rows, min_words):
    first_occurrence, removed_positions = {}, {}
    for doc_id, text in sorted(rows):
        words, removed_positions[doc_id] = split_words(text), set()
        for start in range(len(words) - min_words + 1):
            if first_occurrence.setdefault(
                " ".join(words[start : start + min_words]), (doc_id, start)
            ) < (doc_id, start):
                removed_positions[doc_id].update(range(start, start + min_words))
    actual_rows = result_df.collect()
    texts = dict(rows)
    assert len(actual_rows) == len(rows) and any(removed_positions.values())
    for row in actual_rows:
        assert [pos for span in row.spans for pos in range(*span)] == sorted(
            removed_positions[row.doc_id]
        )
        assert row.n_removed == len(removed_positions[row.doc_id])
        remaining_words = [
            word
            for pos, word in enumerate(split_words(texts[row.doc_id]))
            if pos not in removed_positions[row.doc_id]
        ]
        assert (
            split_words(row.text) == remaining_words
            if row.spans
            else row.text == texts[row.doc_id]
        )


def test_matches_brute_force_on_sample_data(spark, data_dir):
    rows = read_table_rows(data_dir, "documents", "doc_id", "text")
    assert_equals_brute_force(deduplicated_passages(spark, data_dir), rows, 50)


@pytest.mark.parametrize(
    "passages",
    [PassageConfig(12, 3, bucket_rows=7), PassageConfig(11, 10), PassageConfig(13, 8)],
    ids=str,
)
def test_handles_frequent_seeds_from_two_word_vocabulary(spark, as_if_large, passages):
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(70))))
        for doc_id in range(60)
    ]
    rows += [(60, "a " * 200), (61, "a " * 13)]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "11"}
    ):
        assert_equals_brute_force(
            extract_repeated_passages(make_documents_df(spark, rows), passages),
            rows,
            passages.min_words,
        )


def test_handles_high_frequency_passage_and_very_long_text(spark):
    shared_passage = random_text("shared", 80)
    long_text = random_text("long", 300_000)
    rows = [
        (
            n,
            f"{random_text(n, n % 40)} {replace_random_words(shared_passage, n, n % 2)} {random_text(-n, n % 7)}",
        )
        for n in range(1, 400)
    ]
    rows += [(500, long_text), (501, replace_random_words(long_text, 0, 2_000))]
    assert_equals_brute_force(
        extract_repeated_passages(
            make_documents_df(spark, rows), PassageConfig(bucket_rows=50)
        ),
        rows,
        50,
    )


def test_removal_handles_edge_cases_and_drops_fully_duplicated_documents(spark):
    passage = random_text(0, 50)
    truncated = passage.rpartition(" ")[0]
    doubled = f"{passage} {passage}"
    respaced = passage.replace(" ", "\t ")
    unchanged_rows = [(None, passage), (4, f" {truncated}\n"), (5, None), (6, "")]
    rows = [
        *unchanged_rows,
        (2, f"Start\n{respaced}  end."),
        (3, passage),
        (7, f"é {passage}"),
        (7, "other"),
    ]
    rows += [(1, doubled), (1, doubled)]
    docs = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    result_df = remove_repeated_passages(docs)
    expected_df = make_documents_df(
        spark,
        [
            *unchanged_rows,
            (1, passage),
            (1, passage),
            (2, "Start\nend."),
            (7, "é"),
            (7, "other"),
        ],
    )
    assert result_df.dtypes == docs.dtypes
    assert_same_rows(result_df, expected_df.withColumn("n_chars", F.length("text")))


def test_deduplicates_passages_within_a_document(spark):
    single_doc_passage = random_text("own", 50)
    shared_passage = random_text("shared", 70)
    short_passage = random_text("short", 49)
    rows = [
        (1, f"{single_doc_passage} {random_text(1, 9)} {single_doc_passage}"),
        (
            2,
            f"{random_text(2, 30)} {shared_passage} {random_text(3, 5)} {shared_passage} {shared_passage}",
        ),
        (3, shared_passage),
        (4, f"{short_passage} {random_text(4, 5)} {short_passage}"),
        (5, f"{random_text(5, 7)} " * 3_000),
    ]
    assert_equals_brute_force(
        extract_repeated_passages(make_documents_df(spark, rows)), rows, 50
    )


@pytest.mark.parametrize("bucket_rows", [1, 1_000])
def test_texts_with_same_id_are_deduplicated_independently(
    spark, as_if_large, bucket_rows
):
    passage = random_text(0, 50)
    rows = [
        (1, f"{passage} a {passage}"),
        (1, f"b {passage} c {passage}"),
        (1, f"d e {passage}"),
    ]
    result_df = extract_repeated_passages(
        make_documents_df(spark, rows), PassageConfig(bucket_rows=bucket_rows)
    ).select("text")
    assert_same_rows(
        result_df, [(f"{passage} a",), (f"b {passage} c",), (f"d e {passage}",)]
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_repeated_passages(make_documents_df(spark, [])).collect() == []
