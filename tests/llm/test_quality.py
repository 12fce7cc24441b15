"""Test the compression classifier on held-out labels. The high- and low-quality texts are synthetic."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents_df, read_table_rows
from tests.samples import make_df
from tillscore.llm.quality import CompressionClassifier
from tillscore.llm.queries import quality_scores
from tillscore.sources.tables import load_table

LABELS_SCHEMA = "doc_id long, label int"
VOCABULARIES = (
    "BUY!!! $$$ CLICK### >>>FREE<<< WIN%%% ***NOW*** ~~HOT~~ @@DEAL@@".split(),
    "the river runs through a quiet valley where herons wait among reeds until evening falls".split(),
)


def make_text_for_label(label: int, seed: int, num_words: int = 150) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARIES[label], k=num_words))


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def scores(spark, data_dir):
    return quality_scores(spark, data_dir).collect()


def test_held_out_accuracy(scores, data_dir):
    quality_by_id = dict(read_table_rows(data_dir, "labels", "doc_id", "quality"))
    assert len(scores) == len(read_table_rows(data_dir, "documents", "doc_id"))
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.7)
        for row in scores
    )
    test_rows = [row for row in scores if row.held_out and row.doc_id in quality_by_id]
    assert sum(
        row.predicted == quality_by_id[row.doc_id] for row in test_rows
    ) >= 0.95 * len(test_rows)
    assert (
        brute_force.pairwise_auc(
            [quality_by_id[row.doc_id] for row in test_rows],
            [row.score for row in test_rows],
        )
        >= 0.97
    )


def test_scores_are_independent_of_held_out_labels_metadata_and_partitioning(
    spark, scores, data_dir, tmp_path
):
    docs = load_table(spark, data_dir, "documents").withColumns(
        {"lang": F.lit("x"), "source": F.lit("y")}
    )
    docs.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    labels = read_table_rows(data_dir, "labels", "doc_id", "quality")
    flipped_labels = [
        (doc_id, 1 - quality if is_held_out(doc_id) else quality)
        for doc_id, quality in labels
    ]
    make_df(spark, "doc_id long, quality int", flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_same_rows(quality_scores(spark, str(tmp_path)), scores)


def test_handles_edge_cases_and_scores_full_text(spark):
    train_df = make_documents_df(
        spark,
        [(n, make_text_for_label(n % 2, n)) for n in range(200)]
        + [(200, None), (None, "a"), (1, "")],
    )
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, n % 2) for n in range(202)] + [(None, 1), (3, None), (5, 7), (7, 1)],
    )
    model = CompressionClassifier.fit(train_df, labels, max_documents_per_class=40)
    high_quality_rows = [
        (1, make_text_for_label(1, 900)),
        (1, make_text_for_label(1, 900)),
        (None, make_text_for_label(1, 901)),
        (2, make_text_for_label(1, 902, 300_000)),
    ]
    spam_with_clean_prefix = (
        f"{make_text_for_label(1, 903, 2_000)} {make_text_for_label(0, 904, 50_000)}"
    )
    docs = make_documents_df(
        spark,
        [
            *high_quality_rows,
            (3, None),
            (4, ""),
            (5, make_text_for_label(0, 905)),
            (6, spam_with_clean_prefix),
        ],
    )
    assert_same_rows(
        model.accepted(docs, 0.7), make_documents_df(spark, high_quality_rows)
    )
    assert_same_rows(model.score(docs).filter("doc_id IN (3, 4)"), [(3, 0.0), (4, 0.0)])
    assert model.score(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 1.0), ([(1, 1)], 1.0), ([(1, 0)], 0.0), ([(1, 0), (2, 1)], 0.5)],
)
def test_falls_back_to_class_prior_with_too_few_labels(spark, labels, score):
    docs = make_documents_df(spark, [(1, "some text"), (2, None)])
    model = CompressionClassifier.fit(docs, make_df(spark, LABELS_SCHEMA, labels))
    assert_same_rows(model.score(docs), [(1, score), (2, 0.0)])
