"""Test the pipeline on the sample corpus plus injected edge cases, built by sampling words from its documents."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.corpora import read_table_rows, with_clashing_columns
from tests.test_lost_executors import simulate_executor_loss
from tillscore.sources import scratch
from tillscore.sources.scratch import materialize
from tillscore.sources.tables import load_table

CLEAN, JUNK, NO_TEXT, ORIGINAL, COPY, NEAR_COPY, QUOTED, QUOTING, LEAK = range(
    10_000, 10_009
)


@pytest.fixture(scope="module")
def planted(data_dir, tmp_path_factory):
    """Return the data directory and the injected texts by ID, as expected after passage deduplication."""
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_table_rows(data_dir, "labels", "doc_id", "quality")
        if quality
    }
    rows = read_table_rows(data_dir, "documents", "doc_id", "text", "lang")
    words = [
        word
        for doc_id, text, lang in rows
        if doc_id in high_quality_ids and lang == "en"
        for word in text.split()
    ]
    rng = random.Random(0)
    clean, original, passage, *filler_texts = (
        " ".join(rng.sample(words, 200)) for _ in range(6)
    )
    benchmark_text = max(
        (text for (text,) in read_table_rows(data_dir, "benchmark", "text")), key=len
    )
    texts = {
        CLEAN: clean,
        JUNK: "!! ".join(clean.upper().split()),
        NO_TEXT: None,
        ORIGINAL: original,
        COPY: original,
        NEAR_COPY: f"{original} and more",
        QUOTED: f"{filler_texts[0]} {passage}",
        QUOTING: f"{passage} {filler_texts[1]}",
        LEAK: f"{filler_texts[2]} {' '.join(benchmark_text.split()[:12])}",
    }
    corpus_dir = tmp_path_factory.mktemp("planted")
    for name in ("documents", "labels", "benchmark"):
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        if name == "documents":
            injected_rows = [
                {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
                for doc_id, text in texts.items()
            ]
            table = pa.concat_tables(
                [
                    table,
                    pa.Table.from_pylist(
                        [*injected_rows, injected_rows[0]], table.schema
                    ),
                ]
            )
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir), texts | {QUOTING: filler_texts[1]}


@pytest.fixture(scope="module")
def outputs(spark, planted):
    docs = with_clashing_columns(load_table(spark, planted[0], "documents"))
    stage_outputs = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs = materialize(stage(spark, docs, planted[0]))
    return stage_outputs


def test_each_stage_removes_only_expected_documents(outputs, planted):
    remaining_ids, texts = set(planted[1]), planted[1]
    removed_by_stage = {
        "quality": {JUNK, NO_TEXT},
        "near_duplicates": {COPY, NEAR_COPY},
        "decontamination": {LEAK},
    }
    for name, _ in corpus_pipeline.STAGES[:-1]:
        remaining_ids -= removed_by_stage.get(name, set())
        assert outputs[name].dtypes == outputs["input"].dtypes
        assert {
            row.doc_id for row in outputs[name].filter(f"doc_id >= {CLEAN}").collect()
        } == remaining_ids
    cleaned_df = (
        outputs["decontamination"]
        .filter(f"doc_id >= {CLEAN}")
        .select("doc_id", "text", "n_chars")
    )
    assert_same_rows(
        cleaned_df,
        [(doc_id, texts[doc_id], len(texts[doc_id])) for doc_id in remaining_ids],
    )


def test_mixing_preserves_approximate_word_count(outputs):
    cleaned_df = outputs["decontamination"]
    mixed_df = outputs["mixing"]
    assert mixed_df.drop("copy").subtract(cleaned_df).count() == 0
    assert {row["copy"] for row in mixed_df.select("copy").collect()} == {0, 1, 2}
    word_counts = [
        sum(len(row.text.split()) for row in df.collect())
        for df in (cleaned_df, mixed_df)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], rel=0.02)


def test_output_is_unchanged_by_repeated_executor_loss(
    spark, outputs, planted, monkeypatch
):
    original_work_folder = scratch.work_folder

    def work_folder_with_executor_loss(*args):
        simulate_executor_loss(spark)
        return original_work_folder(*args)

    monkeypatch.setattr(scratch, "work_folder", work_folder_with_executor_loss)
    mixed_df = corpus_pipeline.run(spark, planted[0])
    assert_same_rows(mixed_df, outputs["mixing"].select(*mixed_df.columns))


def test_every_stage_handles_empty_input(spark, outputs, planted):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, outputs["input"].limit(0), planted[0]).count() == 0
