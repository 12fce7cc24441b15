"""Queries that apply the corpus operators to a data directory, with equivalent DuckDB SQL where possible."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscore.llm.captures import assemble_captures, page_index
from tillscore.llm.decontamination import detect_contamination
from tillscore.llm.licenses import scan_licenses
from tillscore.llm.mixing import allocate_copies, assign_cyclic_weights
from tillscore.llm.near_duplicates import ChosenPathConfig, cluster_near_duplicates
from tillscore.llm.quality import CompressionClassifier
from tillscore.llm.repeated_passages import extract_repeated_passages
from tillscore.llm.token_counts import count_tokens
from tillscore.llm.vector_search import is_finite_vector, top_inner_products
from tillscore.llm.warc_files import read_records, write_archives
from tillscore.sources.scratch import materialize, temporary_tables, work_folder
from tillscore.sources.tables import load_table

QUALITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 2_048
TOKENIZER_FILE = "word_bpe_49k.json"

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS whole FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.whole, c.whole)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM split WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM split, (SELECT DISTINCT size FROM windows) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT id, item_id, unnest(range(start, start + size)) AS place FROM stretches NATURAL JOIN windows)
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(list_count(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words seen earlier in the corpus, returning the remaining text and removed spans."""
    deduplicated = extract_repeated_passages(load_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        (F.col("n_removed") > 0).alias("has_repeats"),
        "n_removed",
        "spans",
        "text",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th ``vec_id``, with vectors quantised to 1/1024."""
    finite_embeddings = load_table(spark, data_dir, "embeddings").filter(
        is_finite_vector(F.col("embedding"))
    )
    quantised = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")))
    vectors = finite_embeddings.select("vec_id", quantised.alias("embedding"))
    return top_inner_products(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matching items."""
    overlap = detect_contamination(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(load_table(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    docs = load_table(spark, data_dir, "documents")
    allocated = allocate_copies(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return allocated.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence texts and notices in each document."""
    return scan_licenses(load_table(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components, at 80% Jaccard similarity over four-word shingles."""
    return cluster_near_duplicates(
        load_table(spark, data_dir, "documents"), ChosenPathConfig(shingle_words=4)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back and index the captures."""
    archive_dir = work_folder(spark, "archives")
    write_archives(load_table(spark, data_dir, "pages"), archive_dir)
    with temporary_tables(spark) as persist_result:
        records = materialize(read_records(spark, archive_dir, with_payload=False))
        return persist_result(page_index(assemble_captures(records)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label and whether it was held out from training."""
    scores = quality_classifier(spark, data_dir).score(
        load_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> CompressionClassifier:
    """Train a classifier on the quality labels in ``data_dir``, excluding the 25% holdout set."""
    labels = load_table(spark, data_dir, "labels").filter(~_is_held_out())
    training_labels = labels.select("doc_id", F.col("quality").alias("label"))
    return CompressionClassifier.fit(
        load_table(spark, data_dir, "documents"), training_labels
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
