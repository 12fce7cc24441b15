"""Deduplicate passages within and across documents using a sparse word-level suffix array.

A window is a sequence of ``min_words`` words. Its minimiser is the start position of its lowest-hashing seed, an
n-gram of ``seed_words`` words. This depends only on the window's content, so identical windows select the same offset.

1. Keep only the suffixes that start at a minimiser and whose seed occurs in at least two locations.
2. Partition them by seed, salting frequent seeds across several buckets, and sort by the words that follow.
3. Compare adjacent suffixes and extend each match in both directions. If a match covers a full window, the later
   occurrence, by document and then by position, is a duplicate.
4. The first occurrence in each run of matches may still have a non-adjacent match, in another bucket or separated by
   suffixes with a different left context. Match those few windows by hash so that no duplicate is missed.

Only texts that share a seed or have spans to remove are shuffled; a size-bounded Bloom filter lets the rest skip it.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscore.llm.batches import (
    hash_words,
    slice_batches,
    odd_multipliers,
    pack_rows,
    set_default_arrow_batch_size,
    hash_ngrams,
    unpack_rows,
)
from tillscore.llm.bloom import bloom_join
from tillscore.llm.columns import text_key, row_struct
from tillscore.operators.joins import GROUP_SIZE_COL, SALT_COL, join_group_aggregates
from tillscore.sources.scratch import materialize, temporary_tables

_DOCUMENT_KEYS = ["doc_id", "text_key"]
_SUFFIX_SCHEMA = "doc_id long, text_key int, position int, seed long"
_CONTEXT_SCHEMA = f"{_SUFFIX_SCHEMA}, bucket long, occurrences long, nearest int, farthest int, before binary, after binary"
# Rows with a hash are single unresolved windows; rows without one are spans of duplicate windows.
_MATCH_SCHEMA = "doc_id long, text_key int, start int, end int, seed long, hash long"
_WORD_WITH_SPACE = re.compile(r"\S+\s*", re.ASCII)


@dataclass(frozen=True)
class PassageConfig:
    """``min_words`` is the minimum passage length. The other two settings affect performance but not the result."""

    min_words: int = 50
    seed_words: int = 20
    bucket_rows: int = 1_000

    def __post_init__(self) -> None:
        if not 0 < self.seed_words < self.min_words:
            raise ValueError("seed_words must be positive and less than min_words")

    @property
    def margin(self) -> int:
        """The number of words in a window outside its seed, which is its maximum extent on either side of the seed."""
        return self.min_words - self.seed_words


def extract_repeated_passages(
    docs: DataFrame, passages: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return doc_id, n_removed (in words), the removed spans and the remaining ``text`` for each row of ``docs``.

    A word is removed if it lies in a window of ``min_words`` words that also starts earlier in the same text or occurs
    in a document with a smaller id, so the first occurrence is kept. The two windows may overlap: a phrase repeated
    consecutively is reduced to one occurrence. Words are split on ASCII whitespace and compared case-sensitively by
    hash. Spans are zero-based, end-exclusive word positions. A text without spans is returned unchanged.

    Null and short texts have no spans. Rows with a null id are excluded from matching and returned unchanged. Rows
    that share an id count as the same document and are not deduplicated against each other. Empty input yields no
    rows; other columns are ignored.
    """
    n_removed = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    deduplicated = _with_spans_removed(docs.select("doc_id", "text"), passages)
    return deduplicated.select("doc_id", n_removed.alias("n_removed"), "spans", "text")


def remove_repeated_passages(
    docs: DataFrame, passages: PassageConfig = PassageConfig()
) -> DataFrame:
    """Deduplicate ``text`` as in ``extract_repeated_passages``, preserving all input columns.

    Documents whose text is entirely removed are dropped. ``n_chars``, if present, is recomputed for modified texts.
    """
    has_removed_spans = F.size("spans") > 0
    row = F.col("row").withField("text", F.col("text"))
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        row = row.withField(
            "n_chars",
            F.when(has_removed_spans, F.length("text").cast(n_chars_type)).otherwise(
                F.col("row.n_chars")
            ),
        )
    return (
        _with_spans_removed(docs, passages)
        .filter(~has_removed_spans | (F.col("text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def _with_spans_removed(docs: DataFrame, passages: PassageConfig) -> DataFrame:
    set_default_arrow_batch_size(docs.sparkSession)
    keyed = docs.select(row_struct(), F.col("doc_id").cast("long"), text_key())
    with temporary_tables(docs.sparkSession) as persist_result:
        spans = persist_result(
            _find_duplicate_spans(
                keyed.select(*_DOCUMENT_KEYS, "row.text").dropna(), passages
            )
        )
    joined = bloom_join(keyed, spans, _DOCUMENT_KEYS, "left")
    remaining_text = F.arrow_udf(_remove_spans, "string")(
        F.when(F.col("spans").isNotNull(), F.col("row.text")), "spans"
    )
    return joined.withColumns(
        {
            "text": F.coalesce(remaining_text, "row.text"),
            "spans": F.coalesce("spans", F.array()),
        }
    )


def _find_duplicate_spans(texts: DataFrame, passages: PassageConfig) -> DataFrame:
    suffixes = materialize(
        texts.mapInArrow(
            partial(_extract_sparse_suffixes, passages=passages), _SUFFIX_SCHEMA
        )
    )
    repeated = _filter_repeated_keys(suffixes, ["seed"], "position", passages)
    candidates = repeated.groupBy(*_DOCUMENT_KEYS).agg(
        F.collect_set(F.struct("position", SALT_COL, GROUP_SIZE_COL)).alias("wanted")
    )
    candidate_texts = bloom_join(texts, materialize(candidates), _DOCUMENT_KEYS)
    contexts = candidate_texts.mapInArrow(
        partial(_extract_contexts, passages=passages), _CONTEXT_SCHEMA
    )
    suffix_array = contexts.repartition("seed", "bucket").sortWithinPartitions(
        "seed", "after", "before"
    )
    matches = materialize(
        suffix_array.mapInArrow(
            partial(_compare_adjacent_suffixes, passages=passages), _MATCH_SCHEMA
        )
    )

    unresolved = _filter_repeated_keys(
        matches.dropna(subset="hash"), ["seed", "hash"], "start", passages
    )
    first_start = F.min("start").over(
        Window.partitionBy(*_DOCUMENT_KEYS, "seed", "hash")
    )
    resolved = unresolved.withColumn(
        "is_copy",
        (F.col("doc_id") > F.col("first_id")) | (F.col("start") > first_start),
    )
    span_cols = [*_DOCUMENT_KEYS, "start", "end"]
    duplicates = matches.filter(F.col("hash").isNull()).select(*span_cols)
    return _merge_spans(duplicates.union(resolved.filter("is_copy").select(*span_cols)))


def _filter_repeated_keys(
    df: DataFrame, keys: list[str], position_col: str, passages: PassageConfig
) -> DataFrame:
    """Keep rows whose key occurs in multiple documents or positions, adding the key's row count and lowest doc_id."""
    is_repeated = (F.min("doc_id") < F.max("doc_id")) | (
        F.min(position_col) < F.max(position_col)
    )
    key_stats = df.groupBy(*keys).agg(
        F.count("*").alias(GROUP_SIZE_COL),
        F.min("doc_id").alias("first_id"),
        is_repeated.alias("recurs"),
    )
    repeated_keys = materialize(key_stats.filter("recurs").drop("recurs"))
    return join_group_aggregates(
        df,
        repeated_keys,
        keys,
        ["doc_id", position_col],
        rows_per_salt=passages.bucket_rows,
    )


def _merge_spans(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals into a sorted ``spans`` array per document."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = intervals.withColumn(
        "opens", F.when(F.col("start") <= previous_max_end, 0).otherwise(1)
    )
    numbered = numbered.withColumn("number", F.sum("opens").over(doc_window))
    span = F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
        "span"
    )
    spans = numbered.groupBy(*_DOCUMENT_KEYS, "number").agg(span)
    return spans.groupBy(*_DOCUMENT_KEYS).agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def _compute_minimisers(
    words: np.ndarray, offsets: np.ndarray, passages: PassageConfig
) -> tuple[np.ndarray, ...]:
    """Return the window starts, their minimiser positions (non-decreasing) and the seed hash at every position."""
    seeds = hash_ngrams(words, passages.seed_words)
    # Pack the position into the low 32 bits so that the minimum carries its position and ties resolve to the leftmost.
    position_mask = np.uint64(2**32 - 1)
    minima = (seeds & ~position_mask) | np.arange(len(seeds), dtype=np.uint64)
    width = 1
    while width <= passages.margin:
        step = min(width, passages.margin + 1 - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    starts = np.flatnonzero(
        np.arange(len(words)) + passages.min_words
        <= np.repeat(offsets[1:], np.diff(offsets))
    )
    return (
        starts,
        (minima[starts] & position_mask).astype(np.int64),
        seeds.view(np.int64),
    )


def _extract_sparse_suffixes(
    batches: Iterator[pa.RecordBatch], passages: PassageConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words, offsets = hash_words(batch["text"])
        _, minimisers, seeds = _compute_minimisers(words, offsets, passages)
        suffix_starts = minimisers[np.diff(minimisers, prepend=-1) > 0]
        rows = np.searchsorted(offsets, suffix_starts, "right") - 1
        yield _batch_with_document_keys(
            batch,
            rows,
            position=(suffix_starts - offsets[rows]).astype(np.int32),
            seed=seeds[suffix_starts],
        )


def _extract_contexts(
    batches: Iterator[pa.RecordBatch], passages: PassageConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate suffix with the left and right context its windows cover, ordered outwards from the seed.

    The windows of a suffix start between ``nearest`` and ``farthest`` words before it.
    """
    steps = np.arange(passages.margin)
    for batch in slice_batches(batches):
        words, offsets = hash_words(batch["text"])
        starts, minimisers, seeds = _compute_minimisers(words, offsets, passages)
        position, bucket, occurrences = batch["wanted"].flatten().flatten()
        rows = np.repeat(np.arange(len(batch)), batch["wanted"].value_lengths())
        suffix_starts = offsets[rows] + position.to_numpy()
        max_left_length = (
            suffix_starts - starts[np.searchsorted(minimisers, suffix_starts)]
        )
        min_left_length = (
            suffix_starts
            - starts[np.searchsorted(minimisers, suffix_starts, "right") - 1]
        )
        word_hashes = words.astype(np.uint32)
        before = word_hashes.take(suffix_starts[:, None] - 1 - steps, mode="clip") * (
            steps < max_left_length[:, None]
        )
        after = word_hashes.take(
            suffix_starts[:, None] + passages.seed_words + steps, mode="clip"
        )
        after *= steps < passages.margin - min_left_length[:, None]
        yield _batch_with_document_keys(
            batch,
            rows,
            position=position,
            seed=seeds[suffix_starts],
            bucket=bucket,
            occurrences=occurrences,
            nearest=min_left_length.astype(np.int32),
            farthest=max_left_length.astype(np.int32),
            before=pack_rows(before),
            after=pack_rows(after),
        )


def _compare_adjacent_suffixes(
    batches: Iterator[pa.RecordBatch], passages: PassageConfig
) -> Iterator[pa.RecordBatch]:
    """Compare adjacent suffixes within each batch of the suffix array, yielding ``_MATCH_SCHEMA`` rows."""
    margin = passages.margin
    multipliers = odd_multipliers(2 * passages.margin, seed=0).reshape(2, -1)
    for batch in batches:
        position = batch["position"].to_numpy()
        seed = batch["seed"].to_numpy()
        contexts = [unpack_rows(batch[side], np.uint32) for side in ("before", "after")]
        duplicates, unresolved = _classify_windows(
            batch, *map(_common_prefix_lengths, contexts), margin
        )

        rows = np.flatnonzero(duplicates.any(axis=1))
        start = (
            position[rows] - (margin - duplicates[rows, ::-1].argmax(axis=1))
        ).astype(np.int32)
        end = (
            position[rows] - duplicates[rows].argmax(axis=1) + passages.min_words
        ).astype(np.int32)
        nulls = pa.nulls(len(rows), pa.int64())
        yield _batch_with_document_keys(
            batch, rows, start=start, end=end, seed=nulls, hash=nulls
        )

        rows, left_length = np.nonzero(unresolved)
        left_hashes, right_hashes = (
            np.pad((side * weights).cumsum(axis=1), ((0, 0), (1, 0)))
            for side, weights in zip(contexts, multipliers)
        )
        hashes = (
            left_hashes[rows, left_length] + right_hashes[rows, margin - left_length]
        ).view(np.int64)
        start = (position[rows] - left_length).astype(np.int32)
        yield _batch_with_document_keys(
            batch,
            rows,
            start=start,
            end=start + passages.min_words,
            seed=seed[rows],
            hash=hashes,
        )


def _common_prefix_lengths(side: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor, on one side of the seed."""
    return np.logical_and.accumulate(side[1:] == side[:-1], axis=1).sum(axis=1)


def _classify_windows(
    batch: pa.RecordBatch, left_lcp: np.ndarray, right_lcp: np.ndarray, margin: int
) -> np.ndarray:
    """Return masks of duplicate and unresolved windows, indexed by suffix and number of words before the seed."""
    doc_id, text_keys, position, seed, occurrences, min_left_length, max_left_length = (
        batch[name].to_numpy()
        for name in (
            *_DOCUMENT_KEYS,
            "position",
            "seed",
            "occurrences",
            "nearest",
            "farthest",
        )
    )
    corpus_order = np.lexsort((position, doc_id))
    rank = np.argsort(corpus_order)
    same_seed = seed[1:] == seed[:-1]
    is_complete_pair = (occurrences == 2) & (
        np.append(same_seed, False) | np.append(False, same_seed)
    )
    duplicates, unresolved = masks = np.zeros((2, len(batch), margin + 1), bool)
    for left_length in range(margin + 1):
        has_window = (min_left_length <= left_length) & (left_length <= max_left_length)
        equals_previous = (
            same_seed
            & has_window[:-1]
            & (left_lcp >= left_length)
            & (right_lcp >= margin - left_length)
        )
        rows = np.flatnonzero(has_window)
        run_starts = np.flatnonzero(~np.append(False, equals_previous)[rows])
        run_sizes = np.diff(run_starts, append=len(rows))
        first = np.repeat(
            corpus_order[np.minimum.reduceat(rank[rows], run_starts)], run_sizes
        )
        # A different text sharing the first occurrence's id is not deduplicated against it, but may repeat internally.
        has_id_collision = (doc_id[rows] == doc_id[first]) & (
            text_keys[rows] != text_keys[first]
        )
        is_duplicate = ~has_id_collision & (
            (doc_id[rows] > doc_id[first]) | (position[rows] > position[first])
        )
        all_compared = (
            np.repeat(run_sizes, run_sizes) == occurrences[rows]
        ) | is_complete_pair[rows]
        duplicates[rows, left_length], unresolved[rows, left_length] = (
            is_duplicate,
            has_id_collision | (~is_duplicate & ~all_compared),
        )
    return masks


def _batch_with_document_keys(
    batch: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(rows) for name in _DOCUMENT_KEYS} | columns
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: str, text_spans: list[dict]) -> str:
        words = _WORD_WITH_SPACE.findall(text)
        for span in reversed(text_spans):
            del words[span["start"] : span["end"]]
        return "".join(words).rstrip(" \t\n\v\f\r")

    pairs = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [
            remove_from_text(text, text_spans) if text_spans else None
            for text, text_spans in pairs
        ],
        texts.type,
    )
