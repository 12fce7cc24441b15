"""Detect benchmark passages in a corpus using a prefix-filtered set similarity join in pure Spark SQL.

A window is a sequence of consecutive words from a benchmark item, represented as a set of (shingle, offset) pairs.
A document span that contains the required fraction of that set must contain one of the window's rarest shingles,
called its prefix. For full containment, the prefix is the single rarest shingle. Only prefixes are therefore joined
to the corpus. Each match determines the window's alignment; length and position filters prune candidates cheaply,
and the remaining ones are verified word by word.

Each match includes its surrounding words, so verification does not re-read the document. The corpus is only
scanned; just the matches and one narrow row per document are materialised and shuffled.

Words are sequences of digits, ASCII letters (case-insensitive) and non-ASCII characters.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscore.functions.barrier import pushdown_barrier
from tillscore.llm.bloom import BloomFilter, filter_by_keys
from tillscore.llm.columns import (
    ascii_lower,
    index_array,
    text_key,
    text_or_empty,
    row_struct,
)
from tillscore.operators.joins import join_dimensions
from tillscore.sources.scratch import materialize, temporary_tables

_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
# Texts are shingled in blocks of this many words, so exploded shingle rows never contain a long text.
_BLOCK_WORDS = 256


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching benchmark text in a document.

    A window has ``window_words`` words; a shorter, non-empty item forms a single window. A window matches a document
    span of the same length that has at least ``min_containment`` of its shingles at the same offsets. A value of 1
    requires identical words.
    """

    window_words: int = 10
    shingle_words: int = 5
    min_containment: float = 1.0

    @property
    def margin(self) -> int:
        """The maximum number of words that can precede a shingle within a window."""
        return max(self.window_words - self.shingle_words, 0)

    @property
    def context_words(self) -> int:
        """The number of words needed to cover every window that contains a given shingle."""
        return self.margin + self.window_words


def detect_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return doc_id, n_words, n_hit, spans and item_ids for each row of ``docs_df``.

    ``n_hit`` counts the words covered by any matching window, and ``spans`` gives their positions as zero-based,
    end-exclusive ranges. ``item_ids`` lists the matching items of ``benchmark_df`` (item_id, text) in sorted order.

    A null text has no words. Items with a null id produce hits but are not listed, and duplicate items count once.
    Duplicate rows and rows with a null id are each evaluated on their full text. An empty benchmark produces no hits.
    Other columns are ignored.
    """
    with temporary_tables(docs_df.sparkSession) as materialize_result:
        windows_df = _build_windows(benchmark_df, config)
        occurrences_df = join_dimensions(
            _find_occurrences(docs_df, windows_df, config), {"window": windows_df}
        )
        spans = F.collect_set(F.struct("start", "length"))
        positions = F.transform(
            spans, lambda span: F.sequence(span.start, span.start + span.length - 1)
        )
        hits_df = occurrences_df.groupBy("document").agg(
            F.sort_array(F.array_distinct(F.flatten(positions))).alias("hit"),
            F.collect_set("item_id").alias("item_ids"),
        )
        n_words = (
            F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN))
            .cast("long")
            .alias("n_words")
        )
        report_df = docs_df.select(_document_key(), n_words).join(
            hits_df.hint("merge"), "document", "left"
        )
        report_df = report_df.withColumn("hit", F.coalesce("hit", F.array()))
        return materialize_result(
            report_df.select(
                "document.doc_id",
                "n_words",
                F.size("hit").cast("long").alias("n_hit"),
                _positions_to_spans(F.col("hit")).alias("spans"),
                F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
            )
        )


def without_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows in which ``detect_contamination`` finds no hits, preserving all columns."""
    with temporary_tables(docs_df.sparkSession) as materialize_result:
        contaminated_df = materialize_result(
            _find_occurrences(docs_df, _build_windows(benchmark_df, config), config)
            .select("document")
            .distinct()
        )
    return filter_by_keys(
        docs_df.select(row_struct(), _document_key()), contaminated_df, "anti"
    ).select("row.*")


def _build_windows(benchmark_df: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return the distinct (item_id, window) pairs, with each window as a space-separated string."""
    words = F.col("words")
    length = F.least(F.size(words), F.lit(config.window_words))
    windows = F.transform(
        index_array(F.size(words) - length + 1),
        lambda start: _slice_words(words, start, length),
    )
    items_df = benchmark_df.select(
        "item_id", _split_words(ascii_lower(text_or_empty())).alias("words")
    ).filter(F.size(words) > 0)
    exploded_df = items_df.select("item_id", F.explode(windows).alias("window"))
    return materialize(
        exploded_df.select(
            "item_id", F.array_join("window", " ").alias("window")
        ).distinct()
    )


def _find_occurrences(
    docs_df: DataFrame, windows_df: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return a materialised table of matching spans with ``document``, ``window``, ``start`` and ``length``."""
    distinct_windows_df = windows_df.select(
        "window", F.col("window").alias("text")
    ).distinct()
    width = F.least(F.size(F.split("window", " ")), F.lit(config.shingle_words))
    widths = sorted(
        row[0] for row in windows_df.select(width).distinct().collect()
    ) or [1]
    shingles_df = _explode_shingles(distinct_windows_df, widths, config).filter(
        F.col("width") == width
    )
    shingles_df = materialize(
        shingles_df.selectExpr(
            "window", "n_words AS length", "position AS offset", "shingle"
        )
    )

    corpus_shingles_df = _explode_shingles(
        docs_df.select(_document_key(), "text"), widths, config
    )
    corpus_shingles_df = BloomFilter.of(shingles_df, ["shingle"]).passing(
        corpus_shingles_df
    )
    context = F.slice(
        "block", F.col("position") % _BLOCK_WORDS + 1, config.context_words
    ).alias("context")
    matches_df = materialize(
        corpus_shingles_df.select("document", "n_words", "position", "shingle", context)
    )

    candidates_df = join_dimensions(
        matches_df,
        {"shingle": _select_prefix_shingles(shingles_df, matches_df, config)},
    )
    candidates_df = candidates_df.withColumn(
        "start", F.col("position") - F.col("offset")
    )
    is_long_enough = F.col("n_words") >= F.col("length")
    is_in_bounds = F.col("start").between(0, F.col("n_words") - F.col("length"))
    verified_df = candidates_df.filter(is_long_enough & is_in_bounds).filter(
        _matches_window(config)
    )
    return materialize(verified_df.select("document", "window", "start", "length"))


def _select_prefix_shingles(
    shingles_df: DataFrame, matches_df: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Select each window's rarest shingles in the corpus, just enough that any occurrence must contain one."""
    counts_df = matches_df.groupBy("shingle").agg(F.count("*").alias("frequency"))
    frequencies_df = materialize(
        counts_df.join(shingles_df.select("shingle").distinct(), "shingle", "semi")
    )
    window_spec = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("frequency"), "shingle", "offset"
    )
    num_shingles, num_required = _shingle_counts(F.col("length"), config)
    return materialize(
        join_dimensions(shingles_df, {"shingle": frequencies_df})
        .withColumn("place", F.row_number().over(window_spec))
        .filter(
            (F.col("place") <= num_shingles - num_required + 1)
            & F.col("frequency").isNotNull()
        )
        .select("shingle", "window", "length", "offset")
    )


def _matches_window(config: OverlapConfig) -> Column:
    """Check whether ``context``, aligned by the shingle's ``offset``, meets the ``window``'s containment threshold."""
    span_words = F.slice(
        "context", config.margin - F.col("offset") + 1, F.col("length")
    )
    span_text = ascii_lower(F.array_join(span_words, " "))
    if config.min_containment >= 1:
        return span_text == F.col("window")
    num_shingles, num_required = _shingle_counts(F.col("length"), config)
    word_matches = F.zip_with(
        F.split(span_text, " "),
        F.split("window", " "),
        lambda word, expected: word == expected,
    )
    shared_shingles = F.filter(
        index_array(num_shingles),
        lambda i: F.array_min(
            F.slice(word_matches, i + 1, F.col("length") - num_shingles + 1)
        ),
    )
    return F.size(shared_shingles) >= num_required


def _document_key() -> Column:
    return F.struct("doc_id", text_key()).alias("document")


def _split_words(text: Column) -> Column:
    return pushdown_barrier(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0))


def _split_into_blocks(texts_df: DataFrame, config: OverlapConfig) -> DataFrame:
    """Replace ``text`` with ``n_words`` and one row per ``block`` of words plus context, null-padded past the text."""

    def build_block(block_index: Column) -> Column:
        start = block_index * _BLOCK_WORDS
        block_length = F.least(F.col("n_words") - start, F.lit(_BLOCK_WORDS))
        return _slice_words(
            F.col("words"),
            start - config.margin,
            block_length + config.context_words - 1,
        )

    words_df = texts_df.withColumn("words", _split_words(text_or_empty())).withColumn(
        "n_words", F.size("words")
    )
    blocks = F.transform(
        index_array(F.ceil(F.col("n_words") / _BLOCK_WORDS).cast("int")), build_block
    )
    return words_df.select("*", F.posexplode(blocks).alias("number", "block")).drop(
        "text", "words"
    )


def _explode_shingles(
    texts_df: DataFrame, widths: list[int], config: OverlapConfig
) -> DataFrame:
    """Explode ``_split_into_blocks`` rows into one ``shingle`` hash per in-bounds ``position`` and ``width``.

    Words are upper-cased before hashing, which is much faster than ``ascii_lower`` and can only add candidates.
    """
    word_hashes = pushdown_barrier(
        F.transform("block", lambda word: F.xxhash64(F.upper(word)))
    )
    offsets = F.explode(F.sequence(F.lit(0), F.size("block") - config.context_words))
    exploded_df = (
        _split_into_blocks(texts_df, config)
        .withColumn("codes", word_hashes)
        .withColumn("place", offsets)
    )
    next_hashes = [
        F.get("codes", F.col("place") + (config.margin + i)) for i in range(max(widths))
    ]
    shingles = (
        F.struct(
            F.lit(width).alias("width"),
            F.xxhash64(*next_hashes[:width]).alias("shingle"),
        )
        for width in widths
    )
    position = (F.col("number") * _BLOCK_WORDS + F.col("place")).alias("position")
    return exploded_df.select("*", position, F.inline(F.array(*shingles))).filter(
        "position + width <= n_words"
    )


def _slice_words(words: Column, start: Column, length: Column) -> Column:
    """Slice an array without ``slice``, which copies the whole array on every call inside a lambda function."""
    return F.transform(
        F.sequence(start, start + length - 1), lambda position: F.get(words, position)
    )


def _shingle_counts(
    window_words: Column, config: OverlapConfig
) -> tuple[Column, Column]:
    """Return the number of shingles in a window and the number required for a match."""
    num_shingles = F.greatest(window_words - config.shingle_words + 1, F.lit(1))
    return num_shingles, F.greatest(
        F.ceil(F.round(num_shingles * config.min_containment, 9)), F.lit(1)
    )


def _positions_to_spans(positions: Column) -> Column:
    starts = F.filter(
        positions, lambda position, i: ~F.get(positions, i - 1).eqNullSafe(position - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda position, i: ~F.get(positions, i + 1).eqNullSafe(position + 1)
    )
    return F.zip_with(
        starts,
        inclusive_ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("end")),
    )
