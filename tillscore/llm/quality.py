"""A text quality classifier based on which of two dictionaries compresses a text better.

One Zstandard dictionary is trained on text labelled good and another on text labelled bad. A text's compression
advantage is the number of bytes the good dictionary saves over the bad one, per byte of text. A logistic regression,
fitted on labelled documents held out from both dictionaries, converts the advantage into a probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import pyarrow as pa
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscore.functions.barrier import pushdown_barrier
from tillscore.llm.batches import set_default_arrow_batch_size
from tillscore.llm.columns import text_or_empty, row_struct
from tillscore.sources.scratch import materialize, temporary_tables

# Texts are compressed in chunks of this size, because a dictionary only helps until the text's own history dominates.
_PIECE_BYTES = 1_024
# Short texts give noisy estimates, so the advantage is smoothed towards the mean with a prior of this many bytes.
_PRIOR_BYTES = 256
# Segment size for dictionary training. Short segments cover multiple languages more evenly.
_SEGMENT_BYTES = 64
_COMPRESSION_LEVEL = 3
_BAD, _GOOD = 0, 1


@dataclass(frozen=True)
class CompressionClassifier:
    """Quality model with two dictionaries, the mean advantage of labelled text, and the calibration coefficients."""

    bad_dictionary: bytes = b""
    good_dictionary: bytes = b""
    mean_advantage: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents_per_class: int = 4_000,
        max_chunks_per_class: int = 16_000,
        dictionary_bytes: int = 16_384,
    ) -> "CompressionClassifier":
        """Train on the documents that ``labels`` (doc_id, label) marks as good (1) or bad (0).

        Up to ``max_documents_per_class`` are sampled by hash and reweighted to the original class size. Half are held
        out for calibration. The rest provide up to ``max_chunks_per_class`` distinct lines, or chunks of long lines,
        for dictionary training. These chunks are the only text collected to the driver.

        Other labels, null ids and empty texts are skipped, and an id with both labels is treated as bad. If either
        class is missing from the calibration set, every text scores the fraction of good labels, or 1 if there are no
        labels.
        """
        with temporary_tables(docs.sparkSession):
            sample, class_sizes = _sample_labelled_texts(
                docs, labels, max_documents_per_class
            )
            # Split by content hash so that exact duplicates cannot leak between the training and calibration sets.
            is_holdout = F.pmod(F.xxhash64("text"), F.lit(2)) == 0
            holdout_counts = dict(
                sample.filter(is_holdout).groupBy("label").count().collect()
            )
            if len(holdout_counts) < 2:
                n_good = class_sizes.get(_GOOD, 0)
                n_bad = class_sizes.get(_BAD, 0)
                return cls(
                    intercept=(
                        math.inf
                        if not n_bad
                        else math.log(n_good / n_bad) if n_good else -math.inf
                    )
                )

            training_sets = [
                sample.filter(~is_holdout & (F.col("label") == label))
                for label in (_BAD, _GOOD)
            ]
            model = cls(
                *(
                    _build_dictionary(texts, max_chunks_per_class, dictionary_bytes)
                    for texts in training_sets
                )
            )
            class_weights = [
                class_sizes[label] / holdout_counts[label] for label in (_BAD, _GOOD)
            ]
            holdout = sample.filter(is_holdout).withColumn(
                "weight", F.lit(class_weights)[F.col("label")]
            )
            return model._calibrated(
                materialize(holdout.select("label", "weight", *model._sizes())),
                holdout_counts,
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per input row: doc_id and ``score``, the probability that the full ``text`` is good.

        Null and empty texts score 0. Scores depend only on the text, so duplicate rows get the same score.
        """
        return self._scored(docs.select("doc_id", "text")).select("row.doc_id", "score")

    def accepted(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least ``threshold``, preserving all columns."""
        return self._scored(docs).filter(F.col("score") >= threshold).select("row.*")

    def _scored(self, docs: DataFrame) -> DataFrame:
        set_default_arrow_batch_size(docs.sparkSession)
        probability = 1 / (
            1 + F.exp(-(self.slope * self._advantage() + self.intercept))
        )
        with_sizes = docs.select(row_struct(), *self._sizes())
        return with_sizes.select(
            "row",
            F.when(F.col("n_bytes") > 0, probability).otherwise(0.0).alias("score"),
        )

    def _sizes(self) -> tuple[Column, Column]:
        dictionaries = self.bad_dictionary, self.good_dictionary

        @F.arrow_udf("long")
        def saved_bytes_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _compute_saved_bytes(batches, *dictionaries)

        content = text_or_empty().cast("binary")
        return F.length(content).alias("n_bytes"), pushdown_barrier(
            saved_bytes_udf(content)
        ).alias("saved")

    def _advantage(self) -> Column:
        return (F.col("saved") + _PRIOR_BYTES * self.mean_advantage) / (
            F.col("n_bytes") + float(_PRIOR_BYTES)
        )

    def _calibrated(
        self, holdout: DataFrame, holdout_counts: dict[int, int]
    ) -> "CompressionClassifier":
        """Calibrate with Platt scaling. Label smoothing keeps the slope finite when the classes are separable."""
        weight, label = F.col("weight"), F.col("label")
        mean_advantage = holdout.agg(
            F.sum(weight * F.col("saved") / F.col("n_bytes")) / F.sum(weight)
        ).first()[0]
        model = replace(self, mean_advantage=round(mean_advantage, 6))
        smoothing = F.lit(
            [1 / (holdout_counts[class_label] + 2) for class_label in (_BAD, _GOOD)]
        )[label]
        soft_labels = F.stack(
            F.lit(2), label, weight * (1 - smoothing), 1 - label, weight * smoothing
        ).alias("label", "weight")
        examples = holdout.select(
            array_to_vector(F.array(model._advantage())).alias("features"), soft_labels
        )
        # The dataset is small, so use one sorted partition to make the fit independent of the input partitioning.
        sorted_examples = examples.coalesce(1).sortWithinPartitions(
            "features", "label", "weight"
        )
        calibrator = LogisticRegression(weightCol="weight").fit(sorted_examples)
        return replace(
            model,
            slope=float(calibrator.coefficients[0]),
            intercept=calibrator.intercept,
        )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return a bounded sample of labelled texts and the total number of documents in each class."""
    valid_labels = labels.filter(F.col("label").isin(_BAD, _GOOD)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    valid_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.min("label").cast("int").alias("label"))
    )
    ids_by_class = [
        valid_labels.filter(F.col("label") == label) for label in (_BAD, _GOOD)
    ]
    sampled_ids = reduce(
        DataFrame.union,
        (
            ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_class)
            for ids in ids_by_class
        ),
    )
    texts = (
        docs.select("doc_id", "text")
        .filter(F.col("text") != "")
        .join(F.broadcast(sampled_ids), "doc_id")
    )
    return materialize(texts.distinct()), dict(
        valid_labels.groupBy("label").count().collect()
    )


def _build_dictionary(
    texts: DataFrame, max_chunks: int, dictionary_bytes: int
) -> bytes:
    """Train a Zstandard dictionary on deduplicated lines.

    Without deduplication, boilerplate common to both classes would fill whichever dictionary encountered it first.
    """
    chunks = F.explode(
        F.regexp_extract_all("text", F.lit(rf"[^\n]{{1,{_PIECE_BYTES}}}\n?"), 0)
    ).alias("piece")
    sampled_chunks = (
        texts.select(chunks)
        .distinct()
        .orderBy(F.xxhash64("piece"), "piece")
        .limit(max_chunks)
    )
    samples = [row.piece.encode() for row in materialize(sampled_chunks).collect()]
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=_SEGMENT_BYTES, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough text to train on, so fall back to the raw samples as the dictionary.
        return b"".join(samples)[:dictionary_bytes]


def _compute_saved_bytes(
    batches: Iterator[pa.Array], bad_dictionary: bytes, good_dictionary: bytes
) -> Iterator[pa.Array]:
    compress_with_bad, compress_with_good = (
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        ).compress
        for dictionary in (bad_dictionary, good_dictionary)
    )

    def count_saved_bytes(content: bytes) -> int:
        chunks = (
            content[start : start + _PIECE_BYTES]
            for start in range(0, len(content), _PIECE_BYTES)
        )
        return sum(
            len(compress_with_bad(chunk)) - len(compress_with_good(chunk))
            for chunk in chunks
        )

    for batch in batches:
        yield pa.array(
            [count_saved_bytes(content.as_py()) for content in batch], pa.int64()
        )
