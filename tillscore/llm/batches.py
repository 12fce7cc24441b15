"""Vectorised helpers for processing Arrow batches of text within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLICE_BYTES = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes unless already configured. The config stays set on the session."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(4 * _SLICE_BYTES))


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about 1 MB of ``text`` to bound the memory used by per-word arrays."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // _SLICE_BYTES, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes for all texts, and the offsets that delimit each text in it.

    Words are split on ASCII whitespace. A null text has no words.
    """
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    offsets = np.concatenate(([0], np.cumsum(is_word)))[token_lists.offsets.to_numpy()]
    return hashes[encoded.indices.to_numpy()[is_word]], offsets


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` words, indexed by start position."""
    hashes = np.zeros(max(len(word_hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        hashes *= _MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return hashes


def odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate pseudo-random odd 64-bit integers that are deterministic across machines."""
    return np.array(
        [xxhash.xxh3_64_intdigest(b"%d" % i, seed) | 1 for i in range(count)], np.uint64
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialise each matrix row as a single binary value."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def unpack_rows(packed_rows: pa.Array, dtype: type) -> np.ndarray:
    """Deserialise the output of ``pack_rows`` into a matrix. Requires at least one row."""
    return np.frombuffer(
        b"".join(packed_rows.to_numpy(zero_copy_only=False)), dtype
    ).reshape(len(packed_rows), -1)
