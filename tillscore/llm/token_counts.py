"""Count tokens without tokenising the full corpus.

A tokenizer never merges across certain boundaries, so a text's token count is the sum over the pre-tokens between them.
Each distinct pre-token in the corpus is encoded once, and only its subword count is stored. These counts are joined to
each document's pre-token frequencies, using a broadcast lookup for common pre-tokens and a shuffle join for the long
tail. Token ids are never materialized for whole documents.
"""

import os
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillscore.errors import UnusableDataError
from tillscore.llm.batches import slice_batches, set_default_arrow_batch_size
from tillscore.llm.columns import index_array, text_key, text_or_empty
from tillscore.operators.joins import (
    GROUP_SIZE_COL,
    get_broadcast_threshold,
    join_group_aggregates,
)
from tillscore.sources.scratch import materialize, temporary_tables

_DOCUMENT_KEYS = ["doc_id", "text_key"]
_PARTIAL_COUNTS_SCHEMA = "text_key int, n_bytes int, tokens long, rare array<struct<pre_token: string, frequency: long>>"
_PROBE_TEXT = " It's one of the best,  isn't it?!\n\nYes: e.g. 3.14; naïve\tcafé... www.example.com  "
# Memory overhead per broadcast dictionary entry in a Python worker, excluding its text.
_ENTRY_BYTES = 160


@dataclass(frozen=True)
class TokenBoundary:
    """A split point that no token spans: between a byte in ``after`` and a following byte in ``before``.

    If ``drops_white_space`` is set, texts are also split on all ASCII whitespace, which is discarded.
    """

    before: bytes = b""
    after: bytes = b""
    drops_white_space: bool = False

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of pre-tokens, and return it with each pre-token's source text index."""
        content = np.frombuffer(
            b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8
        )
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = _byte_mask(content[1:], self.before) & _byte_mask(
            content[:-1], self.after
        )
        # Don't split off a text's last byte: a lone space would be mistaken for the prefix of an empty text.
        is_boundary[ends - 1] = False
        if self.drops_white_space:
            is_space = _byte_mask(content, string.whitespace.encode())
            is_boundary[1:-1] |= is_space[:-1] & ~is_space[1:]
        is_boundary[0] = is_boundary[ends] = True
        offsets = np.flatnonzero(is_boundary)
        pre_tokens = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(content)
        )
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(offsets, ends), prepend=0)
        )
        return (
            pc.ascii_trim_whitespace(pre_tokens)
            if self.drops_white_space
            else pre_tokens
        ), text_indices


# Final UTF-8 bytes of Unicode whitespace characters and of SentencePiece's space marker.
_SPACE_ENDINGS = {*range(0x21), *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF}
# Ordered finest to coarsest: for tokenizers that drop whitespace and split punctuation from letters, for those that
# only drop whitespace, and for those that attach a space to the following word.
_BOUNDARIES = (
    TokenBoundary(b".,;:!?", string.ascii_letters.encode(), drops_white_space=True),
    TokenBoundary(drops_white_space=True),
    TokenBoundary(b" ", bytes(set(range(256)) - _SPACE_ENDINGS)),
)


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a ``tokenizers`` file (.json) or a SentencePiece model (.model)."""

    content: bytes
    is_sentencepiece: bool

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        return cls(Path(path).read_bytes(), path.endswith(".model"))

    @property
    def prefix(self) -> str:
        """The prefix the tokenizer adds to every text, made explicit so that all pre-tokens are handled uniformly."""
        return " " if self.is_sentencepiece else ""

    def encoder(self) -> Callable[[list[str]], list[list[int]]]:
        """Return an encoder for texts that start with ``prefix``, without special tokens, truncation or padding."""
        if self.is_sentencepiece:
            model = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: model.encode(
                [text[1:] for text in texts], num_threads=1
            )
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]


def count_tokens(
    docs: DataFrame, tokenizer_path: str, boundary: TokenBoundary | None = None
) -> DataFrame:
    """Return doc_id, n_bytes (UTF-8) and n_tokens for the full ``text`` of each row of ``docs``.

    No BOS or EOS tokens are added; special tokens inside a text follow the tokenizer's default handling.
    ``boundary`` defaults to the finest built-in boundary that preserves the encoding of a probe text.
    ``UnusableDataError`` is raised if none does.

    Null text is treated as empty. Duplicate rows and rows with a null id are each counted. Empty input yields no rows,
    and other columns are ignored.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    tokenizer = TokenizerFile.read(tokenizer_path)
    boundary = boundary or _detect_finest_boundary(tokenizer)
    text = F.concat(F.lit(tokenizer.prefix), F.make_valid_utf8(text_or_empty())).alias(
        "text"
    )
    texts = docs.select(
        "doc_id", text_key(), F.octet_length(text_or_empty()).alias("n_bytes"), text
    )
    with temporary_tables(docs.sparkSession) as persist_result:
        batch_counts = texts.select("text").mapInArrow(
            partial(_count_pre_tokens, boundary=boundary), "text string, count long"
        )
        corpus_counts = batch_counts.groupBy("text").agg(
            F.sum("count").alias(GROUP_SIZE_COL)
        )
        count_subwords = partial(_count_subword_tokens, tokenizer=tokenizer)
        vocabulary = materialize(
            corpus_counts.mapInArrow(
                count_subwords, f"pre_token string, {GROUP_SIZE_COL} long, pieces long"
            )
        )

        is_common = F.col(GROUP_SIZE_COL) >= _broadcast_frequency_threshold(vocabulary)
        common_vocabulary = (
            vocabulary.filter(is_common)
            .select("pre_token", "pieces")
            .toArrow()
            .to_pydict()
        )
        common = docs.sparkSession.sparkContext.broadcast(
            dict(zip(*common_vocabulary.values()))
        )
        sum_common = partial(_sum_common_tokens, boundary=boundary, common=common)
        partial_counts = materialize(
            texts.mapInArrow(
                sum_common, f"doc_id {texts.dtypes[0][1]}, {_PARTIAL_COUNTS_SCHEMA}"
            )
        )
        common.unpersist()

        rare = partial_counts.select(*_DOCUMENT_KEYS, F.inline("rare"))
        rare = join_group_aggregates(
            rare, vocabulary.filter(~is_common), ["pre_token"], _DOCUMENT_KEYS
        )
        rare_counts = rare.select(
            *_DOCUMENT_KEYS, (F.col("frequency") * F.col("pieces")).alias("tokens")
        )
        totals = (
            rare_counts.unionByName(
                partial_counts.drop("rare"), allowMissingColumns=True
            )
            .groupBy(*_DOCUMENT_KEYS)
            .agg(
                F.max("n_bytes").alias("n_bytes"),
                F.sum("tokens").alias("tokens"),
                F.count("n_bytes").alias("rows"),
            )
        )
        exploded = totals.withColumn("repeat", F.explode(index_array(F.col("rows"))))
        return persist_result(
            exploded.selectExpr(
                "doc_id", "bigint(n_bytes) AS n_bytes", "tokens div rows AS n_tokens"
            )
        )


def _byte_mask(content: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))[content]


def _detect_finest_boundary(tokenizer: TokenizerFile) -> TokenBoundary:
    encode = tokenizer.encoder()
    probe = [tokenizer.prefix + _PROBE_TEXT]
    for boundary in _BOUNDARIES:
        pre_tokens, _ = boundary.cut(pa.array(probe))
        if [list(chain(*encode(pre_tokens.to_pylist())))] == encode(probe):
            return boundary
    raise UnusableDataError(
        "This tokenizer merges across spaces; pass the boundary that its tokens never span"
    )


def _broadcast_frequency_threshold(vocabulary: DataFrame) -> float:
    """Return the lowest power of two such that all pre-tokens at least that frequent fit the broadcast size limit."""
    log2_frequency = (F.length(F.bin(GROUP_SIZE_COL)) - 1).alias("octave")
    bucket_sizes = (
        vocabulary.groupBy(log2_frequency)
        .agg(F.sum(F.octet_length("pre_token") + _ENTRY_BYTES))
        .collect()
    )
    remaining_bytes = get_broadcast_threshold(vocabulary.sparkSession)
    min_frequency = float("inf")
    for log2_frequency, size in sorted(bucket_sizes, reverse=True):
        if (remaining_bytes := remaining_bytes - size) < 0:
            break
        min_frequency = 2**log2_frequency
    return min_frequency


def _count_pre_tokens(
    batches: Iterator[pa.RecordBatch], boundary: TokenBoundary
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        pre_tokens, counts = boundary.cut(batch["text"])[0].value_counts().flatten()
        yield pa.record_batch(
            {"text": pre_tokens.cast(batch["text"].type), "count": counts}
        )


def _count_subword_tokens(
    batches: Iterator[pa.RecordBatch], tokenizer: TokenizerFile
) -> Iterator[pa.RecordBatch]:
    encode = tokenizer.encoder()
    for batch in slice_batches(batches):
        subword_counts = pa.array(
            map(len, encode(batch["text"].to_pylist())), pa.int64()
        )
        yield pa.record_batch(
            {
                "pre_token": batch["text"],
                GROUP_SIZE_COL: batch[GROUP_SIZE_COL],
                "pieces": subword_counts,
            }
        )


def _sum_common_tokens(
    batches: Iterator[pa.RecordBatch], boundary: TokenBoundary, common: Broadcast
) -> Iterator[pa.RecordBatch]:
    """For each document, sum the ``tokens`` of its common pre-tokens and list the frequencies of its ``rare`` ones."""
    for batch in slice_batches(batches):
        pre_tokens, text_indices = boundary.cut(batch["text"])
        encoded = pre_tokens.dictionary_encode()
        pairs, frequencies = np.unique(
            text_indices << 32 | encoded.indices.to_numpy(), return_counts=True
        )
        text_indices, codes = np.divmod(pairs, 1 << 32)
        lookup_counts = map(
            common.value.get,
            encoded.dictionary.to_numpy(zero_copy_only=False),
            repeat(-1),
        )
        subword_counts = np.fromiter(lookup_counts, np.int64)[codes]
        is_rare = subword_counts < 0
        token_counts = np.bincount(
            text_indices, frequencies * subword_counts.clip(0), len(batch)
        ).astype(np.int64)
        rare_fields = [
            encoded.dictionary.take(codes[is_rare]).cast(batch["text"].type),
            pa.array(frequencies[is_rare]),
        ]
        offsets = np.searchsorted(
            text_indices[is_rare], np.arange(len(batch) + 1)
        ).astype(np.int32)
        rare = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(rare_fields, ["pre_token", "frequency"])
        )
        yield batch.drop_columns("text").append_column(
            "tokens", pa.array(token_counts)
        ).append_column("rare", rare)
