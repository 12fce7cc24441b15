"""Test token counts computed from distinct pre-tokens against full-text tokenization."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents_df, random_text, read_table_rows
from tillscore.llm.queries import TOKENIZER_FILE, document_tokens
from tillscore.llm.token_counts import count_tokens

# Text fragments that exercise tokenizer edge cases.
FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\u00a0\u2003\u2581.,!?'-<=;",
    "  ",
    "'s",
    "'ll",
    "word",
    "The",
    "e\u0301",
    "\u0338",
]
FRAGMENTS += [
    "İ",
    "ΑΣ",
    "12",
    "3.5",
    "中文",
    "\U0001f381",
    "\x00",
    "<|endoftext|>",
    "<|startoftext|>",
    "<s>",
    "</s>",
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(rows, tokenizer_name):
    texts = [text or "" for _, text in rows]
    if tokenizer_name.endswith(".model"):
        encoded = SentencePieceProcessor(
            model_file=tokenizer_path(tokenizer_name)
        ).encode(texts)
    else:
        encoded = Tokenizer.from_file(tokenizer_path(tokenizer_name)).encode_batch(
            texts, add_special_tokens=False
        )
    return [
        (doc_id, len(text.encode()), len(tokens))
        for (doc_id, _), text, tokens in zip(rows, texts, encoded)
    ]


def test_matches_reference_on_sample_data(spark, data_dir):
    expected = reference_token_counts(
        read_table_rows(data_dir, "documents", "doc_id", "text"), TOKENIZER_FILE
    )
    assert_same_rows(
        document_tokens(spark, data_dir), [(*row, row[2] > 2_048) for row in expected]
    )


@pytest.mark.parametrize(
    "name", [TOKENIZER_FILE, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_edge_cases_match_reference_with_shuffle_join(spark, as_if_large, name):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))))
        for doc_id in range(1_500)
    ]
    rows += [
        rows[5],
        rows[5],
        (6, "another text"),
        (None, "no id"),
        (None, "no id"),
        (-1, None),
        (-1, ""),
        (-2, " "),
    ]
    rows += [(-3, random_text(0, 30_000)), (-4, "ab" * 20_000)]
    assert_same_rows(
        count_tokens(make_documents_df(spark, rows), tokenizer_path(name)),
        reference_token_counts(rows, name),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            make_documents_df(spark, []), tokenizer_path(TOKENIZER_FILE)
        ).collect()
        == []
    )
