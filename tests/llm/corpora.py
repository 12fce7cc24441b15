"""Helpers for building small synthetic test corpora."""

import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import make_df

# Column names that the operators use internally.
CLASHING_COLUMNS = "row words spans size score label group document text_key stratum copies saved host digest count".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed, num_words: int) -> str:
    """Generate random text that shares no word sequences with text from other seeds."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(50_000)}" for _ in range(num_words))


def replace_random_words(text: str, seed, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with random tokens."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding columns that clash with operator internals."""
    return with_clashing_columns(
        make_df(spark, "doc_id long, text string, source string", rows)
    ).repartition(num_partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
