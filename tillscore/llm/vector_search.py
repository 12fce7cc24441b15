"""Exact maximum inner product search.

Queries are partitioned into blocks and the corpus into shards. Each tile (one block paired with one shard) runs a
matrix multiplication followed by a top-k selection, and the per-tile results are merged by tree reduction. Neither
side is broadcast or collected, so both can be arbitrarily large.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillscore.llm.columns import index_array
from tillscore.session import run_concurrently

# Number of scores a task holds in memory at once.
_SCORES_PER_CHUNK = 1 << 21
# Doubles represent every integer below this value exactly.
_MAX_EXACT_DOUBLE_INT = 2**53


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    tile_rows: int = 16_384,
    fan_in: int = 64,
) -> DataFrame:
    """Return up to ``k`` top-scoring corpus rows per query, with columns query_id, rank, vec_id and score.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Rows with the query's own id are
    excluded, and ties are broken by the smaller id. Integer vectors produce exact BIGINT scores, clamped to that
    type's range; other vectors produce doubles. Rows with a null id, a null vector, or a null or non-finite
    component are dropped. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. The result is empty if either input is empty.

    Each task holds about ``tile_rows`` vectors per side, and each merge combines ``fan_in`` top-k lists per query.
    """
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, corpus)
    )
    element_type = "bigint" if is_integral else "double"
    queries, corpus = _select_valid_vectors(
        queries, element_type
    ), _select_valid_vectors(corpus, element_type)
    spark = corpus.sparkSession
    query_count, corpus_count = run_concurrently(spark, queries.count, corpus.count)
    num_blocks = max(math.ceil(query_count / tile_rows), 1)
    num_shards = max(
        math.ceil(corpus_count / tile_rows),
        math.ceil(4 * spark.sparkContext.defaultParallelism / num_blocks),
    )

    query_tiles = queries.select(
        "*",
        _hash_partition_id(num_blocks).alias("block"),
        _explode_partition_ids(num_shards).alias("shard"),
    )
    corpus_tiles = corpus.select(
        "*",
        _explode_partition_ids(num_blocks).alias("block"),
        _hash_partition_id(num_shards).alias("shard"),
    )
    tiles = query_tiles.groupBy("block", "shard").cogroup(
        corpus_tiles.groupBy("block", "shard")
    )
    # Fetch k + 1 candidates, since one of them may be the query itself.
    search = partial(_search_tile, k=k + 1)
    candidates_df = tiles.applyInArrow(
        lambda block, shard: search(block, shard),
        f"query_id bigint, shard int, vec_id bigint, score {element_type}",
    )
    top_k_df = _merge_top_k(
        candidates_df.filter(F.col("vec_id") != F.col("query_id")), k, fan_in
    )
    while (num_shards := math.ceil(num_shards / fan_in)) > 1:
        top_k_df = _merge_top_k(top_k_df, k, fan_in)
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def is_finite_vector(vector: Column) -> Column:
    """Return whether every component is a finite number, or null for a null vector."""
    return F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )


def _select_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    valid_df = df.filter(
        F.col("vec_id").isNotNull() & is_finite_vector(F.col("embedding"))
    )
    return valid_df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{element_type}>")
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(index_array(F.lit(num_partitions)))


def _merge_top_k(candidates_df: DataFrame, k: int, fan_in: int) -> DataFrame:
    """Run one level of the tree reduction, merging the top-k lists of every ``fan_in`` adjacent shards."""
    rank_window = Window.partitionBy("query_id", "shard").orderBy(
        F.desc("score"), "vec_id"
    )
    merged_df = candidates_df.withColumn("shard", F.floor(F.col("shard") / fan_in))
    return merged_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    element_type = shard["embedding"].type.value_type
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "shard": pa.int32(),
            "vec_id": pa.int64(),
            "score": element_type,
        }
    )
    if not len(block) or not len(shard):
        return schema.empty_table()
    num_dims = max(
        pc.max(pc.list_value_length(table["embedding"])).as_py()
        for table in (block, shard)
    )
    (query_ids, queries), (vec_ids, vectors) = _to_padded_matrix(
        block, num_dims
    ), _to_padded_matrix(shard, num_dims)
    output_dtype = vectors.dtype
    score_bound = num_dims * math.prod(
        np.abs(matrix.astype(float)).max(initial=0) for matrix in (queries, vectors)
    )
    needs_arbitrary_precision = (
        pa.types.is_integer(element_type) and score_bound >= _MAX_EXACT_DOUBLE_INT
    )
    queries, vectors = (
        matrix.astype(object if needs_arbitrary_precision else float)
        for matrix in (queries, vectors)
    )

    results = []
    chunk_size = max(_SCORES_PER_CHUNK // len(vectors), 1)
    for start in range(0, len(queries), chunk_size):
        scores = queries[start : start + chunk_size] @ vectors.T
        if needs_arbitrary_precision:
            scores = scores.clip(-(2**63), 2**63 - 1).astype(output_dtype)
        rows, columns = np.nonzero(_top_k_mask(scores, k))
        shard_ids = np.full(len(rows), shard["shard"][0].as_py(), np.int32)
        top_k_arrays = [
            query_ids[start + rows],
            shard_ids,
            vec_ids[columns],
            scores[rows, columns].astype(output_dtype),
        ]
        results.append(pa.table(top_k_arrays, schema=schema))
    return pa.concat_tables(results)


def _to_padded_matrix(table: pa.Table, num_dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and their vectors, zero-padded to ``num_dims``."""
    vectors = table["embedding"].combine_chunks()
    ids = table["vec_id"].to_numpy()
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(ids), num_dims), components.dtype)
    matrix[np.arange(num_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        components
    )
    unique_ids, first_indices = np.unique(ids, return_index=True)
    if len(unique_ids) < len(ids):
        order = np.lexsort((*matrix.T[::-1], ids))
        first_indices = order[np.searchsorted(ids[order], unique_ids)]
    return unique_ids, matrix[first_indices]


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores per row without sorting. Ties go to the lowest column index."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > kth_score
    tied = scores == kth_score
    return above | (
        tied
        & (tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True))
    )
