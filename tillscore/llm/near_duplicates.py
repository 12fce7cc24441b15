"""Near-duplicate detection using a chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

1. Documents with identical shingle sets are deduplicated.
2. In each of several independent trees, documents are partitioned by the value of a MinHash token. Large nodes are
   split again on further tokens; small nodes become leaves.
3. All pairs in a leaf are compared by sketch, and the resulting candidates are verified on their full shingle sets.
4. A large node whose members are too similar for splitting to save work is a dense node (``crowd`` in column names).
   It is divided into random blocks that are compared like leaves, which connects most of a near-duplicate cluster in
   linear time. Members left outside the node's largest component are then compared with all its members, block by block.

Tasks emit only edges that connect separate components, never all pairs.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscore.llm import shingle_sets
from tillscore.llm.bloom import filter_by_keys
from tillscore.llm.columns import index_array
from tillscore.llm.components import EDGE_SCHEMA, connected_components
from tillscore.llm.shingle_sets import (
    MINWISE_HASHES,
    SKETCH_SCHEMA,
    TOKEN_BYTES,
    TOKENS,
)
from tillscore.operators.joins import (
    GROUP_SIZE_COL,
    SALT_COL,
    broadcast_if_small,
    join_group_aggregates,
    join_dimensions,
)
from tillscore.sources.scratch import (
    materialize,
    materialize_compacted,
    temporary_tables,
)

# A document with more shingles than this counts as multiple documents towards the leaf size.
_SHINGLES_PER_DOCUMENT = 1_000
# Approximate number of members sampled from a large node to decide whether to split it or treat it as dense.
_SAMPLED_MEMBERS = 64
_MEMBER_COLUMNS = ["doc_id", "n_shingles", "sketch"]


@dataclass(frozen=True)
class ChosenPathConfig:
    """Configuration for the chosen-path similarity join.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent`` percent. ``recall`` is the probability of finding a pair right at that threshold. More similar pairs are
    missed far less often, and there are no false positives. A task compares about ``leaf_size`` documents at once.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.99999
    leaf_size: int = 1_000
    seed: int = 42

    @property
    def branches(self) -> int:
        """Number of tokens to split a large node on, so that a matching pair is expected to share over one child."""
        return math.ceil(160 / self.percent)

    @property
    def trees(self) -> int:
        """Number of trees needed to reach the target recall at any tree depth."""
        similarity = self.percent / 100
        extinction_prob = 0.0
        for _ in range(TOKENS):
            extinction_prob = (
                1 - similarity + similarity * extinction_prob
            ) ** self.branches
        miss_prob = 1 - similarity * (1 - extinction_prob)
        return next(
            (
                count
                for count in range(1, TOKENS)
                if miss_prob**count <= (1 - self.recall) / 2
            ),
            TOKENS,
        )

    @property
    def min_agreements(self) -> int:
        """Highest threshold on matching sketch positions that still meets the target recall."""
        similarity = self.percent / 100
        n_hashes = MINWISE_HASHES
        binomial_pmf = (
            math.comb(n_hashes, k) * similarity**k * (1 - similarity) ** (n_hashes - k)
            for k in range(n_hashes)
        )
        return sum(cdf <= (1 - self.recall) / 2 for cdf in accumulate(binomial_pmf))


def cluster_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return one row per input row: doc_id, n_shingles, component_id (the smallest id in its component) and kept.

    Texts are processed in full, split on ASCII whitespace, with only A to Z lowercased. A text shorter than one shingle
    is treated as a single shingle. Rows with a null or blank text or a null id match nothing and are always kept.
    Duplicate rows get the same result, and rows with the same id share their edges. Empty input returns no rows, and
    other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    compute_sketches = partial(
        shingle_sets.sketch_documents,
        shingle_words=config.shingle_words,
        seed=config.seed,
    )
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    with temporary_tables(docs.sparkSession) as persist_result:
        sketches = materialize(texts.mapInArrow(compute_sketches, SKETCH_SCHEMA))
        sketch_aggs = [
            F.first(name).alias(name) for name in ("n_shingles", "sketch", "tokens")
        ]
        by_fingerprint = sketches.filter(is_eligible).groupBy("fingerprint")
        distinct_sets = materialize(
            by_fingerprint.agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias(GROUP_SIZE_COL),
                *sketch_aggs,
            )
        )

        clusters = _with_component_labels(
            distinct_sets.select("fingerprint", "doc_id", GROUP_SIZE_COL),
            _find_components(distinct_sets, texts, config),
        )
        clusters = clusters.filter(
            (F.col(GROUP_SIZE_COL) > 1) | (F.col("label") != F.col("doc_id"))
        ).drop("doc_id")
        rows = sketches.select("doc_id", "n_shingles", "fingerprint")
        labelled = join_group_aggregates(
            rows.filter(is_eligible),
            materialize_compacted(clusters),
            ["fingerprint"],
            ["doc_id"],
            "left",
        )
        component_id = F.coalesce("label", "doc_id")
        is_representative = component_id.eqNullSafe(F.col("doc_id"))
        all_rows = labelled.unionByName(
            rows.filter(~is_eligible), allowMissingColumns=True
        )
        return persist_result(
            all_rows.select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                is_representative.alias("kept"),
            )
        )


def remove_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return the documents kept by ``cluster_near_duplicates``, with all columns and one row per non-null id."""
    by_id = (
        cluster_near_duplicates(docs, config).dropna(subset="doc_id").groupBy("doc_id")
    )
    id_stats = by_id.agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    duplicate_ids = materialize(id_stats.filter(~F.col("kept") | (F.col("rows") > 1)))
    unique_docs = filter_by_keys(docs, duplicate_ids.select("doc_id"), "anti")
    repeated_id_docs = filter_by_keys(
        docs, duplicate_ids.filter("kept").select("doc_id"), "semi"
    )
    return unique_docs.union(repeated_id_docs.dropDuplicates(["doc_id"])).to(
        docs.schema
    )


def _find_components(
    distinct_sets: DataFrame, texts: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    leaves, dense_members = _build_trees(distinct_sets, config)
    groups = (
        leaves
        if dense_members is None
        else leaves.unionByName(_assign_random_blocks(dense_members, config))
    )
    candidates = _find_candidates(groups.withColumn("label", F.col("doc_id")), config)
    required_ids = (
        candidates.select("doc_id")
        if dense_members is None
        else candidates.select("doc_id").union(dense_members.select("doc_id"))
    )
    texts = materialize(
        filter_by_keys(
            texts, materialize_compacted(required_ids.distinct()), "semi"
        ).distinct()
    )
    components = connected_components(_verify_candidates(candidates, texts, config))
    return (
        components
        if dense_members is None
        else _link_remaining_members(components, dense_members, texts, config)
    )


def _link_remaining_members(
    components: DataFrame,
    dense_members: DataFrame,
    texts: DataFrame,
    config: ChosenPathConfig,
    final: bool = False,
) -> DataFrame:
    """Add edges for the members outside their dense node's largest component.

    If they are the majority, they may all be edits of one original that has only been compared within its own blocks.
    In that case they are compared with the largest component first, and only those still outside it are then compared
    with each other.
    """
    members = materialize_compacted(_with_component_labels(dense_members, components))
    layout = materialize_compacted(_block_layout(members, config))
    final = final or layout.filter("open_blocks > settled_blocks").isEmpty()
    edges = materialize_compacted(
        _verify_candidates(
            _find_candidates(_pair_remaining_blocks(members, layout, final), config),
            texts,
            config,
        )
    )
    if not edges.isEmpty():
        components = connected_components(components.union(edges))
    return (
        components
        if final
        else _link_remaining_members(
            components, dense_members, texts, config, final=True
        )
    )


def _build_trees(
    distinct_sets: DataFrame, config: ChosenPathConfig
) -> tuple[DataFrame, DataFrame | None]:
    """Return the leaf members, each with its ``group``, and the dense node members (None if there are none)."""
    # Most documents land in singleton nodes after the first split, so join sketches only for the rest.
    roots = distinct_sets.select(
        "doc_id",
        "n_shingles",
        "tokens",
        F.lit(0).alias("node"),
        F.array().alias("path"),
    )
    members = _drop_singleton_nodes(
        _split_nodes(roots, index_array(F.lit(config.trees))).drop("tokens")
    )
    members = members.join(
        distinct_sets.select("doc_id", "n_shingles", "sketch", "tokens"),
        ["doc_id", "n_shingles"],
    )

    is_large = F.col("load") > config.leaf_size
    leaf_dfs, dense_dfs = [], []
    while True:
        members = materialize_compacted(
            members.withColumn("tokens", F.when(is_large, F.col("tokens")))
        )
        leaf_dfs.append(
            members.filter(~is_large).select(
                F.col("node").alias("group"), *_MEMBER_COLUMNS
            )
        )
        dense_flags = _flag_dense_nodes(members.filter(is_large), config)
        flag_values = {
            row.is_crowd for row in dense_flags.select("is_crowd").distinct().collect()
        }
        large_node_members = join_dimensions(
            members.filter(is_large), {"node": dense_flags}
        )
        if True in flag_values:
            # The same dense node appears in most trees; keying it by its smallest doc_id merges the duplicates.
            dense_dfs.append(
                large_node_members.filter("is_crowd").select(
                    F.col("first_id").alias("crowd"), *_MEMBER_COLUMNS
                )
            )
        if False not in flag_values:
            break
        members = _drop_singleton_nodes(
            _split_nodes(
                large_node_members.filter("NOT is_crowd"), _sample_coordinates(config)
            )
        )
    dense_members = (
        materialize_compacted(reduce(DataFrame.union, dense_dfs).distinct())
        if dense_dfs
        else None
    )
    return reduce(DataFrame.union, leaf_dfs), dense_members


def _split_nodes(members: DataFrame, coordinates: Column) -> DataFrame:
    """Assign each member to one child node per coordinate, keyed by its token at that coordinate."""
    exploded = members.drop(GROUP_SIZE_COL, "load", "first_id", "is_crowd").withColumn(
        "coordinate", F.explode(coordinates)
    )
    token = F.substring("tokens", F.col("coordinate") * TOKEN_BYTES + 1, TOKEN_BYTES)
    child_cols = {
        "node": F.xxhash64("node", "coordinate", token),
        "path": F.concat("path", F.array("coordinate")),
    }
    return exploded.withColumns(child_cols).drop("coordinate")


def _sample_coordinates(config: ChosenPathConfig) -> Column:
    """Sample token coordinates for each node, excluding those already used on its path."""
    # An odd stride visits every coordinate because the number of coordinates is a power of two.
    offset, stride = (
        F.pmod(F.hash("node", F.lit(salt)), F.lit(TOKENS))
        for salt in ("first", "stride")
    )
    steps = index_array(F.size("path") + config.branches)
    coordinates = F.transform(
        steps, lambda step: (offset + step * stride.bitwiseOR(1)) % TOKENS
    )
    return F.slice(F.array_except(coordinates, "path"), 1, config.branches)


def _drop_singleton_nodes(members: DataFrame) -> DataFrame:
    """Drop single-member nodes and add the node's size, load and smallest doc_id to the remaining members."""
    node_stats = members.groupBy("node").agg(
        F.count("*").alias(GROUP_SIZE_COL),
        F.sum(_load()).alias("load"),
        F.min("doc_id").alias("first_id"),
    )
    non_singletons = materialize_compacted(node_stats.filter(F.col(GROUP_SIZE_COL) > 1))
    return join_group_aggregates(members, non_singletons, ["node"], ["doc_id"]).drop(
        SALT_COL
    )


def _flag_dense_nodes(
    large_node_members: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Flag a node as dense if splitting it would not reduce the number of pairs. Misclassification loses no edges."""
    is_sampled = (
        F.pmod(F.xxhash64("node", "doc_id"), F.col(GROUP_SIZE_COL)) < _SAMPLED_MEMBERS
    )
    sampled_by_node = large_node_members.filter(
        is_sampled | (F.col("doc_id") == F.col("first_id"))
    ).groupBy("node", "path")
    samples = sampled_by_node.agg(
        F.collect_set(F.struct("doc_id", "sketch")).alias("probe")
    )
    similarity = F.arrow_udf(shingle_sets.mean_similarities, "double")("probe.sketch")
    cannot_split = (F.size("probe") == 1) | (F.size("path") + config.branches > TOKENS)
    return materialize_compacted(
        samples.select(
            "node",
            (cannot_split | (config.branches * similarity >= 1)).alias("is_crowd"),
        )
    )


def _assign_random_blocks(
    dense_members: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Hash each dense node into leaf-sized blocks twice, so that the blocks of one round connect those of the other."""
    block_counts = materialize_compacted(
        dense_members.groupBy("crowd").agg(
            F.ceil(F.sum(_load()) / config.leaf_size).alias("blocks")
        )
    )
    replicated = join_dimensions(dense_members, {"crowd": block_counts}).withColumn(
        "deal", F.explode(index_array(F.lit(2)))
    )
    block = F.pmod(F.xxhash64("crowd", "deal", "doc_id"), F.col("blocks"))
    return replicated.select(
        F.xxhash64("crowd", "deal", block).alias("group"), *_MEMBER_COLUMNS
    )


def _block_layout(members: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Return each dense node's largest component and its half-leaf block counts outside (open) and inside (settled)."""
    components = members.groupBy("crowd", "label").agg(F.sum(_load()).alias("load"))
    block_size = config.leaf_size / 2
    return components.groupBy("crowd").agg(
        F.max(F.struct("load", "label")).label.alias("largest"),
        F.ceil((F.sum("load") - F.max("load")) / block_size).alias("open_blocks"),
        F.ceil(F.max("load") / block_size).alias("settled_blocks"),
    )


def _pair_remaining_blocks(
    members: DataFrame, layout: DataFrame, include_open_pairs: bool
) -> DataFrame:
    """Build comparison groups by pairing each open block with every settled block and, optionally, every open block."""
    members = join_dimensions(members, {"crowd": layout}).filter(
        F.col("open_blocks") > 0
    )
    open_blocks = F.col("open_blocks")
    settled_blocks = F.col("settled_blocks")
    doc_hash = F.xxhash64("doc_id")
    is_open = F.col("label") != F.col("largest")
    block = F.when(is_open, F.pmod(doc_hash, open_blocks)).otherwise(
        open_blocks + F.pmod(doc_hash, settled_blocks)
    )
    open_block_partners = F.sequence(
        F.lit(0) if include_open_pairs else open_blocks,
        open_blocks + settled_blocks - 1,
    )
    partners = F.when(is_open, open_block_partners).otherwise(index_array(open_blocks))
    pair_key = F.xxhash64(
        "crowd", F.least(block, "partner"), F.greatest(block, "partner")
    )
    return members.withColumn("partner", F.explode(partners)).select(
        pair_key.alias("group"), "label", *_MEMBER_COLUMNS
    )


def _find_candidates(members: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Return the ids with similar sketches, keyed by ``group``. Groups found by multiple trees are deduplicated."""
    compare_sketches = partial(
        shingle_sets.suspect_groups,
        percent=config.percent,
        min_agreements=config.min_agreements,
    )
    groups = members.groupBy("group").agg(
        F.collect_list(F.struct("label", *_MEMBER_COLUMNS)).alias("members")
    )
    candidate_groups = (
        groups.select("members")
        .mapInArrow(compare_sketches, "suspects array<long>")
        .distinct()
    )
    keyed_groups = candidate_groups.withColumn("group", F.xxhash64("suspects"))
    return materialize_compacted(
        keyed_groups.select("group", F.explode("suspects").alias("doc_id"))
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    verify_group = partial(
        shingle_sets.confirmed_links,
        shingle_words=config.shingle_words,
        percent=config.percent,
    )
    return (
        candidates.join(texts, "doc_id")
        .groupBy("group")
        .applyInArrow(lambda group: verify_group(group), EDGE_SCHEMA)
    )


def _with_component_labels(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``label`` of each member's component."""
    parents = broadcast_if_small(components.withColumnRenamed("node", "doc_id"))
    return (
        members.join(parents, "doc_id", "left")
        .withColumn("label", F.coalesce("parent", "doc_id"))
        .drop("parent")
    )


def _load() -> Column:
    return F.ceil(F.col("n_shingles") / _SHINGLES_PER_DOCUMENT)
