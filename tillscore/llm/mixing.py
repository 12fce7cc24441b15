"""Mix sources to target weights using Pareto order sampling (Rosén, 1997), implemented entirely in Spark SQL.

Each document first gets as many full copies as its source's target allows. The remaining word budget is filled by
sampling with probability proportional to size; documents whose probability reaches 1 are always included. The rest
are stratified by size. Each stratum has a fixed sample size and selects the documents with the lowest ratio of random
odds to inclusion odds. This yields one cutoff per stratum, so the texts are never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscore.functions.barrier import pushdown_barrier
from tillscore.llm.columns import WORD_PATTERN, index_array, text_or_empty, row_struct
from tillscore.operators.joins import join_dimensions
from tillscore.operators.ordering import with_running_totals
from tillscore.sources.scratch import materialize, temporary_tables

_STRATA_PER_DOUBLING = 3


@dataclass(frozen=True)
class MixBudget:
    """Budget for a mix: ``share`` times the corpus word count, with at most ``max_copies`` copies of any document."""

    share: float = 1.0
    max_copies: int = 3
    seed: int = 42


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    sources = materialize(docs.select("source").distinct())
    sort_key = F.struct(F.col("source").isNull().alias("missing"), "source")
    numbered = with_running_totals(sources, [], sort_key, {"place": F.lit(1)})
    pattern_index = ((F.col("place_so_far") - 1) % len(pattern)).cast("int")
    return materialize(
        numbered.select(
            "source",
            F.lit([float(weight) for weight in pattern])[pattern_index].alias("weight"),
        )
    )


def allocate_copies(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Return one row per input row: doc_id, source, size, source_size, target and copies.

    Sizes are word counts. The budget is split in proportion to the ``weight`` of each ``source`` in ``weights``;
    sources without a positive weight get nothing. Each target is capped at ``max_copies`` times the source's size, and
    the excess is redistributed to the other sources by weight. The sum of ``size * copies`` approximates the target.

    A null source is treated as a separate source. Null and empty texts have size 0 and get no copies. The random draw
    depends only on seed, id and size, so reruns are deterministic. Duplicate rows are counted individually but sampled
    together. Empty input returns no rows, and other columns are ignored.
    """
    with temporary_tables(docs.sparkSession) as persist_result:
        doc_sizes = materialize(_with_size_and_stratum(docs).drop("row"))
        with_plan = join_dimensions(
            doc_sizes, {"stratum": _build_sampling_plan(doc_sizes, weights, budget)}
        )
        return persist_result(
            with_plan.select(
                "doc_id", "source", "size", "source_size", "target", _copy_count(budget)
            )
        )


def mix_documents(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Replicate each row by its ``allocate_copies`` count, adding a zero-based ``copy`` index column."""
    with temporary_tables(docs.sparkSession) as persist_result:
        plan = persist_result(
            _build_sampling_plan(
                materialize(_with_size_and_stratum(docs).drop("row")), weights, budget
            )
        )
    replicated = join_dimensions(
        _with_size_and_stratum(docs), {"stratum": plan}
    ).select("row", F.explode(index_array(_copy_count(budget))).alias("copy"))
    return replicated.select(
        F.col("row").withField("copy", F.col("copy")).alias("row")
    ).select("row.*")


def _with_size_and_stratum(docs: DataFrame) -> DataFrame:
    size = pushdown_barrier(
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    ).alias("size")
    size_class = F.floor(_STRATA_PER_DOUBLING * F.log2(F.col("size") + 1))
    with_size = docs.select(row_struct(), "doc_id", "source", size).withColumn(
        "size_class", size_class
    )
    # concat_ws omits the separator for nulls, so null and empty sources get different keys.
    return with_size.withColumn("stratum", F.concat_ws(":", "size_class", "source"))


def _build_sampling_plan(
    doc_sizes: DataFrame, weights: DataFrame, budget: MixBudget
) -> DataFrame:
    """Return each stratum's Pareto ``cutoff`` with its source's size, target, full copies and inclusion ``scale``."""
    histogram = materialize(
        doc_sizes.groupBy(
            _null_safe_source_key(), "stratum", "size_class", "size"
        ).count()
    )
    strata = materialize(
        _allocate_stratum_quotas(
            join_dimensions(
                histogram,
                {"source_key": _allocate_source_targets(histogram, weights, budget)},
            )
        )
    )
    eligible = join_dimensions(
        doc_sizes, {"stratum": strata.select("stratum", "scale", "quota")}
    ).filter(F.col("quota") > 0)
    ranked = eligible.select(
        "stratum", "quota", "doc_id", _pareto_rank(budget).alias("cutoff")
    ).dropna(subset="cutoff")
    numbered = with_running_totals(
        ranked, ["stratum"], F.struct("cutoff", "doc_id"), {"place": F.lit(1)}
    )
    cutoffs = numbered.filter(F.col("place_so_far") == F.col("quota")).select(
        "stratum", "cutoff"
    )
    return materialize(strata.join(cutoffs, "stratum", "left"))


def _allocate_source_targets(
    histogram: DataFrame, weights: DataFrame, budget: MixBudget
) -> DataFrame:
    """Allocate word targets by water-filling: each source gets the same words per unit of weight, up to its cap."""
    source_sizes = histogram.groupBy("source_key").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    valid_weights = weights.filter(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    weighted = source_sizes.join(
        valid_weights.groupBy(_null_safe_source_key()).agg(
            F.max("weight").alias("weight")
        ),
        "source_key",
        "left",
    )
    sources = materialize(
        weighted.withColumn(
            "cap", (budget.max_copies * F.col("source_size")).cast("double")
        )
    )
    word_budget = budget.share * (sources.agg(F.sum("source_size")).first()[0] or 0)

    # Compute a candidate fill level per source, assuming all earlier sources are capped. This is exact for one source
    # and an underestimate for the rest, so the maximum is the true level.
    saturation_order = F.struct(
        (F.col("cap") / F.col("weight")).alias("full_at"), "source_key"
    )
    running_totals = with_running_totals(
        sources.dropna(subset="weight"),
        [],
        saturation_order,
        {name: F.col(name) for name in ("cap", "weight")},
    )
    remaining_words = word_budget - (F.col("cap_so_far") - F.col("cap"))
    remaining_weight = F.col("weight_total") - F.col("weight_so_far") + F.col("weight")
    fill_level = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )

    target = F.least("cap", fill_level * F.coalesce("weight", F.lit(0.0)))
    whole_copies = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
    return sources.select(
        "source_key",
        "source_size",
        target.alias("target"),
        whole_copies.alias("whole_copies"),
    )


def _allocate_stratum_quotas(histogram: DataFrame) -> DataFrame:
    """Compute each stratum's sample size (``quota``), excluding documents that are always or never included."""
    size = F.col("size").cast("double")
    count = F.col("count")
    source_window = Window.partitionBy("source_key")
    cumulative_window = source_window.orderBy("size")
    remainder = F.col("target") - F.col("whole_copies") * F.col("source_size")
    # As with the source targets, compute a candidate scale per size, assuming all larger documents are always
    # included, and take the maximum.
    larger_doc_words = F.col("source_size") - F.sum(size * count).over(
        cumulative_window
    )
    candidate_scale = F.try_divide(
        remainder - larger_doc_words, F.sum(size * size * count).over(cumulative_window)
    )
    with_scale = histogram.withColumn("scale", candidate_scale).withColumn(
        "scale", F.max("scale").over(source_window)
    )

    eligible_count = F.when(_needs_sampling(), count).otherwise(0)
    source_cols = ["source_size", "target", "whole_copies", "scale"]
    strata = with_scale.groupBy(
        "source_key", *source_cols, "size_class", "stratum"
    ).agg(
        F.sum(eligible_count).alias("available"),
        F.sum(eligible_count * _inclusion_probability()).alias("expected_documents"),
        F.sum(eligible_count * _inclusion_probability() * size).alias("expected_words"),
    )

    def round_quota(acc: Column, stratum: Column) -> Column:
        """Round a stratum's quota, carrying the rounding error forward from longer documents to shorter ones."""
        target_words = stratum.expected_words + acc.shortfall
        mean_size = F.coalesce(
            F.try_divide(stratum.expected_words, stratum.expected_documents), F.lit(1.0)
        )
        quota = F.least(
            F.greatest(F.round(target_words / mean_size), F.lit(0)), stratum.available
        ).cast("long")
        quotas = F.array_append(
            acc.quotas, F.struct(stratum.stratum.alias("stratum"), quota.alias("quota"))
        )
        return F.struct(
            (target_words - quota * mean_size).alias("shortfall"),
            quotas.alias("quotas"),
        )

    stratum_stats = F.collect_list(
        F.struct(
            "size_class", "stratum", "available", "expected_documents", "expected_words"
        )
    )
    initial_state = F.struct(F.lit(0.0), F.array()).cast(
        "struct<shortfall: double, quotas: array<struct<stratum: string, quota: long>>>"
    )
    quotas = F.aggregate(
        F.sort_array(stratum_stats, asc=False), initial_state, round_quota
    ).quotas
    return (
        strata.groupBy("source_key", *source_cols)
        .agg(quotas.alias("quotas"))
        .select(*source_cols, F.inline("quotas"))
    )


def _null_safe_source_key() -> Column:
    """Return a null-safe join key for the source."""
    return F.concat_ws(":", F.lit("source"), "source").alias("source_key")


def _inclusion_probability() -> Column:
    return F.coalesce(F.col("scale") * F.col("size"), F.lit(0.0))


def _needs_sampling() -> Column:
    return (_inclusion_probability() > 0) & (_inclusion_probability() < 1)


def _pareto_rank(budget: MixBudget) -> Column:
    """Return the ratio of random odds to inclusion odds, or null for documents that are always or never included."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(budget.seed), "doc_id", "size"), 12) + 0.5
    ) / 2.0**52
    return F.when(
        _needs_sampling(),
        (uniform / (1 - uniform))
        / (_inclusion_probability() / (1 - _inclusion_probability())),
    )


def _copy_count(budget: MixBudget) -> Column:
    extra_copy = F.when(
        (_inclusion_probability() >= 1) | (_pareto_rank(budget) <= F.col("cutoff")), 1
    ).otherwise(0)
    return (
        F.when(F.col("size") > 0, F.col("whole_copies") + extra_copy)
        .otherwise(0)
        .cast("int")
        .alias("copies")
    )
