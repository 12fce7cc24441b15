"""Build a training mix from raw documents: filter, deduplicate, decontaminate and reweight.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables, and processes all of ``docs``. Input columns are preserved regardless of their names. See each stage's
operator for its handling of null, empty and duplicate rows; empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillscore.llm.decontamination import without_contaminated
from tillscore.llm.mixing import assign_cyclic_weights, mix_documents
from tillscore.llm.near_duplicates import remove_near_duplicates
from tillscore.llm.queries import QUALITY_THRESHOLD, SOURCE_WEIGHTS, quality_classifier
from tillscore.llm.repeated_passages import remove_repeated_passages
from tillscore.sources.scratch import materialize, temporary_tables
from tillscore.sources.tables import load_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty and low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return quality_classifier(spark, sf_dir).accepted(docs, QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% similarity of five-word shingles and keep the lowest ID in each cluster."""
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage of 50 or more words, dropping documents that become empty."""
    return remove_repeated_passages(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return without_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; ``copy`` indexes the copies of each document."""
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = load_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with temporary_tables(spark) as persist_result:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))
