"""Replay a stored table through a streaming job to backfill its tables or test recovery."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscore.schema import SEED
from tillscore.sources import files
from tillscore.sources.scratch import work_folder
from tillscore.streaming.base import StreamJob

NUM_REPLAY_BATCHES = 3


def replay_in_batches(
    job_factory: Callable[[], StreamJob],
    df: DataFrame,
    portions: int = NUM_REPLAY_BATCHES,
) -> DataFrame:
    """Replay all rows in random batches, restarting the job from its checkpoint for each, and return its result.

    Random batching spreads duplicates across batches and produces many late-arriving rows, as a real stream
    may. Files are moved to ``<output>/landing``, where the job can continue reading after the replay.
    """
    spark = df.sparkSession
    staging_dir = work_folder(spark, "replay")
    df.withColumn("portion", F.floor(F.rand(SEED) * portions)).write.partitionBy(
        "portion"
    ).parquet(staging_dir)
    partitions = [
        name
        for name in files.list_names(spark, staging_dir)
        if name.startswith("portion=")
    ]
    if not partitions:
        df.write.parquet(f"{staging_dir}/portion=0")
        partitions = ["portion=0"]

    for partition in partitions:
        job = job_factory()
        landing_dir = f"{job.output}/landing"
        files.move(
            spark,
            f"{staging_dir}/{partition}",
            f"{landing_dir}/{staging_dir.rpartition('/')[2]}/{partition}",
        )
        job.start(job.read_feed(landing_dir)).awaitTermination()
    return job.result()
