"""Customer segmentation and the proxy risk label derived from it.

With no default history available, disengagement is used as a proxy for risk: customers are clustered on
standardised recency, frequency and monetary value (RFM), and the least engaged cluster is labelled
high risk.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscore.functions.barrier import pushdown_barrier
from tillscore.functions.numbers import double_sql, fill_non_finite_sql
from tillscore.models import kmeans
from tillscore.operators.preprocessing import fit_scaling_params
from tillscore.schema import CUSTOMER_ID_COL, LABEL_COL, SEED
from tillscore.sources import files
from tillscore.sources.scratch import materialize, temporary_tables

MEASURES = ("recency", "frequency", "monetary")
SEGMENT_COUNT = 3

# Round means to this many decimals before comparing, so floating-point error does not break ties.
_DECIMALS = 9
# A task with fewer points than this takes longer to launch than to run.
_MIN_POINTS_PER_TASK = 25_000


@dataclass(frozen=True)
class Segment:
    """A cluster's standardised centroid, size, unscaled RFM means and within-cluster sum of squares."""

    cluster: int
    centre: list[float]
    customers: int
    recency: float
    frequency: float
    monetary: float
    cost: float

    @property
    def engagement(self) -> float:
        return round(self.frequency + self.monetary, _DECIMALS)


@dataclass(frozen=True)
class Segmentation:
    """RFM scaling parameters and the fitted segments, numbered by ascending recency."""

    means: list[float]
    stds: list[float]
    segments: list[Segment]

    @classmethod
    def fit(
        cls,
        rfm_df: DataFrame,
        k: int = SEGMENT_COUNT,
        num_starts: int = kmeans.NUM_STARTS,
        seed: int = SEED,
    ) -> "Segmentation":
        """Cluster the customers who have all three RFM measures, including outliers."""
        return cls.fit_each(rfm_df, [k], num_starts, seed)[k]

    @classmethod
    def fit_each(
        cls,
        rfm_df: DataFrame,
        cluster_counts: Sequence[int],
        num_starts: int = kmeans.NUM_STARTS,
        seed: int = SEED,
    ) -> dict[int, "Segmentation"]:
        """Fit one segmentation per cluster count, sharing every scan between the fits."""
        complete_df = rfm_df.selectExpr(
            CUSTOMER_ID_COL,
            *(f"{fill_non_finite_sql(name)} AS {name}" for name in MEASURES),
        ).dropna()
        scaling_params = fit_scaling_params(complete_df, MEASURES, impute=False)
        base_model = cls(
            [s.mean or 0.0 for s in scaling_params],
            [s.std or 1.0 for s in scaling_params],
            [],
        )
        if scaling_params[0].rows == 0:
            return dict.fromkeys(cluster_counts, base_model)
        with temporary_tables(rfm_df.sparkSession):
            points_df = materialize(
                complete_df.selectExpr(
                    CUSTOMER_ID_COL, *base_model._coordinates()
                ).toDF(CUSTOMER_ID_COL, *MEASURES)
            )
            points_df = points_df.coalesce(
                math.ceil(scaling_params[0].rows / _MIN_POINTS_PER_TASK)
            )
            clusterings = kmeans.fit_best_clusterings(
                points_df, cluster_counts, num_starts, seed=seed
            )
        return {
            k: replace(base_model, segments=base_model._segments(clusterings[k]))
            for k in cluster_counts
        }

    @property
    def high_risk(self) -> int | None:
        """The least engaged cluster: highest recency, with ties broken by lowest frequency plus monetary value."""
        ranked = sorted(
            self.segments,
            key=lambda s: (-round(s.recency, _DECIMALS), s.engagement, s.cluster),
        )
        return ranked[0].cluster if ranked else None

    @property
    def criteria_agree(self) -> bool:
        """Whether the high-risk cluster also has the lowest ``engagement``. If not, the label should be reviewed."""
        return all(
            self.segments[self.high_risk].engagement <= other.engagement
            for other in self.segments
        )

    def assign(self, rfm_df: DataFrame) -> DataFrame:
        """Add the nearest ``cluster``, the standardised ``distance`` to its mean and the risk label.

        All three are null for customers with a missing RFM measure.
        """
        scaled_cols = [f"_scaled_{name}" for name in MEASURES]
        sq_dists_to_centroids = kmeans.squared_distances(
            scaled_cols, [segment.centre for segment in self.segments]
        )
        sq_dists_to_means = kmeans.squared_distances(
            scaled_cols, [self._standardised_mean(segment) for segment in self.segments]
        )
        cluster = F.col("cluster")
        return (
            rfm_df.withColumns(dict(zip(scaled_cols, map(F.expr, self._coordinates()))))
            .withColumn(
                "cluster", pushdown_barrier(kmeans.nearest(sq_dists_to_centroids))
            )
            .withColumn("distance", F.sqrt(sq_dists_to_means[cluster]))
            .withColumn(LABEL_COL, (cluster == F.lit(self.high_risk)).cast("long"))
            .drop(*scaled_cols)
        )

    def describe(self) -> list[dict]:
        """Return one record per segment, including its high-risk flag."""
        return [
            {
                **asdict(segment),
                LABEL_COL: segment.cluster == self.high_risk,
                "criteria_agree": self.criteria_agree,
            }
            for segment in self.segments
        ]

    def to_document(self) -> dict:
        """Return the scaling parameters, segments and high-risk cluster as a JSON-serialisable dict."""
        return {"measures": MEASURES, **asdict(self), "high_risk": self.high_risk}

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the output of ``to_document`` to a new JSON file."""
        files.write_json(spark, path, self.to_document())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segmentation":
        """Load a segmentation written by ``save``."""
        document = files.read_json(spark, path, "the fitted segments")
        return cls(
            document["means"],
            document["stds"],
            [Segment(**entry) for entry in document["segments"]],
        )

    def _coordinates(self) -> list[str]:
        return [
            f"(({fill_non_finite_sql(name)} - {double_sql(mean)}) / {double_sql(std)})"
            for name, mean, std in zip(MEASURES, self.means, self.stds)
        ]

    def _standardised_mean(self, segment: Segment) -> np.ndarray:
        return (
            np.array([getattr(segment, name) for name in MEASURES]) - self.means
        ) / self.stds

    def _segments(self, clustering: kmeans.Clustering) -> list[Segment]:
        unscaled_means = (clustering.means * self.stds + self.means).tolist()
        sorted_indices = sorted(
            range(len(unscaled_means)), key=unscaled_means.__getitem__
        )
        return [
            Segment(
                cluster_id,
                clustering.centres[i].tolist(),
                int(clustering.sizes[i]),
                *unscaled_means[i],
                float(clustering.costs[i]),
            )
            for cluster_id, i in enumerate(sorted_indices)
        ]
