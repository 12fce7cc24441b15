"""Scaling and one-hot encoding with support for high-cardinality categorical columns.

Levels are stored in a lookup table rather than pivoted into columns. Features can be output in long format, as
sparse vectors, or as only the columns that a model requires.
"""

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscore.functions.names import with_sanitised_names
from tillscore.operators.encoding import SparseOneHot
from tillscore.operators.joins import join_dimensions
from tillscore.operators.preprocessing import (
    OneHotEncoding,
    Preprocessor,
    ScalingParams,
    split_columns_by_type,
    fit_scaling_params,
)
from tillscore.operators.reshape import to_long_format
from tillscore.schema import CUSTOMER_ID_COL
from tillscore.session import run_concurrently
from tillscore.sources import files

_STATISTICS_FILE = "statistics.json"
_LEVELS_DIR = "levels"


@dataclass(frozen=True)
class SparsePreprocessor:
    """Produces the same features, in the same order, as a ``Preprocessor`` without a variance filter."""

    scalings: list[ScalingParams]
    encoder: SparseOneHot
    key: str

    @classmethod
    def fit(
        cls, df: DataFrame, key: str = CUSTOMER_ID_COL, impute: bool = True
    ) -> "SparsePreprocessor":
        """Fit on ``df``, scanning it several times. Columns that are neither numeric nor string are ignored."""
        numeric_cols, categorical_cols, _ = split_columns_by_type(df, exclude=[key])
        scalings, encoder = run_concurrently(
            df.sparkSession,
            lambda: fit_scaling_params(df, numeric_cols, impute),
            lambda: SparseOneHot.fit(df, categorical_cols),
        )
        return cls(
            [scaling for scaling in scalings if scaling.mean is not None], encoder, key
        )

    def as_rows(self, df: DataFrame) -> DataFrame:
        """Return the features in long format (key, ``feature``, ``value``), including zeros."""
        numeric_features = to_long_format(
            Preprocessor(self.scalings, [], [], self.key).transform(df), self.key
        )
        indicators = self.encoder.indicators().select(
            "series", "feature", F.col("level").alias("indicated")
        )
        joined = join_dimensions(
            self.encoder.filled_levels(df, [self.key]), {"series": indicators}
        ).dropna(subset="feature")
        return numeric_features.union(
            joined.select(
                self.key,
                "feature",
                (F.col("level") == F.col("indicated")).cast("double"),
            )
        )

    def as_vectors(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and a ``features`` column holding all features as a sparse MLlib vector."""
        scaled = {
            f"_scaled_{index}": scaling.apply()
            for index, scaling in enumerate(self.scalings)
        }
        encoded = with_sanitised_names(df).withColumns(scaled)
        index_cols = []
        for series, width in enumerate(self.encoder.widths):
            if width:
                # OneHotEncoder drops the last category, so map the first level and unseen levels to that index.
                index_cols.append(name := f"_slot_{series}")
                category_index = F.coalesce(F.col("position") - 1, F.lit(width)).cast(
                    "double"
                )
                index_with_metadata = category_index.alias(
                    name,
                    metadata={"ml_attr": {"type": "nominal", "num_vals": width + 1}},
                )
                encoded = self.encoder.with_position(encoded, series).select(
                    *encoded.columns, index_with_metadata
                )
        indicator_cols = [f"{name}_indicators" for name in index_cols]
        if index_cols:
            encoded = (
                OneHotEncoder(inputCols=index_cols, outputCols=indicator_cols)
                .fit(encoded)
                .transform(encoded)
            )
        assembled = VectorAssembler(
            inputCols=[*scaled, *indicator_cols], outputCol="features"
        ).transform(encoded)
        return assembled.select(
            *keep, F.col("features").alias("features", metadata={"ml_attr": {}})
        )

    def for_features(self, names: Collection[str]) -> Preprocessor:
        """Return a ``Preprocessor`` that outputs columns only for the features in ``names``."""
        requested = self.encoder.indicators().filter(F.col("feature").isin(list(names)))
        levels = dict(
            requested.groupBy("series")
            .agg(F.sort_array(F.collect_list("level")))
            .collect()
        )
        encodings = [
            OneHotEncoding(self.encoder.columns[n], self.encoder.modes[n], levels[n])
            for n in sorted(levels)
        ]
        return Preprocessor(
            [scaling for scaling in self.scalings if scaling.feature in names],
            encodings,
            [],
            self.key,
        )

    def save(self, path: str) -> None:
        """Write the statistics as JSON and the ordered levels as Parquet to a new directory."""
        self.encoder.positions.write.parquet(f"{path}/{_LEVELS_DIR}")
        encoder_params = {
            name: getattr(self.encoder, name) for name in ("columns", "modes", "widths")
        }
        metadata = {
            "scalings": list(map(asdict, self.scalings)),
            "encoder": encoder_params,
            "key": self.key,
        }
        files.write_json(
            self.encoder.positions.sparkSession, f"{path}/{_STATISTICS_FILE}", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SparsePreprocessor":
        """Load a preprocessor written by ``save``."""
        metadata = files.read_json(
            spark, f"{path}/{_STATISTICS_FILE}", "the fitted preprocessor"
        )
        encoder = SparseOneHot(
            **metadata["encoder"], positions=spark.read.parquet(f"{path}/{_LEVELS_DIR}")
        )
        return cls(
            [ScalingParams(**entry) for entry in metadata["scalings"]],
            encoder,
            metadata["key"],
        )
