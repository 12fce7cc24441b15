"""Feature preprocessing by column type: imputation, standard scaling and one-hot encoding."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tillscore.functions.names import plain_name, with_sanitised_names
from tillscore.functions.numbers import double_sql, fill_non_finite_sql
from tillscore.operators.encoding import INDICATOR_PREFIX, NUMERIC_PREFIX
from tillscore.operators.imputation import impute_numeric, compute_medians
from tillscore.operators.statistics import (
    compute_column_moments,
    count_levels,
    summarise_levels,
)
from tillscore.schema import CUSTOMER_ID_COL
from tillscore.session import run_concurrently
from tillscore.sources import files

# A standard deviation this small relative to the mean is upstream floating-point error, not real variation.
_ROUNDING_TOLERANCE = 1e-14


@dataclass(frozen=True)
class ScalingParams:
    """Standardisation parameters for a numeric column. ``mean`` is None if the column had no finite values."""

    column: str
    fill: float | None
    mean: float | None
    std: float
    rows: int

    @property
    def feature(self) -> str:
        return NUMERIC_PREFIX + self.column

    @property
    def scaled_variance(self) -> float:
        """The sample variance of the standardised column over the rows it was fitted on."""
        return self.rows / (self.rows - 1) if self.std else 0.0

    def apply(self) -> Column:
        """Return ``(x - mean) / std`` after imputation; a constant column is only centred."""
        if self.mean is None:
            return F.lit(None).cast("double")
        imputed_sql = fill_non_finite_sql(self.column, self.fill)
        return F.expr(
            f"({imputed_sql} - {double_sql(self.mean)}) / {double_sql(self.std or 1.0)}"
        )


@dataclass(frozen=True)
class OneHotEncoding:
    """One-hot encoding of a string column: nulls are imputed with ``fill`` and each of ``levels`` gets a 0/1 column."""

    column: str
    fill: str
    levels: list[str]

    @property
    def features(self) -> list[str]:
        return [f"{INDICATOR_PREFIX}{self.column}_{level}" for level in self.levels]

    def apply(self) -> list[Column]:
        """Return the indicator columns; all are 0 for a value that is not in ``levels``."""
        value = F.coalesce(F.col(plain_name(self.column)), F.lit(self.fill))
        return [(value == level).cast("double") for level in self.levels]


@dataclass(frozen=True)
class Preprocessor:
    """Fitted scaling parameters and encodings. The transform is a projection, so it also works on a stream.

    Each retained level becomes a column. Without a variance threshold, prefer ``SparsePreprocessor`` for
    high-cardinality columns.
    """

    scalings: list[ScalingParams]
    indicators: list[OneHotEncoding]
    remainder: list[str]
    key: str

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str = CUSTOMER_ID_COL,
        impute: bool = True,
        min_variance: float | None = None,
    ) -> "Preprocessor":
        """Fit a preprocessor on ``df``, which is scanned several times.

        Numeric columns, including integer codes, are scaled; string columns are one-hot encoded, dropping the
        first level by code point; other columns pass through. The key is never a feature. With ``impute=False``,
        intended for tables without missing values, exact medians are not computed and values missing at transform
        time are imputed with the mean. With ``min_variance``, only features whose sample variance is strictly
        above the threshold are kept.
        """
        numeric_cols, string_cols, remainder_cols = split_columns_by_type(
            df, exclude=[key]
        )
        scalings, encodings = run_concurrently(
            df.sparkSession,
            lambda: fit_scaling_params(df, numeric_cols, impute),
            lambda: fit_one_hot_encodings(df, string_cols, min_variance),
        )
        selected_scalings = [
            scaling
            for scaling in scalings
            if scaling.mean is not None
            and (min_variance is None or scaling.scaled_variance > min_variance)
        ]
        return cls(selected_scalings, encodings, remainder_cols, key)

    @property
    def features(self) -> list[str]:
        """The feature column names in output order, excluding the key."""
        return [
            *(scaling.feature for scaling in self.scalings),
            *(name for encoding in self.indicators for name in encoding.features),
            *(f"remainder__{name}" for name in self.remainder),
        ]

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the transformed features, followed by the key and the unchanged ``keep`` columns."""
        columns = [
            *(scaling.apply() for scaling in self.scalings),
            *(
                indicator
                for encoding in self.indicators
                for indicator in encoding.apply()
            ),
            *map(plain_name, [*self.remainder, self.key, *keep]),
        ]
        return (
            with_sanitised_names(df)
            .select(*columns)
            .toDF(*self.features, self.key, *keep)
        )

    def to_document(self) -> dict:
        """Serialise the fitted state to a dict, including the feature order for reference."""
        return {**asdict(self), "features": self.features}

    @classmethod
    def from_document(cls, document: dict) -> "Preprocessor":
        """Deserialise a preprocessor from the output of ``to_document``."""
        return cls(
            [ScalingParams(**entry) for entry in document["scalings"]],
            [OneHotEncoding(**entry) for entry in document["indicators"]],
            document["remainder"],
            document["key"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted state to a new JSON file."""
        files.write_json(spark, path, self.to_document())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        """Load a preprocessor written by ``save``."""
        return cls.from_document(
            files.read_json(spark, path, "the fitted preprocessor")
        )


def split_columns_by_type(
    df: DataFrame, exclude: Sequence[str] = ()
) -> tuple[list[str], list[str], list[str]]:
    """Return the names of the numeric, string and remaining columns."""
    fields = [field for field in df.schema if field.name not in exclude]
    numeric_cols = [
        field.name for field in fields if isinstance(field.dataType, NumericType)
    ]
    string_cols = [
        field.name for field in fields if isinstance(field.dataType, StringType)
    ]
    return (
        numeric_cols,
        string_cols,
        [
            field.name
            for field in fields
            if field.name not in numeric_cols + string_cols
        ],
    )


def fit_scaling_params(
    df: DataFrame, columns: Sequence[str], impute: bool = True
) -> list[ScalingParams]:
    """Compute each column's mean and population standard deviation, after optional median imputation."""
    medians = compute_medians(df, columns) if impute else {}
    moments = {
        row.column_name: row
        for row in compute_column_moments(
            impute_numeric(df, medians), columns
        ).collect()
    }
    scalings = []
    for name in columns:
        mean = moments[name].mean
        std = moments[name].population_std
        has_variance = mean is not None and std > _ROUNDING_TOLERANCE * abs(mean)
        scalings.append(
            ScalingParams(
                name,
                medians.get(name, mean),
                mean,
                std if has_variance else 0.0,
                moments[name].present,
            )
        )
    return scalings


def fit_one_hot_encodings(
    df: DataFrame, columns: Sequence[str], min_variance: float | None = None
) -> list[OneHotEncoding]:
    """Determine which levels of each column to one-hot encode.

    An indicator's variance can be derived from its level's count, so ``min_variance`` is applied in Spark: at 0.02,
    at most about 50 levels per column are collected to the driver, regardless of cardinality.
    """
    counts = count_levels(df, columns)
    column_summaries = summarise_levels(counts)
    levels = counts.join(F.broadcast(column_summaries), "series").filter(
        F.col("level") != F.col("first")
    )
    if min_variance is not None:
        level_count = F.col("row_count").cast("double")
        total = F.col("rows").cast("double")
        levels = levels.filter(
            F.try_divide(level_count * (total - level_count), total * (total - 1))
            > min_variance
        )
    level_rows = sorted(levels.select("series", "level", "mode").collect())
    encodings: dict[int, OneHotEncoding] = {}
    for series, level, mode in level_rows:
        encodings.setdefault(
            series, OneHotEncoding(columns[series], mode, [])
        ).levels.append(level)
    return list(encodings.values())
