"""Weight of evidence and information value (Siddiqi, *Credit Risk Scorecards*, 2006)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscore.operators.binning import Bins
from tillscore.operators.reshape import series_name
from tillscore.schema import CUSTOMER_ID_COL, LABEL_COL

MIN_INFORMATION_VALUE = 0.02
# Added to both counts of a bin so that a single-class bin has a finite weight of evidence.
SMOOTHING = 0.5


def with_log_ratio(
    counts_df: DataFrame, numerator_col: str, denominator_col: str
) -> DataFrame:
    """Compare two counts per ``series`` and bin as smoothed proportions of their series totals.

    Adds ``log_ratio`` and ``divergence``, the bin's contribution to the information value or stability index.
    """
    series_window = Window.partitionBy("series")
    p, q = (
        (F.col(name) + SMOOTHING) / F.sum(F.col(name) + SMOOTHING).over(series_window)
        for name in (numerator_col, denominator_col)
    )
    return counts_df.withColumns(
        {"log_ratio": F.log(p / q), "divergence": (p - q) * F.log(p / q)}
    )


def compute_woe_by_bin(labeled_df: DataFrame, bins: Bins) -> DataFrame:
    """Return the edges, ``good``/``bad`` counts and ``woe`` (positive is lower risk) per feature and non-empty bin."""
    counts_df = (
        bins.stack(labeled_df, [LABEL_COL])
        .groupBy("series", "bin")
        .agg(
            F.count_if(F.col(LABEL_COL) == 0).alias("good"),
            F.count_if(F.col(LABEL_COL) == 1).alias("bad"),
        )
    )
    return with_log_ratio(counts_df, "good", "bad").select(
        "series",
        series_name(bins.features).alias("feature"),
        "bin",
        *bins.bounds(),
        "good",
        "bad",
        F.col("log_ratio").alias("woe"),
        "divergence",
    )


def compute_information_values(
    woe_df: DataFrame, threshold: float = MIN_INFORMATION_VALUE
) -> DataFrame:
    """Compute each feature's information value from ``compute_woe_by_bin`` output and flag those above the threshold."""
    iv = F.sum("divergence")
    return (
        woe_df.groupBy("series", "feature")
        .agg(
            F.count("*").alias("bins"),
            iv.alias("iv"),
            (iv > threshold).alias("selected"),
        )
        .drop("series")
    )


def encode_woe(df: DataFrame, bins: Bins, woe_df: DataFrame) -> DataFrame:
    """Return each customer's bin and weight of evidence per feature, using 0 for bins with no labelled rows."""
    woe_lookup = woe_df.select("series", "bin", "woe")
    return (
        bins.stack(df, [CUSTOMER_ID_COL])
        .join(F.broadcast(woe_lookup), ["series", "bin"], "left")
        .select(
            CUSTOMER_ID_COL,
            series_name(bins.features).alias("feature"),
            "bin",
            F.coalesce("woe", F.lit(0.0)).alias("woe"),
        )
    )
