"""Out-of-time validation: test whether the proxy label can be predicted from data available at an earlier cutoff."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscore.functions.times import days_interval, parse_time
from tillscore.models.logistic import with_sparse_logistic_probability
from tillscore.models.segments import Segmentation
from tillscore.operators.profiles import build_customer_profiles
from tillscore.operators.rfm import (
    RFM_COLUMNS,
    aggregate_customer_activity,
    compute_customer_rfm,
    rfm_from_activity,
    snapshot_time,
)
from tillscore.operators.sparse_preprocessing import SparsePreprocessor
from tillscore.operators.splits import with_split
from tillscore.schema import (
    CUSTOMER_ID_COL,
    LABEL_COL,
    PROBABILITY_COL,
    TRANSACTION_TIME_COL,
)
from tillscore.session import run_concurrently
from tillscore.sources.scratch import materialize

HORIZON_DAYS = 90


def predict_out_of_time(
    transactions: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict customers' current labels from their profiles and RFM metrics strictly before the cutoff.

    The cutoff is the snapshot time minus the horizon. Scaling, encoding and the model are fitted on training rows only.
    """
    activity = materialize(aggregate_customer_activity(transactions))
    (cutoff,) = activity.agg(snapshot_time() - days_interval(horizon_days)).collect()[0]
    pre_cutoff_df = transactions.filter(
        F.lit(False)
        if cutoff is None
        else parse_time(F.col(TRANSACTION_TIME_COL)) < snapshot_time(cutoff)
    )

    def build_current_labels() -> DataFrame:
        current_rfm = materialize(
            rfm_from_activity(activity).select(CUSTOMER_ID_COL, *RFM_COLUMNS)
        )
        return (
            Segmentation.fit(current_rfm)
            .assign(current_rfm)
            .select(CUSTOMER_ID_COL, LABEL_COL)
        )

    def build_cutoff_features() -> DataFrame:
        cutoff_rfm = (
            compute_customer_rfm(pre_cutoff_df, cutoff)
            .select(CUSTOMER_ID_COL, *RFM_COLUMNS)
            .fillna(0)
        )
        return materialize(
            build_customer_profiles(pre_cutoff_df).join(cutoff_rfm, CUSTOMER_ID_COL)
        )

    features, labels = run_concurrently(
        transactions.sparkSession, build_cutoff_features, build_current_labels
    )
    split_df = with_split(materialize(features.join(labels, CUSTOMER_ID_COL)))
    preprocessor = SparsePreprocessor.fit(
        split_df.filter("NOT is_test").select(*features.columns), impute=False
    )
    preprocessed = materialize(
        preprocessor.as_vectors(
            split_df, [CUSTOMER_ID_COL, "recency", "frequency", LABEL_COL, "is_test"]
        )
    )
    return with_sparse_logistic_probability(
        preprocessed, preprocessed.filter("NOT is_test")
    ).select(
        CUSTOMER_ID_COL,
        F.col("recency").alias("cutoff_recency"),
        F.col("frequency").alias("cutoff_frequency"),
        LABEL_COL,
        "is_test",
        PROBABILITY_COL,
    )
