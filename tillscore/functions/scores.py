"""Convert a high-risk probability into the reported score columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECISION_THRESHOLD = 0.5
MAX_SCORE = 100


def exceeds_risk_threshold(probability: Column) -> Column:
    """Return whether a customer is high risk, i.e. strictly above the decision threshold."""
    return probability > DECISION_THRESHOLD


def credit_score(probability: Column) -> Column:
    """Convert the probability to a truncated 0-100 score. Higher is riskier."""
    return F.floor(probability * MAX_SCORE)


def risk_category(probability: Column) -> Column:
    """Return ``High`` or ``Low``, or null if the probability is null."""
    is_high_risk = exceeds_risk_threshold(probability)
    return F.when(is_high_risk, "High").when(~is_high_risk, "Low")


def four_decimals(probability: Column) -> Column:
    """Round the probability to four decimal places using half-even rounding."""
    return F.rint(probability * 10_000) / 10_000


def score_columns(probability: Column, shown: Column | None = None) -> list[Column]:
    """Return the three response columns. Score and category always use the full-precision probability."""
    return [
        (probability if shown is None else shown).alias("risk_probability"),
        credit_score(probability).alias("credit_score"),
        risk_category(probability).alias("risk_category"),
    ]
