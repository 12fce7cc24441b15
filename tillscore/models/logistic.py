"""Logistic regression: scoring with a single Spark expression and L2-regularised fitting with Newton's method.

On unscaled features, MLlib's L-BFGS takes about a hundred scans per model. Newton's method takes about ten
regardless of scale, and all models in a tuning grid share those scans: each task sums the loss, gradient and
Hessian of its rows, Spark aggregates the partial sums, and only the resulting small system is solved on the driver.
Its size is quadratic in the number of features, so arbitrarily wide one-hot vectors are fitted with MLlib instead.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscore.errors import UnusableDataError
from tillscore.functions.barrier import pushdown_barrier
from tillscore.functions.names import with_sanitised_names
from tillscore.functions.numbers import double_sql
from tillscore.models.base import TrainingSet, input_sql
from tillscore.schema import LABEL_COL, PROBABILITY_COL
from tillscore.session import cached

MAX_ITERATIONS = 1_000

# A fit has converged once the predicted decrease from a full Newton step is below this fraction of the objective.
_TOLERANCE = 1e-12
# Terms are divided by this power of two before summing, which prevents overflow without losing precision.
_FEATURE_SCALE_FACTOR = 2.0**64


@dataclass(frozen=True)
class LogisticModel:
    """A logistic model with an intercept and one weight per feature, on the original feature scale."""

    intercept: float
    weights: Mapping[str, float]

    model_type: ClassVar[str] = "logistic"

    @classmethod
    def from_terms(
        cls, intercept: float | None, terms: Iterable[tuple[str | None, float | None]]
    ) -> "LogisticModel":
        """Build a model from stored terms.

        Terms with a null name are skipped, null or non-finite values become 0, and duplicate terms are summed.
        """
        weights_by_feature: dict[str, list[float]] = {}
        for feature, weight in terms:
            if feature is not None:
                weights_by_feature.setdefault(feature, []).append(
                    _finite_or_zero(weight)
                )
        return cls(
            _finite_or_zero(intercept),
            {
                feature: math.fsum(weights)
                for feature, weights in weights_by_feature.items()
            },
        )

    @property
    def features(self) -> list[str]:
        return list(self.weights)

    def predict(self, df: DataFrame, output_col: str = PROBABILITY_COL) -> DataFrame:
        """Add the predicted probability. Terms are summed in name order, so weight order does not affect the result."""
        names = sorted(self.weights)
        terms = [double_sql(self.intercept / _FEATURE_SCALE_FACTOR)]
        terms += [
            f"{double_sql(self.weights[n] / _FEATURE_SCALE_FACTOR)} * {x}"
            for n, x in zip(names, input_sql(df, names))
        ]
        probability = F.expr(
            f"1 / (1 + exp(-({' + '.join(terms)}) * {double_sql(_FEATURE_SCALE_FACTOR)}))"
        )
        return (
            with_sanitised_names(df)
            .select("*", pushdown_barrier(probability))
            .toDF(*df.columns, output_col)
        )


@dataclass(frozen=True)
class LogisticFitSpec:
    """Settings for one fit, which minimises ``c`` times the summed log loss plus half the sum of squared weights."""

    c: float = 1.0
    exclude: Sequence[str] = ()
    held_out_fold: int | None = None


def fit_logistic(training_set: TrainingSet, c: float = 1.0) -> LogisticModel:
    """Fit an L2-regularised logistic model on all training rows. The intercept is not regularised."""
    return fit_logistic_models(training_set, [LogisticFitSpec(c)])[0]


def fit_logistic_models(
    training_set: TrainingSet, specs: Sequence[LogisticFitSpec]
) -> list[LogisticModel]:
    """Fit several models together, with one scan of the training rows per iteration."""
    solvers = [_NewtonSolverState(spec, training_set.features) for spec in specs]
    with cached(_to_dense_blocks(training_set.rows)) as blocks_df:
        for _ in range(MAX_ITERATIONS):
            if not (
                active_solvers := [solver for solver in solvers if not solver.converged]
            ):
                break
            for solver, sums in zip(
                active_solvers,
                _compute_loss_and_derivatives(
                    blocks_df, len(training_set.rows.columns), active_solvers
                ),
            ):
                solver.advance(sums)
    return [solver.model() for solver in solvers]


def with_sparse_logistic_probability(
    df: DataFrame, training_df: DataFrame, c: float = 1.0
) -> DataFrame:
    """Add the probability from an L2-regularised MLlib model fitted on the ``features`` vector of ``training_df``."""
    if not (num_rows := training_df.count()):
        return df.withColumn(PROBABILITY_COL, F.lit(0.5))
    estimator = LogisticRegression(
        labelCol=LABEL_COL,
        regParam=1 / (c * num_rows),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-8,
    )
    scored_df = estimator.fit(training_df).setProbabilityCol("_chances").transform(df)
    return scored_df.select(
        *df.columns, vector_to_array("_chances")[1].alias(PROBABILITY_COL)
    )


class _NewtonSolverState:
    """Solver state for one fit. ``best`` holds the best coefficients so far and ``trial`` the next to evaluate."""

    def __init__(self, spec: LogisticFitSpec, features: list[str]):
        self.fit = spec
        self.features = [name for name in features if name not in spec.exclude]
        self.columns = [0, *(1 + features.index(name) for name in self.features)]
        self.best = self.trial = np.zeros(len(self.columns))
        self.objective = math.inf
        self.converged = False

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step using the sums at ``trial``, or backtrack halfway if the objective increased."""
        if not np.isfinite(sums).all():
            raise UnusableDataError(
                "Feature values are too large for a logistic fit; scale them first"
            )
        num_coefficients = len(self.columns)
        penalty_mask = np.arange(num_coefficients) > 0
        loss, gradient, hessian = np.split(self.fit.c * sums, [1, 1 + num_coefficients])
        objective = loss[0] + np.square(self.trial[1:]).sum() / 2
        tolerance = _TOLERANCE * max(objective, 1.0)
        if objective > self.objective + tolerance:
            self.trial = (self.best + self.trial) / 2
            return
        gradient = gradient + penalty_mask * self.trial
        hessian = hessian.reshape(num_coefficients, num_coefficients) + np.diag(
            penalty_mask
        )
        # Precondition with the Hessian diagonal so that differing feature scales do not reduce accuracy.
        scale = np.sqrt(np.maximum(np.diag(hessian), np.finfo(float).tiny))
        step = (
            np.linalg.lstsq(
                hessian / np.outer(scale, scale), gradient / scale, rcond=None
            )[0]
            / scale
        )
        self.best, self.objective, self.trial = self.trial, objective, self.trial - step
        self.converged = gradient @ step / 2 <= tolerance

    def model(self) -> LogisticModel:
        intercept, *weights = self.best.tolist()
        return LogisticModel(intercept, dict(zip(self.features, weights)))


def _to_dense_blocks(df: DataFrame) -> DataFrame:
    """Pack each Arrow batch into a dense matrix, so iterations can read it without converting values."""

    def pack_batches(batches):
        for batch in batches:
            matrix = np.array(
                [column.to_numpy() for column in batch.columns], dtype=float
            )
            yield pa.record_batch(
                [pa.array([matrix.tobytes()], pa.binary())], names=["block"]
            )

    return df.mapInArrow(pack_batches, "block binary")


def _compute_loss_and_derivatives(
    blocks_df: DataFrame, num_columns: int, solvers: list[_NewtonSolverState]
) -> list[np.ndarray]:
    """Return one array per solver: the summed log loss, gradient and flattened Hessian at its trial point."""
    trials = [
        (solver.fit.held_out_fold, solver.columns, solver.trial) for solver in solvers
    ]
    lengths = [
        1 + len(solver.columns) * (1 + len(solver.columns)) for solver in solvers
    ]

    def compute_block_sums(inputs, label, coefficients):
        margin = coefficients @ inputs
        loss_if_negative = np.logaddexp(0, margin)
        loss_if_positive = np.logaddexp(0, -margin)
        p_positive = np.exp(-loss_if_positive)
        p_negative = np.exp(-loss_if_negative)
        loss = np.where(label == 1, loss_if_positive, loss_if_negative).sum()
        weighted = inputs * np.sqrt(p_positive * p_negative)
        return np.concatenate(
            [
                [loss],
                inputs @ np.where(label == 1, -p_negative, p_positive),
                (weighted @ weighted.T).ravel(),
            ]
        )

    def compute_partition_sums(batches):
        total = np.zeros(sum(lengths))
        for block in (block for batch in batches for block in batch["block"]):
            label, fold, *features = np.frombuffer(block.as_buffer()).reshape(
                num_columns, -1
            )
            inputs = np.array([np.ones(len(label)), *features])
            block_sums = []
            for held_out_fold, columns, coefficients in trials:
                train_rows = (
                    slice(None) if held_out_fold is None else fold != held_out_fold
                )
                block_sums.append(
                    compute_block_sums(
                        inputs[columns][:, train_rows], label[train_rows], coefficients
                    )
                )
            total += np.concatenate(block_sums)
        yield pa.record_batch(
            [np.arange(len(total)), total], names=["position", "part"]
        )

    sums_df = (
        blocks_df.mapInArrow(compute_partition_sums, "position long, part double")
        .groupBy("position")
        .sum("part")
    )
    totals = np.zeros(sum(lengths))
    for position, value in sums_df.collect():
        totals[position] = value
    return np.split(totals, np.cumsum(lengths)[:-1])


def _finite_or_zero(value: float | None) -> float:
    return value if value is not None and math.isfinite(value) else 0.0
