"""Class-weighted linear classifiers with bitwise-reproducible coefficients.

A rerun must publish the same predictions. Spark ML's solvers do not guarantee this: they aggregate
gradients in task completion order, and the optimizer amplifies the rounding differences. Here every
gradient term is quantized to a binary grid, so sums are exact regardless of order or partitioning.
Each pass over the data also evaluates all classes at once.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame

from feedback_lake.errors import ConvergenceError
from feedback_lake.models.blocks import (
    Block,
    Run,
    exact_sum,
    build_feature_blocks,
    quantize,
    unpack_block,
)
from feedback_lake.models.conditioning import RowCurvature, estimate_preconditioner
from feedback_lake.models.descent import (
    Evaluation,
    Preconditioner,
    Optimizer,
    Solution,
    minimize_lbfgs,
    minimize_batched,
)

# Safeguard against non-termination only. A fit that reaches this limit fails.
MAX_ITERATIONS = 5000

# Every pass returns one dense gradient per task, so smaller tasks are not worth the overhead.
_MIN_ROWS_PER_TASK = 10_000
# Below this row count, estimating the curvature costs more than the passes it saves.
_MIN_ROWS_TO_ESTIMATE_CURVATURE = 100_000


class Loss(NamedTuple):
    """A margin-based loss function, its derivative, and its typical curvature after fitting.

    `bulk_curvature` applies when rows far outnumber terms, so many stay near the decision boundary.
    A loss with flat regions provides a per-margin `curvature_at`, since no single value fits it.
    """

    evaluate: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    curvature: float
    bulk_curvature: float
    curvature_at: Callable[[np.ndarray], np.ndarray] | None = None


def _log_loss(margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    loss = np.logaddexp(0, -margin)
    return loss, np.expm1(-loss)


def _squared_hinge(margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hinge = np.maximum(1 - margin, 0)
    return hinge * hinge, -2 * hinge


LOG_LOSS = Loss(_log_loss, curvature=0.002, bulk_curvature=0.05)
SQUARED_HINGE = Loss(
    _squared_hinge,
    curvature=0.1,
    bulk_curvature=1.0,
    curvature_at=lambda margin: 2 * (margin < 1),
)


def fit_one_vs_rest(
    reviews: DataFrame,
    vocabulary: pa.Table,
    label: Column,
    class_rows: Sequence[int],
    targets: Sequence[int],
    loss: Loss,
) -> list[Solution]:
    """Fit a one-vs-rest classifier per target class, as coefficients followed by the intercept.

    `label` is the zero-based class index and `class_rows` holds the row count of each class. Each
    fit minimizes half the squared L2 norm of its coefficients plus the summed class-balanced loss.
    """
    rows = sum(class_rows)
    class_weights = rows / (len(class_rows) * np.maximum(class_rows, 1))
    blocks = build_feature_blocks(reviews, vocabulary, label).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    try:
        blocks.count()
        coalesced = blocks.coalesce(math.ceil(rows / _MIN_ROWS_PER_TASK))
        optimizers = _build_optimizers(
            reviews, label, coalesced, rows, vocabulary, targets, loss
        )
        fits = minimize_batched(
            optimizers, lambda points: _one_pass(coalesced, points, class_weights, loss)
        )
    finally:
        blocks.unpersist()
    if unconverged := {
        target: fit.iterations for target, fit in fits.items() if not fit.converged
    }:
        raise ConvergenceError(
            f"fits ended short of the optimum; steps by class: {unconverged}"
        )
    return [fits[target] for target in targets]


def summarize_convergence(fits: Sequence[Solution]) -> dict:
    """Return the convergence status and iteration counts for a model's settings and metrics."""
    return {
        "converged": all(fit.converged for fit in fits),
        "iterations": [fit.iterations for fit in fits],
    }


def _build_optimizers(
    reviews: DataFrame,
    label: Column,
    blocks: RDD,
    rows: int,
    vocabulary: pa.Table,
    targets: Sequence[int],
    loss: Loss,
) -> dict[int, Optimizer]:
    num_params, refiners = len(vocabulary) + 1, {}
    if rows >= _MIN_ROWS_TO_ESTIMATE_CURVATURE and len(vocabulary):
        preconditioner, measure = estimate_preconditioner(
            reviews, label, blocks, rows, vocabulary, loss.bulk_curvature, len(targets)
        )
        if loss.curvature_at:
            refiners = {
                target: partial(_refine_preconditioner, measure, loss, target)
                for target in targets
            }
    else:
        preconditioner = _build_diagonal_preconditioner(rows, vocabulary, loss)
    return {
        t: minimize_lbfgs(num_params, preconditioner, MAX_ITERATIONS, refiners.get(t))
        for t in targets
    }


def _refine_preconditioner(
    measure: Callable[[RowCurvature], Preconditioner],
    loss: Loss,
    target: int,
    point: np.ndarray,
) -> Preconditioner:
    """Build a preconditioner from the per-row curvature at a target class's coefficients."""

    def compute_row_curvature(run: Run) -> np.ndarray:
        labels, lengths, term_ids, values = run
        scores = np.add.reduceat(
            point.take(term_ids) * values, np.cumsum(lengths) - lengths
        )
        return loss.curvature_at(np.where(labels == target, scores, -scores))

    return measure(compute_row_curvature)


def _build_diagonal_preconditioner(
    rows: int, vocabulary: pa.Table, loss: Loss
) -> Preconditioner:
    # Estimate each term's share of the sum of squared feature values from the vocabulary alone.
    sum_squares = (
        vocabulary["document_count"].to_numpy() * vocabulary["idf"].to_numpy() ** 2
    )
    curvature = 1 + loss.curvature * rows * np.append(
        sum_squares / sum_squares.sum(), 1
    )
    return lambda gradient: gradient / curvature


def _one_pass(
    blocks: RDD, points: dict[int, np.ndarray], class_weights: np.ndarray, loss: Loss
) -> list[Evaluation]:
    """Compute the total loss and gradient at each target class's candidate coefficients."""
    points_bc = blocks.context.broadcast(np.array(list(points.values())))
    targets, evaluate = list(points), loss.evaluate

    def sum_block(block: Block) -> np.ndarray:
        sums = np.zeros((len(targets), 1 + points_bc.value.shape[1]))
        for labels, lengths, term_ids, values in unpack_block(block):
            offsets = np.cumsum(lengths) - lengths
            weights = class_weights[labels]
            for target, point, total in zip(targets, points_bc.value, sums):
                signs = np.where(labels == target, 1.0, -1.0)
                contributions = point.take(term_ids)
                contributions *= values
                losses, derivatives = evaluate(
                    signs * np.add.reduceat(contributions, offsets)
                )
                gradient_terms = np.repeat(
                    quantize(weights * signs * derivatives), lengths
                )
                gradient_terms *= values
                total[0] += quantize(weights * losses).sum()
                total[1:] += np.bincount(term_ids, gradient_terms, len(point))
        return sums

    totals = exact_sum(blocks, sum_block)
    points_bc.destroy()
    return [(sums[0], sums[1:]) for sums in totals]
