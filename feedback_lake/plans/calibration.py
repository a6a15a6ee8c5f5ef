"""Probability calibration metrics and logistic recalibration for each training run."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    ln,
    log1p,
)

from feedback_lake.errors import LakeError
from feedback_lake.operators.frames import alias_columns
from feedback_lake.operators.joins import lookup_join
from feedback_lake.operators.scratch import materialize
from feedback_lake.plans.metrics import filter_labelled_scores

BINS = 10
LOWEST_PROBABILITY = 0.000001
HIGHEST_PROBABILITY = 0.999999

# Clipped log-odds lie in [-14, 14], so a run's histogram has fewer than 60,000 cells.
_CELLS_PER_LOG_ODDS = 1024
_MAX_NEWTON_STEPS = 100
_CONVERGENCE_TOLERANCE = 1e-6


def probability_bin() -> Column:
    """Return the index of a score's equal-width bin on [0, 1]. The last bin includes 1."""
    return least(floor(col("probability_low_rating") * BINS), lit(BINS - 1)).cast("int")


def calibration_bins(scores: DataFrame) -> DataFrame:
    """Compare predicted and observed low-rating rates per run and bin, with run-level errors."""
    bins = (
        filter_labelled_scores(scores)
        .groupBy("job_name", probability_bin().alias("bin_no"))
        .agg(
            *alias_columns(
                row_count=count("*"),
                average_probability=avg("probability_low_rating"),
                observed_low_rate=avg("actual_low_rating"),
                squared_error=F.sum(
                    expr("pow(probability_low_rating - actual_low_rating, 2)")
                ),
            )
        )
    )
    run_window = Window.partitionBy("job_name")
    total_rows = F.sum("row_count").over(run_window)
    weighted_error = expr("row_count * abs(average_probability - observed_low_rate)")
    error_metrics = {
        "brier_score": F.sum("squared_error").over(run_window) / total_rows,
        "calibration_error": F.sum(weighted_error).over(run_window) / total_rows,
    }
    return bins.withColumns(error_metrics).drop("squared_error")


def recalibration(scores: DataFrame) -> DataFrame:
    """Fit a slope and intercept on each run's log-odds, minimising L2-penalised log loss.

    A fit on a fine-grained histogram gives a near-optimal initial estimate. Newton steps over all
    rows, for all runs at once, then remove the binning error; one pass is usually enough.
    """
    clipped = least(
        greatest("probability_low_rating", lit(LOWEST_PROBABILITY)),
        lit(HIGHEST_PROBABILITY),
    )
    samples = filter_labelled_scores(scores).select(
        "job_name",
        "review_id",
        *alias_columns(x=ln(clipped / (1 - clipped)), y=col("actual_low_rating")),
    )
    histogram = samples.groupBy("job_name", "y", floor(col("x") * _CELLS_PER_LOG_ODDS))
    coefs = materialize(
        histogram.agg(*alias_columns(x=avg("x"), rows=count("*")))
        .select("job_name", "x", "y", "rows")
        .groupBy("job_name")
        .applyInArrow(_fit_histogram, "job_name string, slope double, intercept double")
    )
    for _ in range(_MAX_NEWTON_STEPS):
        coefs = materialize(
            _newton_step(samples, coefs.select("job_name", "slope", "intercept"))
        )
        if coefs.filter(col("step") > _CONVERGENCE_TOLERANCE).isEmpty():
            return coefs.drop("step")
    raise LakeError("the recalibration did not converge")


def _fit_histogram(cells: pa.Table) -> pa.Table:
    x, y, weights = (cells[name].to_numpy() for name in ("x", "y", "rows"))
    design = np.column_stack([x, np.ones_like(x)])

    def objective(coefs: np.ndarray) -> float:
        return (
            weights @ np.logaddexp(0, (1 - 2 * y) * (design @ coefs))
            + coefs @ coefs / 2
        )

    coefs = np.zeros(2)
    for _ in range(_MAX_NEWTON_STEPS):
        p = np.exp(-np.logaddexp(0, -design @ coefs))
        hessian = (design.T * weights * p * (1 - p)) @ design + np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (weights * (p - y)) + coefs)
        while objective(coefs - step) > objective(coefs):
            step /= 2
        coefs -= step
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
    return pa.table(
        {"job_name": cells["job_name"][:1], "slope": coefs[:1], "intercept": coefs[1:]}
    )


def _log_loss(log_odds: Column) -> Column:
    neg_margin = (1 - 2 * col("y")) * log_odds
    return greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin)))


def _newton_step(samples: DataFrame, coefs: DataFrame) -> DataFrame:
    """Apply a Newton update to all runs in one pass. `step` is the largest coefficient change."""
    x = col("x")
    log_odds = expr("slope * x + intercept")
    p = 1 / (1 + exp(-log_odds))
    error, variance = p - col("y"), p * (1 - p)
    sums = (
        lookup_join(samples, coefs, ["job_name"], stored=True)
        .groupBy("job_name", "slope", "intercept")
        .agg(
            *alias_columns(
                row_count=count("*"),
                log_loss_before=avg(_log_loss(x)),
                loss=F.sum(_log_loss(log_odds)),
                gx=F.sum(error * x),
                g1=F.sum(error),
                hxx=F.sum(variance * x * x) + 1,
                hx1=F.sum(variance * x),
                h11=F.sum(variance) + 1,
            )
        )
    )
    steps = sums.selectExpr(
        "*",
        "(h11 * (gx + slope) - hx1 * (g1 + intercept)) / (hxx * h11 - hx1 * hx1) AS dx",
        "(hxx * (g1 + intercept) - hx1 * (gx + slope)) / (hxx * h11 - hx1 * hx1) AS d1",
    )
    return steps.selectExpr(
        "job_name",
        "row_count",
        "slope - dx AS slope",
        "intercept - d1 AS intercept",
        "log_loss_before",
        "(loss - gx * dx - g1 * d1) / row_count AS log_loss_after",
        "greatest(abs(dx), abs(d1)) AS step",
    )
