"""Tests for the L-BFGS optimizer on loss functions with a known optimum."""

import numpy as np

from feedback_lake.models.descent import minimize_lbfgs, minimize_batched


def test_lbfgs_converges_when_rounding_masks_loss_decrease():
    curvature = np.array([1.0, 3.0, 9.0])

    def compute_loss_and_gradient(points):
        residual = points[0] - 1
        return [(round(1e9 + curvature @ residual**2 / 2, -2), curvature * residual)]

    result = minimize_batched(
        {0: minimize_lbfgs(3, lambda gradient: gradient, 100)},
        compute_loss_and_gradient,
    )[0]
    optimum = curvature / (1 + curvature)
    assert result.converged
    assert np.linalg.norm(result.point - optimum) <= 0.02 * np.linalg.norm(optimum)
