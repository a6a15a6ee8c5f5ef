"""Precondition the optimizer so that the number of passes does not keep growing with the data.

Terms are collinear: a word occurs about as often as all bigrams that start with it, or that end
with it, and the words of a fixed phrase co-occur. Shifting weight among such terms barely changes
the loss, while its curvature in other directions grows with the row count. Diagonal scaling cannot
fix this ill-conditioning, so curvature is also estimated along these linear combinations.
Collinearity among rarer terms matters more as the row count grows, so more terms are covered.

Preconditioning affects only the path to the optimum. The loss, its gradient and the convergence
check use every row.
"""

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from feedback_lake.functions.terms import unpack_pairs
from feedback_lake.models.blocks import (
    Block,
    Run,
    exact_sum,
    build_feature_blocks,
    quantize,
    unpack_block,
)
from feedback_lake.models.descent import Preconditioner

# Base dimension of the joint Hessian, stored as a lower triangle (17 MB).
_JOINT_DIRECTIONS = 2048
# That Hessian covers only frequent terms, so a sample of about this size is enough to estimate it.
_SAMPLE_ROWS = 32_768
_SAMPLE_TASKS = 4
# Above this threshold the dimension grows with the cube root of the row count, which keeps the
# factorization cost proportional to one data pass. At its largest the matrix takes 105 MB.
_ROWS_TO_WIDEN = 600_000
_MAX_WIDENING = 2.5
# The triangle is transferred and factorized in bands of this many rows, which fit in the CPU cache.
_BAND_SIZE = 32
# Squared feature value added in every direction to account for terms missing from the sample.
_UNSEEN_SQUARE = 0.003
# Curvature floor for rows where the loss is flat, since a later step may leave the flat region.
_MIN_CURVATURE = 0.02

# Returns the loss curvature for each row in a chunk of an unpacked block.
RowCurvature = Callable[[Run], np.ndarray]


class Directions(NamedTuple):
    """A sparse projection: coefficient i has weight `share[i]` in direction `number[i]`."""

    number: np.ndarray
    share: np.ndarray

    def gather(self, values: np.ndarray, count: int) -> np.ndarray:
        """Project per-coefficient values onto `count` directions."""
        return np.bincount(self.number, self.share * values, count)

    def spread(self, steps: np.ndarray) -> np.ndarray:
        """Map per-direction steps back to coefficient space."""
        return self.share * steps[self.number]


class CollinearDirections(NamedTuple):
    """The directions along which vocabulary terms are nearly collinear.

    `joint` has `width` directions: one per `common` term, plus two per common word that pool the
    rarer bigrams starting and ending with it. `trades` are contrasts that shift weight between
    each remaining word and its bigrams.
    """

    common: np.ndarray
    width: int
    joint: list[Directions]
    trades: list[Directions]


class CholeskyBand(NamedTuple):
    """A band of Cholesky factor `rows`: the diagonal block's `inverse` and entries `left` of it."""

    rows: slice
    left: np.ndarray
    inverse: np.ndarray


def estimate_preconditioner(
    reviews: DataFrame,
    label: Column,
    blocks: RDD,
    rows: int,
    vocabulary: pa.Table,
    curvature: float,
    num_fits: int,
) -> tuple[Preconditioner, Callable[[RowCurvature], Preconditioner]]:
    """Approximate the inverse Hessian, assuming the same loss `curvature` for every row.

    Also returns a function that re-estimates it from per-row curvatures. Each of the `num_fits`
    fits may call that function, so they split the memory budget of one enlarged matrix.
    """
    dim_scale = max(
        min(math.cbrt(rows / _ROWS_TO_WIDEN), _MAX_WIDENING) / math.sqrt(num_fits), 1
    )
    directions = is_common, dim, joint, contrasts = _find_collinear_directions(
        vocabulary, dim_scale * _JOINT_DIRECTIONS
    )
    num_features = len(is_common)
    hessian_diag, *contrast_diags = curvature * exact_sum(
        blocks, lambda block: _sum_squares(block, contrasts)
    )
    diag_scale = ~is_common / (1 + hessian_diag)
    contrast_scales = [
        1 / (np.maximum(contrast.gather(contrast.share, num_features), 1) + diag)
        for contrast, diag in zip(contrasts, contrast_diags)
    ]
    sample = _sample_blocks(
        reviews, label, vocabulary, math.ceil(rows / (dim_scale**2 * _SAMPLE_ROWS))
    )
    gram_bands = _aggregate_gram_bands(
        sample, directions, lambda chunk: np.ones(len(chunk[0]))
    )
    # The last direction is the intercept, so its sum of squares equals the sample size.
    sample_weight = rows / max(gram_bands[-1][-1, -1], 1)

    def precondition(factor: list[CholeskyBand], gradient: np.ndarray) -> np.ndarray:
        joint_step = _cholesky_solve(
            factor, sum(proj.gather(gradient, dim) for proj in joint)
        )
        step = diag_scale * gradient + sum(proj.spread(joint_step) for proj in joint)
        for contrast, scale in zip(contrasts, contrast_scales):
            step += contrast.spread(scale * contrast.gather(gradient, num_features))
        return step

    def build_preconditioner(
        bands: list[np.ndarray], gram_scale: float
    ) -> Preconditioner:
        return partial(
            precondition,
            _cholesky_factorize(_scale_to_hessian(bands, joint, gram_scale)),
        )

    def reestimate(row_curvature: RowCurvature) -> Preconditioner:
        return build_preconditioner(
            _aggregate_gram_bands(sample, directions, row_curvature), sample_weight
        )

    return build_preconditioner(gram_bands, curvature * sample_weight), reestimate


def _find_collinear_directions(
    vocabulary: pa.Table, max_directions: float
) -> CollinearDirections:
    terms = vocabulary["term"].combine_chunks()
    idf = np.append(vocabulary["idf"], 1)
    words = pc.split_pattern(terms, " ")
    offsets = words.offsets.to_numpy()
    intercept_idx = len(terms)
    vocab_idx = pc.index_in(words.flatten(), terms).fill_null(intercept_idx).to_numpy()
    is_unigram = np.append(np.diff(offsets) == 1, False)

    frequency_order = np.argsort(
        -vocabulary["document_count"].to_numpy(), kind="stable"
    )
    within_budget = (
        np.cumsum(np.where(is_unigram[frequency_order], 3, 1)) < max_directions
    )
    is_common = np.isin(
        np.arange(len(idf)), [*frequency_order[within_budget], intercept_idx]
    )
    is_common_unigram = is_common & is_unigram

    joint, contrasts, dim = [], [], 0
    for word_offsets in (offsets[:-1], offsets[1:] - 1):
        word_idx = np.append(vocab_idx[word_offsets], intercept_idx)
        idf_ratio = idf[word_idx] / idf
        is_pooled = is_common_unigram[word_idx] & ~is_common
        direction_idx = dim + np.cumsum(is_common_unigram)[word_idx] - 1
        joint.append(Directions(direction_idx * is_pooled, idf_ratio * is_pooled))
        contrasts.append(
            Directions(
                word_idx,
                np.where(is_unigram, idf_ratio, -idf_ratio) * ~is_common[word_idx],
            )
        )
        dim += is_common_unigram.sum()
    joint.append(
        Directions((dim + np.cumsum(is_common) - 1) * is_common, is_common * 1.0)
    )
    return CollinearDirections(is_common, int(dim + is_common.sum()), joint, contrasts)


def _sum_squares(block: Block, contrasts: list[Directions]) -> np.ndarray:
    """Sum the squared feature values per term and the squared row projections per contrast."""
    num_features = len(contrasts[0].share)
    sums = np.zeros((1 + len(contrasts), num_features))
    for _, lengths, term_idx, values in unpack_block(block):
        row_idx = np.repeat(np.arange(len(lengths)), lengths)
        sums[0] += np.bincount(term_idx, values * values, num_features)
        for contrast, contrast_sums in zip(contrasts, sums[1:]):
            weighted = contrast.share[term_idx] * values
            nonzero = np.flatnonzero(weighted)
            unique_keys, key_idx = np.unique(
                row_idx[nonzero] << 32 | contrast.number[term_idx[nonzero]],
                return_inverse=True,
            )
            projected = quantize(np.bincount(key_idx, weighted[nonzero]))
            contrast_sums += np.bincount(
                unpack_pairs(unique_keys)[1], projected * projected, num_features
            )
    return sums


def _sample_blocks(
    reviews: DataFrame, label: Column, vocabulary: pa.Table, num_buckets: int
) -> RDD:
    """Build feature blocks from a hash-based sample of reviews, independent of partitioning."""
    key_columns = [
        name for name in ("review_id", "review_text") if name in reviews.columns
    ]
    is_sampled = pmod(xxhash64(*key_columns), num_buckets) == 0
    sample_df = (
        reviews.select(*key_columns, label.alias("label")).filter(is_sampled).distinct()
    )
    return build_feature_blocks(
        sample_df.repartition(_SAMPLE_TASKS), vocabulary, col("label")
    )


def _compute_partial_gram_bands(
    blocks: Iterable[Block],
    dim: int,
    joint: list[Directions],
    row_curvature: RowCurvature,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a partition's weighted Gram matrix as (first row, lower-triangle entries) per band."""
    row_starts = np.cumsum(np.arange(dim + 1))
    triangle = np.zeros(row_starts[-1])
    for block in blocks:
        for chunk in unpack_block(block):
            _, lengths, term_idx, values = chunk
            row_idx = np.repeat(np.arange(len(lengths)), lengths)
            values = (
                values
                * np.sqrt(np.maximum(row_curvature(chunk), _MIN_CURVATURE))[row_idx]
            )
            keys = np.concatenate(
                [row_idx << 32 | proj.number[term_idx] for proj in joint]
            )
            weighted = np.concatenate(
                [quantize(proj.share[term_idx] * values) for proj in joint]
            )
            unique_keys, key_idx = np.unique(keys[weighted != 0], return_inverse=True)
            (row_idx, direction_idx), projected = unpack_pairs(
                unique_keys
            ), np.bincount(key_idx, weighted[weighted != 0])
            entry_idx = np.arange(len(unique_keys))
            pos_in_row = entry_idx - np.searchsorted(row_idx, row_idx)
            for lag in range(pos_in_row.max() + 1):
                entry_idx = entry_idx[pos_in_row[entry_idx] >= lag]
                flat_idx = (
                    row_starts[direction_idx[entry_idx]]
                    + direction_idx[entry_idx - lag]
                )
                np.add.at(
                    triangle,
                    flat_idx,
                    projected[entry_idx] * projected[entry_idx - lag],
                )
    for start in range(0, dim, _BAND_SIZE):
        yield start, triangle[
            row_starts[start] : row_starts[min(start + _BAND_SIZE, dim)]
        ]


def _aggregate_gram_bands(
    sample: RDD, directions: CollinearDirections, weights: RowCurvature
) -> list[np.ndarray]:
    """Sum the joint directions' Gram matrix across partitions, as lower-triangle bands."""
    _, dim, joint, _ = directions
    partial_bands = sample.mapPartitions(
        lambda blocks: _compute_partial_gram_bands(blocks, dim, joint, weights)
    )
    totals = partial_bands.reduceByKey(
        np.add, _SAMPLE_TASKS, lambda start: start // _BAND_SIZE
    )
    # Most term pairs never co-occur, so the bands compress well.
    compressed = sorted(
        totals.mapValues(lambda entries: zlib.compress(entries, 1)).collect()
    )

    bands = []
    for start, payload in compressed:
        end = min(start + _BAND_SIZE, dim)
        bands.append(np.zeros((end - start, end)))
        bands[-1][np.tri(end - start, end, start, bool)] = np.frombuffer(
            zlib.decompress(payload)
        )
    return bands


def _scale_to_hessian(
    bands: list[np.ndarray], joint: list[Directions], gram_scale: float
) -> list[np.ndarray]:
    """Scale the sample Gram matrix to the full-data Hessian and add the L2 penalty, in place."""
    ridge = 1 + gram_scale * _UNSEEN_SQUARE
    for band_idx, band in enumerate(bands):
        band *= gram_scale
        for left in joint:
            band_terms = np.flatnonzero(left.number // _BAND_SIZE == band_idx)
            for right in joint:
                term_idx = band_terms[
                    right.number[band_terms] <= left.number[band_terms]
                ]
                penalty = ridge * left.share[term_idx] * right.share[term_idx]
                np.add.at(
                    band,
                    (left.number[term_idx] % _BAND_SIZE, right.number[term_idx]),
                    penalty,
                )
    return bands


def _cholesky_factorize(bands: list[np.ndarray]) -> list[CholeskyBand]:
    """Compute the blocked Cholesky factor from a lower triangle, overwriting the input.

    Unlike with LAPACK, the result does not depend on the number of threads.
    """
    factor = []
    for band in bands:
        rows = slice(band.shape[1] - len(band), band.shape[1])
        left = band[:, : rows.start]
        diag_block = band[:, rows]
        for prev_band in factor:
            update = np.einsum(
                "ik,jk->ij", left[:, : prev_band.rows.start], prev_band.left
            )
            residual = left[:, prev_band.rows] - update
            left[:, prev_band.rows] = np.einsum(
                "ik,jk->ij", residual, prev_band.inverse
            )
        # Add jitter to avoid zero pivots from empty or linearly dependent directions.
        jitter = 1e-3 + 1e-9 * diag_block.diagonal()
        inverse = _compute_inverse_cholesky(
            diag_block - np.einsum("ik,jk->ij", left, left), jitter
        )
        factor.append(CholeskyBand(rows, left, inverse))
    return factor


def _compute_inverse_cholesky(matrix: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Overwrite a lower triangle with its inverse Cholesky factor. `least` is diagonal jitter."""
    for n, row in enumerate(matrix):
        factor_row = np.einsum("ij,j->i", matrix[:n, :n], row[:n])
        pivot = math.sqrt(
            max(row[n] - np.einsum("i,i", factor_row, factor_row), 0) + least[n]
        )
        row[:n] = np.einsum("ij,i->j", matrix[:n, :n], factor_row) / -pivot
        row[n], row[n + 1 :] = 1 / pivot, 0
    return matrix


def _cholesky_solve(factor: list[CholeskyBand], rhs: np.ndarray) -> np.ndarray:
    """Solve a Cholesky-factorized linear system by forward and back substitution."""
    solution = rhs.copy()
    for rows, left, inverse in factor:
        residual = solution[rows] - np.einsum("ij,j->i", left, solution[: rows.start])
        solution[rows] = np.einsum("ij,j->i", inverse, residual)
    for rows, left, inverse in reversed(factor):
        solution[rows] = np.einsum("ij,i->j", inverse, solution[rows])
        solution[: rows.start] -= np.einsum("ij,i->j", left, solution[rows])
    return solution
