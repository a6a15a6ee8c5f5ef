"""Local alignment of word sequences (Smith and Waterman, 1981), in linear memory."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The raw score of the best local alignment and its word span in the passage."""

    points: int
    start: int
    end: int


def align(
    item: np.ndarray, passage: np.ndarray, min_points: float = 1
) -> Alignment | None:
    """Return the best alignment (earliest end on ties), or None if it scores below `min_points`."""
    passage_vocabulary = set(passage.tolist())
    if MATCH * sum(word in passage_vocabulary for word in item.tolist()) < min_points:
        return None
    points, item_end, passage_end = _find_best_cell(item, passage)
    if points < min_points:
        return None
    _, _, length = _find_best_cell(item[:item_end][::-1], passage[:passage_end][::-1])
    return Alignment(points, passage_end - length, passage_end)


def _find_best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score, row and column of the highest-scoring cell in the scoring matrix.

    The matrix is filled row by row. A cumulative maximum resolves all gaps along a row at once.
    """
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best_cell = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        diagonal_scores = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] + GAP), 0)
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        passage_end = int(row.argmax())
        if row[passage_end] > best_cell[0]:
            best_cell = (int(row[passage_end]), item_end, passage_end)
    return best_cell
