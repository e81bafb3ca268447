"""Pairwise alignment of word hash sequences."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MATCH, MISMATCH, GAP = 2, -1, -1

_STRIDE = 64


def local_alignment_score(query: np.ndarray, passage: np.ndarray) -> int:
    """Return the Smith-Waterman local alignment score, using memory linear in the passage length."""
    row = np.zeros(len(passage) + 1, dtype=np.int64)
    gap_penalties = GAP * np.arange(len(row))
    best_score = 0
    for word in query:
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        best_score = max(best_score, row.max())
    return int(best_score)


def banded_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> int | None:
    """Return the edit distance between two sequences, or ``None`` if it exceeds ``max_edits``.

    Visits only the band of diagonals allowed by ``max_edits`` and tracks only the furthest cell reached on each
    per edit count (Ukkonen 1985), so similar sequences are compared in near-linear time.
    """
    end_diag = len(right) - len(left)
    if abs(end_diag) > max_edits:
        return None
    # Pad with different values so that a run of matches stops at the end of either sequence.
    left_windows = sliding_window_view(
        np.concatenate([left, np.zeros(_STRIDE, left.dtype)]), _STRIDE
    )
    right_windows = sliding_window_view(
        np.concatenate([right, np.ones(_STRIDE, right.dtype)]), _STRIDE
    )
    diag_offset = max_edits + 1
    furthest = np.full(2 * diag_offset + 1, -2)
    furthest[diag_offset] = -1
    for edits in range(max_edits + 1):
        budget = max_edits - edits
        band = np.arange(
            max(-edits, end_diag - budget, -len(left)),
            min(edits, end_diag + budget, len(right)) + 1,
        )
        indices = diag_offset + band
        rows = np.maximum(
            np.maximum(furthest[indices], furthest[indices + 1]) + 1,
            furthest[indices - 1],
        )
        rows = np.minimum(rows, np.minimum(len(left), len(right) - band))
        active = np.arange(len(band))
        while len(active):
            matches = (
                left_windows[rows[active]] == right_windows[rows[active] + band[active]]
            )
            is_full_match = matches.all(axis=1)
            rows[active] += np.where(is_full_match, _STRIDE, matches.argmin(axis=1))
            active = active[is_full_match]
        furthest[indices] = rows
        if furthest[diag_offset + end_diag] >= len(left):
            return edits
    return None
