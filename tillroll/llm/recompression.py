"""Recompression (Jeż 2015): repeatedly replace runs and pairs of symbols with new symbols.

A new symbol's id is a hash of the symbols it replaces, and a per-round hash of that id decides whether it can be
the left or the right element of a pair. Every task therefore applies the same grammar. Each symbol also tracks its
context: the range of words that determined it. The same words produce the same symbol in any text.
"""

from dataclasses import dataclass

import numpy as np

from tillroll.llm.tokens import combine_hashes, expand_counts, mix64, mark_run_starts

PAIR_ROUNDS_PER_RUN_ROUND = 8

_WIDTH_BITS = 6


@dataclass(frozen=True)
class Level:
    """A text as a sequence of symbols, each with a width in words and a context range ``low:high`` in word offsets."""

    names: np.ndarray
    widths: np.ndarray
    low: np.ndarray
    high: np.ndarray
    is_new: np.ndarray

    @classmethod
    def of_words(cls, hashes: np.ndarray) -> "Level":
        """Build the base level, with one symbol per word."""
        positions = np.arange(len(hashes), dtype=np.int32)
        return cls(
            hashes,
            np.ones_like(positions),
            positions,
            positions + 1,
            np.ones(len(hashes), dtype=bool),
        )

    def _neighbour_context(self) -> tuple[np.ndarray, np.ndarray]:
        """Return context bounds extended over both neighbours, using out-of-range sentinels at the text boundaries."""
        sentinel = np.int32(1 << 30)
        low = np.minimum(self.low, np.concatenate([[-sentinel], self.low[:-1]]))
        return low, np.maximum(self.high, np.concatenate([self.high[1:], [sentinel]]))

    def name_runs(self) -> "Level":
        """Compress each maximal run of a symbol into one symbol. A run's boundaries depend on both neighbours."""
        run_starts = np.flatnonzero(mark_run_starts(self.names))
        run_lengths = np.diff(run_starts, append=len(self.names)).astype(np.int32)
        symbols = self.names[run_starts]
        is_new = run_lengths > 1
        symbols[is_new] = combine_hashes(symbols[is_new], run_lengths[is_new])
        low, high = self._neighbour_context()
        low = np.minimum.reduceat(low, run_starts)
        high = np.maximum.reduceat(high, run_starts)
        return Level(symbols, self.widths[run_starts] * run_lengths, low, high, is_new)

    def name_pairs(self, round_number: int) -> "Level":
        """Merge adjacent left-right pairs. An unpaired symbol depends on the neighbour it could have paired with."""
        is_left = mix64(self.names + np.uint64(round_number + 1)).view(np.int64) < 0
        pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
        extended_low, extended_high = self._neighbour_context()
        low = np.where(is_left, self.low, extended_low)
        high = np.where(is_left, extended_high, self.high)
        low[pair_starts] = extended_low[pair_starts + 1]
        symbols = self.names.copy()
        widths = self.widths.copy()
        symbols[pair_starts] = combine_hashes(
            symbols[pair_starts], symbols[pair_starts + 1]
        )
        widths[pair_starts] += widths[pair_starts + 1]
        is_new = np.zeros_like(is_left)
        keep_mask = np.ones_like(is_left)
        is_new[pair_starts], keep_mask[pair_starts + 1] = True, False
        keep_idx = np.flatnonzero(keep_mask)
        return Level(
            symbols[keep_idx],
            widths[keep_idx],
            low[keep_idx],
            high[keep_idx],
            is_new[keep_idx],
        )


def window_anchors(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the anchor of each sliding window of ``window_size`` words: the widest symbol whose context fits in it.

    Identical windows get the same anchor regardless of the surrounding text, and adjacent windows usually share
    one. A window with no such symbol, for example inside a long run, falls back to its first word.
    """
    n_windows = len(hashes) - window_size + 1
    if n_windows <= 0:
        return hashes[:0]
    anchors = hashes[:n_windows] >> np.uint64(_WIDTH_BITS)
    level = Level.of_words(hashes)
    # Each pair round shrinks the text by about a quarter, so further rounds would yield symbols wider than a window.
    for round_number in range(int(np.log(window_size) / np.log(4 / 3))):
        if round_number % PAIR_ROUNDS_PER_RUN_ROUND == 0:
            level = level.name_runs()
            _update_anchors(level, anchors, window_size)
        level = level.name_pairs(round_number)
        _update_anchors(level, anchors, window_size)
    return anchors


def _update_anchors(level: Level, anchors: np.ndarray, window_size: int) -> None:
    """Set each new symbol as the anchor of the windows containing its context, unless they have a wider anchor."""
    new_idx = np.flatnonzero(level.is_new & (level.high - window_size <= level.low))
    widths = np.minimum(level.widths[new_idx], (1 << _WIDTH_BITS) - 1).astype(np.uint64)
    ranks = (widths << np.uint64(64 - _WIDTH_BITS)) | (
        level.names[new_idx] >> np.uint64(_WIDTH_BITS)
    )
    first = np.maximum(level.high[new_idx] - window_size, 0)
    last = np.minimum(level.low[new_idx], len(anchors) - 1)
    symbol_idx, offsets = expand_counts(last - first + 1)
    np.maximum.at(anchors, first[symbol_idx] + offsets, ranks[symbol_idx])
