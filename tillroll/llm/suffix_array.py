"""Suffix array construction by Lyndon prefix grouping (Baier 2016) and repeated substring detection."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillroll.llm.tokens import (
    hash_byte_ngrams,
    concat_text_bytes,
    mark_run_starts,
    sliding_minimum,
    find_true_runs,
)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of an integer sequence, in lexicographic order."""
    return np.array(_emit_groups(*_group_by_lyndon_prefix(symbols)), dtype=np.intp)


def _group_by_lyndon_prefix(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group start index and the position of its previous smaller suffix (-1 if none).

    Suffixes are initially grouped by first symbol, and groups are processed in descending order. When a group is
    processed, its members have equal Lyndon prefixes. Each member extends the prefix of its previous smaller
    suffix (its parent), so parents move to the end of their own group, ordered by ascending child count.
    """
    symbol_order = np.argsort(symbols, kind="stable")
    bucket_starts = np.searchsorted(symbols[symbol_order], symbols)
    order = symbol_order.tolist()
    ranks = np.argsort(symbol_order).tolist()
    group_starts = bucket_starts.tolist()
    group_sizes = np.bincount(bucket_starts, minlength=len(order)).tolist()
    prev_smaller, end = [-1] * len(order), len(order)
    while end:
        start = group_starts[order[end - 1]]
        child_counts: dict[int, int] = {}
        for suffix in sorted(order[start:end]):
            parent = suffix - 1
            while parent >= 0 and group_starts[parent] >= start:
                parent = prev_smaller[parent]
            if parent >= 0:
                prev_smaller[suffix] = parent
                child_counts[parent] = child_counts.get(parent, 0) + 1
        subgroups: dict[tuple[int, int], list[int]] = {}
        for parent, count in child_counts.items():
            subgroups.setdefault((count, group_starts[parent]), []).append(parent)
        for (_, old_start), parents in sorted(subgroups.items(), reverse=True):
            group_sizes[old_start] -= len(parents)
            new_start = old_start + group_sizes[old_start]
            group_sizes[new_start] = len(parents)
            for slot, parent in enumerate(parents, new_start):
                displaced, old_slot = order[slot], ranks[parent]
                order[old_slot], ranks[displaced] = displaced, old_slot
                order[slot], ranks[parent], group_starts[parent] = (
                    parent,
                    slot,
                    new_start,
                )
        end = start
    return group_starts, prev_smaller


def _emit_groups(group_starts: list[int], prev_smaller: list[int]) -> list[int]:
    """Sort each group by the suffixes that follow its members' Lyndon prefixes, in one ascending pass.

    The prefixes that end just before a suffix are found by following the previous-smaller pointers.
    """
    count = len(group_starts)
    order = [0] * count
    next_slot = list(range(count))
    is_placed = [False] * count
    next_suffix = count
    for rank in range(count):
        suffix = next_suffix - 1
        while suffix >= 0 and not is_placed[suffix]:
            order[next_slot[group_starts[suffix]]], is_placed[suffix] = suffix, True
            next_slot[group_starts[suffix]] += 1
            suffix = prev_smaller[suffix]
        next_suffix = order[rank]
    return order


def find_repeated_spans(
    texts: Sequence[bytes], length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of each span covered by repeated substrings of ``length`` bytes.

    Content-defined chunking splits the texts into phrases, with boundaries at most a third of ``length`` apart.
    A suffix array over the phrases sorts the suffixes that start at a boundary, and induced sorting orders the
    rest. Hashes are only used to select boundaries; equality is checked on the bytes.
    """
    data, offsets = concat_text_bytes(pa.array(texts, pa.large_binary()))
    ngram_size = min(8, (length + 3) // 4)
    max_gap = (length - ngram_size) // 3
    hashes = hash_byte_ngrams(data, ngram_size)
    min_hashes = sliding_minimum(hashes, max_gap + 1)
    boundaries = np.flatnonzero(
        ((hashes[: len(min_hashes)] == min_hashes) | (hashes[max_gap:] == min_hashes))[
            : offsets[-1]
        ]
    )
    text_ends = offsets[np.searchsorted(offsets, boundaries, side="right")] - 1
    has_context = boundaries + max_gap + ngram_size <= text_ends
    boundaries = boundaries[has_context]
    text_ends = text_ends[has_context]

    order = suffix_array(
        _phrase_ranks(data.tobytes(), boundaries, text_ends, max_gap + ngram_size)
    )
    lcp = _compute_lcp_array(data, boundaries[order], text_ends[order], length)
    is_boundary = np.zeros(len(data), dtype=bool)
    is_boundary[boundaries] = is_boundary[offsets - 1] = True
    starts, ends = find_true_runs(
        _induce_repeats(data, boundaries[order], lcp, is_boundary, length, max_gap)
    )
    rows = np.searchsorted(offsets, starts, side="right") - 1
    return rows, starts - offsets[rows], ends + length - 1 - offsets[rows]


def _phrase_ranks(
    data: bytes, boundaries: np.ndarray, text_ends: np.ndarray, context_length: int
) -> np.ndarray:
    """Return the lexicographic rank of each phrase.

    A phrase includes the bytes that determine the next boundary, so phrases sort consistently with their suffixes.
    """
    ends = np.minimum(np.append(boundaries[1:] + context_length, len(data)), text_ends)
    phrases = [
        data[start:end] for start, end in zip(boundaries.tolist(), ends.tolist())
    ]
    ranks = {phrase: rank for rank, phrase in enumerate(sorted(set(phrases)))}
    return np.array([ranks[phrase] for phrase in phrases], dtype=np.intp)


def _compute_lcp_array(
    data: np.ndarray, suffixes: np.ndarray, text_ends: np.ndarray, limit: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor.

    Lengths are capped at ``limit`` and never extend past the end of either text.
    """
    prefixes = sliding_window_view(np.pad(data, (0, limit)), limit)[suffixes]
    mismatches = prefixes[1:] != prefixes[:-1]
    suffix_lengths = text_ends - suffixes
    lcp = np.zeros(len(suffixes), dtype=np.int32)
    lcp[1:] = np.minimum.reduce(
        [
            np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), limit),
            suffix_lengths[1:],
            suffix_lengths[:-1],
        ]
    )
    return lcp


def _induce_repeats(
    data: np.ndarray,
    suffixes: np.ndarray,
    lcp: np.ndarray,
    is_boundary: np.ndarray,
    length: int,
    max_gap: int,
) -> np.ndarray:
    """Return a mask of the byte positions where a repeated substring starts.

    Sorted suffixes are extended left one byte at a time, up to a boundary, and stably re-sorted by the new byte.
    """
    is_repeat = np.zeros(len(data), dtype=bool)
    for remaining_steps in range(max_gap, -1, -1):
        matched = np.flatnonzero(lcp >= length)
        is_repeat[suffixes[matched]] = is_repeat[suffixes[matched - 1]] = True
        can_match = lcp >= length - remaining_steps
        candidates = np.flatnonzero(
            (can_match | np.roll(can_match, -1)) & ~is_boundary[suffixes - 1]
        )
        if len(candidates) < 2:
            break
        buckets = (
            np.cumsum(~can_match)[candidates] * 256 + data[suffixes[candidates] - 1]
        )
        order = np.argsort(buckets, kind="stable")
        candidates = candidates[order]
        range_min_lcp = np.minimum.reduceat(np.append(lcp, np.int32(0)), candidates + 1)
        lcp = np.where(
            mark_run_starts(buckets[order]), 0, np.roll(range_min_lcp, 1) + 1
        )
        suffixes = suffixes[candidates] - 1
    return is_repeat
