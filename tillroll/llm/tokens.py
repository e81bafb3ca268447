"""Vectorized tokenization and hashing of text batches within a task.

Hashes depend only on content, so they are consistent across tasks without a shared dictionary.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = SLICE_BYTES,
    text: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``target_bytes`` of text to limit memory use."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[text]).fill_null(0).to_numpy() + 1)
        slice_starts = np.flatnonzero(mark_run_starts(ends // target_bytes)).tolist()
        for start, stop in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and wherever any column differs from the previous row."""
    is_run_start = np.zeros(len(columns[0]), dtype=bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in ascending order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = np.ones(len(starts), dtype=bool)
    is_span_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_span_start], max_ends[np.roll(is_span_start, -1)]


def remove_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove the given spans from ``text``. Spans must be disjoint and in ascending order."""
    return b"".join(
        text[start:end]
        for start, end in zip([0, *ends.tolist()], [*starts.tolist(), len(text)])
    )


def sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``length`` values."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        values = np.minimum(values[:-step], values[step:])
        current_length = current_length + step
    return values


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, j)`` with ``0 <= j < counts[i]`` as two arrays."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of values. ``first`` must already be hashed."""
    return mix64(first * _GOLDEN_GAMMA + second.astype(np.uint64, copy=False))


def hash_ngrams(hashes: np.ndarray, length: int, current_length: int = 1) -> np.ndarray:
    """Hash every n-gram of ``length`` items, given hashes that each cover ``current_length`` items."""
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_length = current_length + step
    return hashes


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with a space after each and trailing padding, returning the bytes and text offsets."""
    rows = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    offsets = np.cumsum([0, *(len(row) + 1 for row in rows)])
    return np.frombuffer(b" ".join([*rows, b" " * 8]), dtype=np.uint8), offsets


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    return np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))


def hash_byte_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` bytes in a padded buffer."""
    initial_length = min(length, 8)
    return hash_ngrams(
        mix64(_sliding_uint64_view(data) & _LOW_BYTE_MASKS[initial_length]),
        length,
        initial_length,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span of a padded buffer, reading it in 8-byte chunks."""
    uint64_view = _sliding_uint64_view(data)
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    long_span_indices, chunk_indices = expand_counts((lengths[long_spans] - 1) // 8)
    spans = long_spans[long_span_indices]
    offsets = 8 * chunk_indices + 8
    chunks = (
        uint64_view[starts[spans] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - offsets, 8)]
    )
    np.add.at(hashes, spans, combine_hashes(mix64(chunks), offsets))
    return combine_hashes(hashes, lengths)


def is_visible(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 word bytes, excluding ASCII, Latin-1 and Unicode general punctuation and spaces."""
    lowercased = data | 0x20
    is_word_byte = (
        (data >= 0x80)
        | ((lowercased >= 0x61) & (lowercased <= 0x7A))
        | ((data >= 0x30) & (data <= 0x39))
    )
    latin1_punct_starts = np.flatnonzero(data == 0xC2)
    lead_byte_positions = np.flatnonzero(data == 0xE2)
    general_punct_starts = lead_byte_positions[data[lead_byte_positions + 1] <= 0x81]
    is_word_byte[(latin1_punct_starts[:, None] + np.arange(2)).ravel()] = False
    is_word_byte[(general_punct_starts[:, None] + np.arange(3)).ravel()] = False
    return is_word_byte


@dataclass(frozen=True)
class Words:
    """Tokenized texts stored as flat arrays; the words of text ``i`` are at ``bounds[i]:bounds[i + 1]``.

    Word ``starts`` and ``ends`` and text ``offsets`` index into the concatenated byte buffer ``data``.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def _split(cls, texts: pa.Array, is_word_byte) -> "Words":
        data, offsets = concat_text_bytes(texts)
        starts, ends = find_true_runs(is_word_byte(data))
        return cls(
            hash_spans(data, starts, ends),
            np.searchsorted(starts, offsets),
            data,
            starts,
            ends,
            offsets,
        )

    @classmethod
    def exact(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace without normalization."""
        return cls._split(texts, is_visible)

    @classmethod
    def caseless(cls, texts: pa.Array) -> "Words":
        """Lowercase and tokenize on ASCII whitespace."""
        return cls._split(pc.utf8_lower(texts), is_visible)

    @classmethod
    def bare(cls, texts: pa.Array) -> "Words":
        """Lowercase and tokenize into runs of letters and digits."""
        return cls._split(pc.utf8_lower(texts), is_alphanumeric)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The source text index of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def of(self, row: int) -> np.ndarray:
        """Return the word hashes of the text at ``row``."""
        return self.hashes[self.bounds[row] : self.bounds[row + 1]]

    def gram_starts(self, length: int) -> np.ndarray:
        """Return the start indices of the n-grams of ``length`` words that do not cross a text boundary."""
        rows = self.rows
        end_rows = rows[length - 1 :]
        return np.flatnonzero(rows[: len(end_rows)] == end_rows)


class Vocabulary:
    """Maps a bounded set of hashes to ids starting at 1; out-of-vocabulary hashes map to 0."""

    _SIEVE_MASK = np.uint64((1 << 16) - 1)

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self._sieve = np.zeros(int(self._SIEVE_MASK) + 1, dtype=bool)
        self._sieve[self.hashes & self._SIEVE_MASK] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the vocabulary id of each hash, or 0 if it is unknown."""
        ids = np.zeros(len(hashes), dtype=np.intp)
        candidates = np.flatnonzero(
            self._sieve[(hashes & self._SIEVE_MASK).view(np.int64)]
        )
        positions = np.searchsorted(self.hashes, hashes[candidates], side="right")
        ids[candidates] = np.where(
            self.hashes[positions - 1] == hashes[candidates], positions, 0
        )
        return ids
