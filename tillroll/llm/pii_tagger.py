"""Tag free-form PII using each token's context and its other mentions in the document."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillroll.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from tillroll.llm.skip_chain import SkipChainGraph, SkipChainCrf
from tillroll.llm.tokens import Vocabulary, combine_hashes, mark_run_starts, hash_spans

LEARNED_KINDS = ("name", "spelled_email", "personal_number")
# Label 0 marks non-PII tokens. Pattern matches are clamped to the last label and act as evidence for other tokens.
PATTERN_LABEL = len(LEARNED_KINDS) + 1
LABELS = {kind: label for label, kind in enumerate(LEARNED_KINDS, 1)} | dict.fromkeys(
    PATTERN_KINDS, PATTERN_LABEL
)

WORD_OFFSETS = (-4, -3, -2, -1, 0, 1, 2)
SHAPE_OFFSETS = (-1, 1)
EXAMPLES_PER_STEP = 25

_SPACE, _SIGN, _LOWER, _UPPER, _DIGIT = range(5)
_MAX_NUMBER_LENGTH = 7
_NUM_SHAPES = 2 * (_DIGIT + _MAX_NUMBER_LENGTH + 2)
# Pad with enough tokens that feature windows never reach into an adjacent text.
_TEXT_SEPARATOR = " \x00" * max(map(abs, WORD_OFFSETS)) + " "


def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build character class and lowercase lookup tables for the Basic Multilingual Plane."""
    characters = np.arange(1 << 16, dtype=np.uint32).view("U1")
    predicates = (
        np.strings.isspace,
        np.strings.isdecimal,
        np.strings.isupper,
        np.strings.isalpha,
    )
    classes = np.select(
        [predicate(characters) for predicate in predicates],
        [_SPACE, _DIGIT, _UPPER, _LOWER],
        _SIGN,
    )
    return classes.astype(np.uint8), np.strings.lower(characters).astype("U1").view(
        np.uint32
    ).astype(np.uint16)


_CLASSES, _LOWER_CASE = _build_character_tables()


class _Tokens:
    """A batch of texts tokenised into alphanumeric runs and single symbols. Offsets are in code points."""

    def __init__(self, texts: Sequence[str]):
        joined = _TEXT_SEPARATOR.join(["", *texts, " " * 4])
        code_points = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32).astype(
            np.intp
        )
        classes = _CLASSES.take(code_points, mode="clip")
        is_alnum = classes >= _LOWER
        is_non_space = classes != _SPACE
        continues_word = is_alnum[1:] & is_alnum[:-1]
        self.starts = np.flatnonzero(is_non_space[1:] & ~continues_word) + 1
        self.ends = np.flatnonzero(is_non_space[:-1] & ~continues_word) + 1
        lower_bytes = _LOWER_CASE.take(code_points, mode="clip").view(np.uint8)
        self.hashes = hash_spans(lower_bytes, 2 * self.starts, 2 * self.ends)
        # Stem tokens by stripping a trailing plural or possessive "s".
        inflected = np.flatnonzero(
            (code_points[self.ends - 1] | 0x20 == ord("s"))
            & (self.ends - self.starts > 2)
        )
        self.stems = self.hashes.copy()
        self.stems[inflected] = hash_spans(
            lower_bytes, 2 * self.starts[inflected], 2 * self.ends[inflected] - 2
        )

        text_lengths = np.array([len(text) for text in texts])
        self.offsets = np.cumsum(text_lengths + len(_TEXT_SEPARATOR)) - text_lengths
        bounds = np.searchsorted(self.starts, self.offsets)
        self.rows = np.repeat(
            np.arange(-1, len(texts)), np.diff([0, *bounds, len(self.starts)])
        )
        self.borders = (
            np.append(bounds, len(self.starts))[:, None]
            - 1
            - np.arange(len(_TEXT_SEPARATOR) // 2)
        ).ravel()
        self.first_class, self.last_class = classes[self.starts], classes[self.ends - 1]

    def labels(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Convert each text's spans to token labels, labelling every token that overlaps a span."""
        labels = np.zeros(len(self.starts), dtype=np.intp)
        for offset, text_spans in zip(self.offsets, spans):
            for kind, start, end in text_spans:
                first_token = np.searchsorted(self.ends, offset + start, side="right")
                labels[first_token : np.searchsorted(self.starts, offset + end)] = (
                    LABELS[kind]
                )
        return labels

    def _shapes(self) -> np.ndarray:
        """Encode token shape (symbol, lowercase, capitalised, all caps, mixed, number by length) and leading space."""
        lengths = self.ends - self.starts
        first_class = self.first_class
        last_class = self.last_class
        shapes = np.where(
            first_class == _DIGIT,
            _DIGIT + np.minimum(lengths, _MAX_NUMBER_LENGTH),
            first_class,
        )
        shapes[(last_class == _UPPER) & (lengths > 1)] = _SPACE
        shapes[(first_class == _DIGIT) != (last_class == _DIGIT)] = _DIGIT
        return 2 * shapes + (self.starts > np.roll(self.ends, 1))

    def _skips(self, is_clamped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Build skip edges between case-insensitive mentions of the same stem within a text.

        A stem is linked only if some mention is capitalised, numeric or inside a pattern match. Single-character
        tokens are ignored. A mention inside a pattern match has a clamped label and cannot relay messages, so it
        becomes the root of a second group containing the unclamped mentions.
        """
        words = np.flatnonzero(self.ends - self.starts > 1)
        keys, groups = np.unique_inverse(
            combine_hashes(self.stems[words], self.rows[words])
        )
        is_linked = (
            np.bincount(
                groups, (self.first_class[words] >= _UPPER) | is_clamped[words]
            )[groups]
            > 0
        )
        mentions = words[is_linked]
        groups = groups[is_linked]
        is_unclamped = ~is_clamped[mentions]
        sentinel = len(self.starts)
        pairs = []
        for is_root_candidate in (is_unclamped, ~is_unclamped):
            roots = np.full(len(keys), sentinel)
            np.minimum.at(roots, groups[is_root_candidate], mentions[is_root_candidate])
            pairs.append(
                np.stack([roots[groups[is_unclamped]], mentions[is_unclamped]])
            )
        roots, members = np.hstack(pairs)
        is_edge = (roots != sentinel) & (roots != members)
        return roots[is_edge], members[is_edge]

    def graph(self, vocabulary: Vocabulary, is_clamped: np.ndarray) -> SkipChainGraph:
        """Build the CRF graph, crossing each token's shape with the surrounding cue words and shapes.

        Consecutive repeats of a word do not count as cues.
        """
        word_ids = vocabulary.numbers(self.hashes) * mark_run_starts(self.hashes)
        shapes = self._shapes()
        templates = [
            np.roll(word_ids, -offset) * _DIGIT + (self.first_class - _SIGN)
            for offset in WORD_OFFSETS
        ]
        templates += [
            np.roll(shapes, -offset) * _NUM_SHAPES + shapes for offset in SHAPE_OFFSETS
        ]
        features = np.stack([*templates, shapes])
        features[1:] += np.cumsum(_template_sizes(vocabulary))[:-1, None]
        allowed = np.stack([*[~is_clamped] * PATTERN_LABEL, is_clamped])
        allowed[1:, self.borders] = False
        return SkipChainGraph(features, self._skips(is_clamped), allowed)


def _template_sizes(vocabulary: Vocabulary) -> list[int]:
    return (
        [(len(vocabulary) + 1) * _DIGIT] * len(WORD_OFFSETS)
        + [_NUM_SHAPES**2] * len(SHAPE_OFFSETS)
        + [_NUM_SHAPES]
    )


def _select_cue_words(
    hashes: np.ndarray, labels: np.ndarray, min_count: int
) -> Vocabulary:
    """Select words that occur in or just before mentions of a PII kind far more often than expected by chance."""
    words, word_ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    is_cue = np.zeros(len(words), dtype=bool)
    for label in range(1, PATTERN_LABEL):
        is_near_mention = np.any(
            [np.roll(labels, -offset) == label for offset in range(3)], axis=0
        )
        expected = counts * is_near_mention.mean()
        is_cue |= (
            np.bincount(word_ids, is_near_mention)
            > 1.5 * expected + 3 * np.sqrt(expected) + 3
        )
    return Vocabulary(words[is_cue & (counts >= min_count)])


@dataclass(frozen=True)
class PiiTagger:
    """PII tagger backed by a cue-word vocabulary and a skip-chain CRF."""

    vocabulary: Vocabulary
    crf: SkipChainCrf

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[str, Sequence[Span]]], min_count: int = 8
    ) -> "PiiTagger":
        """Train on texts annotated with ``LEARNED_KINDS`` spans. Pattern spans are added automatically.

        Words seen fewer than ``min_count`` times stay out of the vocabulary, so the model learns contexts instead
        of memorising names.
        """
        examples = examples or [("", [])]
        token_batches = []
        targets = []
        for start in range(0, len(examples), EXAMPLES_PER_STEP):
            texts, spans = zip(*examples[start : start + EXAMPLES_PER_STEP])
            token_batches.append(_Tokens(texts))
            targets.append(
                token_batches[-1].labels(
                    [
                        [*gold, *find_pattern_spans(text)]
                        for text, gold in zip(texts, spans)
                    ]
                )
            )
        vocabulary = _select_cue_words(
            np.concatenate([tokens.hashes for tokens in token_batches]),
            np.concatenate(targets),
            min_count,
        )
        batches = [
            (tokens.graph(vocabulary, y == PATTERN_LABEL), y)
            for tokens, y in zip(token_batches, targets)
        ]
        return cls(
            vocabulary,
            SkipChainCrf.fit(
                batches, sum(_template_sizes(vocabulary)), PATTERN_LABEL + 1
            ),
        )

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's PII spans: pattern matches first, then model predictions ordered by kind and start."""
        spans = [find_pattern_spans(text) for text in texts]
        tokens = _Tokens(texts)
        labels = self.crf.labels(
            tokens.graph(self.vocabulary, tokens.labels(spans) == PATTERN_LABEL)
        )
        run_starts = np.flatnonzero(mark_run_starts(labels))
        for label, first, stop in sorted(
            zip(
                labels[run_starts].tolist(),
                run_starts.tolist(),
                run_starts[1:].tolist(),
            )
        ):
            if (
                0 < label < PATTERN_LABEL
                and (tokens.first_class[first:stop] != _SIGN).any()
            ):
                row = tokens.rows[first]
                start = tokens.starts[first] - tokens.offsets[row]
                end = tokens.ends[stop - 1] - tokens.offsets[row]
                spans[row].append((LEARNED_KINDS[label - 1], int(start), int(end)))
        return spans
