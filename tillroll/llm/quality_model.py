"""Document classifier with one logistic regression model per labelled defect: junk and toxic text.

Features are text-level statistics plus the sublinear term frequency of every word and stem in the training sample.
An L1 penalty, weaker for terms that are more strongly associated with one class, limits overfitting.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from tillroll.llm.corpus import hash_sample, text_or_empty
from tillroll.llm.logistic import sigmoid
from tillroll.llm.sparse_logistic import SparseMatrix, fit_sparse_logistic
from tillroll.llm.tokens import (
    Vocabulary,
    Words,
    mark_run_starts,
    slice_batches,
    hash_spans,
)
from tillroll.sources.scratch import stage

DEFECTS = ("junk", "toxic")
STEM_BYTES = (4, 6)

# ASCII character classes whose frequencies are used as features: uppercase, digits, punctuation, newlines, symbols.
_CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"\n",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 7
_UNSEEN_DEFECT_LOG_ODDS = -8.0


@dataclass(frozen=True)
class DocumentClassifier:
    """Fitted model. ``weights`` has one column per defect; ``base_rate`` is the sample's defect-free fraction."""

    terms: Vocabulary
    weights: np.ndarray
    base_rate: float

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of each defect for each text. Texts with no words are classified as junk."""
        statistics, (hashes, rows) = _compute_text_statistics(
            texts
        ), _extract_term_hashes(texts)
        term_ids = self.terms.numbers(hashes)
        term_freqs = _compute_sublinear_tf(
            rows[term_ids > 0],
            term_ids[term_ids > 0] - 1,
            (len(texts), len(self.terms)),
        )
        features = _build_features(statistics, term_freqs)
        probabilities = sigmoid(
            np.column_stack([features @ weights for weights in self.weights.T])
        )
        probabilities[statistics[:, 1] == 0, DEFECTS.index("junk")] = 1
        return probabilities


def fit_document_classifier(
    docs: DataFrame, labels: DataFrame, max_train_rows: int = 10_000
) -> DocumentClassifier:
    """Fit the classifier on at most ``max_train_rows`` labelled documents, sampled by a hash of their ids.

    ``labels`` has ``doc_id`` plus ``quality`` and ``toxic``, each 0, 1 or null for unknown. If a document has
    several labels, the worst is used. A defect with no positive examples is assumed never to occur.
    """
    defect_aggs = [
        (F.min("quality") == 0).cast("int").alias("junk"),
        (F.max("toxic") == 1).cast("int").alias("toxic"),
    ]
    defects_df = (
        labels.groupBy("doc_id")
        .agg(*defect_aggs)
        .dropna(how="all", subset=list(DEFECTS))
    )
    sampled_df = hash_sample(
        stage(defects_df.join(docs.select("doc_id"), "doc_id", "left_semi")),
        max_train_rows,
        "doc_id",
    )
    labelled_df = docs.select("doc_id", text_or_empty()).join(
        broadcast(stage(sampled_df)), "doc_id"
    )
    train_df = stage(
        labelled_df.groupBy("doc_id", *DEFECTS).agg(F.max("text").alias("text"))
    )

    schema = "junk int, toxic int, order long, statistics array<double>, terms array<long>, uses array<float>"
    texts_df = train_df.select(*DEFECTS, xxhash64("doc_id").alias("order"), "text")
    feature_table = (
        texts_df.mapInArrow(_featurise_batches, schema).toArrow().sort_by("order")
    )
    terms, features = _build_sample_features(feature_table)
    prior = np.zeros(features.shape[1])
    prior[0] = _UNSEEN_DEFECT_LOG_ODDS
    l2 = np.concatenate(
        [[1e-3], np.full(_NUM_STATISTICS - 1, 1e-2), np.full(len(terms), 1e-1)]
    )
    weights = np.column_stack([prior] * len(DEFECTS))
    base_rate = 1.0
    for column, defect in enumerate(DEFECTS):
        is_labelled = np.asarray(feature_table[defect].is_valid())
        y = feature_table[defect].drop_null().to_numpy()
        if y.any():
            examples = (
                features
                if is_labelled.all()
                else features.transposed().select(is_labelled).transposed()
            )
            weights[:, column] = fit_sparse_logistic(
                examples, y, prior, l2, _compute_l1_penalties(examples, y)
            )
        base_rate *= 1 - (y.sum() + 0.1) / (len(y) + 1)
    # Prune terms whose weights are all zero: they affect no score and need not be serialised with each task.
    has_weight = weights.any(axis=1) | (np.arange(len(weights)) < _NUM_STATISTICS)
    return DocumentClassifier(
        Vocabulary(terms[has_weight[_NUM_STATISTICS:]]),
        weights[has_weight],
        float(base_rate),
    )


def _compute_l1_penalties(features: SparseMatrix, labels: np.ndarray) -> np.ndarray:
    """Return L1 penalties: zero for statistics, and the inverse absolute smoothed naive Bayes log ratio for terms."""

    def log_doc_freq(in_class: np.ndarray) -> np.ndarray:
        doc_freq = np.bincount(
            features.columns[in_class[features.rows]], minlength=features.shape[1]
        )
        return np.log(doc_freq * len(labels) / max(in_class.sum(), 1) + 2)

    penalties = 1 / np.maximum(
        np.abs(log_doc_freq(labels == 1) - log_doc_freq(labels == 0)), 1e-3
    )
    penalties[:_NUM_STATISTICS] = 0
    return penalties


def _extract_term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and their stems, with the row index of each occurrence."""
    words = Words.bare(texts)
    hashes, rows = [words.hashes], [words.rows]
    for stem_length in STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > stem_length)
        hashes.append(
            hash_spans(
                words.data,
                words.starts[long_words],
                words.starts[long_words] + stem_length,
            )
        )
        rows.append(rows[0][long_words])
    return np.concatenate(hashes), np.concatenate(rows)


def _compute_sublinear_tf(
    rows: np.ndarray, term_ids: np.ndarray, shape: tuple[int, int]
) -> SparseMatrix:
    """Build a document-term matrix of ``1 + log(count)`` from the row index and term id of each occurrence."""
    flat_indices, counts = np.unique(rows * shape[1] + term_ids, return_counts=True)
    return SparseMatrix(
        *np.divmod(flat_indices, shape[1]),
        (1 + np.log(counts)).astype(np.float32),
        shape,
    )


def _compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute dense features per text: an intercept, the log word count, and word- and character-level statistics."""
    words = Words.exact(texts)
    rows = words.rows
    word_lengths = words.ends - words.starts
    text_lengths = np.diff(words.offsets)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, minlength=len(texts)) / np.maximum(
            words.counts, 1
        )

    row_word_keys = (rows.astype(np.uint64) << np.uint64(40)) | (
        words.hashes >> np.uint64(24)
    )
    columns = [
        np.ones(len(texts)),
        np.log1p(words.counts) / 5,
        1 / np.sqrt(1 + words.counts),
        np.log1p(mean_per_text(word_lengths)),
        mean_per_text(word_lengths <= 3),
        mean_per_text(~mark_run_starts(row_word_keys)),
        mean_per_text(~mark_run_starts(np.sort(row_word_keys))),
    ]
    class_lookup = np.zeros(256, dtype=np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES, 1):
        class_lookup[list(characters)] = class_id
    byte_classes = class_lookup.take(words.data[: words.offsets[-1]])
    positions = np.flatnonzero(byte_classes)
    counts = np.zeros((len(_CHARACTER_CLASSES), len(texts)))
    np.add.at(
        counts,
        (
            byte_classes[positions] - 1,
            np.searchsorted(words.offsets, positions, side="right") - 1,
        ),
        1,
    )
    return np.column_stack([*columns, *np.sqrt(counts / text_lengths)])


def _build_features(statistics: np.ndarray, term_freqs: SparseMatrix) -> SparseMatrix:
    rows, columns = np.indices(statistics.shape, dtype=np.int32).reshape(2, -1)
    return SparseMatrix(
        np.concatenate([rows, term_freqs.rows]),
        np.concatenate([columns, term_freqs.columns + _NUM_STATISTICS]),
        np.concatenate([statistics.ravel().astype(np.float32), term_freqs.values]),
        (len(statistics), _NUM_STATISTICS + term_freqs.shape[1]),
    )


def _featurise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        hashes, rows = _extract_term_hashes(batch["text"])
        terms, term_ids = np.unique(hashes, return_inverse=True)
        term_freqs = _compute_sublinear_tf(rows, term_ids, (batch.num_rows, len(terms)))
        offsets = np.searchsorted(term_freqs.rows, np.arange(batch.num_rows + 1))
        yield (
            batch.drop_columns("text")
            .append_column(
                "statistics", pa.array(list(_compute_text_statistics(batch["text"])))
            )
            .append_column(
                "terms",
                pa.ListArray.from_arrays(
                    offsets, terms[term_freqs.columns].view(np.int64)
                ),
            )
            .append_column("uses", pa.ListArray.from_arrays(offsets, term_freqs.values))
        )


def _build_sample_features(table: pa.Table) -> tuple[np.ndarray, SparseMatrix]:
    """Return the sorted term hashes and the feature matrix of the featurised training sample."""

    def flatten_column(name: str) -> np.ndarray:
        return pc.list_flatten(table[name]).to_numpy()

    hashes = flatten_column("terms").view(np.uint64)
    terms = np.sort(pc.unique(hashes))
    rows = np.repeat(
        np.arange(len(table), dtype=np.int32),
        pc.list_value_length(table["terms"]).to_numpy(),
    )
    term_ids = pc.index_in(hashes, pa.array(terms)).to_numpy()
    term_freqs = SparseMatrix(
        rows, term_ids, flatten_column("uses"), (len(table), len(terms))
    )
    return terms, _build_features(
        flatten_column("statistics").reshape(-1, _NUM_STATISTICS), term_freqs
    )
