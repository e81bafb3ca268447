"""PII detection and masking using regex patterns plus a skip-chain conditional random field.

The model is fitted once on a bounded sample and shipped to executors in the task closure. Each document is tagged
in full and independently, so no shuffle is needed.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring

from tillroll.llm.corpus import hash_sample, text_or_empty
from tillroll.llm.pii_examples import generate_synthetic_examples
from tillroll.llm.pii_patterns import Span
from tillroll.llm.pii_tagger import PiiTagger
from tillroll.llm.tokens import slice_batches

_SPAN_LIST_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def fit_tagger(annotated_docs: DataFrame, max_train_rows: int = 2_000) -> PiiTagger:
    """Fit a tagger on a hash sample of up to ``max_train_rows`` rows with ``text`` and ``spans`` (kind, start, end)."""
    sample = hash_sample(
        annotated_docs.select(text_or_empty(), "spans"), max_train_rows, "text", "spans"
    )
    return PiiTagger.fit(
        [(row["text"], row["spans"] or []) for row in sample.collect()]
    )


def bootstrap_tagger(
    docs: DataFrame, max_train_rows: int = 600, max_background_chars: int = 1_000
) -> PiiTagger:
    """Fit a tagger on ``max_train_rows`` synthetic examples, without needing annotated data.

    Synthetic PII is inserted into background text taken from the first ``max_background_chars`` characters of up to
    ``max_train_rows`` hash-sampled documents.
    """
    background_texts = docs.select(
        substring(text_or_empty(), 1, max_background_chars).alias("text"), "doc_id"
    )
    sample = hash_sample(background_texts, max_train_rows, "doc_id", "text").collect()
    return PiiTagger.fit(
        generate_synthetic_examples([row["text"] for row in sample], max_train_rows)
    )


def find_personal_data(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Return each row's ``doc_id``, PII ``spans`` (kind, start, end) and ``text`` with spans masked as ``[KIND]``.

    Offsets are in code points and end-exclusive. Regex matches (email, ip, card, phone) come first and are never
    overridden; the model adds names, spelled-out email addresses and other personal numbers. Null text is treated
    as empty and has no spans.
    """
    inputs = docs.select(col("doc_id").cast("bigint"), text_or_empty())
    schema = (
        "doc_id long, spans array<struct<kind:string,start:int,end:int>>, text string"
    )
    return inputs.mapInArrow(partial(_tag_batches, tagger), schema)


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, offset = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])


def _tag_batches(
    tagger: PiiTagger, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 1 << 17):
        texts = batch["text"].to_pylist()
        spans = tagger.spans(texts)
        masked_texts = [
            _mask_spans(text, doc_spans) for text, doc_spans in zip(texts, spans)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "spans": pa.array(spans, _SPAN_LIST_TYPE),
                "text": masked_texts,
            }
        )
