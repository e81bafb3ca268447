import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_text,
    collect_rows_by_key,
    with_conflicting_columns,
)
from tillroll.llm import jobs
from tillroll.llm.suffix_array import find_repeated_spans, suffix_array
from tillroll.llm.suffix_dedup import remove_repeated_bytes


def reference_removal_masks(texts: list[bytes], length: int) -> list[np.ndarray]:
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    masks = [np.zeros(len(text), dtype=bool) for text in texts]
    for text, mask in zip(texts, masks):
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                mask[start : start + length] = True
    return masks


def apply_removal_mask(text: bytes, mask: np.ndarray) -> tuple[bytes, int]:
    return np.frombuffer(text, np.uint8)[~mask].tobytes(), int(
        (np.diff(mask.astype(int), prepend=0) == 1).sum()
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40), st.integers(1, 4))
def test_suffix_array_matches_naive_sort(symbols, repeats):
    symbols = symbols * repeats
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, dtype=int)).tolist() == expected


@pytest.mark.parametrize("length", [1, 2, 5, 12, 30, 70])
def test_repeated_spans_within_shard_match_brute_force(length):
    rng = random.Random(length)
    for _ in range(150):
        parts = [
            bytes(rng.choices(b"ab \x00", k=rng.randint(1, length + 3)))
            for _ in range(4)
        ]
        texts = [
            b"".join(rng.choices(parts, k=rng.randint(0, 6)))
            for _ in range(rng.randint(1, 5))
        ]
        masks = [np.zeros(len(text), dtype=bool) for text in texts]
        for row, start, end in zip(*find_repeated_spans(texts, length)):
            masks[row][start:end] = True
        assert all(map(np.array_equal, masks, reference_removal_masks(texts, length)))


@pytest.mark.parametrize(
    ("length", "segments_per_anchor"), [(200, 4096), (200, 2), (9, 5)]
)
def test_dedup_matches_brute_force(spark, many_slices, length, segments_per_anchor):
    rng = random.Random(2)
    passage = generate_text(rng, 80)
    long_text = generate_text(rng, 20_000)
    duplicate_text = generate_text(rng, 50)
    texts = [
        None,
        "",
        "tiny",
        "tiny",
        "a" * 200,
        "b" * 201,
        "é" * 3000,
        "xyz" * 68,
        generate_text(rng, 10) * 5,
        duplicate_text,
        duplicate_text,
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 400),
        "c" * 150,
        "c" * 150 + " ",
        f"ñ{passage}ü",
        f"ɱ{passage}é",
    ]
    texts += [
        generate_text(rng, 30)
        + passage[start : start + 190 + start]
        + generate_text(rng, 30)
        for start in range(40)
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    actual = collect_rows_by_key(
        remove_repeated_bytes(docs, length, segments_per_anchor)
    )
    encoded = [(text or "").encode() for text in texts]
    for doc_id, (text, mask) in enumerate(
        zip(encoded, reference_removal_masks(encoded, length))
    ):
        row = actual[doc_id]
        assert (row["kept"], len(row["removed"])) == apply_removal_mask(text, mask)
        assert (row["n_bytes"], row["text"]) == (
            len(text),
            row["kept"].decode(errors="ignore"),
        )


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    docs = documents(spark, ["one text"] * 3, ids=[1, 1, None])
    assert [row["text"] for row in remove_repeated_bytes(docs, 4).collect()] == [
        "one text"
    ]
    assert remove_repeated_bytes(documents(spark, [])).count() == 0


def test_job_reports_digests(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    texts = [text.encode() for text in table["text"]]
    actual = collect_rows_by_key(jobs.suffix_array_dedup(spark, sample_dir))
    for doc_id, text, mask in zip(
        table["doc_id"], texts, reference_removal_masks(texts, 200)
    ):
        retained_bytes, span_count = apply_removal_mask(text, mask)
        assert list(actual[doc_id].values()) == [
            doc_id,
            len(text),
            mask.sum(),
            span_count,
            hashlib.sha256(retained_bytes).hexdigest(),
        ]
