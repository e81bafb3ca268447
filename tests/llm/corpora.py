"""Helpers for building small test corpora. All text, names and addresses are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tillroll.llm.check_sql import load_corpus_statement

DOCUMENT_TYPES = {
    "doc_id": "int64",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "int64",
}
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "row_key",
    "size",
    "score",
    "line",
    "component",
    "variant",
    "words",
    "first_id",
    "a.b",
)

_SYLLABLES = [
    onset + rime for onset in "bdklmnrstñ" for rime in ("a", "e", "i", "o", "ü", "en")
]
_COMMON_WORDS = "the of and to in is it a".split()


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate ``num_words`` random words, grouped into sentences of up to ten words."""
    tokens = words(rng, num_words)
    return " ".join(
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions, insertions or deletions to the text."""
    tokens = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + 1] = rng.choice(
            [[], [tokens[index], f"new{rng.random()}"], [f"new{rng.random()}"]]
        )
    return " ".join(tokens)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts, ids=None, sources=None, langs=None) -> DataFrame:
    """Create a documents DataFrame with multiple partitions. IDs default to a sequence starting at 0."""
    columns = {
        "doc_id": range(len(texts)) if ids is None else ids,
        "text": texts,
        "lang": langs or ["en"] * len(texts),
        "source": sources or ["web"] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return spark.createDataFrame(
        pa.table(columns, pa.schema(DOCUMENT_TYPES.items()))
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add non-comparable map columns whose names collide with the operators' internal columns."""
    return df.select(
        "*",
        *[create_map(lit(name), lit(1)).alias(name) for name in CONFLICTING_COLUMNS],
    )


def collect_rows_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    assert len(rows) == len({row[key] for row in rows})
    return {row[key]: row for row in rows}


def reference_connected_components(ids, edges) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component, using a naive reference implementation."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_matches_corpus_sql(
    actual_df: DataFrame, data_dir: str, query_name: str
) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = (
            connection.sql(load_corpus_statement(query_name))
            .to_arrow_table()
            .to_pylist()
        )
    assert collect_rows_by_key(actual_df) == {row["doc_id"]: row for row in expected}
