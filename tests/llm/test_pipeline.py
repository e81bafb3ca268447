import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_text,
    collect_rows_by_key,
    split_words,
    with_conflicting_columns,
)

FOOTER = "Read more of the same on our other pages."


def write_corpus(spark, data_dir, docs, labels=(), benchmark_items=()) -> str:
    tables = {
        "documents": docs,
        "labels": spark.createDataFrame(
            list(labels), "doc_id long, quality int, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            list(enumerate(benchmark_items)), "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(12)
    benchmark_item = generate_text(rng, 30)
    clean_texts = [generate_text(rng, rng.randint(80, 300)) for _ in range(59)] + [
        generate_text(rng, 20_000)
    ]
    texts = [f"{text}\n{FOOTER}" for text in clean_texts]
    # Add synthetic low-quality and toxic documents, using a nonsense word as a placeholder for abusive language.
    texts += ["### ".join(generate_text(rng, 60).split()) for _ in range(15)]
    texts += [
        f"{generate_text(rng, 60)} grumblewick {generate_text(rng, 60)}"
        for _ in range(15)
    ]
    labels = [
        (doc_id, int(not 60 <= doc_id < 75), int(doc_id >= 75))
        for doc_id in range(90)
        if doc_id % 5
    ]
    texts += [
        FOOTER,
        clean_texts[0],
        apply_random_edits(rng, clean_texts[1], 1),
        f"{generate_text(rng, 90)} {benchmark_item}",
        None,
        "",
    ]
    texts += [generate_text(rng, 90), texts[2]]
    ids = [*range(len(texts) - 2), None, 2]
    docs = with_conflicting_columns(
        documents(
            spark, texts, ids, [None, *(f"site{i % 12}" for i in range(len(texts) - 1))]
        )
    )
    data_dir = write_corpus(spark, tmp_path / "in", docs, labels, [benchmark_item])

    mixed_rows = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).collect()
    stage_outputs = {
        name: spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert all(df.dtypes == docs.dtypes for df in stage_outputs.values())
    assert {row["doc_id"] for row in stage_outputs["line_dedup"].collect()} == {
        *range(60),
        91,
        92,
        93,
        None,
    }
    assert set(collect_rows_by_key(stage_outputs["near_dedup"])) == {*range(60), 93}
    assert {
        doc_id: row["text"]
        for doc_id, row in collect_rows_by_key(stage_outputs["decontamination"]).items()
    } == dict(enumerate(clean_texts))
    assert all(
        (row["n_words"], row["n_chars"])
        == (len(split_words(row["text"])), len(row["text"]))
        for row in mixed_rows
    )
    assert sum(row["n_words"] for row in mixed_rows) == pytest.approx(
        1.5 * len(" ".join(clean_texts).split()), abs=7
    )


def test_keeps_one_copy_of_document_duplicated_across_sources(spark):
    rng = random.Random(13)
    bodies = [f"{generate_text(rng, 40)}\n{generate_text(rng, 40)}" for _ in range(12)]
    texts = [f"{body}\n{FOOTER}" for body in bodies] * 15
    docs = documents(spark, texts, sources=[f"site{i % 17}" for i in range(len(texts))])
    deduplicated_df = corpus_pipeline.drop_copies(
        spark, corpus_pipeline.strip_boilerplate(spark, docs, "").localCheckpoint(), ""
    )
    assert {
        doc_id: row["text"]
        for doc_id, row in collect_rows_by_key(deduplicated_df).items()
    } == dict(enumerate(bodies))


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, documents(spark, []))
        ).count()
        == 0
    )
