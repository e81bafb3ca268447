import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    documents,
    generate_text,
    collect_rows_by_key,
    split_words,
    with_conflicting_columns,
)
from tillroll.llm.mixing import MixtureConfig, mix_sources, plan_mixture


def reference_mixture_targets(source_sizes: dict) -> dict:
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        remaining_budget, uncapped = 1.5 * sum(source_sizes.values()) - sum(
            capped.values()
        ), [name for name in names if name not in capped]
        targets = {
            name: remaining_budget * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        newly_capped = {
            name: 2 * source_sizes[name]
            for name in uncapped
            if targets[name] > 2 * source_sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_every_source_meets_its_target(spark, many_slices):
    rng = random.Random(8)
    sources = rng.choices(
        ["a", "B", "é", "", None, "src10", "src2", "𝔘", "￯"],
        [20, 1, 5, 3, 4, 2, 9, 1, 6],
        k=400,
    )
    texts = [
        rng.choice(
            [None, "", generate_text(rng, rng.randint(1, 90)), generate_text(rng, 30)]
        )
        for _ in sources
    ]
    sources, texts = [*sources, "wordless", "a"], [
        *texts,
        " \n",
        generate_text(rng, 5000),
    ]
    docs = documents(spark, texts, sources=sources)
    plan = collect_rows_by_key(plan_mixture(docs))
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc_id, (source, text) in enumerate(zip(sources, texts)):
        source_sizes[source] += len(split_words(text))
        sampled_sizes[source] += plan[doc_id]["taken"]
        assert (
            0
            <= plan[doc_id]["taken"]
            <= 2 * plan[doc_id]["size"]
            == 2 * len(split_words(text))
        )
    targets = reference_mixture_targets(source_sizes)
    for doc_id, source in enumerate(sources):
        assert (plan[doc_id]["source_size"], plan[doc_id]["target"]) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert sampled_sizes[source] == pytest.approx(targets[source], abs=0.501)
    assert collect_rows_by_key(plan_mixture(docs.repartition(5))) == plan


def test_mix_repeats_documents_across_epochs_and_truncates_last_text(spark):
    texts = [" a\tb\nc  d ", " a\tb\nc  d ", "e f g h i j", "no id", None]
    docs = with_conflicting_columns(
        documents(
            spark, texts, [1, 1, 2, None, 3], ["used", "used", "unused", "used", "used"]
        )
    )
    mixed_df = mix_sources(docs, MixtureConfig({"used": 1}, volume=1.1, max_epochs=3))
    assert mixed_df.columns == [*docs.columns, "epoch", "n_words"]
    assert sorted(
        map(tuple, mixed_df.select("doc_id", "epoch", "n_words", "text").collect())
    ) == [
        (1, 0, 4, texts[0]),
        (1, 1, 4, texts[0]),
        (1, 2, 3, " a\tb\nc"),
    ]
    assert mix_sources(documents(spark, [])).count() == 0
