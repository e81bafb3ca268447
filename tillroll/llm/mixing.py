"""Weighted source mixing, with each source truncated to its exact word budget.

Neither sources nor documents are collected to the driver. Ranks and prefix sums are computed over range partitions,
so no single task has to process a heavily skewed source or millions of sources.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    explode_outer,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillroll.llm.corpus import WORD_PATTERN, deduplicate_by_id, text_or_empty
from tillroll.operators.ordering import with_running_totals
from tillroll.sources.scratch import stage


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and size limits for a data mixture.

    ``weights`` is either a mapping by source name (unlisted sources get 0) or a sequence assigned round-robin to
    sources in code point order, nulls last. The total budget is ``volume`` times the corpus word count. Each source
    is capped at ``max_epochs``, and any shortfall is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    volume: float = 1.5
    max_epochs: float = 2
    seed: int = 0


def plan_mixture(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Return each document's ``doc_id``, ``size`` in words, ``source_size``, source ``target`` and words ``taken``.

    Each source's rounded target is met exactly: first with full epochs, then with documents in seeded hash order,
    truncating the last one. The result is deterministic. Null is treated as a separate source, and null text has
    zero words. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    # Wrap the source in a struct to get a null-safe join key.
    doc_sizes = stage(
        _deduplicate_docs(
            docs, struct("source").alias("origin"), word_count.alias("size")
        )
    )
    sources = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    targets = stage(_with_targets(_with_weights(sources, config.weights), config))

    with_sort_key = doc_sizes.withColumn("lot", xxhash64(lit(config.seed), "id"))
    running_totals = with_running_totals(
        with_sort_key, ["lot", "id"], {"words": col("size")}, by=["origin"]
    )
    budget = F.round("target").cast("bigint")
    epoch_size = greatest("source_size", lit(1))
    remaining_budget = budget % epoch_size - (col("words_so_far") - col("size"))
    full_epochs = call_function("div", budget, epoch_size)
    allocated_words = full_epochs * col("size") + least(
        greatest(remaining_budget, lit(0)), "size"
    )
    plan = running_totals.join(targets, "origin")
    return plan.select(
        col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        allocated_words.alias("taken"),
    )


def mix_sources(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Build the mixture planned by :func:`plan_mixture`, with one row per document for each epoch it appears in.

    Adds or overwrites the zero-based ``epoch`` and the ``n_words`` columns. The document that exhausts each
    source's budget is truncated at a word boundary.
    """
    plan = (
        plan_mixture(docs, config)
        .filter(col("taken") > 0)
        .select(col("doc_id").alias("id"), "size", "taken")
    )
    epochs = sequence(lit(0), ((col("taken") - 1) / col("size")).cast("int"))
    doc_epochs = (
        _deduplicate_docs(docs, struct("*").alias("row"))
        .join(plan, "id")
        .withColumn("epoch", explode_outer(epochs))
    )
    word_count = least("size", col("taken") - col("epoch") * col("size"))
    words_with_whitespace = split(
        "row.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
    )
    truncated_text = array_join(
        F.slice(words_with_whitespace, 1, word_count.cast("int")), ""
    )
    row = col("row").withField(
        "text",
        when(word_count < col("size"), truncated_text).otherwise(col("row.text")),
    )
    return doc_epochs.select(
        row.withField("epoch", col("epoch"))
        .withField("n_words", word_count)
        .alias("row")
    ).select("row.*")


def _deduplicate_docs(docs: DataFrame, *columns) -> DataFrame:
    return deduplicate_by_id(
        docs, "doc_id", xxhash64(text_or_empty(), "source"), *columns
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("origin.source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    ranked = with_running_totals(
        sources, [col("origin.source").asc_nulls_last()], {"sources": lit(1)}
    )
    weight_array = lit([float(weight) for weight in weights])
    return ranked.select(
        *sources.columns,
        weight_array[(col("sources_so_far") - 1) % len(weights)].alias("weight")
    )


def _with_targets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate word targets by water-filling: every source gets the same words per unit of weight, up to its cap.

    Sources are sorted by the level at which they saturate. Each gives a candidate level, assuming all earlier sources
    are capped and the rest share the remaining budget. The maximum candidate is exact, so no iteration is needed.
    """
    cap = col("source_size") * float(config.max_epochs)
    weight = col("weight")
    measures = {"size": col("source_size"), "weight": weight}
    with_saturation = sources.withColumn("full_at", try_divide(cap, weight))
    running_totals = stage(
        with_running_totals(
            with_saturation, [col("full_at").asc_nulls_last(), "origin"], measures
        )
    )
    remaining_budget = config.volume * col("size_total") - config.max_epochs * (
        col("size_so_far") - col("source_size")
    )
    remaining_weight = col("weight_total") - col("weight_so_far") + weight
    words_per_weight = (
        running_totals.filter(weight > 0)
        .agg(F.max(remaining_budget / remaining_weight))
        .first()[0]
        or 0.0
    )
    return running_totals.select(
        "origin", "source_size", least(cap, weight * words_per_weight).alias("target")
    )
