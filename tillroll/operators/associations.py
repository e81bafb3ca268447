"""Frequent itemset mining, association rules and cross-sell recommendations."""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_remove,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)

from tillroll.sources.scratch import stage

CANDIDATES_PER_PASS = 500_000

_MAX_CHUNK_BYTES = 1 << 22


def frequent_itemsets(
    sales: DataFrame, min_support: float = 0.005, min_baskets: int = 5
) -> DataFrame:
    """Find all frequent itemsets of stock codes with a level-wise (Apriori) search.

    Infrequent codes cannot be part of a frequent itemset, so they are filtered out before baskets are built.
    This limits each basket to (mean basket size / ``min_support``) codes. Tasks stream their baskets and emit
    one count per candidate, so task memory does not grow with item popularity or the number of baskets.
    """
    invoice_items = stage(sales.select("invoice_no", "stock_code").distinct())
    total_baskets = invoice_items.select("invoice_no").distinct().count()
    is_frequent = col("baskets") >= max(
        math.ceil(Fraction(str(min_support)) * total_baskets), min_baskets
    )
    frequent_items = stage(
        invoice_items.groupBy("stock_code")
        .agg(count("*").alias("baskets"))
        .filter(is_frequent)
    )
    baskets = stage(
        invoice_items.join(frequent_items, "stock_code", "left_semi")
        .groupBy("invoice_no")
        .agg(collect_list("stock_code").alias("items"))
        .filter(size("items") > 1)
        .select("items")
    )
    levels = [
        frequent_items.select(array("stock_code").alias("stock_codes"), "baskets")
    ]
    while level_parts := [
        stage(_count_support(baskets, candidates).filter(is_frequent))
        for candidates in _generate_candidates(levels[-1])
    ]:
        levels.append(reduce(DataFrame.union, level_parts))
    return reduce(DataFrame.union, levels).select(
        "stock_codes",
        size("stock_codes").alias("set_size"),
        "baskets",
        (col("baskets") / total_baskets).alias("support"),
    )


def _generate_candidates(itemsets: DataFrame) -> Iterator[pa.ListArray]:
    """Yield unions of itemsets that differ only in their last code, in batches of up to about ``CANDIDATES_PER_PASS``."""
    codes = col("stock_codes")
    prefixes = itemsets.select(
        F.slice(codes, 1, size(codes) - 1).alias("stem"),
        element_at(codes, -1).alias("last"),
    )
    pairs = prefixes.join(prefixes.withColumnRenamed("last", "added"), "stem").filter(
        col("last") < col("added")
    )
    candidates = pairs.select(
        concat("stem", array("last", "added")).alias("stock_codes")
    )
    num_batches = math.ceil(candidates.count() / CANDIDATES_PER_PASS)
    for batch_id in range(num_batches):
        if (
            batch := candidates.filter(pmod(xxhash64(codes), num_batches) == batch_id)
            .toArrow()[0]
            .combine_chunks()
        ):
            yield batch


def _count_support(baskets: DataFrame, candidates: pa.ListArray) -> DataFrame:
    count_partition = partial(
        _count_partition_support,
        baskets.sparkSession.sparkContext.broadcast(candidates),
    )
    eligible_baskets = baskets.filter(size("items") >= len(candidates[0]))
    partial_counts = eligible_baskets.mapInArrow(
        count_partition, "stock_codes array<string>, baskets long"
    )
    return partial_counts.groupBy("stock_codes").agg(F.sum("baskets").alias("baskets"))


def _count_partition_support(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the baskets containing each broadcast candidate by intersecting per-code basket bitmaps in each batch."""
    candidates = shared.value
    codes = candidates.flatten().dictionary_encode()
    code_indices = codes.indices.to_numpy().reshape(len(candidates), -1)
    counts = np.zeros(len(candidates), dtype=np.int64)
    for batch in batches:
        bitmap_rows = (
            pc.index_in(batch["items"].flatten(), codes.dictionary)
            .fill_null(len(codes.dictionary))
            .to_numpy()
        )
        basket_indices = np.repeat(
            np.arange(len(batch), dtype=np.uint64),
            batch["items"].value_lengths().to_numpy(),
        )
        bitmaps = np.zeros(
            (len(codes.dictionary) + 1, len(batch) // 64 + 1), dtype=np.uint64
        )
        np.bitwise_or.at(
            bitmaps,
            (bitmap_rows, basket_indices // 64),
            np.uint64(1) << basket_indices % 64,
        )
        chunk_size = max(1, _MAX_CHUNK_BYTES // bitmaps[0].nbytes)
        for start in range(0, len(candidates), chunk_size):
            intersection = reduce(
                np.bitwise_and,
                (
                    bitmaps[column]
                    for column in code_indices[start : start + chunk_size].T
                ),
            )
            counts[start : start + chunk_size] += np.bitwise_count(intersection).sum(
                axis=1, dtype=np.int64
            )
    yield pa.record_batch({"stock_codes": candidates, "baskets": counts}).filter(
        pa.array(counts > 0)
    )


def cross_sell_rules(itemsets: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """Generate association rules with a single-item consequent that meet ``min_confidence``."""
    itemsets = stage(itemsets)
    candidates = (
        itemsets.filter(col("set_size") > 1)
        .withColumn("consequent", explode("stock_codes"))
        .withColumn("antecedent", array_remove("stock_codes", col("consequent")))
    )
    antecedents = itemsets.select(
        col("stock_codes").alias("antecedent"), col("baskets").alias("occasions")
    )
    consequents = itemsets.filter(col("set_size") == 1).select(
        col("stock_codes")[0].alias("consequent"), col("support").alias("base_rate")
    )
    confidence = col("baskets") / col("occasions")
    return (
        candidates.join(antecedents, "antecedent")
        .filter(confidence >= min_confidence)
        .join(consequents, "consequent")
        .withColumns({"confidence": confidence, "lift": confidence / col("base_rate")})
        .select("antecedent", "consequent", "baskets", "support", "confidence", "lift")
    )


def cross_sell_offers(sales: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply the rules to each customer's purchases to recommend products they have not bought, ranked by confidence.

    Each offer reports its highest-confidence rule, with ties broken by antecedent size and then by stock codes.
    Only codes that appear in a rule are collected per customer, which bounds the array sizes.
    """
    rules = stage(rules.withColumn("first_code", col("antecedent")[0]))
    rule_codes = rules.select(
        explode(array_append("antecedent", col("consequent"))).alias("stock_code")
    )
    purchases = sales.select("customer_id", "stock_code").join(
        stage(rule_codes.distinct()), "stock_code", "left_semi"
    )
    customer_items = purchases.groupBy("customer_id").agg(
        collect_set("stock_code").alias("bought")
    )
    rule_applies = (size(array_except("antecedent", "bought")) == 0) & ~array_contains(
        "bought", col("consequent")
    )
    neg_confidence = (-F.round("confidence", 9)).alias("doubt")
    best_rule = F.min(
        struct(
            neg_confidence,
            size("antecedent").alias("codes"),
            "antecedent",
            "confidence",
            "lift",
        )
    )
    offer_rank = row_number().over(
        Window.partitionBy("customer_id").orderBy("best.doubt", "stock_code")
    )
    return (
        customer_items.withColumn("first_code", explode("bought"))
        .join(rules, "first_code")
        .filter(rule_applies)
        .groupBy("customer_id", col("consequent").alias("stock_code"))
        .agg(best_rule.alias("best"), count("*").alias("matching_rules"))
        .select(
            "customer_id",
            "stock_code",
            offer_rank.alias("offer_rank"),
            "best.*",
            "matching_rules",
        )
        .drop("doubt", "codes")
    )
