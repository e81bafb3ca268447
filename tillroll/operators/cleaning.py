"""Clean raw invoice lines into sales and returns.

The order of the steps matters. Duplicates, credit notes, non-positive quantities and invalid prices are dropped
first. The price fence and the most frequent product descriptions are computed from the remaining lines,
including guest lines. Guest lines are dropped last.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    least,
    lit,
    percentile_approx,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.functions.aggregates import most_frequent
from tillroll.functions.bloom import flag_candidates
from tillroll.functions.dates import month_start
from tillroll.functions.numbers import is_finite, sum_or_zero
from tillroll.operators.quantiles import exact_quantiles
from tillroll.operators.slicing import (
    LINE_SORT_KEYS,
    fits_in_one_task,
    in_time_slices,
    estimate_task_count,
    can_write_without_shuffle,
)
from tillroll.session import run_concurrently
from tillroll.sources.schema import LINE_COLUMNS
from tillroll.sources.scratch import stage

CREDIT_NOTE_PREFIX = "C"


@dataclass(frozen=True)
class CleaningRules:
    """The minimum valid sale price and the IQR multiplier that sets the price cap above Q3."""

    min_price: float = 0.01
    fence_multiplier: float = 5.0


DEFAULT_RULES = CleaningRules()


@dataclass(frozen=True)
class PriceFence:
    """Unit price quartiles and the upper outlier fence derived from them; all None when there are no prices."""

    q1: float | None = None
    q3: float | None = None
    fence: float | None = None

    @classmethod
    def from_quartiles(cls, q1: float, q3: float, rules: CleaningRules) -> "PriceFence":
        """Compute the upper fence as ``Q3 + fence_multiplier * IQR``."""
        return cls(q1, q3, round(q3 + rules.fence_multiplier * (q3 - q1), 6))


def is_credit_note() -> Column:
    """True for lines that belong to a credit note."""
    return col("invoice_no").startswith(CREDIT_NOTE_PREFIX)


def is_guest() -> Column:
    """True for guest lines, which have a null ``customer_id``."""
    return col("customer_id").isNull()


def has_positive_quantity() -> Column:
    """True for lines with a positive quantity."""
    return col("quantity") > 0


def has_valid_price(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """True for lines with a finite price of at least ``min_price``; lower prices are gifts and adjustments."""
    return (col("unit_price") >= rules.min_price) & (col("unit_price") < math.inf)


def is_sale(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """True for customer or guest lines with a positive quantity and a valid price, excluding credit notes."""
    return ~is_credit_note() & has_positive_quantity() & has_valid_price(rules)


def drop_reason(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return the first cleaning rule that a deduplicated line fails, or null if it passes all of them."""
    return (
        when(is_credit_note(), "credit_note")
        .when(~has_positive_quantity(), "quantity")
        .when(~has_valid_price(rules), "price")
        .when(is_guest(), "guest")
    )


def _split_by_hash(
    lines: DataFrame, num_partitions: int
) -> tuple[DataFrame, DataFrame]:
    """Split lines into guaranteed unique lines and duplicate candidates, shuffling only their hashes."""
    row_hash = xxhash64(*LINE_COLUMNS).alias("digest")
    # Repartition before grouping, or partial aggregation would keep all of a scan task's hashes in memory.
    hash_counts = (
        lines.select(row_hash)
        .repartition(num_partitions, "digest")
        .groupBy("digest")
        .count()
    )
    duplicate_hashes = stage(hash_counts.filter(col("count") > 1).select("digest"))
    flagged = flag_candidates(
        lines, row_hash, duplicate_hashes, duplicate_hashes.count()
    )
    is_candidate = col("is_candidate")
    return flagged.filter(~is_candidate).select(*LINE_COLUMNS), flagged.filter(
        is_candidate
    ).select(*LINE_COLUMNS)


def count_duplicates(ledger: DataFrame) -> DataFrame:
    """Return each distinct line with its count in ``copies``; nulls compare equal and strings must match exactly.

    If the ledger is too large for one task, only the hashes are shuffled in full. Lines with a unique hash have
    no duplicates and skip the shuffle; the rest are shuffled and compared on all columns.
    """
    lines = ledger.select(*LINE_COLUMNS)
    copy_count = count("*").alias("copies")
    row_count = lines.count()
    if fits_in_one_task(row_count):
        return lines.groupBy(*LINE_COLUMNS).agg(copy_count)
    num_partitions = estimate_task_count(ledger.sparkSession, row_count)
    unique_lines, candidates = _split_by_hash(lines, num_partitions)
    candidate_counts = (
        candidates.repartition(num_partitions, *LINE_SORT_KEYS)
        .groupBy(*LINE_COLUMNS)
        .agg(copy_count)
    )
    return unique_lines.withColumn("copies", lit(1).cast("long")).unionByName(
        candidate_counts
    )


def deduplicate_lines(ledger: DataFrame) -> DataFrame:
    """Remove exact duplicate lines."""
    return count_duplicates(ledger).drop("copies")


def deduplicate_new_lines(lines: DataFrame, known: DataFrame) -> DataFrame:
    """Return the distinct lines not in ``known``; ``lines`` should be the larger input and cheap to count.

    A single shuffle drops both duplicates and known lines, with partitions sized by row count.
    """
    incoming = lines.select(*LINE_COLUMNS, lit(False).alias("is_known"))
    combined = incoming.union(known.select(*LINE_COLUMNS, lit(True)))
    grouped = combined.repartition(
        estimate_task_count(lines.sparkSession, lines.count()), *LINE_SORT_KEYS
    ).groupBy(*LINE_COLUMNS)
    return (
        grouped.agg(bool_or("is_known").alias("is_known"))
        .filter(~col("is_known"))
        .drop("is_known")
    )


def deduplicate_and_partition_by_time(ledger: DataFrame) -> DataFrame:
    """Deduplicate lines and partition them by invoice time in one shuffle, for tables partitioned by month."""
    return in_time_slices(ledger).select(*LINE_COLUMNS).distinct()


def deduplicate_for_monthly_write(ledger: DataFrame) -> DataFrame:
    """Deduplicate lines for a write partitioned by month. Call this and write within ``short_scans``.

    For a large ledger, unique lines stay in their input partitions. A full shuffle is needed only if its
    files do not split into partitions suitable for the write.
    """
    lines = ledger.select(*LINE_COLUMNS)
    row_count = lines.count()
    if fits_in_one_task(row_count) or not can_write_without_shuffle(
        lines, month_start()
    ):
        return deduplicate_and_partition_by_time(lines)
    unique_lines, candidates = _split_by_hash(
        lines, estimate_task_count(ledger.sparkSession, row_count)
    )
    return unique_lines.unionByName(
        deduplicate_and_partition_by_time(stage(candidates))
    )


def sale_lines(ledger: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return deduplicated sale lines, including guest lines, with their original prices and descriptions."""
    return deduplicate_lines(ledger).filter(is_sale(rules))


def filter_customer_sales(
    ledger: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return sales to known customers without deduplicating them.

    This plain filter avoids the cleaning shuffle for analyses that are unaffected by prices and duplicates.
    """
    return ledger.filter(is_sale(rules) & ~is_guest()).select(*LINE_COLUMNS)


def return_lines(distinct_lines: DataFrame) -> DataFrame:
    """Select credit note lines and add ``return_value``: absolute quantity times uncapped price."""
    price = col("unit_price")
    return_value = when(is_finite(price), F.abs(col("quantity").cast("double")) * price)
    return distinct_lines.filter(is_credit_note()).select(
        *LINE_COLUMNS, return_value.alias("return_value")
    )


def compute_exact_fence(
    lines: DataFrame, rules: CleaningRules = DEFAULT_RULES, weight: str | None = None
) -> PriceFence:
    """Compute the fence from the exact price quartiles of materialised sale lines."""
    quartiles = exact_quantiles(lines, ["unit_price"], [0.25, 0.75], weight=weight).get(
        "unit_price"
    )
    return (
        PriceFence.from_quartiles(*[q.value for q in quartiles], rules)
        if quartiles
        else PriceFence()
    )


def compute_approx_fence(
    lines: DataFrame, rules: CleaningRules = DEFAULT_RULES, accuracy: int = 10_000
) -> PriceFence:
    """Compute the fence from approximate quartiles in one pass; rank error is at most rows / ``accuracy``."""
    quartiles = lines.agg(
        percentile_approx("unit_price", [0.25, 0.75], accuracy)
    ).first()[0]
    return PriceFence.from_quartiles(*quartiles, rules) if quartiles else PriceFence()


def summarize_fence_impact(lines: DataFrame, price_fence: PriceFence) -> DataFrame:
    """Return one row with the fence, the number of lines above it and the revenue removed by capping them."""
    fence = lit(price_fence.fence).cast("double")
    excess = when(col("unit_price") > fence, col("unit_price") - fence)
    return lines.agg(
        count("*").alias("line_count"),
        lit(price_fence.q1).cast("double").alias("q1"),
        lit(price_fence.q3).cast("double").alias("q3"),
        fence.alias("fence"),
        count(excess).alias("lines_capped"),
        sum_or_zero(col("quantity") * excess).alias("revenue_removed"),
    )


def cap_prices_and_add_revenue(lines: DataFrame, fence: float | None) -> DataFrame:
    """Cap ``unit_price`` at the fence, if there is one, and add ``line_revenue``."""
    if fence is not None:
        lines = lines.withColumn("unit_price", least("unit_price", lit(fence)))
    return lines.withColumn("line_revenue", col("quantity") * col("unit_price"))


def build_description_lookup(lines: DataFrame, weight: str | None = None) -> DataFrame:
    """Return each stock code's most frequent description with usage counts; ties go to the first in sort order."""
    top_description = most_frequent("description", "uses")
    return (
        lines.groupBy("stock_code", "description")
        .agg(F.sum(weight or lit(1)).alias("uses"))
        .groupBy("stock_code")
        .agg(
            top_description["value"].alias("description"),
            zeroifnull(top_description["uses"]).alias("name_lines"),
            count("description").alias("distinct_names"),
            sum_or_zero(when(col("description").isNull(), col("uses"))).alias(
                "null_lines"
            ),
        )
    )


def fill_descriptions(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Fill null descriptions from the ``names`` lookup table, joining on stock code.

    Only lines with a null description are joined, so the rest are not shuffled even when the lookup
    table is too large to broadcast.
    """
    is_missing = col("description").isNull()
    filled = (
        lines.filter(is_missing)
        .drop("description")
        .join(names.select("stock_code", "description"), "stock_code", "left")
    )
    return lines.filter(~is_missing).unionByName(filled)


def repair_lines(
    lines: DataFrame, rules: CleaningRules = DEFAULT_RULES, weight: str | None = None
) -> DataFrame:
    """Cap materialised sale lines at their own price fence, add revenue and fill ``description`` if present.

    ``weight`` names a column holding the number of lines each row represents.
    """
    if "description" not in lines.columns:
        return cap_prices_and_add_revenue(
            lines, compute_exact_fence(lines, rules, weight).fence
        )
    price_fence, description_lookup = run_concurrently(
        lines.sparkSession,
        lambda: compute_exact_fence(lines, rules, weight),
        lambda: stage(build_description_lookup(lines, weight)),
    )
    return cap_prices_and_add_revenue(
        fill_descriptions(lines, description_lookup), price_fence.fence
    )


def flag_guests(lines: DataFrame) -> DataFrame:
    """Add ``is_guest``: 1 for lines with a null ``customer_id``, otherwise 0."""
    return lines.withColumn("is_guest", is_guest().cast("int"))


def drop_guests(flagged_lines: DataFrame) -> DataFrame:
    """Filter out guest lines and drop the ``is_guest`` column."""
    return flagged_lines.filter(col("is_guest") == 0).drop("is_guest")


def clean_sales_with_guests(
    ledger: DataFrame,
    columns: Sequence[str] = LINE_COLUMNS,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return cleaned customer and guest sales with ``columns``, ``line_revenue`` and the 0/1 ``is_guest`` flag.

    Deduplication runs once: its result is staged, because the fence must be computed before any line's
    revenue. The staged table holds only the columns needed to produce the requested output.
    """
    required_columns = {*columns, "quantity", "unit_price"} | (
        {"stock_code"} if "description" in columns else set()
    )
    staged_columns = [name for name in LINE_COLUMNS if name in required_columns]
    lines = stage(
        flag_guests(sale_lines(ledger, rules)).select(*staged_columns, "is_guest")
    )
    return repair_lines(lines, rules).select(*columns, "line_revenue", "is_guest")


def clean_sales(
    ledger: DataFrame,
    columns: Sequence[str] = LINE_COLUMNS,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return cleaned sales to known customers with the requested ``columns`` and ``line_revenue``."""
    return drop_guests(clean_sales_with_guests(ledger, columns, rules))


def aggregate_clean_sales(
    ledger: DataFrame,
    keys: Sequence[Column | str],
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Sum ``lines``, ``quantity`` and ``line_revenue`` of cleaned sales by ``keys``, original price and guest flag.

    Applies the same cleaning as ``clean_sales_with_guests``. Lines with the same price are capped identically,
    so they can be aggregated before the fence is known. For additive summaries, this stages a small table
    instead of every line. Grouping by ``description`` also requires ``stock_code``.
    """
    grouped = flag_guests(sale_lines(ledger, rules)).groupBy(
        *keys, "unit_price", "is_guest"
    )
    aggregated = stage(
        grouped.agg(F.sum("quantity").alias("quantity"), count("*").alias("lines"))
    )
    return repair_lines(aggregated, rules, weight="lines")
