"""Audit the rows that cleaning drops or modifies. Both operators take the output of ``count_duplicates``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    lit,
    when,
)

from tillroll.functions.aggregates import build_struct
from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    drop_reason,
    compute_exact_fence,
)
from tillroll.sources.schema import LINE_COLUMNS
from tillroll.sources.scratch import checkpoint_table


def rejected_lines(
    line_counts: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per distinct line and drop reason, reporting duplicates separately from the line itself."""
    rejections = array(
        build_struct(reason="duplicate", lines_dropped=col("copies") - 1),
        build_struct(reason=drop_reason(rules), lines_dropped=lit(1).cast("long")),
    )
    is_rejected = col("reason").isNotNull() & (col("lines_dropped") > 0)
    return line_counts.select(*LINE_COLUMNS, inline(rejections)).filter(is_rejected)


def _count_lines_where(condition: Column) -> Column:
    return sum_or_zero(when(condition, col("lines")))


def _aggregate_step_counts(
    outcome_counts: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Return a single row with the line and null-description counts after each cleaning step."""
    outcome = col("fate")
    missing_description = col("nameless")
    step_filters = {
        "unique": lit(True),
        "invoiced": outcome != "credit_note",
        "positive": ~outcome.isin("credit_note", "quantity"),
        "priced": outcome.isin("guest", "kept"),
        "known": outcome == "kept",
    }
    price_cap = compute_exact_fence(
        outcome_counts.filter(step_filters["priced"]), rules, weight="lines"
    ).fence
    # Whether a null description can be filled depends on the stock code, so aggregate per code first.
    is_unfillable = (~bool_or(step_filters["priced"] & ~missing_description)).cast(
        "int"
    )
    count_exprs = {
        "raw": F.sum("copies"),
        **{
            step: _count_lines_where(condition)
            for step, condition in step_filters.items()
        },
        **{
            f"{step}_nameless": _count_lines_where(
                step_filters[step] & missing_description
            )
            for step in step_filters
            if step != "known"
        },
        "capped": _count_lines_where(
            step_filters["priced"] & (col("unit_price") > lit(price_cap))
        ),
        "unfilled": _count_lines_where(step_filters["priced"] & missing_description)
        * is_unfillable,
        "known_unfilled": _count_lines_where(
            step_filters["known"] & missing_description
        )
        * is_unfillable,
    }
    counts_by_code = outcome_counts.groupBy("stock_code").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    return counts_by_code.agg(*[sum_or_zero(name).alias(name) for name in count_exprs])


def cleaning_audit(
    line_counts: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the input, output, modified and null-description row counts for each cleaning step."""
    outcome_counts = checkpoint_table(
        line_counts.groupBy(
            "stock_code",
            "unit_price",
            coalesce(drop_reason(rules), lit("kept")).alias("fate"),
            col("description").isNull().alias("nameless"),
        ).agg(count("*").alias("lines"), F.sum("copies").alias("copies"))
    )
    return _aggregate_step_counts(outcome_counts, rules).selectExpr(
        """stack(7,
            1, 'duplicates',   raw,      `unique`, 0L,                         unique_nameless,
            2, 'credit_notes', `unique`, invoiced, 0L,                         invoiced_nameless,
            3, 'quantity',     invoiced, positive, 0L,                         positive_nameless,
            4, 'price_floor',  positive, priced,   0L,                         priced_nameless,
            5, 'price_cap',    priced,   priced,   capped,                     priced_nameless,
            6, 'descriptions', priced,   priced,   priced_nameless - unfilled, unfilled,
            7, 'guests',       priced,   known,    0L,                         known_unfilled
        ) AS (step_no, step_name, rows_in, rows_out, rows_changed, null_descriptions)"""
    )
