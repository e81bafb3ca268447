"""Exact quantiles of whole columns, without sorting or shuffling their values.

Spark's exact ``percentile`` collects every distinct value in one task. This module instead counts the rows
per bin of a fixed-size histogram, then iteratively refines only the bins that contain a target rank.
Prices usually converge in one pass and other columns in two to four, regardless of skew. Only the bins
around the target ranks, two per quantile, are collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tillroll.functions.numbers import sql_double

_CELL_BITS = 12
_CELLS = 2**_CELL_BITS


@dataclass(frozen=True)
class QuantileBounds:
    """The two adjacent sorted values that bracket a quantile; ``lower_tie`` is the lower value's tie-breaker."""

    lower: float
    upper: float
    share_of_step: float
    lower_tie: int

    @property
    def value(self) -> float:
        """The linearly interpolated quantile."""
        return self.clipped_at(math.inf)

    def clipped_at(self, cap: float) -> float:
        """Return the quantile after clipping all values to at most ``cap``."""
        lower = min(self.lower, cap)
        upper = min(self.upper, cap)
        return lower + (upper - lower) * self.share_of_step


@dataclass(frozen=True)
class _RankRange:
    """The rows of ``column`` with 0-based ranks ``start`` to ``end - 1``, out of ``total`` rows."""

    column: str
    low: float = -math.inf
    high: float = math.inf
    low_tie: int = 0
    high_tie: int = 0
    start: int = 0
    end: int = 0
    total: int | None = None

    @property
    def settled(self) -> bool:
        return self.low == self.high and self.low_tie == self.high_tie

    def probe(self, index: int) -> str:
        """Build the SQL CASE branch that assigns this range's rows to histogram bins, in ascending rank order."""
        value = f"double(`{self.column}`)"
        low = sql_double(self.low)
        high = sql_double(self.high)
        in_range = f"{value} >= {low} AND {value} <= {high}"
        if self.total is None:
            bin_expr = f"floor(sign({value}) * log1p(abs({value})) * {_CELLS})"
        elif self.low < self.high:
            bin_expr = f"floor(({value} - {low}) / ({high} - {low}) * {_CELLS})"
        else:
            in_range += f" AND _tie >= {self.low_tie}L AND _tie <= {self.high_tie}L"
            bin_expr = f"shiftright(_tie, {max((self.high_tie - self.low_tie).bit_length() - _CELL_BITS, 0)})"
        range_fields = f"{index} AS span, {self.start}L AS earlier, bigint({self.total or 'NULL'}) AS total"
        return f"WHEN {in_range} THEN struct({range_fields}, {bin_expr} AS cell, {value} AS value)"


def _assign_cells(df: DataFrame, ranges: list[_RankRange]) -> DataFrame:
    """Assign each row a range and bin per column, or null if none matches. A column's ranges never overlap."""
    branches: dict[str, list[str]] = {}
    for index, rank_range in enumerate(ranges):
        branches.setdefault(rank_range.column, []).append(rank_range.probe(index))
    case_exprs = ", ".join(
        f"CASE {' '.join(when_clauses)} END" for when_clauses in branches.values()
    )
    return df.selectExpr(f"inline(array({case_exprs}))", "_tie", "_weight")


def _narrow_ranges(
    df: DataFrame, ranges: list[_RankRange], levels: list[Fraction]
) -> list[_RankRange]:
    """Run one refinement pass: split each range into bins and keep those around a target rank."""
    predicates = [
        f"(total - 1) * {level.numerator} > (upto - size - 1) * {level.denominator}"
        f" AND (total - 1) * {level.numerator} < upto * {level.denominator}"
        for level in levels
    ]
    bins = (
        _assign_cells(df, ranges)
        .filter("cell IS NOT NULL")
        .groupBy("span", "earlier", "total", "cell")
        .agg(
            expr("sum(_weight) AS size"),
            expr("(min(value), max(value), min(_tie), max(_tie)) AS bounds"),
        )
        .selectExpr(
            "span",
            "size",
            "bounds",
            "earlier + sum(size) OVER (PARTITION BY span ORDER BY cell) AS upto",
            "coalesce(total, sum(size) OVER (PARTITION BY span)) AS total",
        )
        .filter(" OR ".join(predicates))
    )
    return [
        _RankRange(
            ranges[row.span].column,
            *row.bounds,
            row.upto - row.size,
            row.upto,
            row.total,
        )
        for row in bins.collect()
    ]


def _resolve_quantile(ranges: list[_RankRange], level: Fraction) -> QuantileBounds:
    target_rank = level * (ranges[0].total - 1)
    lower = next(
        rank_range
        for rank_range in ranges
        if rank_range.start <= math.floor(target_rank) < rank_range.end
    )
    upper = next(
        rank_range
        for rank_range in ranges
        if rank_range.start <= math.ceil(target_rank) < rank_range.end
    )
    return QuantileBounds(lower.low, upper.low, float(target_rank % 1), lower.low_tie)


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    levels: Sequence[float],
    *,
    weight: str | None = None,
    tie_break: str | None = None,
) -> dict[str, list[QuantileBounds]]:
    """Compute the quantiles of each numeric column at ``levels``, omitting columns without values.

    ``df`` is scanned once per pass, so materialize it first to avoid recomputing a long plan. Nulls and
    NaN are ignored. ``weight`` names a column of positive counts used as frequency weights.
    ``tie_break`` names an integer column that orders equal values.
    """
    fractions = [Fraction(level).limit_denominator(10_000) for level in levels]
    tie_break_col = (col(tie_break) if tie_break else lit(0)).cast("long")
    df = df.withColumns(
        {"_tie": tie_break_col, "_weight": col(weight) if weight else lit(1)}
    )
    converged: dict[str, list[_RankRange]] = {}
    pending = [_RankRange(column) for column in columns]
    while pending:
        ranges = _narrow_ranges(df, pending, fractions)
        pending = [rank_range for rank_range in ranges if not rank_range.settled]
        for rank_range in ranges:
            if rank_range.settled:
                converged.setdefault(rank_range.column, []).append(rank_range)
    return {
        column: [_resolve_quantile(converged[column], level) for level in fractions]
        for column in columns
        if column in converged
    }
