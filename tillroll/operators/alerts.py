"""Check new daily revenue against each country's historical weekly seasonality and outlier fences."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_add,
    datediff,
    element_at,
    explode,
    greatest,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tillroll.functions.dates import weekday_no
from tillroll.functions.numbers import FLOAT_TOLERANCE, snap_to_zero
from tillroll.operators import anomalies, revenue, series
from tillroll.operators.anomalies import WEEK
from tillroll.sources.outputs import OutputFolder

_COUNTRY_KEYS = ("country",)


@dataclass(frozen=True)
class AlertLimits:
    """Historical daily revenue by country, plus one row of fences and weekly seasonality per monitored country."""

    history: DataFrame
    countries: DataFrame

    @classmethod
    def open(cls, sales: DataFrame, folder: OutputFolder) -> "AlertLimits":
        """Load the stored alert thresholds, or compute them from historical sales and save them on the first run.

        Countries with equal lower and upper fences are excluded because their sales are too sparse to monitor.
        """
        if folder.has("countries"):
            return cls(folder.read("history"), folder.read("countries"))
        history = folder.write(
            "history", revenue.aggregate_by_day(sales, _COUNTRY_KEYS)
        )
        daily_revenue = series.fill_missing_days(
            history.dropna(subset=_COUNTRY_KEYS), _COUNTRY_KEYS
        )
        series_with_fences = anomalies.with_fences(
            anomalies.weekly_decomposition(daily_revenue, _COUNTRY_KEYS), _COUNTRY_KEYS
        )
        weekday_effects = [
            zeroifnull(F.max(when(weekday_no("sale_date") == weekday, col("seasonal"))))
            for weekday in range(1, WEEK + 1)
        ]
        country_limits = series_with_fences.groupBy(*_COUNTRY_KEYS).agg(
            *[
                snap_to_zero(F.max(name)).alias(name)
                for name in ("lower_fence", "upper_fence")
            ],
            array(*weekday_effects).alias("pattern"),
        )
        monitored_countries = country_limits.filter(
            col("upper_fence") - col("lower_fence") > FLOAT_TOLERANCE
        )
        return cls(history, folder.write("countries", monitored_countries))

    def breaches(self, new_daily_revenue: DataFrame) -> DataFrame:
        """Return anomalous days after the end of the history, through the last date in ``new_daily_revenue``.

        Missing days count as zero revenue. Expected revenue is the mean of the previous seven days plus the
        weekday's seasonal component.
        """
        history_end_date = self.history.agg(F.max("sale_date")).scalar()
        num_new_days = datediff(
            new_daily_revenue.agg(F.max("sale_date")).scalar(), history_end_date
        )
        date_spine = (
            self.countries.withColumns(
                {
                    "last_known": history_end_date,
                    "new_days": greatest(num_new_days, lit(0)),
                }
            )
            .withColumn("day_no", explode(sequence(lit(1 - WEEK), "new_days")))
            .withColumn("sale_date", date_add("last_known", "day_no"))
        )
        join_keys = [*_COUNTRY_KEYS, "sale_date"]
        actual_revenue = (
            self.history.unionByName(new_daily_revenue)
            .groupBy(*join_keys)
            .agg(F.sum("revenue").alias("revenue"))
        )
        trailing_window = (
            Window.partitionBy(*_COUNTRY_KEYS)
            .orderBy("sale_date")
            .rowsBetween(-WEEK, -1)
        )
        expected = avg("revenue").over(trailing_window) + element_at(
            "pattern", weekday_no("sale_date")
        )
        return (
            date_spine.join(actual_revenue, join_keys, "left")
            .fillna(0, ["revenue"])
            .withColumns(
                {
                    "expected": snap_to_zero(expected),
                    "residual": snap_to_zero(col("revenue") - expected),
                }
            )
            .filter((col("day_no") > 0) & anomalies.anomaly_type().isNotNull())
            .select(
                *join_keys, "revenue", "expected", "residual", anomalies.anomaly_type()
            )
        )
