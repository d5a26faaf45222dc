"""Monthly unit demand forecasts per store and category, modeled as a level times a seasonal index.

Individual series are too sparse to estimate seasonality, so the index is estimated across all stores. Each
series then needs only its level, a recency-weighted mean of its deseasonalized monthly demand. Both are plain
aggregations, so all series are fitted together.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lag,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform_values,
    try_divide,
    try_element_at,
    when,
)

from tillhouse.functions.dates import month_diff, month_start
from tillhouse.functions.money import total_units
from tillhouse.operators.checkpoints import checkpoint
from tillhouse.operators.joins import join_group_summary

SERIES_KEYS = ["store_id", "category_name"]

# Exponential decay half-lives for the level and the seasonal indices. Old sales are down-weighted, never dropped.
HALF_LIFE_MONTHS = 12
SEASON_HALF_LIFE_MONTHS = 36

# Prior weight, in months of average sales, that shrinks each seasonal index toward 1.
SEASON_PRIOR = 0.02

# A series is treated as inactive during longer gaps between sales. This prevents a single sale with a
# placeholder date from extending the series back by decades.
MAX_GAP_MONTHS = 60

# Floating-point sums vary slightly with partitioning, so forecasts are rounded for reproducibility.
ROUND_DIGITS = 4


class DemandForecast(NamedTuple):
    """Forecast and actual units in ``rows``, and a ``quality`` row comparing the error with naive baselines."""

    rows: DataFrame
    quality: DataFrame


def forecast_demand(
    sales: DataFrame, cutoff: date, horizon_months: int = 3
) -> DemandForecast:
    """Forecast ``horizon_months`` from ``cutoff``, the first of a month, for every series with earlier sales."""
    if cutoff.day != 1:
        raise ValueError(f"The cutoff must be the first day of a month, not {cutoff}")
    by_month = sales.dropna(subset="category_name").groupBy(
        *SERIES_KEYS, month_start("order_date").alias("month")
    )
    monthly = checkpoint(by_month.agg(total_units().alias("units"))).rows
    history = monthly.filter(col("month") < cutoff).withColumn(
        "age", month_diff(lit(cutoff), "month")
    )

    def decay_weight(age: Column) -> Column:
        return F.pow(0.5, age / HALF_LIFE_MONTHS)

    def seasonal_index(month: Column) -> Column:
        return coalesce(try_element_at("seasons", F.month(month)), lit(1.0))

    # Months without sales have no row, so each row covers its own month and the gap until the next sale.
    age = col("age")
    next_sale_age = lag("age").over(Window.partitionBy(*SERIES_KEYS).orderBy("age"))
    covered_to = when(age - next_sale_age > MAX_GAP_MONTHS, age).otherwise(
        coalesce(next_sale_age, lit(0)) + 1
    )
    exposure = aggregate(
        sequence("covered_to", age),
        lit(0.0),
        lambda acc, months_ago: acc
        + decay_weight(months_ago)
        * seasonal_index(add_months(lit(cutoff), -months_ago)),
    )
    seasonal_indices = checkpoint(_compute_seasonal_indices(history)).rows
    series = (
        join_group_summary(
            history.withColumn("covered_to", covered_to), seasonal_indices
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            greatest(
                F.sum(decay_weight(age) * col("units")) / F.sum(exposure), lit(0.0)
            ).alias("level"),
            total_units(when(age == 1, col("units"))).alias("last_units"),
        )
    )
    forecast_months = array(
        *(add_months(lit(cutoff), step) for step in range(horizon_months))
    )
    forecasts = (
        join_group_summary(series, seasonal_indices)
        .withColumn("month", explode(forecast_months))
        .withColumn(
            "forecast_units",
            F.round(col("level") * seasonal_index(col("month")), ROUND_DIGITS),
        )
        .join(monthly, [*SERIES_KEYS, "month"], "left")
        .select(
            *SERIES_KEYS,
            "month",
            "forecast_units",
            coalesce("units", lit(0)).alias("actual_units"),
            "last_units",
        )
    )
    results = checkpoint(forecasts).rows
    predictions = {
        "forecast": col("forecast_units"),
        "last_month": col("last_units"),
        "zero": lit(0),
    }
    errors = {
        f"{name}_squared_error": F.sum((units - col("actual_units")) ** 2)
        for name, units in predictions.items()
    }
    quality = results.agg(
        count("*").alias("forecasts"),
        *(error.alias(name) for name, error in errors.items()),
    )
    return DemandForecast(results.drop("last_units"), quality)


def _compute_seasonal_indices(history: DataFrame) -> DataFrame:
    """Return one row whose ``seasons`` maps each calendar month to its mean units relative to the overall mean."""
    monthly_totals = (
        history.groupBy("month", "age")
        .agg(F.sum("units").alias("units"))
        .filter(col("units") > 0)
    )
    weight = F.pow(0.5, col("age") / SEASON_HALF_LIFE_MONTHS)
    weighted_sums = struct(
        F.sum(weight * col("units")).alias("units"), F.sum(weight).alias("weight")
    )
    calendar_months = monthly_totals.groupBy(F.month("month").alias("number")).agg(
        weighted_sums.alias("sums")
    )
    summary = calendar_months.agg(
        map_from_entries(collect_list(struct("number", "sums"))).alias("months"),
        try_divide(F.sum("sums.units"), F.sum("sums.weight")).alias("mean"),
    )

    def smoothed_index(_: Column, month_sums: Column) -> Column:
        return (month_sums["units"] / col("mean") + SEASON_PRIOR) / (
            month_sums["weight"] + SEASON_PRIOR
        )

    return summary.select(transform_values("months", smoothed_index).alias("seasons"))
