"""Customer segmentation by recency, frequency and monetary value (RFM).

Recency counts month boundaries back from the latest sale rather than from today, so rebuilds on the same
data are deterministic. Frequency counts a customer's purchase days, not their orders. When ``by`` is given,
measures and scores are computed independently for each group.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, percentile_approx

from tillhouse.functions.dates import month_diff
from tillhouse.functions.money import TOTAL_TYPE
from tillhouse.functions.segments import rfm_code, rfm_segment
from tillhouse.operators.checkpoints import checkpoint
from tillhouse.operators.joins import join_group_summary
from tillhouse.operators.ranking import score_by_cut_points, with_ntiles

NUM_QUARTILES = 4

MEASURE_COLUMNS = ("min_recency", "frequency", "monetary")
SCORE_COLUMNS = ("r_score", "f_score", "m_score")
RFM_COLUMNS = (
    "customer_id",
    *MEASURE_COLUMNS,
    *SCORE_COLUMNS,
    "rfm_score",
    "customer_segment",
)


def aggregate_daily_revenue(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum sales into ``revenue_per_order`` by customer and date, bounding a customer's rows by the number of days."""
    return sales.groupBy(*by, "customer_id", "order_date").agg(
        F.sum("sales_amount").alias("revenue_per_order")
    )


def with_anchor_date(
    df: DataFrame,
    date_column: str = "order_date",
    by: Sequence[str] = (),
    as_of: date | None = None,
) -> DataFrame:
    """Add ``anchor_date``, the reference date for recency: ``as_of`` if given, else the latest ``date_column``."""
    if as_of is not None:
        return df.withColumn("anchor_date", lit(as_of))
    return join_group_summary(
        df, df.groupBy(*by).agg(F.max(date_column).alias("anchor_date")), by
    )


def customer_days(sales: DataFrame, as_of: date | None = None) -> DataFrame:
    """Build the warehouse's customer-day table: ``aggregate_daily_revenue`` plus the ``recency`` of each day."""
    daily_revenue = aggregate_daily_revenue(sales)
    if as_of is None:
        daily_revenue = checkpoint(daily_revenue).rows
    recency = month_diff("anchor_date", "order_date").alias("recency")
    return with_anchor_date(daily_revenue, as_of=as_of).select(
        "customer_id", "order_date", recency, "revenue_per_order"
    )


def get_known_customer_days(
    daily_revenue: DataFrame, customer_dim: DataFrame
) -> DataFrame:
    """Return the customer-day rows used for RFM, once per matching row in the customer dimension."""
    return daily_revenue.join(customer_dim.select("customer_id"), "customer_id")


def aggregate_customer_totals(
    daily_revenue: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``last_order_date``, ``purchase_days`` and ``revenue`` for each customer."""
    return daily_revenue.groupBy(*by, "customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        count("*").alias("purchase_days"),
        F.sum("revenue_per_order").alias("revenue"),
    )


def get_totals_merge_exprs() -> dict[str, Column]:
    """Return the aggregate expressions that merge ``aggregate_customer_totals`` results over disjoint dates."""
    return {
        "last_order_date": F.max("last_order_date"),
        "purchase_days": F.sum("purchase_days"),
        "revenue": F.sum("revenue"),
    }


def rfm_measures(
    totals: DataFrame,
    customer_dim: DataFrame,
    by: Sequence[str] = (),
    as_of: date | None = None,
) -> DataFrame:
    """Compute ``last_order_date`` and the three RFM measures for customers present in the dimension.

    This is equivalent to aggregating ``get_known_customer_days``. Multiplying by each customer's dimension
    row count gives the same result while joining one row per customer instead of one per day.
    """
    dim_counts = customer_dim.groupBy("customer_id").agg(count("*").alias("listings"))
    totals_checkpoint = checkpoint(
        totals.join(dim_counts, "customer_id", "left"),
        latest_sale=F.max("last_order_date"),
    )
    if as_of is None and not by:
        as_of = totals_checkpoint.metrics["latest_sale"]
    return (
        with_anchor_date(totals_checkpoint.rows, "last_order_date", by, as_of)
        .filter(col("listings").isNotNull())
        .select(
            *by,
            "customer_id",
            "last_order_date",
            month_diff("anchor_date", "last_order_date").alias("min_recency"),
            (col("purchase_days") * col("listings")).alias("frequency"),
            (col("revenue") * col("listings")).cast(TOTAL_TYPE).alias("monetary"),
        )
    )


def _get_ranking_exprs() -> dict[str, Column]:
    """Return the ranking expression for each score, where higher values are better."""
    return {
        "r_score": -col("min_recency"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }


def with_scores(measures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add equal-count quartile scores, the ``rfm_score`` and the ``customer_segment``.

    Tied values can fall into different quartiles. To keep results deterministic, the lower customer id
    gets the lower score.
    """
    scored_df = with_ntiles(
        measures, _get_ranking_exprs(), "customer_id", by, NUM_QUARTILES
    )
    return scored_df.withColumns(
        {"rfm_score": rfm_code(), "customer_segment": rfm_segment()}
    )


def with_approximate_scores(measures: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Add scores from approximate quartile cut points. This avoids a sort and gives tied values the same score.

    Each cut point has a relative rank error of at most ``1 / accuracy``.
    """
    ranking_exprs = {
        name: coalesce(expr.cast("double"), lit(float("-inf")))
        for name, expr in _get_ranking_exprs().items()
    }
    quantiles = [quartile / NUM_QUARTILES for quartile in range(1, NUM_QUARTILES)]
    cut_points = measures.agg(
        *(
            percentile_approx(ranking_exprs[name], quantiles, accuracy).alias(name)
            for name in ranking_exprs
        )
    )
    return join_group_summary(measures, cut_points).withColumns(
        {
            name: score_by_cut_points(expr, col(name), NUM_QUARTILES)
            for name, expr in ranking_exprs.items()
        }
    )


def segment_customers(
    sales: DataFrame, customer_dim: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute customer RFM measures, scores and segments directly from the sales fact."""
    return with_scores(
        rfm_measures(
            aggregate_customer_totals(aggregate_daily_revenue(sales, by), by),
            customer_dim,
            by,
        ),
        by,
    )


def rfm_fact(
    daily_revenue: DataFrame, customer_dim: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Build the warehouse's RFM table from its customer-day table."""
    return with_scores(
        rfm_measures(
            aggregate_customer_totals(daily_revenue), customer_dim, as_of=as_of
        )
    ).select(*RFM_COLUMNS)


def rfm_history(
    sales: DataFrame, customer_dim: DataFrame, refresh_dates: Sequence[date | None]
) -> DataFrame:
    """Segment customers for each ``refresh_date`` using the sales dated before it. None includes all sales.

    Sales are scanned once. Daily revenue is aggregated under the first refresh that includes it, and only
    those totals are replicated to later refreshes.
    """
    cutoffs = sorted(set(refresh_dates) - {None})
    schedule = lit([*cutoffs, None] if None in refresh_dates else cutoffs).cast(
        "array<date>"
    )
    period_index = sum(
        ((col("order_date") >= cutoff).cast("int") for cutoff in cutoffs), lit(0)
    )
    period_totals = aggregate_customer_totals(
        aggregate_daily_revenue(sales).withColumn("period", period_index), by=["period"]
    )
    later_refreshes = F.slice(schedule, col("period") + 1, len(refresh_dates))
    cumulative_totals = (
        period_totals.withColumn("refresh_date", explode(later_refreshes))
        .groupBy("refresh_date", "customer_id")
        .agg(*(expr.alias(name) for name, expr in get_totals_merge_exprs().items()))
    )
    return with_scores(
        rfm_measures(cumulative_totals, customer_dim, ["refresh_date"]),
        ["refresh_date"],
    )
