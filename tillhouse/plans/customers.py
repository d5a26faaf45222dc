"""Customer segmentation and behaviour analysis jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tillhouse.analytics import customers
from tillhouse.functions.dates import quarter_starts
from tillhouse.operators.sequences import mine_frequent_sequences
from tillhouse.plans.workspace import Workspace
from tillhouse.warehouse import rfm

SEGMENT_COLUMNS = (
    "customer_id",
    *rfm.MEASURE_COLUMNS,
    *rfm.SCORE_COLUMNS,
    "customer_segment",
)


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the customer count and monetary value of each RFM segment."""
    workspace = Workspace(spark, data_dir)
    return customers.segment_summary(
        rfm.segment_customers(workspace.sales, workspace.dims.customer_dim)
    )


def rfm_quarterly_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: date = date(2021, 4, 1),
    last: date = date(2025, 1, 1),
) -> DataFrame:
    """Backfill RFM segments for each quarter start from ``first`` to ``last``, preserving other partitions."""
    workspace = Workspace(spark, data_dir, output_dir)
    refresh_dates = quarter_starts(first, last)
    history = rfm.rfm_history(
        workspace.sales, workspace.dims.customer_dim, refresh_dates
    )
    return workspace.output.store_partitions(
        "rfm_history",
        history.select("refresh_date", *SEGMENT_COLUMNS),
        "refresh_date",
        refresh_dates,
    )


def rfm_segment_migration(
    spark: SparkSession, data_dir: str, since: date = date(2024, 10, 1)
) -> DataFrame:
    """Count customer transitions between RFM segments since an earlier refresh date."""
    workspace = Workspace(spark, data_dir)
    return customers.segment_migration(
        workspace.sales, workspace.dims.customer_dim, since
    )


def rfm_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores and segments independently for each store."""
    workspace = Workspace(spark, data_dir)
    segments = rfm.segment_customers(
        workspace.sales, workspace.dims.customer_dim, by=["store_id"]
    )
    return segments.select("store_id", *SEGMENT_COLUMNS)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quartile boundaries, so that equal values get equal scores."""
    workspace = Workspace(spark, data_dir)
    totals = rfm.aggregate_customer_totals(rfm.aggregate_daily_revenue(workspace.sales))
    scores = rfm.with_approximate_scores(
        rfm.rfm_measures(totals, workspace.dims.customer_dim)
    )
    return scores.select("customer_id", *rfm.MEASURE_COLUMNS, *rfm.SCORE_COLUMNS)


def win_back_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List churned or at-risk high-value customers with their most frequently ordered category."""
    workspace = Workspace(spark, data_dir)
    return customers.win_back_list(workspace.sales, workspace.dims.customer_dim)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for each monthly acquisition cohort."""
    return customers.cohort_retention(Workspace(spark, data_dir).sales)


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days between purchases for each repeat customer and flag those who are overdue."""
    return customers.purchase_gaps(Workspace(spark, data_dir).sales)


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by revenue, with cumulative totals to measure revenue concentration."""
    return customers.revenue_concentration(Workspace(spark, data_dir).sales)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve likely duplicate accounts into identity groups based on shared contact details."""
    return customers.identity_groups(
        Workspace(spark, data_dir).extract("sales_customers")
    )


def rfm_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM segments per identity group, so duplicate accounts do not understate frequency and spend."""
    workspace = Workspace(spark, data_dir)
    segments = customers.segment_people(workspace.sales, workspace.dims.customer_dim)
    return segments.select(
        "group_id",
        "group_size",
        *rfm.MEASURE_COLUMNS,
        *rfm.SCORE_COLUMNS,
        "customer_segment"
    )


def lookalike_customers(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = 0.5,
    min_products: int = 3,
    hashes_per_band: int = 3,
) -> DataFrame:
    """Match each customer to another with a similar set of purchased products."""
    return customers.lookalikes(
        Workspace(spark, data_dir).sales, min_similarity, min_products, hashes_per_band
    )


def category_purchase_sequences(
    spark: SparkSession, data_dir: str, min_support: float = 0.2, max_length: int = 4
) -> DataFrame:
    """Mine frequent sequences of two or more categories from customer purchase histories."""
    sales = Workspace(spark, data_dir).sales
    sequences = mine_frequent_sequences(
        sales, "customer_id", "order_date", "category_name", min_support, max_length
    )
    return sequences.filter(size("sequence") >= 2).toDF(
        "categories", "customers", "support"
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a customer sketch per store and quarter, then estimate distinct customer counts from the sketches."""
    workspace = Workspace(spark, data_dir, output_dir)
    sketches = workspace.output.store(
        "buyer_sketches", customers.buyer_sketches(workspace.sales)
    )
    return customers.active_customers(sketches)
