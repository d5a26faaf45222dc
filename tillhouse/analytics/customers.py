"""Customer analytics: segment migration, cohorts, purchase gaps, revenue concentration and identity resolution."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    median,
    when,
)

from tillhouse.analytics.sales import customer_months
from tillhouse.functions.contacts import email_key, phone_key
from tillhouse.functions.dates import month_diff, quarter_start
from tillhouse.functions.money import total_amount
from tillhouse.functions.ratios import Threshold, ratio
from tillhouse.operators.checkpoints import checkpoint
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import join_skewed
from tillhouse.operators.ranking import top_per_group, with_running_totals
from tillhouse.operators.similarity import find_similar_sets
from tillhouse.warehouse import rfm

# A sketch of 2^14 registers takes 16 kB and has a standard error of 0.8%.
SKETCH_PRECISION = 14


def segment_summary(segmented_customers: DataFrame) -> DataFrame:
    """Summarize each segment's customer count, mean recency, mean frequency and monetary value."""
    segment_stats = segmented_customers.groupBy("customer_segment").agg(
        count("*").alias("customers"),
        avg("min_recency").alias("mean_recency"),
        avg("frequency").alias("mean_frequency"),
        total_amount("monetary").alias("total_monetary"),
    )
    segments = checkpoint(segment_stats, total=F.sum("total_monetary"))
    return segments.rows.withColumn(
        "monetary_share", ratio("total_monetary", lit(segments.metrics["total"]))
    )


def segment_migration(
    sales: DataFrame, customer_dim: DataFrame, baseline_date: date
) -> DataFrame:
    """Count customers by their segment as of ``baseline_date`` and their current segment.

    Customers with no purchases by that date have the string ``None`` as their ``from_segment``.
    """
    snapshots = rfm.rfm_history(sales, customer_dim, [baseline_date, None])
    is_baseline = col("refresh_date").isNotNull()
    transitions = snapshots.groupBy("customer_id").agg(
        coalesce(F.max(when(is_baseline, col("customer_segment"))), lit("None")).alias(
            "from_segment"
        ),
        F.max(when(~is_baseline, col("customer_segment"))).alias("to_segment"),
    )
    counts = transitions.groupBy("from_segment", "to_segment").agg(
        count("*").alias("customers")
    )
    return counts.withColumn(
        "share",
        ratio("customers", F.sum("customers").over(Window.partitionBy("from_segment"))),
    )


def win_back_list(sales: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Return top-quartile spenders in the least recently active half, with their most often ordered category."""
    at_risk = rfm.segment_customers(sales, customer_dim).filter(
        (col("r_score") <= 2) & (col("m_score") == 4)
    )
    targets = checkpoint(
        at_risk.select("customer_id", "customer_segment", "monetary", "last_order_date")
    )
    target_sales = sales.join(
        targets.lookup(targets.rows.select("customer_id")), "customer_id", "left_semi"
    )
    category_counts = (
        target_sales.dropna(subset="category_name")
        .groupBy("customer_id", col("category_name").alias("favorite_category"))
        .agg(count_distinct("order_id").alias("orders"))
    )
    favorites = top_per_group(
        category_counts, ["customer_id"], [desc("orders"), "favorite_category"], 1
    )
    return targets.rows.join(
        favorites.select("customer_id", "favorite_category"), "customer_id", "left"
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for each cohort, defined by the month of first purchase."""
    cohort_months = customer_months(sales).groupBy(
        col("first_month").alias("cohort_month"),
        month_diff("month", "first_month").alias("months_since"),
    )
    activity = cohort_months.agg(
        count("*").alias("active_customers"), total_amount("revenue").alias("revenue")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    # The whole cohort is active in its first month, so that month's count is the cohort size.
    return activity.withColumn(
        "cohort_size", first("active_customers").over(cohort_window)
    ).select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        ratio("active_customers", "cohort_size").alias("retention"),
        "revenue",
        F.sum("revenue").over(cohort_window).alias("cumulative_revenue"),
    )


def purchase_gaps(sales: DataFrame) -> DataFrame:
    """Compute each repeat buyer's median and longest purchase gap in days, and flag those inactive for longer.

    Sales are first deduplicated by customer and date, so the date range bounds each window partition.
    """
    purchase_dates = sales.select("customer_id", "order_date").distinct()
    previous_date = lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    gap_stats = (
        purchase_dates.withColumn("gap", datediff("order_date", previous_date))
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchase_days"),
            median("gap").alias("median_gap"),
            F.max("gap").alias("longest_gap"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    buyers = checkpoint(gap_stats, latest_sale=F.max("last_order_date"))
    return (
        buyers.rows.filter(col("purchase_days") >= 2)
        .withColumn(
            "days_silent",
            datediff(lit(buyers.metrics["latest_sale"]), "last_order_date"),
        )
        .withColumn("overdue", col("days_silent") > col("longest_gap"))
        .drop("last_order_date")
    )


def revenue_concentration(sales: DataFrame) -> DataFrame:
    """Rank all buyers by revenue, with the running total and its share of total revenue."""
    buyers = checkpoint(
        sales.groupBy("customer_id").agg(total_amount().alias("revenue")),
        total=F.sum("revenue"),
    )
    ranked = with_running_totals(
        buyers.rows, [desc("revenue"), "customer_id"], {"cumulative_revenue": "revenue"}
    )
    return ranked.withColumn(
        "cumulative_share", ratio("cumulative_revenue", lit(buyers.metrics["total"]))
    )


def identity_groups(customers: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared email addresses and phone numbers.

    Accounts sharing a contact are linked only to the one with the lowest id. This gives the same
    components as linking every pair, with just one edge per account and contact.
    """
    # Email keys contain an @ and phone keys only digits, so the two types cannot collide.
    contacts = customers.select(
        "customer_id", explode(array(email_key(), phone_key())).alias("contact")
    )
    valid_contacts = checkpoint(contacts.dropna()).rows
    shared_contacts = (
        valid_contacts.groupBy("contact")
        .agg(F.min("customer_id").alias("dst"), F.max("customer_id").alias("highest"))
        .filter(col("dst") < col("highest"))
    )
    edges = join_skewed(
        valid_contacts.withColumnRenamed("customer_id", "src"),
        shared_contacts,
        ["contact"],
    )
    vertices = customers.select(col("customer_id").alias("id")).distinct()
    return connected_components(vertices, edges).toDF(
        "customer_id", "group_id", "group_size"
    )


def segment_people(sales: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Compute RFM segments per person, treating each group from ``identity_groups`` as one customer.

    The fact table repeats an account's sales for each of its dimension rows. They are counted only once here.
    """
    groups = identity_groups(customer_dim)
    daily_sales = rfm.aggregate_daily_revenue(sales).join(
        customer_dim.groupBy("customer_id").count(), "customer_id"
    )
    adjusted_sales = daily_sales.withColumn(
        "sales_amount", col("revenue_per_order") / col("count")
    )
    group_sales = adjusted_sales.join(groups, "customer_id").withColumn(
        "customer_id", col("group_id")
    )
    people = groups.filter(col("customer_id") == col("group_id"))
    return (
        rfm.segment_customers(group_sales, people)
        .join(people, "customer_id")
        .drop("customer_id")
    )


def lookalikes(
    sales: DataFrame,
    min_similarity: Threshold = 0.5,
    min_products: int = 3,
    hashes_per_band: int = 3,
) -> DataFrame:
    """For each customer, find another whose product set has a similarity of at least ``min_similarity``."""
    matches = find_similar_sets(
        sales,
        "customer_id",
        "product_id",
        min_similarity,
        min_products,
        hashes_per_band=hashes_per_band,
    )
    return matches.toDF("customer_id", "lookalike_id", "shared_products", "similarity")


def buyer_sketches(sales: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of the buyers for each store and quarter."""
    store_quarters = sales.groupBy(
        "store_id", quarter_start("order_date").alias("quarter_start")
    )
    return store_quarters.agg(
        hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("sketch")
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per store and quarter, per store, per quarter and overall."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.cube("store_id", "quarter_start").agg(
        estimate.alias("approx_customers")
    )
