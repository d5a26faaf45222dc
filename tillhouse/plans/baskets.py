"""Market basket analysis jobs for categories and brands in the sales fact and uploaded point-of-sale exports."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from tillhouse.analytics import baskets as analysis
from tillhouse.analytics import uploads
from tillhouse.functions.dates import quarter_start
from tillhouse.operators import itemsets, rules
from tillhouse.operators.checkpoints import checkpoint
from tillhouse.operators.maximal_itemsets import maximal_itemsets
from tillhouse.plans.workspace import Workspace
from tillhouse.warehouse import rfm

MIN_SUPPORT = 0.2
MIN_CONFIDENCE = 0.2

# Support and confidence thresholds available to analysts: 0.10, 0.15, ... 1.00.
THRESHOLD_STEPS = tuple(Decimal("0.05") * step for step in range(2, 21))


def basket_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine rules across all valid uploads. Writes the rejected uploads, the itemsets and the graph of strong rules."""
    workspace = Workspace(spark, data_dir, output_dir)
    raw_uploads = workspace.extract("basket_uploads")
    result = analysis.analyze_baskets(
        uploads.order_lines(uploads.classify_lines(raw_uploads)),
        min_support,
        min_confidence,
    )
    stored_rules = result.store(
        workspace.output, rejected_uploads=uploads.rejected_uploads(raw_uploads)
    )
    return stored_rules.select(
        *rules.RULE_COLUMNS, rules.is_strong().alias("is_strong")
    )


def basket_upload_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the required columns of each upload, report its line counts and quarantine invalid lines."""
    workspace = Workspace(spark, data_dir, output_dir)
    lines = uploads.classify_lines(workspace.extract("basket_uploads"))
    workspace.output.replace(
        "quarantined_upload_lines", uploads.quarantined_lines(lines)
    )
    return uploads.validation_report(lines)


def basket_upload_preview(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the first records of each upload, parsed into fields."""
    return uploads.preview_uploads(
        Workspace(spark, data_dir).extract("basket_uploads"), limit
    )


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct categories bought in each order."""
    return Workspace(spark, data_dir).baskets()


def basket_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode baskets by category. Writes the vocabulary and a matrix with one column per category."""
    workspace = Workspace(spark, data_dir, output_dir)
    baskets_df = checkpoint(workspace.baskets()).rows
    categories = itemsets.vocabulary(baskets_df)
    vocabulary_df = spark.range(0, 1, 1, 1).select(
        posexplode(itemsets.string_array_literal(categories)).alias(
            "index", "category_name"
        )
    )
    first_part, *remaining_parts = itemsets.one_hot_matrix(baskets_df, categories)
    workspace.output.replace_all(
        {
            "basket_vocabulary": vocabulary_df.select(
                (col("index") + 1).alias("position"), "category_name"
            ),
            "basket_matrix": first_part,
            **{
                f"basket_matrix_{number}": part
                for number, part in enumerate(remaining_parts, 2)
            },
        }
    )
    return itemsets.one_hot_flags(baskets_df, categories)


def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Find all category itemsets that occur in at least ``min_support`` of all orders."""
    return itemsets.frequent_itemsets(
        Workspace(spark, data_dir).baskets(), min_support
    ).drop("baskets")


def sampled_frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    sample_size: int = 20_000,
) -> DataFrame:
    """Quickly estimate the frequent category itemsets from a random sample of complete baskets."""
    workspace = Workspace(spark, data_dir)
    # This count comes from Parquet footer metadata, so no data is scanned.
    order_count_hint = (
        workspace.sales if workspace.is_warehouse else workspace.tables.orders
    ).count()
    sample = analysis.sample_baskets(workspace.sales, sample_size, order_count_hint)
    itemsets_df = itemsets.frequent_itemsets(sample, min_support)
    return itemsets_df.select(
        "items",
        col("support").alias("approx_support"),
        col("baskets").alias("sample_baskets"),
    )


def association_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine category association rules from the sales fact, with support, confidence and lift."""
    result = analysis.mine_baskets(
        Workspace(spark, data_dir).baskets(), min_support, min_confidence
    )
    return rules.select_rule_metrics(result.rules)


def strong_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the category rules with lift above 1, whose sides co-occur more often than expected by chance."""
    result = analysis.mine_baskets(
        Workspace(spark, data_dir).baskets(), min_support, min_confidence
    )
    return rules.select_rule_metrics(rules.strong_rules(result.rules))


def rule_text(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Format each category rule as a human-readable, one-line description."""
    result = analysis.mine_baskets(
        Workspace(spark, data_dir).baskets(), min_support, min_confidence
    )
    return rules.describe_rules(result.rules)


def rule_graph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Write the graph of strong category rules and return its edges."""
    workspace = Workspace(spark, data_dir, output_dir)
    graph = analysis.mine_baskets(
        workspace.baskets(), min_support, min_confidence
    ).graph
    workspace.output.replace_all(
        {"rule_vertices": graph.vertices, "rule_edges": graph.edges}
    )
    return workspace.output.read("rule_edges", graph.edges.schema)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the itemsets and rules for each available pair of support and confidence thresholds, to guide tuning."""
    min_threshold = THRESHOLD_STEPS[0]
    result = analysis.mine_baskets(
        Workspace(spark, data_dir).baskets(), min_threshold, min_threshold
    )
    return rules.sweep_thresholds(
        result.itemsets, result.rules, THRESHOLD_STEPS, THRESHOLD_STEPS
    )


def rules_by_store(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine category rules separately for each store."""
    store_baskets = Workspace(spark, data_dir).baskets(by=["store_id"])
    store_rules = analysis.rules_by_group(
        store_baskets, "store_id", min_support, min_confidence
    )
    return store_rules.select("store_id", *rules.RULE_COLUMNS, "baskets")


def store_rule_significance(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Compute significance measures for each store's rules, to distinguish real associations from small-sample noise."""
    store_baskets = Workspace(spark, data_dir).baskets(by=["store_id"])
    store_rules = analysis.rules_by_group(
        store_baskets, "store_id", min_support, min_confidence
    )
    measures = ("lift", "leverage", "conviction", "chi_square")
    return rules.with_significance(store_rules).select(
        "store_id", "antecedents", "consequents", "baskets", *measures
    )


def rules_by_segment(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine category rules separately for each customer segment."""
    workspace = Workspace(spark, data_dir)
    segmented = rfm.segment_customers(workspace.sales, workspace.dims.customer_dim)
    segments = checkpoint(segmented.select("customer_id", "customer_segment"))
    segment_baskets = workspace.baskets(
        workspace.sales.join(segments.lookup(), "customer_id"), by=["customer_segment"]
    )
    segment_rules = analysis.rules_by_group(
        segment_baskets, "customer_segment", min_support, min_confidence
    )
    return rules.select_rule_metrics(segment_rules, by=["customer_segment"])


def rule_trend_by_quarter(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Compute quarterly metrics for the category rules mined from all sales."""
    workspace = Workspace(spark, data_dir)
    overall_rules = analysis.mine_baskets(
        workspace.baskets(), min_support, min_confidence
    ).rules
    sales_with_quarter = workspace.sales.withColumn(
        "quarter_start", quarter_start("order_date")
    )
    trend = analysis.rule_trend(
        workspace.baskets(sales_with_quarter, by=["quarter_start"]),
        "quarter_start",
        overall_rules,
    )
    return trend.select("quarter_start", *rules.RULE_COLUMNS, "baskets")


def itemset_revenue(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Compute the revenue of each frequent category itemset, to identify bundles worth promoting."""
    return analysis.itemset_revenue(Workspace(spark, data_dir).sales, min_support)


def maximal_brand_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = 0.005, min_count: int = 3
) -> DataFrame:
    """Find the maximal frequent itemsets of brands bought together."""
    workspace = Workspace(spark, data_dir)
    known_brands = itemsets.collect_bitmask_items(workspace.tables.brands, "brand_name")
    brand_baskets = itemsets.collect_baskets(
        workspace.sales_detail, item="brand_name", known_items=known_brands
    )
    return maximal_itemsets(brand_baskets, min_support, min_count)


def cross_sell_suggestions(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Apply the strong rules to each order to suggest additional categories."""
    suggestions = analysis.cross_sell_suggestions(
        Workspace(spark, data_dir).baskets(), min_support, min_confidence
    )
    return suggestions.withColumnRenamed("item", "category_name")
