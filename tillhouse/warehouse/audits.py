"""Data quality audits for the sales fact: dropped lines, join fan-out, inconsistent discounts and late data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    get,
    greatest,
    lit,
    posexplode,
    to_date,
    when,
)

from tillhouse.functions.dates import is_late_arriving, month_start, quarter_start
from tillhouse.functions.money import sales_amount, total_amount, total_units
from tillhouse.operators.checkpoints import checkpoint
from tillhouse.operators.joins import join_skewed, union_all
from tillhouse.operators.ranking import top_per_group
from tillhouse.sources.retail import RetailTables
from tillhouse.warehouse import folded, star

# Reasons an order line is excluded from the sales fact, in the order the checks are applied.
ORDER_REJECT_REASONS = ("no_order", "no_date", "no_customer", "no_store")
PRODUCT_REJECT_REASONS = ("no_product", "no_brand", "no_category")

# The tables that order lines are joined to, mapped to their join keys.
JOINED_TABLES = {
    "sales_orders": "order_id",
    "sales_customers": "customer_id",
    "sales_stores": "store_id",
    "production_products": "product_id",
    "production_brands": "brand_id",
    "production_categories": "category_id",
}


def get_rejected_lines(tables: RetailTables) -> DataFrame:
    """Return lines excluded from the fact, with their ``lost_amount`` and the first check no candidate row passes."""
    orders = _flag_matched_keys(
        _flag_matched_keys(tables.orders, tables.stores, "store_id"),
        tables.customers,
        "customer_id",
    )
    order_checks = ["order_date", "known_customer_id", "known_store_id"]
    order_checks_passed = orders.groupBy("order_id").agg(
        _count_checks_passed(order_checks).alias("order_checks")
    )

    products = _flag_matched_keys(
        _flag_matched_keys(tables.products, tables.brands, "brand_id"),
        tables.categories,
        "category_id",
    )
    product_checks = ["known_brand_id", "known_category_id"]
    product_checks_passed = products.groupBy("product_id").agg(
        _count_checks_passed(product_checks).alias("product_checks")
    )

    lines = join_skewed(tables.order_items, order_checks_passed, ["order_id"], "left")
    lines = join_skewed(lines, product_checks_passed, ["product_id"], "left")
    reason = coalesce(
        get(lit(list(ORDER_REJECT_REASONS)), coalesce("order_checks", lit(0))),
        get(lit(list(PRODUCT_REJECT_REASONS)), coalesce("product_checks", lit(0))),
    )
    return lines.filter(reason.isNotNull()).select(
        "order_id",
        "line_no",
        "product_id",
        reason.alias("reason"),
        sales_amount().alias("lost_amount"),
    )


def _flag_matched_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    known_keys = lookup_df.select(key).distinct().withColumn(f"known_{key}", lit(True))
    return join_skewed(df, known_keys, [key], "left")


def _count_checks_passed(required_columns: list[str]) -> Column:
    """Return an aggregate for the maximum number of checks any row passes before its first failure.

    The first check is that the row exists, followed by a not-null check for each required column.
    """
    failure_indexes = (
        when(col(column).isNull(), index)
        for index, column in enumerate(required_columns, 1)
    )
    return F.max(coalesce(*failure_indexes, lit(len(required_columns) + 1)))


def find_duplicate_keys(
    tables: RetailTables, partitions: int | None = None
) -> DataFrame:
    """Return duplicate keys with their row count (``copies``), distinct ``variants`` and affected ``sale_rows``."""
    sources = tables.by_name()

    def count_duplicates(table_no: int, name: str) -> DataFrame:
        variants = sources[name].groupBy(*sources[name].columns).count()
        grouped_by_id = variants.groupBy(col(JOINED_TABLES[name]).alias("id"))
        counts = grouped_by_id.agg(
            F.sum("count").alias("copies"), count("*").alias("variants")
        )
        return counts.filter(col("copies") > 1).withColumn("table_no", lit(table_no))

    join_keys = ["table_no", "id"]
    duplicates = checkpoint(
        union_all(
            count_duplicates(table_no, name)
            for table_no, name in enumerate(JOINED_TABLES)
        )
    )
    sales = folded.sales_detail(tables, partitions)
    key_references = sales.select(
        posexplode(array(*JOINED_TABLES.values())).alias(*join_keys), "copies"
    )
    if duplicates.is_small:
        key_references = key_references.join(
            duplicates.lookup(), join_keys, "left_semi"
        )
    affected_counts = key_references.groupBy(*join_keys).agg(
        F.sum("copies").alias("sale_rows")
    )
    return duplicates.rows.join(affected_counts, join_keys, "left").select(
        get(lit(list(JOINED_TABLES)), "table_no").alias("table_name"),
        "id",
        "copies",
        "variants",
        coalesce("sale_rows", lit(0)).alias("sale_rows"),
    )


def reconcile_revenue(tables: RetailTables) -> DataFrame:
    """Reconcile revenue by ``recorded_at`` month: source amount - dropped + duplicated = fact amount.

    The fact is not built. Each line's fan-out is its number of order matches times its number of product matches.
    """
    valid_orders = folded.get_valid_orders(
        tables.orders, tables.customers.select("customer_id"), tables.stores
    )
    order_matches = valid_orders.groupBy("order_id").agg(
        F.sum("copies").alias("order_matches")
    )
    catalog = star.build_product_catalog(
        tables.products, tables.brands, tables.categories
    )
    product_matches = catalog.groupBy("product_id").agg(
        count("*").alias("product_matches")
    )
    lines = join_skewed(tables.order_items, order_matches, ["order_id"], "left")
    lines = join_skewed(lines, product_matches, ["product_id"], "left")

    match_count = coalesce(col("order_matches") * col("product_matches"), lit(0))
    totals_by_fanout = lines.groupBy(
        month_start(to_date("recorded_at")).alias("month"), match_count.alias("sales")
    ).agg(count("*").alias("lines"), F.sum(sales_amount()).alias("amount"))
    fanout, amount = col("sales"), col("amount")
    return totals_by_fanout.groupBy("month").agg(
        total_units("lines").alias("source_lines"),
        total_amount(amount).alias("source_amount"),
        total_amount(when(fanout == 0, amount)).alias("dropped_amount"),
        total_amount(when(fanout > 1, (fanout - 1) * amount)).alias("repeated_amount"),
        total_units(fanout * col("lines")).alias("fact_rows"),
        total_amount(fanout * amount).alias("fact_amount"),
    )


def audit_discount_units(sales: DataFrame) -> DataFrame:
    """Profile each store's discounts and compare its revenue when they are treated as percentages or fractions."""
    discount = col("discount")
    totals_by_discount = sales.groupBy("store_id", "discount").agg(
        F.sum(folded.fact_rows(sales)).alias("rows"),
        F.sum(col("quantity") * col("list_price")).alias("gross"),
    )

    def count_rows_where(condition: Column) -> Column:
        return total_units(when(condition, col("rows")))

    def sum_revenue(discount_unit: str) -> Column:
        return total_amount(sales_amount(lit(1), "gross", discount, discount_unit))

    return totals_by_discount.groupBy("store_id").agg(
        total_units("rows").alias("sale_rows"),
        count_rows_where((discount > 0) & (discount < 1)).alias("fraction_rows"),
        count_rows_where(discount.between(1, 100)).alias("percent_rows"),
        count_rows_where(discount.isNull() | ~discount.between(0, 100)).alias(
            "invalid_rows"
        ),
        sum_revenue("percent").alias("revenue_as_percent"),
        sum_revenue("fraction").alias("revenue_as_fraction"),
    )


def compute_quarterly_restatement(sales_detail: DataFrame) -> DataFrame:
    """Split revenue per store and quarter into what the quarterly refresh reported and what arrived late."""
    is_late = is_late_arriving(
        "order_date", greatest("line_recorded_at", "order_recorded_at")
    )
    late_order = when(is_late, col("order_id")).alias("late_order")
    # On-time sales aggregate into one row per store and quarter, while each late order gets its own row.
    subtotals = sales_detail.groupBy(
        "store_id", quarter_start("order_date").alias("quarter_start"), late_order
    ).agg(F.sum("sales_amount").alias("amount"))
    return subtotals.groupBy("store_id", "quarter_start").agg(
        total_amount(when(col("late_order").isNull(), col("amount"))).alias(
            "reported_revenue"
        ),
        total_amount(when(col("late_order").isNotNull(), col("amount"))).alias(
            "late_revenue"
        ),
        total_amount("amount").alias("final_revenue"),
        count("late_order").alias("late_orders"),
    )


def deduplicate_tables(tables: RetailTables) -> RetailTables:
    """Deduplicate the source tables so that a fact built from them counts each order line once.

    Order lines are deduplicated on all columns. Other tables keep one row per id, chosen only from rows
    that can produce a sale, so no sale is lost. Orders keep the latest recorded row, which corrects the
    earlier ones. Remaining ties are broken by sorting on the other columns in ascending order, nulls last.
    """

    def deduplicate_by_id(df: DataFrame, *priority_order: Column) -> DataFrame:
        key, *other_columns = df.columns
        sort_order = [
            *priority_order,
            *(col(column).asc_nulls_last() for column in other_columns),
        ]
        # Checkpoint so that downstream joins get their own shuffle, which allows skewed keys to be split.
        return checkpoint(top_per_group(df, [key], sort_order, 1).drop("position")).rows

    def filter_by_foreign_keys(df: DataFrame, **lookups: DataFrame) -> DataFrame:
        for key, lookup_df in lookups.items():
            df = df.join(lookup_df, key, "left_semi").select(*df.columns)
        return df

    valid_orders = filter_by_foreign_keys(
        tables.orders.dropna(subset="order_date"),
        store_id=tables.stores,
        customer_id=tables.customers,
    )
    return RetailTables(
        orders=deduplicate_by_id(valid_orders, desc("recorded_at")),
        order_items=tables.order_items.distinct(),
        customers=deduplicate_by_id(tables.customers),
        stores=deduplicate_by_id(tables.stores),
        products=deduplicate_by_id(
            filter_by_foreign_keys(
                tables.products, brand_id=tables.brands, category_id=tables.categories
            )
        ),
        brands=deduplicate_by_id(tables.brands),
        categories=deduplicate_by_id(tables.categories),
    )
