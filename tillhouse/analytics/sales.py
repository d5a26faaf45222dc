"""Reports on the sales fact table. Null amounts count as 0, and null names form their own group.

All windows run over aggregates, whose row count is bounded by the number of dates, stores and products.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    quarter,
    rank,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
    year,
)

from tillhouse.functions.dates import month_start, quarter_start
from tillhouse.functions.money import TOTAL_TYPE, total_amount, total_units
from tillhouse.functions.ratios import ratio
from tillhouse.operators.checkpoints import checkpoint
from tillhouse.operators.ranking import top_per_group

CUBE_DIMENSIONS = ("year", "store_id", "category_name")


def sales_cube(sales: DataFrame) -> DataFrame:
    """Compute revenue, units and exact distinct orders and customers for every subset of year, store and category.

    ``rolled_up`` is the grouping id: a bitmask that adds 4, 2 and 1 respectively when those are rolled up.

    ``cube`` with two distinct counts would expand each sale to 24 rows and shuffle each order and customer
    id once per grouping set. Instead, sums are rolled up from the finest grain. For distinct counts, each
    id's finest-grain cells are collected into an array, bounded by the number of cells. Ids with identical
    arrays, as is the case for most orders, are then grouped and rolled up within a single row, so no task
    has to hold a table of ids by cell.
    """
    order_cells = sales.withColumn("year", year("order_date")).groupBy(
        "order_id", "customer_id", *CUBE_DIMENSIONS
    )
    totals = checkpoint(
        order_cells.agg(
            total_amount().alias("sales_amount"), total_units().alias("quantity")
        )
    ).rows
    cell_keys = ["rolled_up", *CUBE_DIMENSIONS]

    def build_partial_counts(id_col: str, count_col: str) -> DataFrame:
        cells = sort_array(collect_set(struct(*CUBE_DIMENSIONS))).alias("cells")
        cell_set_counts = (
            totals.groupBy(id_col)
            .agg(cells)
            .groupBy("cells")
            .agg(count("*").alias(count_col))
        )
        rolled_up_cells = array(*map(_sorted_cells, range(2 ** len(CUBE_DIMENSIONS))))
        by_grouping = cell_set_counts.select(
            count_col, posexplode(rolled_up_cells).alias("rolled_up", "cells")
        )
        # Deduplicate by comparing adjacent elements, because array_distinct takes quadratic time on structs.
        distinct_cells = F.filter(
            "cells", lambda value, index: ~value.eqNullSafe(get("cells", index - 1))
        )
        return by_grouping.select(count_col, "rolled_up", inline(distinct_cells))

    base_sums = totals.groupBy(*CUBE_DIMENSIONS).agg(
        total_amount().alias("revenue"), total_units().alias("units")
    )
    partial_aggs = _expand_grouping_sets(base_sums)
    for id_col, count_col in (("order_id", "orders"), ("customer_id", "customers")):
        partial_aggs = partial_aggs.unionByName(
            build_partial_counts(id_col, count_col), allowMissingColumns=True
        )
    count_exprs = (
        total_units(name).alias(name) for name in ("units", "orders", "customers")
    )
    return partial_aggs.groupBy(*cell_keys).agg(
        total_amount("revenue").alias("revenue"), *count_exprs
    )


def _sorted_cells(rolled_up: int) -> Column:
    """Null out the rolled-up dimensions in ``cells`` and sort the array so duplicates are adjacent."""
    excluded = {
        name
        for bit, name in enumerate(reversed(CUBE_DIMENSIONS))
        if rolled_up >> bit & 1
    }

    def roll_up_cell(cell: Column) -> Column:
        return struct(
            *(
                when(lit(name not in excluded), cell[name]).alias(name)
                for name in CUBE_DIMENSIONS
            )
        )

    return sort_array(transform("cells", roll_up_cell))


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    grouping_ids = explode(sequence(lit(0), lit(2 ** len(CUBE_DIMENSIONS) - 1)))
    masked_dims = {
        name: when(bit_get("rolled_up", lit(bit)) == 0, col(name))
        for bit, name in enumerate(reversed(CUBE_DIMENSIONS))
    }
    return df.withColumn("rolled_up", grouping_ids).withColumns(masked_dims)


def customer_months(sales: DataFrame) -> DataFrame:
    """Aggregate ``revenue`` per customer and ``month``, adding the first purchase month as ``first_month``."""
    months = sales.groupBy("customer_id", month_start("order_date").alias("month"))
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    return months.agg(total_amount().alias("revenue")).withColumn(
        "first_month", first_month
    )


def monthly_kpis(sales: DataFrame) -> DataFrame:
    """Compute monthly revenue, orders, customers, average order value, and new-customer count and revenue."""
    # An order recorded under several customers is counted once, for the lowest customer id.
    orders = sales.groupBy(
        "order_id", month_start("order_date").alias("month"), "customer_id"
    )
    is_counted = (
        row_number().over(
            Window.partitionBy("order_id", "month").orderBy("customer_id")
        )
        == 1
    )
    is_new = col("month") == F.min("month").over(Window.partitionBy("customer_id"))
    customer_totals = (
        orders.agg(total_amount().alias("sales_amount"))
        .withColumn("is_counted", is_counted)
        .groupBy("customer_id", "month")
        .agg(total_amount().alias("revenue"), count_if("is_counted").alias("orders"))
        .withColumn("is_new", is_new)
    )
    monthly_totals = customer_totals.groupBy("month").agg(
        total_amount("revenue").alias("revenue"),
        F.sum("orders").alias("orders"),
        count("*").alias("customers"),
        count_if("is_new").alias("new_customers"),
        total_amount(when(col("is_new"), col("revenue"))).alias("new_customer_revenue"),
    )
    return monthly_totals.select(
        "month",
        "revenue",
        "orders",
        "customers",
        ratio("revenue", "orders").alias("average_order_value"),
        "new_customers",
        "new_customer_revenue",
    )


def store_growth(sales: DataFrame) -> DataFrame:
    """Rank stores by quarterly revenue and compare it with the previous quarter and the same quarter a year ago."""
    store_quarters = sales.groupBy(
        "store_id", quarter_start("order_date").alias("quarter_start")
    )
    quarter_window = Window.partitionBy("store_id").orderBy(
        year("quarter_start") * 4 + quarter("quarter_start")
    )

    def get_prior_revenue(quarters_ago: int) -> Column:
        # A range frame selects the exact calendar quarter; lag would skip quarters with no sales.
        return F.max("revenue").over(
            quarter_window.rangeBetween(-quarters_ago, -quarters_ago)
        )

    return (
        store_quarters.agg(total_amount().alias("revenue"))
        .withColumns(
            {
                "previous_revenue": get_prior_revenue(1),
                "year_ago_revenue": get_prior_revenue(4),
            }
        )
        .withColumn(
            "yearly_growth",
            ratio(col("revenue") - col("year_ago_revenue"), "year_ago_revenue"),
        )
        .withColumn(
            "store_rank",
            rank().over(Window.partitionBy("quarter_start").orderBy(desc("revenue"))),
        )
    )


def store_rolling_revenue(sales: DataFrame) -> DataFrame:
    """Compute each store's daily revenue, with rolling 28-calendar-day and year-to-date totals."""
    epoch_day = unix_date("order_date")
    rolling_window = (
        Window.partitionBy("store_id").orderBy(epoch_day).rangeBetween(-27, 0)
    )
    ytd_window = Window.partitionBy("store_id", year("order_date")).orderBy(epoch_day)
    return (
        sales.groupBy("store_id", "order_date")
        .agg(total_amount().alias("revenue"))
        .withColumn("revenue_28_days", F.sum("revenue").over(rolling_window))
        .withColumn("revenue_year_to_date", F.sum("revenue").over(ytd_window))
    )


def top_products(sales: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` products by revenue for each year and category."""
    product_totals = sales.groupBy(
        year("order_date").alias("year"), "category_name", "product_id"
    ).agg(
        total_amount().alias("revenue"),
        total_units().alias("units"),
        count_distinct("order_id").alias("orders"),
    )
    ranked = top_per_group(
        product_totals,
        ["year", "category_name"],
        [desc("revenue"), "product_id"],
        limit,
    )
    return ranked.select(
        "year", "category_name", "position", "product_id", "revenue", "units", "orders"
    )


def brand_share(sales_detail: DataFrame) -> DataFrame:
    """Compute each brand's ``share`` of yearly category revenue, and its share in the previous calendar year."""
    brands = sales_detail.groupBy(
        year("order_date").alias("year"), "category_name", "brand_name"
    )
    category_revenue = F.sum("revenue").over(
        Window.partitionBy("year", "category_name")
    )
    previous_year_window = (
        Window.partitionBy("category_name", "brand_name")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    return (
        brands.agg(total_amount().alias("revenue"))
        .withColumn("share", ratio("revenue", category_revenue))
        .withColumn("previous_share", F.max("share").over(previous_year_window))
    )


def price_realization(sales_detail: DataFrame) -> DataFrame:
    """Compute the price waterfall per category and quarter: catalog value, markdowns, discounts and revenue.

    Sales with a null quantity, price, discount or catalog price contribute only to ``unpriced_rows``.
    """
    is_priced = col("sales_amount").isNotNull() & col("catalog_price").isNotNull()

    def sum_priced(amount: Column) -> Column:
        return total_amount(when(is_priced, amount))

    totals = sales_detail.groupBy(
        "category_name", quarter_start("order_date").alias("quarter_start")
    ).agg(
        total_units(when(~is_priced, col("copies"))).alias("unpriced_rows"),
        sum_priced(col("quantity") * col("catalog_price")).alias("catalog_value"),
        sum_priced(col("quantity") * col("list_price")).alias("line_value"),
        sum_priced(col("sales_amount")).alias("revenue"),
    )
    return totals.select(
        "category_name",
        "quarter_start",
        "unpriced_rows",
        "catalog_value",
        (col("catalog_value") - col("line_value")).cast(TOTAL_TYPE).alias("markdown"),
        (col("line_value") - col("revenue")).cast(TOTAL_TYPE).alias("discount_given"),
        "revenue",
        ratio("revenue", "catalog_value").alias("realization"),
    )


def unsold_products(sales: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Return products with no sales in the quarter of the latest sale, with their last sale date and order count."""
    product_stats = sales.groupBy("product_id").agg(
        F.max("order_date").alias("last_sold"),
        count_distinct("order_id").alias("past_orders"),
    )
    sold_products = checkpoint(
        product_stats, latest_quarter=quarter_start(F.max("last_sold"))
    )
    sold_in_latest_quarter = col("last_sold") >= lit(
        sold_products.metrics["latest_quarter"]
    )
    return (
        product_dim.select("product_id")
        .distinct()
        .join(sold_products.lookup(), "product_id", "left")
        .filter(~coalesce(sold_in_latest_quarter, lit(False)))
        .fillna(0, subset="past_orders")
    )


def order_value_quantiles(sales: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p90 and p99 order value per store and year, with relative rank error up to ``1 / accuracy``."""
    orders = sales.groupBy("store_id", year("order_date").alias("year"), "order_id")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("value", list(quantiles.values()), accuracy)
    return (
        orders.agg(total_amount().alias("value"))
        .groupBy("store_id", "year")
        .agg(
            count("*").alias("orders"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose year-over-year revenue change into price, volume and mix for categories with sales in both years.

    A product is continuing if its revenue and units are positive in both years. All other products count
    toward ``leaving_revenue`` or ``entering_revenue``. Growth of continuing products is the product of three
    indexes: the change in units (``volume_index``), in product mix at prior-year prices (``mix_index``) and
    in prices (``price_index``). The indexes are null if there are no continuing products.
    """
    product_years = sales.groupBy(
        year("order_date").alias("year"), "category_name", "product_id"
    )
    totals = product_years.agg(
        total_amount().alias("revenue"), total_units().alias("units")
    ).withColumn("is_previous", explode(lit([False, True])))
    is_previous = col("is_previous")
    yoy = totals.groupBy(
        (col("year") + is_previous.cast("int")).alias("year"),
        "category_name",
        "product_id",
    ).agg(
        *(
            F.sum(when(~is_previous, col(name))).alias(name)
            for name in ("revenue", "units")
        ),
        *(
            F.sum(when(is_previous, col(name))).alias(f"previous_{name}")
            for name in ("revenue", "units")
        ),
    )
    revenue, units, previous_revenue, previous_units = map(col, yoy.columns[-4:])
    is_continuing = (
        (revenue > 0) & (units > 0) & (previous_revenue > 0) & (previous_units > 0)
    ).eqNullSafe(True)

    def sum_continuing(value: Column) -> Column:
        return F.sum(when(is_continuing, value))

    volume_index = ratio(sum_continuing(units), sum_continuing(previous_units))
    revenue_at_previous_prices = sum_continuing(
        units * ratio(previous_revenue, previous_units)
    )
    bridge = yoy.groupBy("year", "category_name").agg(
        F.sum(previous_revenue).alias("previous_revenue"),
        F.sum(revenue).alias("revenue"),
        total_amount(when(~is_continuing, previous_revenue)).alias("leaving_revenue"),
        total_amount(when(~is_continuing, revenue)).alias("entering_revenue"),
        volume_index.alias("volume_index"),
        (
            ratio(revenue_at_previous_prices, sum_continuing(previous_revenue))
            / volume_index
        ).alias("mix_index"),
        ratio(sum_continuing(revenue), revenue_at_previous_prices).alias("price_index"),
    )
    return bridge.dropna(subset=["previous_revenue", "revenue"])
