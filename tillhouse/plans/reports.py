"""Sales reporting jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics import sales
from tillhouse.analytics.dashboard import dashboard_extracts
from tillhouse.operators.checkpoints import checkpoint
from tillhouse.plans.workspace import Workspace
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import create_report_df
from tillhouse.warehouse import rfm


def business_dashboard_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the dashboard extracts and list each with a revenue total that reconciles to the sales fact."""
    workspace = Workspace(spark, data_dir, output_dir)
    if workspace.is_warehouse:
        sales_fact = workspace.sales
        segments = workspace.data.read("rfm_fact")
    else:
        sales_fact = checkpoint(workspace.sales.drop("list_price", "discount")).rows
        segments = rfm.segment_customers(sales_fact, workspace.dims.customer_dim)
    extracts = dashboard_extracts(sales_fact, workspace.dims, segments)

    def write_extract(name: str) -> tuple:
        metrics = workspace.output.replace(
            name, extracts[name], revenue=F.sum("revenue")
        )
        return name, extracts[name].columns, metrics["row_count"], metrics["revenue"]

    schema = "extract_name string, columns array<string>, row_count bigint, revenue decimal(38,6)"
    return create_report_df(
        spark, run_concurrently(spark, write_extract, extracts), schema
    )


def sales_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the sales cube, aggregated over every combination of year, store and category."""
    workspace = Workspace(spark, data_dir, output_dir)
    return workspace.output.store("sales_cube", sales.sales_cube(workspace.sales))


def monthly_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue, order count, average order value and new customers."""
    return sales.monthly_kpis(Workspace(spark, data_dir).sales)


def store_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by quarterly revenue, with quarter-over-quarter and year-over-year comparisons."""
    return sales.store_growth(Workspace(spark, data_dir).sales)


def store_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per store, with rolling 28-day and year-to-date totals."""
    return sales.store_rolling_revenue(Workspace(spark, data_dir).sales)


def top_products_by_category(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """List the top products by revenue for each category and year."""
    return sales.top_products(Workspace(spark, data_dir).sales, limit)


def brand_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's share of category revenue per year."""
    return sales.brand_share(Workspace(spark, data_dir).sales_detail)


def price_realization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between catalog value and revenue into markdowns and discounts."""
    return sales.price_realization(Workspace(spark, data_dir).sales_detail)


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the catalog products that did not sell in the latest quarter."""
    workspace = Workspace(spark, data_dir)
    return sales.unsold_products(workspace.sales, workspace.dims.product_dim)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the upper percentiles of order value for each store and year."""
    return sales.order_value_quantiles(Workspace(spark, data_dir).sales)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's yearly revenue change into price, volume, mix and product entry/exit effects."""
    return sales.revenue_bridge(Workspace(spark, data_dir).sales)
