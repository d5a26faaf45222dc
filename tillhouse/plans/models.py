"""Jobs that train ML models on the sales fact table. Predictions use only sales dated before ``cutoff``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import outlook
from tillhouse.models.clusters import cluster_customers
from tillhouse.models.demand import forecast_demand
from tillhouse.models.recommendations import recommend_products
from tillhouse.plans.workspace import Workspace


def rfm_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, clusters: int = 6
) -> DataFrame:
    """Cluster customers by recency, frequency and spend, and save each cluster's center and size."""
    workspace = Workspace(spark, data_dir, output_dir)
    result = cluster_customers(workspace.sales, clusters)
    workspace.output.replace("cluster_centers", result.centers)
    return result.customers


def repurchase_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 7, 1),
) -> DataFrame:
    """Predict which customers will repurchase within six months, and save the model and its holdout metrics."""
    workspace = Workspace(spark, data_dir, output_dir)
    return _save_model_outputs(
        workspace, "repurchase", outlook.predict_repurchase(workspace.sales, cutoff)
    )


def customer_spend_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 7, 1),
) -> DataFrame:
    """Predict each customer's spend over the next six months, and save the model and its holdout metrics."""
    workspace = Workspace(spark, data_dir, output_dir)
    return _save_model_outputs(
        workspace, "spend", outlook.predict_spend(workspace.sales, cutoff)
    )


def _save_model_outputs(
    workspace: Workspace, name: str, result: outlook.PredictionResult
) -> DataFrame:
    result.model.write().overwrite().save(workspace.output_path(f"{name}_model"))
    workspace.output.replace(f"{name}_quality", result.quality)
    return result.predictions


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 7, 1),
    limit: int = 5,
) -> DataFrame:
    """Recommend products each customer has not yet bought, and save the results and their holdout hit metrics."""
    workspace = Workspace(spark, data_dir, output_dir)
    result = recommend_products(
        workspace.sales, workspace.dims.product_dim, cutoff, limit
    )
    workspace.output.replace_all(
        {"recommendations": result.rows, "recommendation_quality": result.quality}
    )
    return workspace.output.read("recommendations", result.rows.schema)


def store_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 10, 1),
) -> DataFrame:
    """Forecast one quarter of monthly unit sales per store and category, and save the holdout metrics."""
    workspace = Workspace(spark, data_dir, output_dir)
    result = forecast_demand(workspace.sales, cutoff)
    workspace.output.replace("demand_quality", result.quality)
    return result.rows
