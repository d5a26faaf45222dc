"""K-means customer clustering, as an alternative to the rule-based segments."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.functions.dates import month_diff
from tillhouse.operators.checkpoints import checkpoint
from tillhouse.warehouse import rfm

FEATURES = ("min_recency", "purchase_days", "revenue")


class CustomerClusters(NamedTuple):
    """Cluster assignments in ``customers``, and each cluster's size, centroid and feature means in ``centers``."""

    customers: DataFrame
    centers: DataFrame


def cluster_customers(
    sales: DataFrame, num_clusters: int = 6, seed: int = 1
) -> CustomerClusters:
    """Cluster customers by recency, purchase days and revenue.

    Features are log-transformed so that a few very large accounts do not dominate the clusters,
    then standardized so that all three have equal weight.
    """
    totals = checkpoint(
        rfm.aggregate_customer_totals(rfm.aggregate_daily_revenue(sales)),
        latest_sale=F.max("last_order_date"),
    )
    features = totals.rows.select(
        "customer_id",
        month_diff(lit(totals.metrics["latest_sale"]), "last_order_date").alias(
            "min_recency"
        ),
        "purchase_days",
        coalesce("revenue", lit(0)).alias("revenue"),
    )
    points = features.withColumn("point", _standardize_features(features))
    if totals.count:
        vectors = points.withColumn("features", array_to_vector(col("point")))
        k_means = KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=0.005, predictionCol="cluster"
        )
        assignments = k_means.fit(vectors).transform(vectors)
    else:
        assignments = points.withColumn("cluster", lit(0))
    centers = assignments.groupBy("cluster").agg(
        count("*").alias("customers"),
        array(*(avg(get("point", i)) for i in range(len(FEATURES)))).alias("center"),
        *(avg(col(name).cast("double")).alias(f"mean_{name}") for name in FEATURES),
    )
    return CustomerClusters(assignments.select(*features.columns, "cluster"), centers)


def _standardize_features(features: DataFrame) -> Column:
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in FEATURES
    ]
    moments = features.agg(
        *(struct(avg(value), stddev_pop(value)) for value in log_features)
    ).first()
    return array(
        *(
            (value - mean) / stddev if stddev else lit(0.0)
            for value, (mean, stddev) in zip(log_features, moments)
        )
    )
