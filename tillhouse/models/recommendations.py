"""Product recommendations from a mixture model of customer preferences.

Each cluster (the ``taste`` column) is a distribution over products, and each customer is assigned to the one that
best explains their purchases. Assignments are initialized from each customer's highest brand affinity and refined
by classification EM (Celeux and Govaert, 1992). Training and inference are both linear in the number of
purchases: a customer is evaluated only against the clusters of brands they have bought, and is never scored
against the whole catalog. All state is stored as rows, so there is no limit on the number of brands or products.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    lit,
    log,
    log1p,
    sqrt,
    xxhash64,
)

from tillhouse.operators.checkpoints import Checkpoint, checkpoint
from tillhouse.operators.joins import join_skewed, repeat_rows
from tillhouse.operators.ranking import top_per_group, with_running_totals

# Prior weight, in purchases, that smooths each cluster toward overall product popularity.
PRIOR_PURCHASES = 200.0

# Added to a brand's market share when computing affinity, so a single purchase of a rare brand cannot dominate.
BRAND_DAMPING = 0.1

# Floating-point sums vary slightly with partitioning, so they are rounded before comparison.
ROUND_DIGITS = 8

PURCHASE_KEYS = ["customer_id", "product_id"]


class Recommendations(NamedTuple):
    """Recommendations in ``rows``, and a ``quality`` row comparing their hits with a best-seller baseline."""

    rows: DataFrame
    quality: DataFrame


def recommend_products(
    sales: DataFrame,
    product_dim: DataFrame,
    cutoff: date,
    limit: int = 5,
    num_iterations: int = 1,
) -> Recommendations:
    """Recommend the top ``limit`` products not yet purchased at ``cutoff`` to each customer with earlier purchases."""
    in_history = col("order_date") < cutoff
    period_flags = bool_or(in_history).alias("before"), bool_or(~in_history).alias(
        "later"
    )
    purchases = checkpoint(sales.groupBy(*PURCHASE_KEYS).agg(*period_flags)).rows
    history, holdout = (
        purchases.filter(flag).select(*PURCHASE_KEYS) for flag in ("before", "later")
    )
    products = _profile_products(history, product_dim)

    affinities = checkpoint(_compute_brand_affinities(history, products)).rows
    assignments = _select_best_cluster(affinities, col("liking"))
    clusters = _fit_clusters(history, assignments, products)
    for _ in range(num_iterations):
        assignments = _reassign_clusters(history, affinities, clusters)
        clusters = _fit_clusters(history, assignments, products)

    # For a customer with n purchased products, the top n + limit ranks contain their best unpurchased products.
    candidate_ranks = _explode_candidate_ranks(assignments, limit)

    def select_top_unpurchased(ranked: DataFrame) -> DataFrame:
        return top_per_group(
            ranked.join(history, PURCHASE_KEYS, "left_anti"),
            ["customer_id"],
            ["rank"],
            limit,
        )

    def count_hits(recommended: DataFrame) -> Column:
        return recommended.join(holdout, PURCHASE_KEYS).agg(count("*")).scalar()

    rankings = checkpoint(_rank_products(clusters, products, assignments, limit))
    top_products = select_top_unpurchased(
        candidate_ranks.join(rankings.lookup(), ["taste", "rank"])
    )
    results = checkpoint(
        top_products.select("customer_id", "position", "product_id", "score")
    ).rows
    best_sellers = select_top_unpurchased(
        candidate_ranks.join(
            products.lookup(products.rows.select("rank", "product_id")), "rank"
        )
    )
    quality = results.agg(count("*").alias("recommendations"))
    return Recommendations(
        results,
        quality.withColumns(
            {"hits": count_hits(results), "best_seller_hits": count_hits(best_sellers)}
        ),
    )


def _profile_products(history: DataFrame, product_dim: DataFrame) -> Checkpoint:
    """Compute each product's purchase ``share``, popularity ``rank`` and brand-derived cluster ID (``taste``)."""
    counts = checkpoint(history.groupBy("product_id").count(), total=F.sum("count"))
    brands = product_dim.groupBy("product_id").agg(
        xxhash64(F.min("brand_name")).alias("taste")
    )
    ranked = with_running_totals(counts.rows, [desc("count"), "product_id"], {}).join(
        brands, "product_id", "left"
    )
    share = (col("count") / lit(counts.metrics["total"])).alias("share")
    return checkpoint(
        ranked.select(
            "product_id", share, col("position").alias("rank"), "taste"
        ).fillna(0, "taste")
    )


def _compute_brand_affinities(history: DataFrame, products: Checkpoint) -> DataFrame:
    """Compute each customer's affinity (``liking``) per purchased brand and their total product count (``owned``)."""
    brand_shares = products.rows.groupBy("taste").agg(F.sum("share").alias("share"))
    brand_counts = (
        history.join(products.lookup(), "product_id")
        .groupBy("customer_id", "taste")
        .count()
    )
    customer_totals = brand_counts.groupBy("customer_id").agg(
        F.sum("count").alias("owned")
    )
    candidates = join_skewed(
        brand_counts.join(customer_totals, "customer_id"),
        products.lookup(brand_shares),
        ["taste"],
    )
    affinity = (col("count") - col("owned") * col("share")) / sqrt(
        col("share") + BRAND_DAMPING
    )
    return candidates.select("customer_id", "taste", "owned", affinity.alias("liking"))


def _select_best_cluster(candidates: DataFrame, score: Column) -> DataFrame:
    best = top_per_group(
        candidates, ["customer_id"], [F.round(score, ROUND_DIGITS).desc(), "taste"], 1
    )
    return checkpoint(best.select("customer_id", "taste", "owned")).rows


def _fit_clusters(
    history: DataFrame, assignments: DataFrame, products: Checkpoint
) -> Checkpoint:
    """Count buyers per cluster and product, and join each product's overall purchase ``share``."""
    counts = (
        history.join(assignments, "customer_id").groupBy("taste", "product_id").count()
    )
    return checkpoint(
        counts.join(
            products.lookup(products.rows.select("product_id", "share")), "product_id"
        )
    )


def _with_cluster_sizes(df: DataFrame, clusters: Checkpoint) -> DataFrame:
    sizes = clusters.rows.groupBy("taste").agg(
        (F.sum("count") + PRIOR_PURCHASES).alias("size")
    )
    return join_skewed(df, clusters.lookup(sizes), ["taste"])


def _reassign_clusters(
    history: DataFrame, candidates: DataFrame, clusters: Checkpoint
) -> DataFrame:
    """Assign customers to their most likely cluster. The prior is shared, so only the gain over it is summed."""
    log_likelihood_gain = log1p(col("count") / (PRIOR_PURCHASES * col("share")))
    joined = history.join(candidates, "customer_id").join(
        clusters.lookup(), ["taste", "product_id"]
    )
    totals = joined.groupBy("customer_id", "taste", "owned").agg(
        F.sum(log_likelihood_gain).alias("evidence")
    )
    return _select_best_cluster(
        _with_cluster_sizes(totals, clusters),
        col("evidence") - col("owned") * log("size"),
    )


def _explode_candidate_ranks(df: DataFrame, limit: int) -> DataFrame:
    """Explode each row into one row per ``rank`` from 1 to ``owned + limit``."""
    repeated = repeat_rows(
        df.withColumn("ranks", col("owned") + limit), "ranks", "rank"
    )
    return repeated.withColumn("rank", col("rank") + 1)


def _rank_products(
    clusters: Checkpoint, products: Checkpoint, assignments: DataFrame, limit: int
) -> DataFrame:
    """Rank each cluster's candidate products by ``score``, their smoothed share of the cluster's purchases.

    Candidates are the cluster's purchased products plus enough best sellers for its customer with the most products.
    """
    candidate_ranks = _explode_candidate_ranks(
        assignments.groupBy("taste").agg(F.max("owned").alias("owned")), limit
    )
    best_sellers = candidate_ranks.join(
        products.lookup(products.rows.drop("taste")), "rank"
    ).withColumn("count", lit(0))
    candidates = clusters.rows.unionByName(best_sellers.select(*clusters.rows.columns))
    counts = candidates.groupBy("taste", "product_id", "share").agg(
        F.sum("count").alias("count")
    )
    score = ((col("count") + PRIOR_PURCHASES * col("share")) / col("size")).alias(
        "score"
    )
    scored = _with_cluster_sizes(counts, clusters).select("taste", "product_id", score)
    ranked = with_running_totals(
        scored, [desc("score"), "product_id"], {}, by=["taste"]
    )
    return ranked.withColumnRenamed("position", "rank")
