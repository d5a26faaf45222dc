"""Models outperform naive baselines on held-out sales, without data leakage."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows, fetch, collect_rows, sample_folder
from tillhouse.models import outlook
from tillhouse.models.demand import forecast_demand
from tillhouse.models.recommendations import recommend_products
from tillhouse.operators.checkpoints import checkpoint
from tillhouse.plans import models
from tillhouse.plans.shared_sql import SALES
from tillhouse.plans.workspace import Workspace
from tillhouse.sources.tables import TableFolder

JULY = date(2024, 7, 1)
OCTOBER = date(2024, 10, 1)

BUYER_OUTCOMES = f"""
WITH {SALES}
SELECT customer_id, max(order_date) FILTER (order_date < '{JULY}') - DATE '{JULY}' AS last_sale,
       bool_or(order_date BETWEEN '{JULY}' AND '2024-12-31'),
       sum(if(order_date BETWEEN '{JULY}' AND '2024-12-31', amount, 0))
FROM sales GROUP BY customer_id HAVING last_sale IS NOT NULL ORDER BY customer_id
"""


def read_first_row(spark, folder, name):
    return TableFolder(spark, str(folder)).read(name).first()


def sales_before(spark, data_dir, cutoff):
    return Workspace(spark, data_dir).sales.filter(col("order_date") < cutoff)


def log_scale(values) -> np.ndarray:
    return np.log1p(np.maximum(np.array(values, dtype=float), 0))


def area_under_roc(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_clusters_are_compact_and_converged(spark, medium_sample, tmp_path):
    rows = collect_rows(models.rfm_clusters(spark, medium_sample, str(tmp_path)))
    rfm_sql = f"""
    WITH {SALES}
    SELECT customer_id, date_diff('month', max(order_date), (SELECT max(order_date) FROM sales)),
           count(DISTINCT order_date), sum(amount)
    FROM sales GROUP BY customer_id
    """
    assert_same_rows([row[:4] for row in rows], fetch(medium_sample, rfm_sql))
    points, clusters = log_scale([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    means = np.array([points[clusters == cluster].mean(axis=0) for cluster in range(6)])
    assert ((points - means[clusters]) ** 2).sum() <= 0.3 * (points**2).sum()
    assert (
        ((points[:, None] - means) ** 2).sum(axis=2).argmin(axis=1) == clusters
    ).mean() >= 0.98
    centers = (
        TableFolder(spark, str(tmp_path))
        .read("cluster_centers")
        .orderBy("cluster")
        .collect()
    )
    assert [center.customers for center in centers] == list(np.bincount(clusters))
    assert np.allclose([center.center for center in centers], means)


def test_repurchase_prediction(spark, medium_sample, tmp_path):
    predicted = collect_rows(
        models.repurchase_prediction(spark, medium_sample, str(tmp_path))
    )
    ground_truth = fetch(medium_sample, BUYER_OUTCOMES)
    assert [(row[0], row[2]) for row in predicted] == [
        (row[0], row[2]) for row in ground_truth
    ]
    probabilities = np.array([row[1] for row in predicted])
    labels = np.array([row[2] for row in predicted])
    mse = ((probabilities - labels) ** 2).mean()
    auc = area_under_roc(probabilities, labels)
    assert mse < 0.8 * labels.var()
    assert (
        auc >= area_under_roc(np.array([row[1] for row in ground_truth]), labels) - 0.01
    )
    metrics = read_first_row(spark, tmp_path, "repurchase_quality")
    assert tuple(metrics) == pytest.approx((len(ground_truth), mse, labels.var(), auc))

    train_df = sales_before(spark, medium_sample, JULY)
    saved_model = PipelineModel.load(str(tmp_path / "repurchase_model"))
    for no_holdout_df in (
        outlook.predict_repurchase(train_df, JULY).predictions,
        outlook.score_repurchase(
            saved_model, outlook.build_customer_snapshots(train_df, JULY)
        ),
    ):
        assert collect_rows(no_holdout_df.select("customer_id", "probability")) == [
            row[:2] for row in predicted
        ]


def test_spend_forecast(spark, medium_sample, tmp_path):
    predicted = collect_rows(
        models.customer_spend_forecast(spark, medium_sample, str(tmp_path))
    )
    assert [(row[0], row[2]) for row in predicted] == [
        (row[0], row[3]) for row in fetch(medium_sample, BUYER_OUTCOMES)
    ]
    assert all(0 <= row[1] < np.inf for row in predicted)
    log_predicted = log_scale([row[1] for row in predicted])
    log_actual = log_scale([row[2] for row in predicted])
    mse = ((log_predicted - log_actual) ** 2).mean()
    assert mse <= 0.8 * log_actual.var()
    assert read_first_row(
        spark, tmp_path, "spend_quality"
    ).mean_squared_error == pytest.approx(mse)
    no_holdout_df = outlook.predict_spend(
        sales_before(spark, medium_sample, JULY), JULY
    ).predictions
    assert collect_rows(no_holdout_df.drop("actual_spend")) == [
        row[:2] for row in predicted
    ]


# With three months of history, even a model fitted on the holdout labels only reaches 0.88 of the baseline error.
@pytest.mark.parametrize(
    "opened, error_left", [(date(2024, 1, 1), 0.85), (date(2024, 4, 1), 0.9)]
)
def test_models_beat_constant_baseline_with_short_history(spark, opened, error_left):
    # Keep sales with the placeholder date to check that they are not mistaken for a long history.
    sales = Workspace(spark, sample_folder("sf0.1")).sales.filter(
        f"order_date >= '{opened}' OR year(order_date) = 1900"
    )
    sales = checkpoint(sales).rows
    repurchase = outlook.predict_repurchase(sales, JULY).quality.first()
    spend = outlook.predict_spend(sales, JULY).quality.first()
    assert (
        repurchase.mean_squared_error < repurchase.best_constant_error
        and repurchase.area_under_roc > 0.65
    )
    assert spend.mean_squared_error <= error_left * spend.best_constant_error


def test_training_periods_cover_history_and_exclude_placeholder_date():
    days = [
        date(1900, 1, 1),
        *(JULY - timedelta(days_ago) for days_ago in range(1200, 0, -1)),
    ]
    periods = outlook.get_training_periods(dict.fromkeys(days, 1), JULY)
    offsets = [((JULY - start).days, (JULY - end).days) for start, end, _ in periods]
    assert offsets == [
        (46, 0),
        (92, 0),
        *((days_ago + 184, days_ago) for days_ago in range(0, 1200, 184)),
    ]


def test_single_day_of_history_logs_fallback_to_constant_probability(
    spark, corner_shop, caplog
):
    predicted = models.repurchase_prediction(
        spark, corner_shop, cutoff=date(2023, 2, 1)
    ).collect()
    assert [row.probability for row in predicted] == [
        0.5,
        0.5,
    ] and "same chance" in caplog.text


def test_recommendations_capture_brand_affinity_across_200_brands(spark):
    # Each customer buys four products of one brand and later a fifth. Some also buy one of five shared best sellers.
    lines = spark.range(2000).selectExpr(
        "id AS customer_id", "explode(sequence(0, 9)) AS n"
    )
    sales = lines.selectExpr(
        "customer_id",
        "if(n < 5, -1 - n, customer_id % 200 * 10 + (customer_id div 200 + n) % 6) AS product_id",
        "if(n = 9, DATE '2024-08-01', DATE '2024-01-01') AS order_date",
    ).filter("product_id >= 0 OR (customer_id + product_id) % 13 = 0")
    product_dim = sales.selectExpr(
        "product_id", "string(floor(product_id / 10)) AS brand_name"
    ).distinct()
    metrics = recommend_products(sales, product_dim, JULY).quality.first()
    assert metrics.hits > 0.9 * 2000 > 10 * metrics.best_seller_hits


def test_demand_forecast_is_robust_to_placeholder_date_and_uses_older_years(spark):
    def forecast_units(units_by_date: dict[date, int]) -> list[float]:
        sales = spark.createDataFrame(
            units_by_date.items(), "order_date date, quantity int"
        )
        series = sales.withColumns({"store_id": lit(1), "category_name": lit("Road")})
        return [row[3] for row in collect_rows(forecast_demand(series, OCTOBER).rows)]

    short_history = {date(2024, month, 1): 100 for month in range(1, 10)}
    assert forecast_units(short_history | {date(1900, 1, 1): 1}) == pytest.approx(
        [100] * 3, abs=0.01
    )
    long_history = short_history | {
        date(year, month, 1): 100
        for year in range(2008, 2024)
        for month in range(1, 13)
    }
    assert forecast_units(long_history) == pytest.approx([100] * 3, abs=0.01)
    october, november, _ = forecast_units(long_history | {date(2018, 11, 1): 400})
    assert november > 1.1 * october


def test_recommendations(spark, medium_sample, tmp_path):
    recommended = collect_rows(
        models.product_recommendations(spark, medium_sample, str(tmp_path))
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    buyer_counts = defaultdict(int)
    purchases_sql = f"WITH {SALES} SELECT DISTINCT customer_id, product_id, order_date < '{JULY}' FROM sales"
    for customer, product, is_train in fetch(medium_sample, purchases_sql):
        (train if is_train else holdout)[customer].add(product)
        buyer_counts[product] += is_train
    recommendations_by_customer = defaultdict(list)
    for customer, *recommendation in recommended:
        recommendations_by_customer[customer].append(recommendation)
    assert recommendations_by_customer.keys() == train.keys()

    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for customer, rows in recommendations_by_customer.items():
        ranks, products, scores = zip(*rows)
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert len(set(products) - train[customer]) == 5 and all(
            buyer_counts[product] for product in products
        )
        hits += len(holdout[customer].intersection(products))
        baseline_hits += len(
            holdout[customer].intersection(
                [p for p in best_sellers if p not in train[customer]][:5]
            )
        )
    assert hits >= 2 * baseline_hits
    assert tuple(read_first_row(spark, tmp_path, "recommendation_quality")) == (
        len(recommended),
        hits,
        baseline_hits,
    )

    product_dim = Workspace(spark, medium_sample).dims.product_dim
    assert (
        collect_rows(
            recommend_products(
                sales_before(spark, medium_sample, JULY), product_dim, JULY
            ).rows
        )
        == recommended
    )


def test_recommendation_count_is_limited_by_available_candidates(spark, corner_shop):
    counts_df = (
        models.product_recommendations(spark, corner_shop)
        .groupBy("customer_id")
        .count()
    )
    assert dict(counts_df.collect()) == {2: 2, 3: 2, 4: 2, 5: 2, 6: 1, 7: 1, 8: 1, 9: 2}


def test_demand_forecast(spark, medium_sample, tmp_path):
    forecasts = collect_rows(
        models.store_demand_forecast(spark, medium_sample, str(tmp_path))
    )
    monthly_sql = """
    SELECT store_id, category_name, month, sum(quantity) FROM sales WHERE category_name IS NOT NULL GROUP BY ALL
    """
    units = {
        row[:3]: row[3] or 0
        for row in fetch(medium_sample, f"WITH {SALES} {monthly_sql}")
    }
    expected_keys = {
        (*key[:2], date(2024, month, 1))
        for key in units
        if key[2] < OCTOBER
        for month in (10, 11, 12)
    }
    assert_same_rows(
        [(*row[:3], row[4]) for row in forecasts],
        [(*key, units.get(key, 0)) for key in expected_keys],
    )
    assert all(0 <= row[3] < np.inf for row in forecasts)

    model_sse = sum((row[3] - row[4]) ** 2 for row in forecasts)
    last_month_sse = sum(
        (units.get((*row[:2], date(2024, 9, 1)), 0) - row[4]) ** 2 for row in forecasts
    )
    zero_forecast_sse = sum(row[4] ** 2 for row in forecasts)
    assert model_sse < 0.8 * min(last_month_sse, zero_forecast_sse)
    metrics = read_first_row(spark, tmp_path, "demand_quality")
    assert tuple(metrics) == pytest.approx(
        (len(expected_keys), model_sse, last_month_sse, zero_forecast_sse)
    )
    no_holdout_df = forecast_demand(
        sales_before(spark, medium_sample, OCTOBER), OCTOBER
    ).rows
    assert collect_rows(no_holdout_df.drop("actual_units")) == [
        row[:4] for row in forecasts
    ]
