"""Predict each customer's repurchase probability and spend over the next six months.

A snapshot holds a customer's point-in-time features, computed from purchases before a given date, and their
outcomes in the following period. The models are trained on all six-month periods before the cutoff and score
the snapshot at the cutoff. When the sales history is too short, shorter training periods are used, and the
models also learn how outcomes scale with period length.
"""

import calendar
import logging
import statistics
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_if,
    datediff,
    expm1,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    var_pop,
    when,
)

from tillhouse.functions import ColumnOrName, as_column
from tillhouse.functions.money import total_amount
from tillhouse.functions.ratios import exact_product, ratio
from tillhouse.operators.checkpoints import checkpoint
from tillhouse.operators.ranking import with_running_totals
from tillhouse.warehouse import rfm

logger = logging.getLogger(__name__)

HORIZON_MONTHS = 6

# Most repurchases happen early in a period, so a day's weight decays by a factor of e over this many days.
DECAY_DAYS = 50

# Floating-point sums vary slightly with partitioning, so predictions are rounded for reproducibility.
ROUND_DIGITS = 6


class Period(NamedTuple):
    """The date range [``as_of``, ``end``), with ``ordinary_days`` giving its purchase volume in average days."""

    as_of: date
    end: date
    ordinary_days: float

    @classmethod
    def after(cls, cutoff: date) -> "Period":
        year, month = divmod(12 * cutoff.year + cutoff.month - 1 + HORIZON_MONTHS, 12)
        end = date(
            year, month + 1, min(cutoff.day, calendar.monthrange(year, month + 1)[1])
        )
        return cls(cutoff, end, float((end - cutoff).days))


class PredictionResult(NamedTuple):
    """A fitted ``model``, its ``predictions`` with the actual outcomes, and its holdout ``quality`` metrics."""

    model: PipelineModel
    predictions: DataFrame
    quality: DataFrame


def log_scale(value: ColumnOrName) -> Column:
    return log1p(greatest(as_column(value).cast("double"), lit(0.0)))


def _build_feature_exprs() -> dict[str, Column]:
    """Build per-customer feature aggregations that use only purchase days before ``as_of``."""
    age = when(col("order_date") < col("as_of"), datediff("as_of", "order_date"))
    recency = F.min(age)
    tenure = F.max(age)
    frequency = F.count(age)
    # Smooth with one 180-day pseudo-interval so the mean is also defined for one-time buyers.
    mean_interval = try_divide(tenure - recency + 180, frequency)
    return {
        "exposure": log(-expm1(-col("ordinary_days") / DECAY_DAYS)),
        "silence": log_scale(recency),
        "silent_years": least(recency / 365, lit(2.0)),
        "missed_gaps": log_scale(recency / mean_interval),
        "usual_gap": log_scale(mean_interval),
        "visits": log_scale(frequency),
        "visits_90_days": log_scale(count_if(age <= 90)),
        "visits_180_days": log_scale(count_if(age <= 180)),
        "visits_365_days": log_scale(count_if(age <= 365)),
        "spend": log_scale(F.sum(when(age > 0, col("revenue_per_order")))),
        "spend_365_days": log_scale(F.sum(when(age <= 365, col("revenue_per_order")))),
    }


def get_training_periods(
    buyers_by_day: Mapping[date, int], cutoff: date
) -> list[Period]:
    """Return consecutive periods covering the history, plus half- and quarter-length ones ending at ``cutoff``.

    The period length is the prediction horizon, or the median age of the days with sales if that is shorter.
    Periods without sales are skipped, so a placeholder date does not add decades of empty periods.
    """
    buyers_by_age = {(cutoff - day).days: count for day, count in buyers_by_day.items()}
    if not buyers_by_age:
        return []
    median_age = statistics.median_low(buyers_by_age)
    max_age = max(buyers_by_age)
    avg_daily_buyers = sum(buyers_by_age.values()) / (2 * median_age)
    length = min((Period.after(cutoff).end - cutoff).days, median_age)
    end_ages = {(age - 1) // length * length for age in buyers_by_age}
    periods = []
    for start, end in sorted(
        {(end + length, end) for end in end_ages} | {(length // 2, 0), (length // 4, 0)}
    ):
        volume = sum(buyers_by_age.get(age, 0) for age in range(end + 1, start + 1))
        if volume and start < max_age:
            periods.append(
                Period(
                    cutoff - timedelta(start),
                    cutoff - timedelta(end),
                    volume / avg_daily_buyers,
                )
            )
    return periods


def build_customer_snapshots(sales: DataFrame, cutoff: date) -> DataFrame:
    """Snapshot every customer who purchased before ``cutoff``, with outcomes ``bought_again`` and ``actual_spend``."""
    return _build_snapshots(rfm.aggregate_daily_revenue(sales), [Period.after(cutoff)])


def _build_snapshots(daily_revenue: DataFrame, periods: Sequence[Period]) -> DataFrame:
    bounds = array(*(struct(*map(lit, period)) for period in periods))
    is_outcome = col("order_date") >= col("as_of")
    return (
        daily_revenue.repartition("customer_id")
        .select("*", inline(bounds).alias(*Period._fields))
        .filter(col("order_date") < col("end"))
        .groupBy(*Period._fields, "customer_id")
        .agg(
            bool_or(~is_outcome).alias("had_bought"),
            bool_or(is_outcome).alias("bought_again"),
            total_amount(when(is_outcome, col("revenue_per_order"))).alias(
                "actual_spend"
            ),
            *(expr.alias(name) for name, expr in _build_feature_exprs().items()),
        )
        .filter("had_bought")
        .drop("had_bought")
    )


def score_repurchase(model: PipelineModel, snapshots: DataFrame) -> DataFrame:
    """Add the repurchase ``probability`` using a newly fitted or reloaded ``predict_repurchase`` model."""
    return model.transform(snapshots).withColumn(
        "probability", F.round("prediction", ROUND_DIGITS)
    )


def score_spend(model: PipelineModel, snapshots: DataFrame) -> DataFrame:
    """Add ``predicted_spend`` using a newly fitted or reloaded ``predict_spend`` model."""
    spend = expm1(greatest("prediction", lit(0.0)))
    return model.transform(snapshots).withColumn("predicted_spend", F.round(spend, 2))


def predict_repurchase(sales: DataFrame, cutoff: date) -> PredictionResult:
    """Predict each customer's repurchase probability with logistic regression."""
    train, holdout = _split_snapshots(sales, cutoff)
    model = _fit_pipeline(
        train,
        [
            _build_repurchase_classifier(train),
            _build_column_transformer("chance", "prediction"),
        ],
    )
    scored = checkpoint(
        score_repurchase(model, holdout).select(
            "customer_id", "probability", "bought_again"
        )
    ).rows
    quality = _compute_error_metrics(
        scored, col("probability"), col("bought_again").cast("double")
    )
    return PredictionResult(
        model,
        scored,
        quality.withColumn("area_under_roc", _compute_roc_auc(scored).scalar()),
    )


def predict_spend(sales: DataFrame, cutoff: date) -> PredictionResult:
    """Predict each customer's spend as repurchase probability times conditional spend from ridge regression.

    Spend is modeled on a log scale, and errors are reported on the same scale.
    """
    train, holdout = _split_snapshots(sales, cutoff)
    train = train.withColumn("log_spend", log_scale("actual_spend"))
    min_log_spend, max_log_spend = (
        train.filter("bought_again").agg(F.min("log_spend"), F.max("log_spend")).first()
    )
    if min_log_spend == max_log_spend:
        amount_stage = _build_column_transformer(f"{max_log_spend or 0.0}D", "amount")
    else:
        amount_stage = GeneralizedLinearRegression(
            labelCol="log_spend",
            weightCol="label",
            predictionCol="amount",
            regParam=0.001,
        )
    # Cap the amount at the training maximum to avoid extrapolating for very large outlier accounts.
    prediction_stage = _build_column_transformer(
        f"chance * least(amount, {max_log_spend or 0.0}D)", "prediction"
    )
    model = _fit_pipeline(
        train, [_build_repurchase_classifier(train), amount_stage, prediction_stage]
    )
    scored = score_spend(model, holdout).select(
        "customer_id", "predicted_spend", "actual_spend"
    )
    return PredictionResult(
        model,
        scored,
        _compute_error_metrics(
            scored, log_scale("predicted_spend"), log_scale("actual_spend")
        ),
    )


def _split_snapshots(sales: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    daily_revenue = checkpoint(rfm.aggregate_daily_revenue(sales)).rows
    buyers_by_day = (
        daily_revenue.filter(col("order_date") < cutoff).groupBy("order_date").count()
    )
    periods = get_training_periods(dict(buyers_by_day.collect()), cutoff)
    snapshots = checkpoint(
        _build_snapshots(daily_revenue, [*periods, Period.after(cutoff)])
    ).rows
    train = snapshots.filter(col("as_of") < cutoff).withColumn(
        "label", col("bought_again").cast("double")
    )
    return train, snapshots.filter(col("as_of") == cutoff)


def _build_repurchase_classifier(train: DataFrame) -> Estimator | Transformer:
    """Build a logistic regression, or a constant Laplace-smoothed probability if either class is missing."""
    count, positives = train.agg(F.count("*"), count_if("bought_again")).first()
    if 0 < positives < count:
        return GeneralizedLinearRegression(
            family="binomial", predictionCol="chance", regParam=0.001, tol=1e-4
        )
    logger.warning(
        "%d of %d past buyers returned, so all customers get the same chance",
        positives,
        count,
    )
    return _build_column_transformer(f"{(positives + 1) / (count + 2)}D", "chance")


def _fit_pipeline(
    train: DataFrame, stages: list[Estimator | Transformer]
) -> PipelineModel:
    return Pipeline(
        stages=[
            VectorAssembler(
                inputCols=list(_build_feature_exprs()), outputCol="features"
            ),
            *stages,
        ]
    ).fit(train)


def _build_column_transformer(expression: str, output_col: str) -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT *, {expression} AS {output_col} FROM __THIS__"
    )


def _compute_error_metrics(
    scored: DataFrame, predicted: Column, actual: Column
) -> DataFrame:
    return scored.agg(
        F.count("*").alias("customers"),
        avg(F.pow(predicted - actual, 2)).alias("mean_squared_error"),
        var_pop(actual).alias("best_constant_error"),
    )


def _compute_roc_auc(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    class_counts = scored.groupBy("probability").agg(
        count_if("bought_again").alias("returned"),
        count_if(~col("bought_again")).alias("lost"),
    )
    ranked = with_running_totals(class_counts, ["probability"], {"lost_so_far": "lost"})
    concordant_pairs = F.sum(col("returned") * (col("lost_so_far") - col("lost") / 2))
    return ranked.agg(
        ratio(concordant_pairs, exact_product(F.sum("returned"), F.sum("lost")))
    )
