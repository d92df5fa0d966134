"""Models that predict a review's score, price and sentiment from its other columns.

Each model is trained, saved to the lake and loaded from there for inference. It is evaluated on
held-out rows against the best constant baseline.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.text import NEGATORS, tokenize_with_negation
from reviewlake.models.regression import Regression
from reviewlake.operators.ranking import ascending, with_preceding_aggregate
from reviewlake.schemas import (
    FAVOURABLE_POINTS,
    HIGHEST_POINTS,
    LOWEST_POINTS,
    POINTS_IN_RANGE,
)
from reviewlake.sources.lake import Lake


def _note_features() -> Column:
    return tokenize_with_negation(F.coalesce("description", F.lit("")), NEGATORS)


def _attribute_features(**expressions: str) -> Column:
    """Build a ``name=value`` feature for each non-null attribute."""
    return F.array(
        *(F.expr(f"'{name}=' || string({sql})") for name, sql in expressions.items())
    )


_ORIGIN_ATTRIBUTES = {
    "country": "country",
    "province": "country || '/' || province",
    "variety": "variety",
}


def _points_features() -> Column:
    attributes = _attribute_features(
        **_ORIGIN_ATTRIBUTES, taster="taster_name", price="floor(3 * ln(price))"
    )
    return F.concat(_note_features(), attributes)


def _price_features() -> Column:
    points_expr = f"if({POINTS_IN_RANGE}, points, 0)"
    return _attribute_features(
        **_ORIGIN_ATTRIBUTES,
        winery="winery",
        label="designation != ''",
        points=points_expr,
    )


POINTS = Regression(
    "points", _points_features, (LOWEST_POINTS + HIGHEST_POINTS) / 2, "winery"
)
LOG_PRICE_REGRESSION = Regression("price", _price_features, math.log(25), "winery")
SENTIMENT_REGRESSION = Regression("tone", _note_features, 0.0)


def train_points(lake: Lake, reviews: DataFrame) -> None:
    """Train the score model on note, origin, taster, price and supplier."""
    POINTS.train(lake, reviews.filter(POINTS_IN_RANGE), F.col("points").cast("double"))


def with_predicted_points(lake: Lake, reviews: DataFrame) -> DataFrame:
    """Add a non-null ``predicted_points`` column, clamped to the valid range."""
    clamped = F.expr(
        f"least(greatest(predicted_points, {LOWEST_POINTS}), {HIGHEST_POINTS})"
    )
    predictions = POINTS.predict(lake, reviews, "predicted_points")
    return predictions.withColumn("predicted_points", clamped)


def points_error(training: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and of a baseline that predicts the training mean."""
    mean = training.filter(POINTS_IN_RANGE).agg(F.avg("points")).scalar()
    return (
        predictions.filter(POINTS_IN_RANGE)
        .withColumn("guess", mean)
        .selectExpr(
            "count(*) AS judged_rows",
            "sqrt(avg(pow(points - predicted_points, 2))) AS model_rmse",
            "sqrt(avg(pow(points - guess, 2))) AS baseline_rmse",
        )
    )


def train_prices(lake: Lake, reviews: DataFrame) -> None:
    """Train the log-price model on supplier, category, origin and score."""
    LOG_PRICE_REGRESSION.train(lake, reviews.filter("price > 0"), F.ln("price"))


def with_estimated_price(lake: Lake, reviews: DataFrame) -> DataFrame:
    """Add a positive ``estimated_price`` and use it to impute null prices in ``filled_price``.

    Imputed rows are flagged by ``is_imputed``.
    """
    return LOG_PRICE_REGRESSION.predict(lake, reviews, "log_price").selectExpr(
        *reviews.columns,
        "price IS NULL AS is_imputed",
        "exp(log_price) AS estimated_price",
        "coalesce(price, exp(log_price)) AS filled_price",
    )


def price_error(training: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute log error of the model and of a training-median baseline."""
    median = (
        training.filter("price > 0").agg(F.percentile_approx("price", 0.5)).scalar()
    )
    return (
        predictions.filter("price > 0")
        .withColumn("guess", median)
        .selectExpr(
            "count(*) AS judged_rows",
            "avg(abs(ln(estimated_price / price))) AS model_log_error",
            "avg(abs(ln(guess / price))) AS baseline_log_error",
        )
    )


def train_sentiment(lake: Lake, reviews: DataFrame) -> None:
    """Train a model that predicts from the note alone whether the score is favourable."""
    label = F.expr(f"if(points >= {FAVOURABLE_POINTS}, 1D, -1D)")
    SENTIMENT_REGRESSION.train(
        lake, reviews.filter(f"description IS NOT NULL AND {POINTS_IN_RANGE}"), label
    )


def with_learned_sentiment(
    lake: Lake, reviews: DataFrame, output_col: str = "sentiment"
) -> DataFrame:
    """Add a sentiment score between -1 and 1, which is null only when the note is null."""
    bounded_score = F.expr(f"nvl2(description, tanh({output_col}), NULL)")
    return SENTIMENT_REGRESSION.predict(lake, reviews, output_col).withColumn(
        output_col, bounded_score
    )


def sentiment_quality(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC, the probability that a favourable review outranks an unfavourable one."""
    label_counts = (
        predictions.filter(f"sentiment IS NOT NULL AND {POINTS_IN_RANGE}")
        .groupBy("sentiment")
        .agg(
            F.expr(f"double(count_if(points >= {FAVOURABLE_POINTS})) AS favourable"),
            F.expr(f"double(count_if(points < {FAVOURABLE_POINTS})) AS others"),
        )
    )
    cumulative = with_preceding_aggregate(
        label_counts, [], ascending("sentiment"), F.sum, F.col("others"), "beaten"
    )
    u_statistic = "sum(favourable * (coalesce(beaten, 0) + others / 2))"
    return cumulative.selectExpr(
        "coalesce(bigint(sum(favourable + others)), 0) AS judged_rows",
        f"try_divide({u_statistic}, sum(favourable) * sum(others)) AS roc_auc",
    )
