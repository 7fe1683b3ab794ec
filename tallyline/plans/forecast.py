"""Forecast confirmed totals one week ahead with a single model shared by all locations.

Next week's new cases are a weighted sum of a location's recent case rates. Each rate is a median
daily increase, which is robust to reporting backlogs and corrections. Some rates are also scaled
by week-over-week momentum. The weights minimise absolute error over the full history, with sample
weights that decay exponentially (a 14-day half-life by default).
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    datediff,
    first,
    greatest,
    least,
    lit,
)

from tallyline.functions.values import array_median, difference
from tallyline.model import TIME
from tallyline.operators.columns import compute_once
from tallyline.operators.series import days_around
from tallyline.plans.facts import with_confirmed_delta
from tallyline.session import materialize, materialize_as_table
from tallyline.sources.tables import load_table

HORIZON = timedelta(days=7)
FEATURES = ("week", "days", "week_before", "week_onward", "days_onward")

# Inclusive window bounds for each rate, as day offsets from the forecast date.
_RATE_WINDOWS = {"week": (-6, 0), "days": (-2, 0), "week_before": (-13, -7)}
_MOMENTUM_BOUNDS = (0.2, 3.0)
# With no training data, extrapolate last week's rate.
_DEFAULT_WEIGHTS = (1.0, 0.0, 0.0, 0.0, 0.0)

_log = logging.getLogger(__name__)


def forecast_totals(
    totals: DataFrame,
    as_of_date: date,
    half_life_days: float = 14,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return ``last_total`` and the week-ahead ``predicted_total`` for each location.

    Only locations with a row on ``as_of_date`` are included. The model is trained on all rows
    through that date, so later data cannot leak into it. Fitting stops once an iteration's relative
    improvement in loss is within ``tolerance``.
    """
    recency_weight = F.pow(0.5, datediff(lit(as_of_date), TIME) / half_life_days)
    history = _with_features(totals.filter(col(TIME) <= as_of_date))
    examples = materialize_as_table(history.withColumn("recency", recency_weight))
    weights = _fit_least_absolute_deviations(
        examples.filter("increase IS NOT NULL"), tolerance
    )
    predicted_increase = greatest(_weighted_sum(weights), lit(0.0))
    return examples.filter(col(TIME) == as_of_date).select(
        "loc_id",
        col("confirmed_total").alias("last_total"),
        (col("confirmed_total") + predicted_increase).alias("predicted_total"),
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and of a no-change baseline."""
    return forecast.agg(
        count("actual_total").alias("locations"),
        F.sum(F.abs(col("predicted_total") - col("actual_total"))).alias("model_error"),
        F.sum(F.abs(difference("last_total", "actual_total"))).alias("no_change_error"),
    )


def forecast_next_week(
    spark: SparkSession, sf_dir: str, as_of_date: date = date(2020, 4, 14)
) -> DataFrame:
    """Forecast from ``as_of_date``, join the ``actual_total``, and log the held-out error."""
    totals = load_table(spark, sf_dir, "location_totals")
    actuals = totals.filter(col(TIME) == as_of_date + HORIZON).select(
        "loc_id", col("confirmed_total").alias("actual_total")
    )
    forecast = materialize(
        forecast_totals(totals, as_of_date).join(actuals, "loc_id", "left")
    )
    _log.info("held-out error: %s", compute_forecast_errors(forecast).first().asDict())
    return forecast


def _with_features(history: DataFrame) -> DataFrame:
    """Compute each day's ``FEATURES`` and, where known, its label: next week's ``increase``."""
    day_window = partial(days_around, ["loc_id"], TIME)
    next_week_total = first("confirmed_total").over(
        day_window(HORIZON.days, HORIZON.days)
    )
    deltas = with_confirmed_delta(history).select(
        "loc_id",
        TIME,
        "confirmed_total",
        difference(next_week_total, "confirmed_total").alias("increase"),
        *[
            collect_list("rise").over(day_window(*bounds)).alias(name)
            for name, bounds in _RATE_WINDOWS.items()
        ],
    )
    rates = {
        name: greatest(array_median(name), lit(0.0)) * HORIZON.days
        for name in _RATE_WINDOWS
    }
    low, high = map(lit, _MOMENTUM_BOUNDS)
    momentum = least(greatest((col("week") + 1) / (col("week_before") + 1), low), high)
    return compute_once(deltas, **rates).withColumns(
        {"week_onward": col("week") * momentum, "days_onward": col("days") * momentum}
    )


def _fit_least_absolute_deviations(
    examples: DataFrame, tolerance: float
) -> Sequence[float]:
    """Fit the feature weights by iteratively reweighted least squares (IRLS).

    Each iteration collects only the loss and the normal equations to the driver.
    """
    weights = _DEFAULT_WEIGHTS
    previous_loss = math.inf
    terms = [*FEATURES, "increase"]
    # Each iteration reduces a Huber-style loss, which is quadratic for residuals below one case.
    aggs = ["sum(recency * (spread + miss * miss / spread))"]
    aggs += [
        f"sum(recency * {row} * {column} / spread)"
        for row in FEATURES
        for column in terms
    ]
    while True:
        error = F.abs(col("increase") - _weighted_sum(weights))
        reweighted = examples.withColumns(
            {"miss": error, "spread": greatest(error, lit(1.0))}
        )
        loss, *sums = reweighted.selectExpr(*aggs).first()
        if not any(sums) or previous_loss - loss <= tolerance * loss:
            return weights
        normal_equations = np.reshape(sums, (len(FEATURES), len(terms)))
        solution = np.linalg.lstsq(
            normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-9
        )[0]
        # Round to six decimals to mask floating-point noise from the summation order across tasks.
        weights = solution.round(6).tolist()
        previous_loss = loss


def _weighted_sum(weights: Sequence[float]) -> Column:
    return sum(weight * col(name) for weight, name in zip(weights, FEATURES))
