"""Next-day returns forecast by a linear model that is refitted each month on what was known before it.

Least squares needs only sums of products, so each month's rows are summed once and a model adds up
the months before its own.  The sums are a row a month: however many symbols there are, fitting
works on a table as long as the calendar.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.operators.indicators import by_symbol
from stockyard.plans.store import TableStore

INPUTS = ["daily_return", "volatility_21", "yield_curve_spread", "headline_count_7", "avg_sentiment_7"]
# Months after that of the first bar without a model.
WARM_UP = 12
TERMS = ["_one", *INPUTS, "_next"]
PRODUCTS = [f"{a}*{b}" for a, b in combinations_with_replacement(TERMS, 2)]


def _month(day: str) -> Column:
    """Calendar months since year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def solve(sums: pd.DataFrame) -> pd.DataFrame:
    """The intercept and weights of each month from its sums; null where no single solution exists."""
    found = []
    for row in sums.to_dict("records"):
        square = np.zeros((len(TERMS), len(TERMS)))
        for i, j in combinations_with_replacement(range(len(TERMS)), 2):
            square[i, j] = square[j, i] = row[f"{TERMS[i]}*{TERMS[j]}"]
        n, means, weights = square[0, 0], None, None
        if n > 0:
            means = square[0] / n
            spread = (square - n * np.outer(means, means))[1:, 1:]
            scale = np.sqrt(np.clip(np.diag(spread), 0, None))[:-1]
            if n > len(INPUTS) and (scale ** 2 > 1e-12 * np.diag(square)[1:-1]).all():
                alike = spread[:-1, :-1] / np.outer(scale, scale)
                if np.linalg.eigvalsh(alike)[0] > 1e-10:
                    slopes = np.linalg.solve(alike, spread[:-1, -1] / scale) / scale
                    weights = [float(means[-1] - slopes @ means[1:-1]), *map(float, slopes)]
        found.append((row["month"], int(n), None if means is None else float(means[-1]), weights))
    return pd.DataFrame(found, columns=["month", "training_rows", "training_mean", "weights"])


def monthly_models(rows: DataFrame) -> DataFrame:
    """A model per month of ``rows``, fitted to those whose next bar lies before it."""
    known = rows.where("_next is not null").select(
        _month("_next_date").alias("month"), *[F.col(t).cast("double").alias(t) for t in TERMS])
    sums = known.groupBy("month").agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in combinations_with_replacement(TERMS, 2)])
    months = rows.select("month").distinct().withColumn("_wanted", F.lit(True))
    before = Window.orderBy("month").rangeBetween(Window.unboundedPreceding, -1)  # a row a month
    so_far = sums.join(months, "month", "full").select(
        "month", "_wanted", *[F.coalesce(F.sum(F.col(f"`{p}`")).over(before), F.lit(0.0)).alias(p) for p in PRODUCTS])
    return so_far.where("_wanted").drop("_wanted").mapInPandas(
        lambda parts: map(solve, parts), "month int, training_rows long, training_mean double, weights array<double>")


def forecast_returns(store: TableStore, features: DataFrame) -> DataFrame:
    """Forecasts for all rows of ``features`` with complete inputs, from a year after the first month on.

    Without news, the mean sentiment counts as 0.  Also written: ``forecast_models``, each month's
    coefficients, and ``forecast_errors``, its mean squared error beside that of forecasting the
    mean of the rows it was fitted to.
    """
    rows = features.fillna(0.0, ["avg_sentiment_7"]).select(
        "symbol", "date", *INPUTS, F.lit(1).alias("_one"), F.col("next_day_return").alias("_next"),
        F.lead("date").over(by_symbol()).alias("_next_date"), _month("date").alias("month")).dropna(subset=INPUTS)
    store.rebuild("forecast_models", monthly_models(rows))
    models, first = store.read("forecast_models"), features.agg(_month(F.min("date")).alias("_first"))
    value = sum((F.col("weights")[n] * F.col(t).cast("double") for n, t in enumerate(TERMS[:-1])), F.lit(0.0))
    made = rows.join(models, "month").join(F.broadcast(first), F.col("month") >= F.col("_first") + WARM_UP)
    store.rebuild("return_forecast", made.select(
        "symbol", "date", F.col("_next").alias("next_day_return"), value.alias("forecast"), "training_rows"))
    out = store.read("return_forecast")
    miss = lambda guess: F.avg(F.pow(F.col("next_day_return").cast("double") - F.col(guess), F.lit(2)))
    store.rebuild("forecast_errors", out.withColumn("month", _month("date")).join(models.select("month", "training_mean"), "month")
                  .groupBy("month").agg(miss("forecast").alias("model_error"), miss("training_mean").alias("mean_error")))
    return out
