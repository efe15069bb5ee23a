"""Load forecasts from daily duration totals.

Fitting a least-squares line needs only per-series sums: with x = 0..n-1 over
every day of the period and idle days counted as 0, sum(x) and sum(x^2) are
known in closed form, so only sum(y) and sum(x*y) are aggregated and idle days
never have to be materialised.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tuneloop.functions.time import ts_lit
from tuneloop.operators.telemetry import distinct_executions, in_period, rank_within_database


def daily_query_durations(executions: DataFrame, start, end) -> DataFrame:
    """(database_id, query_id, day, y): summed duration per query and active day of the period."""
    ex = distinct_executions(executions, ["database_id", "query_id", "executed_at", "duration_us"],
                             in_period("executed_at", start, end))
    return (ex.groupBy("database_id", "query_id", F.to_date("executed_at").alias("day"))
            .agg(F.sum("duration_us").alias("y")))


def fit_daily_lines(daily: DataFrame, keys, start, end, horizon_days: int = 1) -> DataFrame:
    """Least-squares line of y on the day index per series, and its projection ``horizon_days`` ahead.

    One day of history gives slope 0 and the day's value as intercept. The
    projection is floored at 0.
    """
    d0 = F.to_date(ts_lit(start))
    n = F.datediff(F.to_date(ts_lit(end)), d0).cast("double")
    x = F.datediff(F.col("day"), d0).cast("double")
    sums = (daily.groupBy(*keys)
            .agg(F.sum(F.col("y").cast("double")).alias("_sy"), F.sum(x * F.col("y")).alias("_sxy")))
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    slope = F.when(n <= 1, F.lit(0.0)).otherwise(
        (n * F.col("_sxy") - sx * F.col("_sy")) / (n * sxx - sx * sx))
    return (sums.withColumn("slope", slope)
            .withColumn("intercept", (F.col("_sy") - F.col("slope") * sx) / n)
            .withColumn("projected_us", F.greatest(
                F.lit(0.0), F.col("intercept") + F.col("slope") * (n - 1 + int(horizon_days))))
            .drop("_sy", "_sxy"))


def forecast_hot_queries(executions: DataFrame, start, end, horizon_days: int = 1,
                         k: int | None = 10) -> DataFrame:
    """Queries ranked per database by their projected daily duration."""
    fits = fit_daily_lines(daily_query_durations(executions, start, end), ["database_id", "query_id"],
                           start, end, horizon_days)
    ranked = rank_within_database(fits, [F.col("projected_us").desc(), F.col("query_id").asc()], k)
    return ranked.select("database_id", "query_id", F.col("rank").cast("int"), "slope", "intercept",
                         "projected_us")


def query_tables(access: DataFrame) -> DataFrame:
    """(database_id, query_id, table_name) for every table a statement touches."""
    return (access.filter(F.col("table_name").isNotNull())
            .select("database_id", F.explode("query_ids").alias("query_id"), "table_name").distinct())


def forecast_hot_tables(executions: DataFrame, access: DataFrame, start, end, horizon_days: int = 1,
                        k: int | None = 10) -> DataFrame:
    """Tables ranked per database by projected daily duration; a query counts toward each table it touches."""
    daily = (daily_query_durations(executions, start, end).join(query_tables(access), ["database_id", "query_id"])
             .groupBy("database_id", "table_name", "day").agg(F.sum("y").alias("y")))
    fits = fit_daily_lines(daily, ["database_id", "table_name"], start, end, horizon_days)
    ranked = rank_within_database(fits, [F.col("projected_us").desc(), F.col("table_name").asc()], k)
    return ranked.select("database_id", "table_name", F.col("rank").cast("int"), "slope", "intercept",
                         "projected_us")


def daily_database_durations(executions: DataFrame, start, end) -> DataFrame:
    """(database_id, day, y) for every day of ``[start, end)``, idle days as 0."""
    ex = distinct_executions(executions, ["database_id", "executed_at", "duration_us"],
                             in_period("executed_at", start, end))
    sums = (ex.groupBy("database_id", F.to_date("executed_at").alias("day"))
            .agg(F.sum("duration_us").cast("double").alias("y")))
    days = F.sequence(F.to_date(ts_lit(start)), F.date_sub(F.to_date(ts_lit(end)), 1))
    grid = sums.select("database_id").distinct().select("database_id", F.explode(days).alias("day"))
    return grid.join(sums, ["database_id", "day"], "left").fillna({"y": 0.0})


SMOOTHING_GRID = np.round(np.arange(0.05, 1.0001, 0.05), 2)


def smoothing_forecast(y: np.ndarray, horizon: int, grid=SMOOTHING_GRID) -> tuple[float, np.ndarray]:
    """Simple exponential smoothing whose factor is learned from one-step-ahead absolute error."""
    y = np.asarray(y, dtype=float)
    if len(y) == 0:
        return 1.0, np.zeros(horizon)
    best_alpha, best_err, best_level = 1.0, np.inf, y[-1]
    for alpha in grid:
        level, err = y[0], 0.0
        for value in y[1:]:
            err += abs(value - level)
            level = alpha * value + (1 - alpha) * level
        if err < best_err - 1e-9:
            best_alpha, best_err, best_level = float(alpha), err, level
    return best_alpha, np.full(horizon, max(0.0, best_level))


FORECAST_SCHEMA = T.StructType([
    T.StructField("database_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("predicted_us", T.DoubleType()),
    T.StructField("alpha", T.DoubleType()),
])


def forecast_database_load(executions: DataFrame, start, end, horizon_days: int = 7) -> DataFrame:
    """Forecast each database's daily total duration for the ``horizon_days`` after the period.

    Daily totals are aggregated in Spark; each database's series (one value
    per day) is then fitted in its own group.
    """
    daily = daily_database_durations(executions, start, end)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        alpha, pred = smoothing_forecast(pdf["y"].to_numpy(), horizon_days)
        last = pd.Timestamp(pdf["day"].iloc[-1])
        days = [(last + pd.Timedelta(days=i + 1)).date() for i in range(horizon_days)]
        return pd.DataFrame({"database_id": pdf["database_id"].iloc[0], "day": days,
                             "predicted_us": pred, "alpha": alpha})

    return daily.groupBy("database_id").applyInPandas(fit, FORECAST_SCHEMA).drop("alpha")
