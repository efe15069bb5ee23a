"""Forecasts: the fitted lines against numpy, and the learned load forecast against a seasonal baseline."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tuneloop.operators import forecast as fc
from tuneloop.sources.tables import scan_table
from tests.conftest import data_dir


def test_line_fit_matches_numpy(spark, sf001):
    e = scan_table(spark, sf001, "query_executions")
    fits = {(r.database_id, r.query_id): r for r in
            fc.forecast_hot_queries(e, "2025-11-01", "2025-12-01", 1, None).collect()}
    daily = fc.daily_query_durations(e, "2025-11-01", "2025-12-01").toPandas()
    for (db, q), g in list(daily.groupby(["database_id", "query_id"]))[:40]:
        y = np.zeros(30)
        for d, v in zip(g.day, g.y):
            y[(d - np.datetime64("2025-11-01").astype(object)).days] = v
        slope, intercept = np.polyfit(np.arange(30), y, 1)
        r = fits[(db, q)]
        assert r.slope == pytest.approx(slope, rel=1e-6, abs=1e-6)
        assert r.projected_us == pytest.approx(max(0.0, intercept + slope * 30), rel=1e-6, abs=1e-3)


def test_one_day_of_history_projects_its_value(spark):
    daily = spark.createDataFrame([(1, 5, 70.0)], "database_id long, query_id long, y double").withColumn(
        "day", F.lit("2025-11-01").cast("date"))
    r = fc.fit_daily_lines(daily, ["database_id", "query_id"], "2025-11-01", "2025-11-02", 1).first()
    assert (r.slope, r.intercept, r.projected_us) == (0.0, 70.0, 70.0)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_load_forecast_beats_last_week(spark, scale):
    e = scan_table(spark, data_dir(scale), "query_executions")
    history = fc.daily_database_durations(e, "2025-11-01", "2025-12-01").toPandas()
    model_err = naive_err = 0.0
    for _, g in history.groupby("database_id"):
        y = g.sort_values("day").y.to_numpy()
        _, pred = fc.smoothing_forecast(y[:23], 7)
        model_err += np.abs(pred - y[23:30]).mean()
        naive_err += np.abs(y[16:23] - y[23:30]).mean()
    assert model_err <= naive_err
    out = fc.forecast_database_load(e, "2025-11-01", "2025-12-01").collect()
    assert len(out) == 7 * history.database_id.nunique() and all(r.predicted_us >= 0 for r in out)
