"""Archiving expired statistics: nothing is lost or counted twice, whatever fails."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tuneloop import schemas
from tuneloop.operators import telemetry as tm
from tuneloop.sources import history as hist

CUTS = [dt.datetime(2025, 11, 2, 7, 30), dt.datetime(2025, 11, 2, 20), dt.datetime(2025, 11, 4)]


@pytest.fixture()
def stats(spark):
    """Five days of statistics of two plans, every 6 hours."""
    rows = [(1, 1, plan, at, at.date(), 10 * plan + i, i, None if plan == 1 else i, 1, 0)
            for plan in (1, 2) for i in range(20) for at in [dt.datetime(2025, 11, 1) + dt.timedelta(hours=6 * i)]]
    return spark.createDataFrame(rows, schemas.INTERVAL_STATS)


def rows(df):
    return sorted(map(str, df.collect()))


def archived(stats, until):
    """What the history must hold: the expired statistics added up by day."""
    return rows(stats.filter(F.col("interval_start") < F.lit(until)).groupBy("database_id", "query_id", "plan_id", "day").agg(
        *[F.sum(c).alias(c) for c in hist.TOTALS]))


def test_plans_to_force_follows_ties_and_thresholds(spark):
    at = {True: dt.datetime(2025, 11, 30), False: dt.datetime(2025, 11, 10)}
    made = []

    def run(query, plan, recent, times, us):
        first = len(made)
        made.extend((first + i, 1, query, plan, at[recent], at[recent], us, 0, 0, 0) for i in range(times))

    run(1, 1, False, 10, 100), run(1, 2, True, 10, 121)                                       # slower by 21 percent
    run(2, 1, False, 10, 100), run(2, 2, True, 10, 120)                                       # by no more than 20
    run(3, 1, False, 9, 100), run(3, 2, True, 10, 500)                                        # the faster plan ran too seldom
    run(4, 1, False, 10, 100), run(4, 2, True, 9, 500)                                        # the current one did
    run(5, 1, True, 10, 300), run(5, 2, True, 10, 400), run(5, 3, False, 10, 100), run(5, 4, False, 10, 100)   # ties
    run(6, 1, True, 10, 100)                                                                  # no other plan
    table = spark.createDataFrame([*made, *made[:15]], schemas.QUERY_EXECUTIONS)
    got = sorted(map(tuple, tm.plans_to_force(table, "2025-12-01").collect()))
    assert got == [(1, 1, 2, 1, 10, 121.0, 100.0, 210.0), (1, 5, 2, 4, 10, 400.0, 100.0, 3000.0)]
