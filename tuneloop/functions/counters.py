"""Deltas of cumulative counters that restart.

A host keeps running totals (index reads, hint uses) that drop to zero when it
restarts. A reading smaller than the one before means a restart, so the new
reading is itself the delta; the first reading is only a baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def counter_delta(value: Column, previous: Column) -> Column:
    """Delta of a running total: null with no previous reading, the value itself after a restart."""
    return (F.when(previous.isNull() | value.isNull(), F.lit(None).cast("bigint"))
            .when(value < previous, value)
            .otherwise(value - previous))


def with_counter_deltas(df, keys, order: str, counters, prefix: str = "delta_"):
    """Add ``delta_<counter>`` columns, each against the previous row of the same keys."""
    w = Window.partitionBy(*keys).orderBy(order)
    for c in counters:
        df = df.withColumn(prefix + c, counter_delta(F.col(c), F.lag(c).over(w)))
    return df


def with_sparse_counter_delta(df, keys, order: str, counter: str, out: str):
    """Delta of a counter that is sometimes unread (null): compared with the last non-null reading."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    previous = F.last(counter, ignorenulls=True).over(w)
    return df.withColumn(out, counter_delta(F.col(counter), previous))
