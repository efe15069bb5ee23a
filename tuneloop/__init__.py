"""tuneloop: workload analytics and index advice for fleets of relational databases, on Spark.

The package reads a help-desk ticket database and the query telemetry of the
databases that serve it, and turns that history into time-bucketed features,
index candidates, scores, forecasts, guarded actions and before/after reports.
Every operator takes and returns Spark DataFrames; nothing is collected to the
driver.
"""

__version__ = "0.1.0"


def _ship_by_value():
    """Pickle this package's functions by value, so Python workers need no install of it."""
    try:
        import sys

        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, ValueError):
        pass


_ship_by_value()
