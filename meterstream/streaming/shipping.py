"""Make this package's Python functions loadable by Spark's Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

_shipped = False


def ship_package(spark: SparkSession) -> None:
    """Send functions of this package to workers by value.

    Executors may not have the package installed; pickling its functions by
    value lets stateful and pandas operators run wherever Spark sends them.
    """
    global _shipped
    if _shipped:
        return
    from pyspark import cloudpickle

    import meterstream

    cloudpickle.register_pickle_by_value(meterstream)
    _shipped = True
