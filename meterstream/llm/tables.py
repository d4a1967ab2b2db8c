"""Input tables, and tables written between the steps of a job."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterstream.session import fresh_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the folder that the cluster shares, and read back.

    Later steps then read stored rows instead of computing them again, every
    executor sees them, and losing an executor loses none of them.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_to_tasks(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Broadcast ``value``, and return the function by which tasks get it.

    An ordinary broadcast names the classes of its objects, which executors
    without this package cannot load; here the classes travel along. A Python
    worker loads the value once and keeps it from one task to the next.
    """
    sent = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def received() -> Any:
        held = sent.value
        if "pickled" in held:
            held["value"] = pickle.loads(held.pop("pickled"))
        return held["value"]

    return received


def with_group_minimum(df: DataFrame, keys: list[str], value: str, name: str, parts: int = 64) -> DataFrame:
    """Add ``name``: the smallest ``value`` among the rows that share ``keys`` (which are never null here).

    Each group is first split into ``parts`` by a hash of ``value``. Minima are
    taken per part, then over the parts, and handed back part by part, so a key
    that holds a large share of all rows is never gathered in one task. Rows are
    dealt out once, for their part's minimum and for the group's.
    """
    salted = df.withColumn("_part", F.pmod(F.xxhash64(value), F.lit(parts)).cast("int")).repartition(*keys, "_part")
    minima = salted.groupBy(*keys, "_part").agg(F.min(value).alias(name))
    handed_back = minima.withColumn(name, F.min(name).over(Window.partitionBy(*keys)))
    return salted.join(handed_back, [*keys, "_part"]).drop("_part")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))
