"""Loading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterstream.schemas import TOPIC_SCHEMA
from meterstream.session import use_utc


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the input has fewer splits than cores.

    Decoding and parsing cost far more per row than moving the row, so an
    input stored as a few large unsplittable files is redistributed before
    that work. Inputs with at least as many splits as cores (any large
    table) are left as they are, with no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def topic_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """``reading_messages``: one row per delivered message of the reading topic."""
    use_utc(spark)
    dump = table(spark, data_dir, "reading_messages")
    return spread(dump.select(*[F.col(f.name).cast(f.dataType) for f in TOPIC_SCHEMA.fields]))


def meter_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``meter_lines``: ``file_path, line_no, line`` of landed meter files."""
    use_utc(spark)
    return spread(table(spark, data_dir, "meter_lines"))


def meter_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """``meter_files``: the landing folder listing, ``file_path, household, modified_at``."""
    return table(spark, data_dir, "meter_files")
