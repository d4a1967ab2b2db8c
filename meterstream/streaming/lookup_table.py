"""A table of the monitoring job's statistics for lookups, kept current from what changed.

Reading the whole state for every round of lookups costs what all households
cost. This table takes only the households whose state changed since it was last
brought up to date, from the state's change feed, and is divided into buckets by
a hash of the household, so that a lookup of one key reads one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterstream.operators.lookup import lookup_household
from meterstream.operators.stats_table import MergedTable
from meterstream.streaming.state import committed_batches, read_raw_state, read_state_changes, with_statistics

_FIELDS = ("voltage_sum", "reading_count", "voltage_min", "voltage_max")


def _newest(rows: DataFrame) -> DataFrame:
    """Each household as its latest micro-batch left it."""
    return rows.groupBy("bucket", "household").agg(F.max("latest").alias("latest"))


class LookupTable:
    """Statistics of every household in a folder shared by the cluster, as of the last ``refresh``.

    The folder keeps its number of ``buckets`` in its name: opened with another
    number, the table is built anew beside the old one. One writer at a time.
    """

    def __init__(self, spark: SparkSession, checkpoint: str, path: str, buckets: int = 32):
        self.spark = spark
        self.checkpoint = checkpoint
        self.buckets = buckets
        self.log = MergedTable(spark, f"{path.rstrip('/')}/buckets-{buckets}", _newest, divided_by=("bucket",))

    def _bucket(self, household):
        return F.pmod(F.xxhash64(household), F.lit(self.buckets)).cast("int")

    def changes(self, after: int, last: int) -> DataFrame:
        """Households changed in the micro-batches from ``after + 1`` to ``last``, each as the latest left it.

        All households when the checkpoint no longer keeps the changes since ``after``.
        """
        first, _ = committed_batches(self.spark, self.checkpoint)
        if after + 1 < first or after < 0:
            rows = read_raw_state(self.spark, self.checkpoint, last).withColumn("batch_id", F.lit(last).cast("long"))
        else:
            rows = read_state_changes(self.spark, self.checkpoint, after + 1, last)
        latest = F.struct("batch_id", *_FIELDS).alias("latest")
        return _newest(rows.select(self._bucket(F.col("household")).alias("bucket"), "household", latest))

    def refresh(self) -> int:
        """Take in what the job has committed since the last refresh; the micro-batch the table now stands at."""
        _, last = committed_batches(self.spark, self.checkpoint)
        done = self.log.last_batch()
        if last > done:
            self.log.merge(self.changes(done, last).repartition("bucket"), last)
        return max(last, done)

    def stats(self, zero_seed: bool = True) -> DataFrame:
        """All households' statistics, with the columns of ``read_state``."""
        return with_statistics(self.log.rows().select("household", "latest.*"), zero_seed)

    def lookup(self, household: str | None, zero_seed: bool = True) -> DataFrame:
        """Answer one key, hit or miss, from the bucket that it belongs to."""
        in_bucket = self.log.rows().where(F.col("bucket") == self._bucket(F.lit(household)))
        return lookup_household(self.spark, with_statistics(in_bucket.select("household", "latest.*"), zero_seed), household)
