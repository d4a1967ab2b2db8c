"""Judging web captures by the block and allow lists that were in force when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from meterstream.llm.tables import written


def url_host(url: Column) -> Column:
    """The lower-case host name of a URL, without user, port and final dots; null where there is none."""
    rest = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.regexp_replace(rest, r"\.+$", ""), F.lit(""))


def list_intervals(changes: DataFrame) -> DataFrame:
    """Dated list entries as the intervals in which each was in force.

    ``changes`` has ``domain, action, listed_at``: from ``listed_at`` on, the
    domain is on the list for ``action`` ('block' or 'allow'), or on none for
    'remove'. An entry holds until the domain's next one; of entries of the
    same moment, the last by name of action holds. Returns ``domain, action,
    since, until``, with a null ``until`` where it still holds. Entries without
    a domain or a date are ignored.
    """
    changes = changes.where("domain is not null and listed_at is not null and action is not null")
    changes = changes.groupBy(F.lower("domain").alias("domain"), F.col("listed_at").alias("since")).agg(F.max("action").alias("action"))
    until = F.lead("since").over(Window.partitionBy("domain").orderBy("since"))
    return changes.select("domain", "action", "since", until.alias("until")).where("action != 'remove'")


def judged_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Every capture with the list entry that held for it when it was fetched.

    ``captures`` has ``url`` and ``fetched_at``; all of its columns are
    returned, and with them ``host``, ``listed_domain`` and ``action``. An
    entry holds for its domain and all names below it, and the most specific
    one decides. ``action`` is null where none held, where the URL has no host
    or where the time is unknown. Columns of these names in ``captures`` are
    replaced. No row is lost or doubled.

    Entries are first carried over to the hosts that occur. Each host then has
    a time line of segments that do not overlap, so a capture meets one segment
    at most. The time lines are stored before the join, which has an exchange on
    either side then, so Spark may split the captures of a very common host.
    """
    captures = captures.drop("listed_domain", "action", "host").withColumn("host", url_host(F.col("url")))
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    hosts = captures.where("host is not null").select("host").distinct().select("host", F.explode(above).alias("domain"))
    holding = hosts.join(list_intervals(changes), "domain").select("host", "domain", "action", "since", "until")

    points = holding.select("host", F.explode(F.array("since", "until")).alias("since")).where("since is not null").distinct()
    segments = points.withColumn("until", F.lead("since").over(Window.partitionBy("host").orderBy("since")))
    one, entry = segments.alias("one"), holding.alias("entry")
    covered = (F.col("one.host") == F.col("entry.host")) & (F.col("entry.since") <= F.col("one.since"))
    covered &= F.col("entry.until").isNull() | (F.col("one.since") < F.col("entry.until"))
    most_specific = F.max(F.struct(F.length("entry.domain").alias("length"), F.col("entry.domain"), F.col("entry.action"))).alias("best")
    time_line = one.join(entry, covered).groupBy("one.host", "one.since", "one.until").agg(most_specific)
    time_line = time_line.select(F.col("host").alias("_host"), F.col("since").alias("_since"), F.col("until").alias("_until"), F.col("best.domain").alias("listed_domain"), F.col("best.action").alias("action"))
    time_line = written(time_line, "time-lines")

    when = (F.col("host") == F.col("_host")) & (F.col("_since") <= F.col("fetched_at")) & (F.col("_until").isNull() | (F.col("fetched_at") < F.col("_until")))
    return captures.join(time_line, when, "left").drop("_host", "_since", "_until")
