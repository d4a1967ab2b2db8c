"""Column helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, keep: list[str], columns: dict[str, Column]) -> DataFrame:
    """Compute ``columns`` once per row, next to the ``keep`` columns.

    The values come out of a one-row generator. Catalyst keeps later filters
    on them above the generator, so a filter such as ``error IS NULL`` tests
    the computed value instead of being pushed below and re-evaluating every
    branch of an expensive expression (JSON parsing, splitting, regular
    expressions) inside the filter.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))
