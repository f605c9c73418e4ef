"""Validity ranges of versioned rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_start(keys: Sequence[str], start: str, tie_breaks: Sequence[str] = ()) -> Column:
    """Start of the following version of the same key (NULL for the last).

    Versions are ordered by ``start`` with NULL first; ``tie_breaks`` order
    versions that start on the same day.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(start).asc_nulls_first(),
                                          *[F.col(c).asc_nulls_last() for c in tie_breaks])
    return F.lead(F.col(start)).over(w)


def validity_end(keys: Sequence[str], start: str, gap_days: int = 1,
                 tie_breaks: Sequence[str] = ()) -> Column:
    """End of each version: the next version's start minus ``gap_days``, NULL for the last."""
    return F.date_sub(next_start(keys, start, tie_breaks), gap_days)


def with_validity(df: DataFrame, keys: Sequence[str], start: str, end: str, gap_days: int = 1,
                  tie_breaks: Sequence[str] = ()) -> DataFrame:
    """Replace ``end`` with an end date rebuilt from the start dates."""
    return df.withColumn(end, validity_end(keys, start, gap_days, tie_breaks))
