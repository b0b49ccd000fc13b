"""Distinct people over any period from stored daily summaries.

A summary is a HyperLogLog sketch of the people of one group and day.  Sketches of
different days can be merged, so a period is answered without the rows behind it, and
new days are appended.  A second summary of the same group and day, from films that
came later, merges like any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: log2 of a sketch's registers: a standard error of 0.8 %.
PRECISION = 14


def daily_sketches(rows: DataFrame, group: str, day: str, member: str) -> DataFrame:
    """One row ``(group, day, sketch)`` for each group and day."""
    return (rows.select(F.col(group).alias("group"), F.col(day).alias("day"), F.col(member).alias("member")).distinct()
            .groupBy("group", "day").agg(F.hll_sketch_agg("member", PRECISION).alias("sketch")))


def decades(sketches: DataFrame) -> list[tuple[dt.date, dt.date]]:
    """First and last day of each decade that has a summary."""
    starts = sketches.select((F.floor(F.year("day") / 10) * 10).cast("int").alias("year")).distinct().collect()
    return [(dt.date(r.year, 1, 1), dt.date(r.year + 9, 12, 31)) for r in sorted(starts)]


def reach(sketches: DataFrame, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Estimated distinct members per group and period ``(first day, last day)``, both days included."""
    if not periods:
        return sketches.select("group", F.col("day").alias("period_from"), F.col("day").alias("period_to"),
                               F.lit(0.0).alias("people")).limit(0)
    spans = F.array(*[F.struct(F.lit(a).alias("period_from"), F.lit(b).alias("period_to")) for a, b in periods])
    held = F.filter(spans, lambda p: F.col("day").between(p["period_from"], p["period_to"]))
    return (sketches.select("group", "sketch", F.inline(held)).groupBy("group", "period_from", "period_to")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("people")))
