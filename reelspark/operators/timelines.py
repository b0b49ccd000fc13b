"""Operators over time: latest value before a moment, overlapping periods, trailing sums.

Each of them cuts time (or the sorted rows) into pieces, so that a key with most of
the rows is worked on by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelspark.operators.ordering import in_range_parts


def latest_before(moments: DataFrame, facts: DataFrame, key: str, at: str, fact_at: str, fact: Column) -> DataFrame:
    """Add to each row of ``moments`` the latest of ``facts`` with its key, not after its time ``at``.

    ``fact`` is an orderable struct whose first field is the time; of facts at the same time
    the greatest counts.  The column ``fact`` is null where there is none.

    Both tables are sorted once by key and time, across partitions.  Each part looks
    up the latest fact within itself; a key that spans several parts also gets what
    its earlier parts saw last, which is at most one row for each part.
    """
    seen = facts.groupBy(F.col(key).alias("key"), F.col(fact_at).alias("at")).agg(F.max(fact).alias("fact"))
    asked = moments.select(F.col(key).alias("key"), F.col(at).alias("at"), F.struct("*").alias("row"))
    events = seen.withColumn("asks", F.lit(0)).unionByName(asked.withColumn("asks", F.lit(1)), allowMissingColumns=True)
    # The row's hash spreads many requests at one moment over several parts.
    placed = in_range_parts(events.withColumn("tie", F.xxhash64("row")), ["key", "at", "asks", "tie"])
    within = Window.partitionBy("part", "key").orderBy("at", "asks", "tie").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (placed.groupBy("part", "key").agg(F.max("fact").alias("last"))
               .select("part", "key", F.max("last").over(earlier).alias("carried")).where("carried is not null"))
    found = placed.withColumn("found", F.last("fact", ignorenulls=True).over(within)).where("asks = 1")
    return found.join(carried, ["part", "key"], "left").select("row.*", F.coalesce("found", "carried").alias("fact"))


def overlapping_pairs(periods: DataFrame, key: str, slice_days: int = 3653) -> DataFrame:
    """Pairs of rows ``(id, <key>, first_day, last_day)`` with the same key whose periods share a day.

    Periods are cut into slices of time, so rows meet only within a slice, by equal
    keys; a pair that shares several slices comes out in the first of them.
    Returns the two ids, the lower first, and the first and last shared day.
    """
    def slice_of(day: str) -> Column:
        return F.floor(F.unix_date(day) / slice_days).cast("int")

    cut = periods.select("id", F.col(key).alias("key"), "first_day", "last_day",
                         F.explode(F.sequence(slice_of("first_day"), slice_of("last_day"))).alias("slice"))
    a = cut.select("key", "slice", *[F.col(c).alias(f"a_{c}") for c in ("id", "first_day", "last_day")])
    b = cut.select("key", "slice", *[F.col(c).alias(f"b_{c}") for c in ("id", "first_day", "last_day")])
    shared = a.join(b, ["key", "slice"]).where("a_id < b_id").select(
        "a_id", "b_id", "slice", F.greatest("a_first_day", "b_first_day").alias("overlap_from"),
        F.least("a_last_day", "b_last_day").alias("overlap_to"))
    return (shared.where(F.col("overlap_from") <= F.col("overlap_to")).where(slice_of("overlap_from") == F.col("slice"))
            .drop("slice"))


def trailing_totals(rows: DataFrame, key: str, day: str, value: str, days: int = 365) -> DataFrame:
    """Per key and day with rows: the number of rows and the sum of ``value`` in the ``days`` days up to it.

    Rows are first added up per day.  Time is then cut into slices of ``days`` days;
    a day's total also goes to the next slice, which is as far as it can count.
    Returns ``(<key>, <day>, rows, total)``; the total of nulls only is null.
    """
    daily = rows.groupBy(key, day).agg(F.count("*").alias("n"), F.sum(value).alias("total"))
    daily = daily.withColumn("at", F.unix_date(day))
    own = F.floor(F.col("at") / days)
    cut = daily.withColumn("own", own).withColumn("slice", F.explode(F.array(own, own + 1)))
    trailing = Window.partitionBy(key, "slice").orderBy("at").rangeBetween(-(days - 1), 0)
    return (cut.select(key, day, "own", "slice", F.sum("n").over(trailing).alias("rows"), F.sum("total").over(trailing).alias("total"))
            .where("own = slice").drop("own", "slice"))


def unbroken_periods(rows: DataFrame, key: str, at: str, member: str, pause_seconds: int) -> DataFrame:
    """Periods of each key in which every row follows the one before by less than a pause.

    Returns the key, ``started_at``, ``ended_at``, ``rows`` and ``members``, the number
    of different values of ``member``.

    Rows are sorted by key and time across partitions, so a key with most rows is cut
    into parts.  Each part learns the time of the row before it and the start of the
    period that reaches into it, one small row for each part and key.
    """
    placed = in_range_parts(rows.select(F.col(key).alias("key"), F.col(at).alias("at"), F.col(member).alias("member")),
                            ["key", "at", "member"])
    within = Window.partitionBy("part", "key").orderBy("at", "member")
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)

    def handed_on(df: DataFrame, value: str, name: str) -> DataFrame:
        ends = df.groupBy("part", "key").agg(F.max(value).alias("last"))
        return df.join(ends.select("part", "key", F.max("last").over(earlier).alias(name)), ["part", "key"])

    before = F.coalesce(F.lag("at").over(within), F.col("before_part"))
    gap = F.unix_micros("at") - F.unix_micros(before)
    marked = handed_on(placed, "at", "before_part").withColumn(
        "start", F.when(F.coalesce(gap >= pause_seconds * 1_000_000, F.lit(True)), F.col("at")))
    begun = F.last("start", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0))
    dated = handed_on(marked, "start", "open_start").withColumn("started_at", F.coalesce(begun, F.col("open_start")))
    return dated.groupBy(F.col("key").alias(key), "started_at").agg(
        F.max("at").alias("ended_at"), F.count("*").alias("rows"), F.count_distinct("member").alias("members"))
