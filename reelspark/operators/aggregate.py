"""Grouped and global aggregates, and result summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def summarize_result(df: DataFrame, metric: str, listable_rows: int = 10) -> DataFrame:
    """One row of summary figures for ``metric``: count, min, max, mean and size flags."""
    value = F.col(metric).cast("double")
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(value).alias("non_null"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.avg(value).alias("mean_value"),
    ).select(
        F.lit(metric).alias("metric"), "rows", "non_null", "min_value", "max_value", "mean_value",
        (F.col("rows") == 0).alias("is_empty"),
        (F.col("rows") <= listable_rows).alias("listable"),
    )


def year_of(col: str) -> Column:
    return F.year(F.col(col)).cast("int")


def cube_counting_once(rows: DataFrame, many: str, others: tuple[str, ...], total: str, mean: str) -> DataFrame:
    """Summarise ``rows`` by every subset of the array column ``many`` and the columns ``others``.

    A row counts once in each of its values of ``many``, and once wherever ``many``
    isn't part of the subset; a row without any value has null there.  ``grouped_by``
    names the subset, so a subtotal differs from a group of nulls.  ``total`` is summed and ``mean`` averaged over values that aren't null.

    All subsets come from one pass: each row is marked at its first value of ``many``,
    and subsets without ``many`` add up marked rows only.
    """
    names = (many, *others)
    spread = rows.select(*others, F.col(total).alias("_total"), F.col(mean).cast("double").alias("_mean"),
                         F.posexplode_outer(F.array_distinct(many)).alias("_at", many))
    spread = spread.withColumn("_once", F.coalesce(F.col("_at"), F.lit(0)) == 0)
    subsets = [[n for k, n in enumerate(names) if bits >> k & 1] for bits in range(2 ** len(names))]
    once, value = F.col("_once"), {c: F.when(F.col("_once"), F.col(c)) for c in ("_total", "_mean")}
    grouped = spread.groupingSets([[F.col(n) for n in s] for s in subsets], *[F.col(n) for n in names]).agg(
        F.concat_ws(",", *[F.when(F.grouping(n) == 0, F.lit(n)) for n in names]).alias("grouped_by"),
        (F.grouping(many) == 0).alias("_split"), F.count("*").alias("_n"), F.count_if(once).alias("_n_once"),
        F.sum("_total").alias("_sum"), F.sum(value["_total"]).alias("_sum_once"),
        F.avg("_mean").alias("_avg"), F.avg(value["_mean"]).alias("_avg_once"))
    pick = [F.when(F.col("_split"), F.col(c)).otherwise(F.col(f"{c}_once")) for c in ("_n", "_sum", "_avg")]
    return grouped.select("grouped_by", *names, pick[0].alias("rows"), pick[1].alias("total"), pick[2].alias("mean")).where("rows > 0")
