"""Order-dependent operators: first occurrences, global positions, top-N.

Spark rows have no order, so every operator here takes the order explicitly
as columns.  None of them moves all rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelspark.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def first_by_key(df: DataFrame, keys: list[str], order_cols: list[str],
                 keep: list[str] | None = None) -> DataFrame:
    """One row per key: the one that comes first by ``order_cols``.

    Planned as ``min(struct(order..., keep...))`` per key, a partial aggregate,
    so a key repeated millions of times is reduced on the map side and never
    gathered into one task.  ``order_cols`` must break ties for the choice to be
    deterministic.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    carried = order_cols + [c for c in keep if c not in order_cols]
    firsts = df.groupBy(*keys).agg(F.min(F.struct(*carried)).alias("_first"))
    return firsts.select(*keys, "_first.*")


def with_global_sequence(df: DataFrame, order_cols: list[str], name: str = "seq",
                         num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in the total order of ``order_cols``.

    The order columns must be unique per row.  Rows are range-partitioned and
    sorted within partitions; each row's local index comes from
    ``monotonically_increasing_id`` and each partition's offset from a tiny
    per-partition count table (one row per partition, so its broadcast is
    bounded).  No step puts all rows into one task, unlike ``row_number()``
    over an unpartitioned window.  The numbered partitions are checkpointed
    (eagerly, to the shared checkpoint folder) so the counts and the rows come
    from one evaluation of the range partitioning.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    ranged = (df.repartitionByRange(n, *order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    ranged = ranged.select(
        "*",
        F.shiftright("_mid", _LOCAL_BITS).alias("_part"),
        F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("_local"))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.col("_offset") + F.col("_local") + 1).drop(
        "_mid", "_part", "_local", "_offset")


def in_range_parts(df: DataFrame, order_cols: list[str], name: str = "part") -> DataFrame:
    """Sort ``df`` into parts that follow each other in the order of ``order_cols``, numbered in ``name``.

    Running values over all rows then need a window within each part, and one small
    table of what each part hands on to those after it.  The parts are checkpointed,
    so both come from one evaluation.
    """
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(*order_cols).withColumn(name, F.spark_partition_id()).checkpoint()


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` (a top-k: each task keeps only its best n).

    ``order`` should end with a unique tie-breaker.  With ``rank_col`` the rows
    get their 1-based rank; the window runs over the n kept rows only.
    """
    head = df.orderBy(*order).limit(n)
    if rank_col is None:
        return head
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
