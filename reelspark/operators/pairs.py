"""Pair counts over link tables: people who share films, genres given together.

Counting, for every pair of members, the groups they share is a sparse
matrix product: each (pair, shared group) incidence has to be counted once.
The self-join that produces those incidences is done in blocks, so a group
with a very large membership is split across many join keys instead of
producing all of its pairs in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.session import checkpoint_root


def shared_group_pairs(links: DataFrame, group: str, member: str, min_shared: int = 1,
                       block_size: int = 64) -> DataFrame:
    """Unordered member pairs sharing at least ``min_shared`` groups.

    ``links`` holds distinct (group, member) rows.  Returns member_a < member_b
    and shared (the number of groups holding both).

    Steps: members in fewer than ``min_shared`` groups cannot qualify and are
    dropped first.  Each group of k members is cut into ceil(k / block_size)
    blocks by a hash of the member; a row is copied to every block pair its
    block takes part in, and the join key (group, block_i, block_j) yields at
    most block_size^2 pairs.  Pair counts are then summed with a partial
    aggregate.  The links and the blocked rows are each checkpointed once (to
    the shared checkpoint folder), because both sides of the self-join and the
    size counts read them.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.col(group).alias("g"), F.col(member).alias("m")).checkpoint(eager=True)
    if min_shared > 1:
        busy = links.groupBy("m").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_shared)
        links = links.join(busy.select("m"), "m", "left_semi")
    sizes = links.groupBy("g").agg(F.count(F.lit(1)).alias("k"))
    blocked = (links.join(sizes, "g")
               .withColumn("nb", F.ceil(F.col("k") / F.lit(block_size)).cast("int"))
               .withColumn("blk", F.pmod(F.xxhash64("m"), F.col("nb")).cast("int"))
               .checkpoint(eager=True))
    # Left copies: (blk, j) for every j >= blk.  Right copies: (i, blk) for every i <= blk.
    left = blocked.select(
        "g", F.col("m").alias("a"), F.col("blk").alias("bi"),
        F.explode(F.sequence(F.col("blk"), F.col("nb") - 1)).alias("bj"))
    right = blocked.select(
        "g", F.col("m").alias("b"), F.col("blk").alias("bj"),
        F.explode(F.sequence(F.lit(0), F.col("blk"))).alias("bi"))
    joined = left.join(right, ["g", "bi", "bj"])
    # Within one block both orders appear; across blocks each pair appears once.
    joined = joined.where((F.col("bi") < F.col("bj")) | (F.col("a") < F.col("b")))
    pairs = joined.select(F.least("a", "b").alias("member_a"), F.greatest("a", "b").alias("member_b"))
    counted = pairs.groupBy("member_a", "member_b").agg(F.count(F.lit(1)).alias("shared"))
    return counted.where(F.col("shared") >= min_shared)


def small_group_pairs(links: DataFrame, group: str, member: str) -> DataFrame:
    """Ordered-by-value member pairs per group, for groups of bounded size.

    Used for genres of a film: a film carries at most one row per genre of a
    fixed dictionary, so its pairs are bounded by that dictionary.
    """
    a = links.select(F.col(group).alias("g"), F.col(member).alias("a"))
    b = links.select(F.col(group).alias("g"), F.col(member).alias("b"))
    joined = a.join(b, "g").where(F.col("a") < F.col("b"))
    return joined.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
