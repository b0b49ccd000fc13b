"""Shard documents by vector bin packing: bytes, words and rows balanced together.

The unit that is placed is a group of equal texts.  Each group is a vector of
bytes, words and rows and goes to the shard where its dot product with the
residual capacity is highest.  The few largest groups are placed first; the others
are dealt into lots of bounded size, which are packed side by side, each into its
share of the capacity that is left.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.llm.common import documents, prepare, stored
from reelspark.llm.mixing import word_count

SHARDS = 8
#: Groups of equal texts that are packed together in one task.
LOT_GROUPS = 50_000
_SLOT_ROWS = 200_000


def pack(vectors: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Place each row of ``vectors`` where its dot product with the residual capacity is highest.

    ``left`` holds the capacity of each shard by dimension, in the units of
    ``vectors``; it is reduced in place.  Both are compared in shares of the mean
    capacity, so bytes, words and rows weigh alike.  Large groups come first.
    """
    unit = np.where(left.mean(axis=0) > 0, left.mean(axis=0), 1.0)
    parts, room = vectors / unit, left / unit
    out = np.zeros(len(parts), dtype=np.int32)
    for k in np.argsort(-parts.max(axis=1), kind="stable") if len(parts) else ():
        shard = int((room @ parts[k]).argmax())
        out[k] = shard
        room[shard] -= parts[k]
    left[:] = room * unit
    return out


def shard_groups(groups: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard of each group from ``(key, bytes, words, rows)``; returns ``(key, shard)``.

    Groups that alone hold more than a thousandth of all bytes, fewer than 1,000,
    are packed first.  Every lot then gets its share of the capacity that they
    leave, so lots can be packed independently and the shards still end near equal.
    """
    sizes = ["bytes", "words", "rows"]
    n, *totals = groups.agg(F.count("*"), *[F.sum(c) for c in sizes]).first()
    totals = np.array([t or 0 for t in totals], dtype=float)
    large = F.col("bytes") > float(totals[0]) / 1000
    heavy = groups.where(large).toPandas().sort_values("key")
    left = np.tile(totals / shards, (shards, 1))
    heavy["shard"] = pack(heavy[sizes].to_numpy(float), left)
    shares = np.clip(left, 0, None)
    shares = shares / np.where(shares.sum(axis=0) > 0, shares.sum(axis=0), 1.0)

    def pack_lot(lot: pd.DataFrame) -> pd.DataFrame:
        lot = lot.sort_values("key")
        # Each lot starts its comparison at another shard, so that ties don't add up in one.
        turn = np.roll(np.arange(shards), int(lot["lot"].iloc[0]))
        vectors = lot[sizes].to_numpy(float)
        return lot.assign(shard=turn[pack(vectors, shares[turn] * vectors.sum(axis=0))])[["key", "shard"]]

    lots = max(1, -(-n // LOT_GROUPS))
    packed = (groups.where(~large).withColumn("lot", F.pmod(F.xxhash64("key"), F.lit(lots)))
              .groupBy("lot").applyInPandas(pack_lot, "key string, shard int"))
    alone = groups.sparkSession.createDataFrame(
        [(g.key, int(g.shard)) for g in heavy.itertuples()], "key string, shard int")
    return packed.union(alone)


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, size, text checksum, shard and slot within the shard.

    Size is the text's UTF-8 bytes plus one; null texts have none of their own and
    form one group.  Equal texts share a shard, so shards are near equal as far as
    the largest group allows.  Slots count from 0 without gaps.  Repeated rows get
    a slot each.  An empty table gives an empty result.
    """
    prepare(docs.sparkSession)
    data = F.col(text_col).cast("binary")
    sized = stored(docs.select(
        F.col(id_col).alias("id"), (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(data), F.lit(0)).cast("long").alias("text_crc32"), word_count(F.col(text_col)).alias("words"),
        F.coalesce(F.sha2(data, 256), F.lit("")).alias("key")), "sharding/sizes")
    groups = stored(sized.groupBy("key").agg(F.sum("size").alias("bytes"), F.sum("words").alias("words"),
                                             F.count("*").alias("rows")), "sharding/groups")
    placed = stored(sized.join(shard_groups(groups, shards), "key").drop("key"), "sharding/placed")

    # Slots: rows are numbered within small parts of a shard, and each part starts where the ones before it end.
    parts = max(1, placed.count() // _SLOT_ROWS)
    placed = placed.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    order = Window.partitionBy("shard", "part").orderBy("id", "text_crc32")
    return (placed.withColumn("at", F.row_number().over(order) - 1).join(starts, ["shard", "part"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("first") + F.col("at")).alias("slot"), "words"))


def sharded_rows(docs: DataFrame, shards: int = SHARDS, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with their columns, and with ``size``, ``text_crc32``, ``words``, ``shard`` and ``slot``.

    Rows are found again by a hash of all their columns, so repeated rows get a slot
    each and null ids do no harm.  Columns of ``docs`` with one of these names are replaced.
    """
    hashed = docs.withColumn("row_hash", F.xxhash64(*[F.struct(F.col(c).isNull(), c) for c in docs.columns]))
    placed = shard_documents(hashed, shards, "row_hash", text_col)
    keys = ["row_hash", "size", "text_crc32"]
    text = F.col(text_col)
    rows = hashed.select(
        "row_hash", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(text.cast("binary")), F.lit(0)).cast("long").alias("text_crc32"), F.struct(*docs.columns).alias("row"))
    kept = [F.col(f"row.{c}") for c in docs.columns if c not in placed.columns]
    return rows.dropDuplicates(keys).join(placed, keys).select(*kept, "size", "text_crc32", "words", "shard", "slot")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Place every document in one of eight shards of near equal bytes, words and rows."""
    return shard_documents(documents(spark, root)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "words")
