"""Stored tables that take updates: rows lie in buckets by key, and each bucket in versions.

Parquet files can't be changed in place.  An upsert therefore writes a new version
of the buckets it touches, and only of those, and then adds one file to the table's
log that names them.  Readers take the newest logged version of each bucket, so they
see an upsert as a whole or not at all, and a failed one never.  One job at a time
may write to a table.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelspark.session import checkpoint_root

#: Rows that a bucket holds when a table is created, about.
BUCKET_ROWS = 1_000_000
_LOG = "version bigint, bucket int, buckets int, columns string"


@dataclass(frozen=True)
class UpsertResult:
    """Rows that an upsert added and changed, and the number of buckets it wrote."""
    inserted: int
    updated: int
    buckets_written: int


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(buckets)).cast("int")


def _write(rows: DataFrame, path: str, key: str, version: int, buckets: int) -> None:
    """Write ``rows`` as one version of their buckets, then log these."""
    spark, folder = rows.sparkSession, f"{path}/rows/version={version}"
    placed = rows.withColumn("bucket", _bucket(key, buckets))
    placed.repartition("bucket").write.partitionBy("bucket").parquet(folder)
    # One entry per bucket; an empty table logs none, under number -1.
    written = [r.bucket for r in spark.read.schema("bucket int").parquet(folder).distinct().collect()] or [-1]
    entries = [(version, b, buckets, rows.schema.json()) for b in sorted(written)]
    spark.createDataFrame(entries, _LOG).coalesce(1).write.mode("append").parquet(f"{path}/log")


def create_keyed(rows: DataFrame, path: str, key: str = "id", buckets: int | None = None) -> None:
    """Store ``rows`` as a new table at ``path``, in enough buckets of about :data:`BUCKET_ROWS` rows."""
    _write(rows, path, key, 0, buckets or max(1, -(-rows.count() // BUCKET_ROWS)))


@dataclass(frozen=True)
class _State:
    versions: dict[int, int]  # the newest version of each bucket that has rows
    last: int
    buckets: int
    columns: StructType


def _state(spark: SparkSession, path: str) -> _State:
    log = spark.read.schema(_LOG).parquet(f"{path}/log")
    newest = log.groupBy("bucket").agg(F.max(F.struct("version", "buckets", "columns")).alias("entry")).collect()
    last = max(r.entry for r in newest)
    return _State({r.bucket: r.entry.version for r in newest if r.bucket >= 0}, last.version, last.buckets,
                  StructType.fromJson(json.loads(last.columns)))


def _read(spark: SparkSession, path: str, state: _State, buckets: list[int]) -> DataFrame:
    folders = [f"{path}/rows/version={state.versions[b]}/bucket={b}" for b in sorted(buckets)]
    return spark.read.schema(state.columns).parquet(*folders) if folders else spark.createDataFrame([], state.columns)


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """The table's rows after the last upsert."""
    state = _state(spark, path)
    return _read(spark, path, state, list(state.versions))


def upsert(incoming: DataFrame, path: str, key: str = "id") -> UpsertResult:
    """Add the rows whose key the table lacks and update those that differ from it.

    ``incoming`` has one row per key, with any of the table's columns; the others
    keep their value, and are null in new rows.  Null equals null.  Rows that change
    nothing touch no bucket, so a repeated upsert writes nothing.
    """
    spark = incoming.sparkSession
    checkpoint_root(spark)
    state = _state(spark, path)
    types = {f.name: f.dataType for f in state.columns}
    columns = [c for c in incoming.columns if c != key]
    new = incoming.select(F.col(key).cast(types[key]).alias(key), F.struct(
        *[F.col(c).cast(types[c]).alias(c) for c in columns]).alias("new"))
    old = _read(spark, path, state, list(state.versions)).select(key, F.struct(*columns).alias("old")).distinct()
    changes = (new.join(old, key, "left").where(F.col("old").isNull() | ~F.col("new").eqNullSafe(F.col("old")))
               .select(key, "new", F.col("old").isNull().alias("absent"), _bucket(key, state.buckets).alias("bucket")).checkpoint())
    touched = changes.groupBy("bucket").agg(F.count_if("absent").alias("inserted"), F.count_if(~F.col("absent")).alias("updated")).collect()
    if not touched:
        return UpsertResult(0, 0, 0)
    before = _read(spark, path, state, [r.bucket for r in touched if r.bucket in state.versions])
    merged = before.join(changes.select(key, "new"), key, "full")
    merged = merged.select(*[F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) if c in columns
                             else F.col(c) for c in state.columns.names])
    _write(merged, path, key, state.last + 1, state.buckets)
    return UpsertResult(sum(r.inserted for r in touched), sum(r.updated for r in touched), len(touched))
