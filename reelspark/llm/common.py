"""Helpers shared by the corpus operators: tables, stored results, connected classes."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.session import checkpoint_root, ship_package, work_path

#: Bytes of text that a task turns into numpy arrays at once.
SLICE_BYTES = 2_000_000
#: Ids of documents are sent to every task up to this many, at most 32 MB, so that texts need no shuffle.
BROADCAST_IDS = 2_000_000


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def prepare(spark: SparkSession) -> None:
    """Make sure that executors can import this package and that a shared folder is set."""
    checkpoint_root(spark)
    ship_package(spark)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files that outlive any executor, and see one
    evaluation of ``df``.
    """
    spark = df.sparkSession
    path = work_path(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string column into runs of rows of about ``max_bytes``; yields the first row's index and the run."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield first, texts.slice(first, last - first)
        first = last


_PARTS = 64


def table_rows(table: np.ndarray) -> pa.RecordBatch:
    """One task's table of 64-bit integers, cut into parts for :func:`sum_tables`."""
    width = -(-len(table) // _PARTS)
    lot = zlib.crc32(table[:4096].tobytes()) % 256
    return pa.RecordBatch.from_arrays(
        [pa.array([lot] * _PARTS, pa.int32()), pa.array(range(_PARTS), pa.int32()),
         pa.array([table[k * width:(k + 1) * width].tobytes() for k in range(_PARTS)], pa.binary())], ["lot", "part", "numbers"])


def sum_tables(rows: DataFrame, make: Callable, length: int) -> np.ndarray:
    """Sum of the tables of ``length`` integers that ``make`` yields in each task, as :func:`table_rows`.

    Tables are added up in two levels, so no task receives those of all others;
    the driver receives one table.
    """
    def add(table: pa.Table) -> pa.Table:
        total = 0
        for numbers in table.column("numbers"):
            total = total + np.frombuffer(numbers.as_buffer(), dtype=np.int64)
        return pa.table({"lot": table.column("lot")[:1], "part": table.column("part")[:1],
                         "numbers": pa.array([total.tobytes()], pa.binary())})

    schema = "lot int, part int, numbers binary"
    parts = (rows.mapInArrow(make, schema).groupBy("lot", "part").applyInArrow(add, schema)
             .groupBy("part").applyInArrow(add, schema).collect())
    parts = [np.frombuffer(p.numbers, dtype=np.int64) for p in sorted(parts, key=lambda p: p.part)]
    return np.concatenate(parts) if parts else np.zeros(length, dtype=np.int64)


def classes(links: DataFrame) -> DataFrame:
    """Connected classes of a graph given as links ``(a, b)`` between 64-bit ids.

    Returns ``(id, class_id)`` for every id that has a link to another one;
    ``class_id`` is the smallest id of its class.  Alternates the large-star and
    small-star steps, which need few rounds and keep at most one link per id, so
    a class that holds most ids costs no more than many small ones.  Rounds are
    checkpointed; only a count and a checksum reach the driver.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    mark = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a")
        edges = (small.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                 .select("e.*").where("a <> b").distinct().checkpoint())
        seen = edges.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("a", "b"), 32))).first()
        if seen == mark:
            break
        mark = seen
    return edges.select(F.col("a").alias("id"), F.col("b").alias("class_id")).union(
        edges.select("b", "b").distinct())
