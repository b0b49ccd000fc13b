"""Compress vectors to one byte per part, with integer arithmetic only.

A vector's components become integers and are cut into equal parts.  Each part
position has a codebook of up to 256 entries, fitted by Lloyd's rounds, and a part
is stored as the index of its nearest entry.

The search for the nearest entry works on Walsh-Hadamard transforms of zero-padded
parts and entries.  The transform multiplies every squared distance by its length,
so comparisons stay exact.  Squared differences are added up in order of sequency,
slow changes first, and an entry is given up as soon as its sum exceeds the full
distance of another one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.common import prepare, stored, sum_tables, table_rows

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: A component ``x`` becomes the integer ``floor(SCALE * x)``.
SCALE = 1024
_SLICE = 512  # parts compared with all entries at once


def walsh(rows: np.ndarray) -> np.ndarray:
    """Integer Walsh-Hadamard transform of each row, zero-padded to a power of two, by rising sequency."""
    size = 1 << max(0, rows.shape[1] - 1).bit_length()

    def transform(values: np.ndarray) -> np.ndarray:
        half = 1
        while half < size:
            pairs = values.reshape(len(values), -1, 2, half)
            values = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            half *= 2
        return values.reshape(len(values), size)

    waves = transform(np.eye(size, dtype=np.int64))
    order = np.argsort((waves[:, 1:] != waves[:, :-1]).sum(axis=1), kind="stable")
    return transform(np.pad(rows, ((0, 0), (0, size - rows.shape[1]))))[:, order]


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry to each row, the lowest among equals, and its squared distance."""
    found, error = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
    waves, marks = walsh(rows), walsh(entries)
    size = waves.shape[1]
    reach = int(max(np.abs(waves).max(initial=0), np.abs(marks).max(initial=0)))
    if size * (2 * reach) ** 2 < 2 ** 31:  # half the memory to move, and as exact
        waves, marks = waves.astype(np.int32), marks.astype(np.int32)
    # Few entries can be given up before most of the sum is known, so the rest is looked up pair by pair.
    head = size - size // 4
    for start in range(0, len(rows), _SLICE):
        part = waves[start:start + _SLICE]
        partial = np.zeros((len(part), len(marks)), waves.dtype)
        for k in range(head):
            gap = part[:, k, None] - marks[None, :, k]
            gap *= gap
            partial += gap
        # The full distance of the entry that leads so far bounds the smallest one.
        limit = ((part - marks[partial.argmin(axis=1)]) ** 2).sum(axis=1)
        pair = np.flatnonzero(partial <= limit[:, None])
        row, entry = np.divmod(pair, len(marks))
        sums = partial.ravel()[pair].astype(np.int64)
        for k in range(head, size, 4):
            sums += ((part[row, k:k + 4] - marks[entry, k:k + 4]) ** 2).sum(axis=1)
            left = np.flatnonzero(sums <= limit[row])
            row, entry, sums = row[left], entry[left], sums[left]
        # Every row keeps its best entry at least; pairs are in order of row, then entry.
        best = np.minimum.reduceat(sums, np.searchsorted(row, np.arange(len(part))))
        at = np.flatnonzero(sums == best[row])
        at = at[np.searchsorted(row[at], np.arange(len(part)))]
        found[start:start + len(part)], error[start:start + len(part)] = entry[at], best // size
    return found, error


@dataclass
class Codebooks:
    """``entries[part, index]`` holds an entry's integers."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all integers by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def split(self, vectors: pa.Array) -> np.ndarray:
        """Parts of a column of integer vectors, as (part, vector, position); short vectors end in zeros."""
        parts, _, width = self.entries.shape
        if isinstance(vectors, pa.ChunkedArray):
            vectors = vectors.combine_chunks()
        sizes = np.diff(vectors.offsets.to_numpy())
        whole = np.zeros((len(vectors), parts * width), np.int64)
        whole[np.arange(parts * width) < sizes[:, None]] = vectors.flatten().to_numpy()
        return whole.reshape(len(vectors), parts, width).transpose(1, 0, 2)


def integer_vectors(rows: DataFrame, id_col: str, vector_col: str, keep: list[str]) -> DataFrame:
    """``(id, numbers, ...)``: vectors as integers, without null vectors and those with null or non-finite components."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).alias("id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE)).alias("numbers"), *keep)


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks of ``vectors`` (id, numbers); the vectors of the smallest ids are the first entries.

    Every round reads all vectors and moves each entry to the rounded-down mean of
    its parts; entries without parts stay.  A task returns sums and counts only, of a
    size that the number of vectors doesn't change.
    """
    longest, largest = vectors.agg(F.max(F.size("numbers")), F.max(F.greatest(
        F.abs(F.array_max("numbers")), F.abs(F.array_min("numbers"))))).first()
    width = -(-(longest or 0) // parts)
    if (largest or 0) ** 2 * 16 * max(width, 1) ** 2 >= 2 ** 63:
        raise ValueError("vector components are too large for exact distances in 64 bits")
    seeds = [r.numbers for r in vectors.orderBy("id", "numbers").limit(entries).select("numbers").collect()]
    books = Codebooks(np.zeros((parts, len(seeds), width), np.int64))
    books = Codebooks(np.ascontiguousarray(books.split(pa.array(seeds, pa.list_(pa.int64())))))
    if not seeds or not width:
        return books
    for _ in range(rounds):
        current = books

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((parts, len(seeds), width + 1), np.int64)
            for batch in batches:
                for part, rows in enumerate(current.split(batch.column(0))):
                    found, _ = nearest(rows, current.entries[part])
                    np.add.at(totals[part], found, np.column_stack([rows, np.ones(len(rows), np.int64)]))
            yield table_rows(totals.ravel())

        totals = sum_tables(vectors.select("numbers"), add_up, parts * len(seeds) * (width + 1))
        totals = totals.reshape(parts, len(seeds), width + 1)
        counts = totals[:, :, -1:]
        books = Codebooks(np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), current.entries))
    return books


def encode(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """Replace ``numbers`` by ``code``, two hex digits per part, and ``error``, the squared distance to the entries."""
    fields = [f for f in vectors.schema if f.name != "numbers"]
    names = [f.name for f in fields]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = np.zeros((batch.num_rows, len(books.entries)), np.uint8), np.zeros(batch.num_rows, np.int64)
            for part, rows in enumerate(books.split(batch.column("numbers"))):
                if rows.shape[1]:
                    codes[:, part], error = nearest(rows, books.entries[part])
                    errors += error
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + [
                pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors)], names + ["code", "error"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return vectors.mapInArrow(look_up, f"{kept}, code string, error bigint")


def compress(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Code and error of every usable vector, and the error summed over its label.

    Null vectors and vectors with null or non-finite components are left out.
    Vectors shorter than the longest count as ending in zeros, empty ones too.
    Repeated rows are encoded each.  Null labels form one group.  Fewer than 256
    vectors give as many entries; an empty table gives an empty result.
    """
    prepare(rows.sparkSession)
    vectors = stored(integer_vectors(rows, id_col, vector_col, [F.col(label_col).alias("label")]), "vector_codes/integers")
    books = fit_codebooks(vectors)
    codes = stored(encode(vectors, books), "vector_codes/codes")
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Compress the whole ``embeddings`` table to four bytes a vector."""
    return compress(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"))
