"""Vector codes against plain integer arithmetic."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from reelspark.llm import vector_codes
from tests.conftest import data_dir

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows: list[tuple]) -> dict[int, tuple]:
    """The same compression with Python integers and full distances."""
    kept = sorted((r[0], [math.floor(1024 * x) for x in r[1]], r[2]) for r in rows
                  if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1]))
    width = len(kept[0][1]) // 4
    parts = [np.array([v[p * width:(p + 1) * width] for _, v, _ in kept], dtype=object) for p in range(4)]
    books = [p[:256].copy() for p in parts]

    def assign(part, book):
        squares = [((row - book) ** 2).sum(axis=1).tolist() for row in part]
        return [min(range(len(s)), key=lambda k: (s[k], k)) for s in squares], [min(s) for s in squares]

    for _ in range(4):
        for part, book in zip(parts, books, strict=True):
            found = np.array(assign(part, book)[0])
            for k in range(len(book)):
                if (found == k).any():
                    book[k] = part[found == k].sum(axis=0) // int((found == k).sum())
    last = [assign(p, b) for p, b in zip(parts, books, strict=True)]
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    errors = [sum(part[1][k] for part in last) for k in range(len(kept))]
    by_label = {}
    for (_, _, label), error in zip(kept, errors, strict=True):
        by_label[label] = by_label.get(label, 0) + error
    return {i: ("".join(f"{part[0][k]:02x}" for part in last), errors[k], by_label[label], digest)
            for k, (i, _, label) in enumerate(kept)}


def codes(df) -> dict[int, tuple]:
    return {r[0]: tuple(r[1:]) for r in vector_codes.compress(df).collect()}


def test_given_tables(spark):
    for folder in ("odd", "sf0.01"):
        df = spark.read.parquet(f"{data_dir(folder)}/embeddings.parquet")
        assert codes(df) == plain_codes([tuple(r) for r in df.select("vec_id", "embedding", "label").collect()])


def test_odd_vectors(spark):
    draw = random.Random(3)
    rows = [(k, [draw.choice([-1.0, -0.0005, 0.0, 0.25, 40.0]) for _ in range(12)], k % 3 or None) for k in range(400)]
    rows += [(1000, None, 1), (1001, [1.0] * 11 + [None], 1), (1002, [float("nan")] * 12, 1), (1003, [float("-inf")] * 12, None)]
    got = codes(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert got == plain_codes(rows) and len(got) == 400


def test_few_empty_and_short_vectors(spark):
    assert codes(spark.createDataFrame([], SCHEMA)) == {}
    assert codes(spark.createDataFrame([(1, [], None)], SCHEMA))[1][:3] == ("00000000", 0, 0)
    got = codes(spark.createDataFrame([(1, [1.0] * 5, 0), (2, [], 0), (3, [1.0] * 5 + [0.0], 0)], SCHEMA))
    assert got[1][0] == got[3][0] == "00000000" and got[2][0] != "00000000" and {v[1] for v in got.values()} == {0}


def test_clashing_columns_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, [0.5] * 4, 1, "a", 1)] * 3, f"{SCHEMA}, code string, numbers int")
    assert [tuple(r)[:4] for r in vector_codes.compress(df).collect()] == [(1, "00000000", 0, 0)] * 3


def test_transform_keeps_distances():
    draw = np.random.default_rng(1)
    for width in (1, 3, 16, 33):
        a, b = draw.integers(-2000, 2000, (2, 50, width))
        waves = vector_codes.walsh(a) - vector_codes.walsh(b)
        assert ((waves ** 2).sum(axis=1) == waves.shape[1] * ((a - b) ** 2).sum(axis=1)).all()
    changes = (np.diff(vector_codes.walsh(np.eye(16, dtype=np.int64)).T, axis=1) != 0).sum(axis=1)
    assert changes.tolist() == list(range(16))


def test_nearest_equals_full_search():
    draw = np.random.default_rng(2)
    rows, entries = draw.integers(-3, 3, (3000, 6)), draw.integers(-3, 3, (200, 6))
    squares = ((rows[:, None] - entries[None]) ** 2).sum(axis=2)
    found, error = vector_codes.nearest(rows, entries)
    assert (found == squares.argmin(axis=1)).all() and (error == squares.min(axis=1)).all()
