"""The manifest against trees that plain Python builds."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from reelspark.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row, text=None) -> str:
    doc_id, own, lang, source, n_chars = row
    cells = [doc_id, source, lang, n_chars, own if text is None else text]
    return digest("".join("-" if c is None else f"{len(str(c).encode())}:{c}" for c in cells))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Top digest and, per leaf, its siblings (before, after) from the leaf upwards."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for k, place in enumerate(at):
            run = nodes[place // 8 * 8:place // 8 * 8 + 8]
            paths[k].append(("".join(run[:place % 8]), "".join(run[place % 8 + 1:])))
            at[k] = place // 8
        nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    groups = {}
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        groups[lang] = own, *tree([leaf_of(r) for r in own])
    root, above = tree([groups[lang][1] for lang in langs])
    out = []
    for lang, rest in zip(langs, above, strict=True):
        own, subroot, paths = groups[lang]
        for row, path in zip(own, paths, strict=True):
            folded = leaf_of(row)
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[1] is not None:
                folded = leaf_of(row, "".join(c.lower() if c.isascii() else c for c in row[1]))
            proof = ""
            for before, after in path + rest:
                proof += before + after
                folded = digest(before + folded + after)
            out.append((row[0], leaf_of(row), subroot, root, digest(proof), folded, folded == root))
    return out


def prove(spark, scratch, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    return manifest.document_manifest(spark, scratch)


@pytest.mark.parametrize("sizes", [[1], [8], [9, 1], [65, 3, 8, 1, 2, 1, 1, 1, 1, 20]])
def test_trees_of_all_shapes(spark, scratch, sizes):
    rows = [(1000 * g + k, f"Text {k} Ä", None if g == 1 else f"l{g}", "s", k) for g, n in enumerate(sizes) for k in range(n)]
    got = [tuple(r) for r in prove(spark, scratch, rows).collect()]
    assert sorted(got) == sorted(expected(rows))


def test_odd_rows(spark, scratch):
    rows = [(None, None, None, None, None), (None, "A", "en", "s", 1), (5, "", "en", None, 0), (5, "", "en", None, 0),
            (5, "B", "en", "", 1), (-3, "ÄÖ" * 50_000 + "X", "é", "s", 100_001), (7, "no capitals", "", "s", 2)]
    got = [tuple(r) for r in prove(spark, scratch, rows).collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)


def test_repeated_rows_share_records(spark):
    rows = spark.createDataFrame([(1, "en", digest("x"))] * 64, "doc_id long, lang string, leaf string")
    proven = manifest.prove_rows(rows, "lang", "doc_id")
    good = manifest.fold(F.col("leaf"), F.col("path")) == F.col("root")
    assert proven.select(good.alias("good")).groupBy("good").count().collect() == [(True, 64)]


def test_empty_table_and_clashing_columns(spark):
    rows = spark.createDataFrame([(1, "en", digest("x"), 9, 8, 7)], "doc_id long, lang string, leaf string, rank int, tree int, path int")
    assert manifest.prove_rows(rows.limit(0), "lang", "doc_id").collect() == []
    (row,) = manifest.prove_rows(rows, "lang", "doc_id").collect()
    assert (row.rank, row.tree, row.subroot) == (9, 8, digest("x"))


def test_single_requests(spark):
    """A few requested leaves get the same proof as when all are requested."""
    leaves = [digest(str(k)) for k in range(100)]
    top, paths = tree(leaves)
    rows = spark.createDataFrame([("t", k, 100, d) for k, d in enumerate(leaves)], "tree string, rank long, width long, digest string")
    trees = manifest.grow(rows, "test")
    found = manifest.descend(trees, spark.createDataFrame([("t", 3), ("t", 99)], "tree string, rank long")).collect()
    assert {r.rank: [tuple(s) for s in r.path] for r in found} == {3: paths[3], 99: paths[99]}
    assert {r.top for r in found} == {top}


def test_higher_trees_need_no_larger_queries(spark):
    """The last step joins only the lowest level, however many levels lie above it."""
    def joins(n: int) -> int:
        rows = spark.range(n).select("id", F.lit("en").alias("lang"), F.sha2(F.col("id").cast("string").cast("binary"), 256).alias("leaf"))
        return manifest.prove_rows(rows, "lang", "id")._jdf.queryExecution().optimizedPlan().toString().count("Join ")

    assert joins(600) == joins(20) <= 6
