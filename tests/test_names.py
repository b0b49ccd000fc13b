"""Search by misspelled names, against every pair of names."""

from __future__ import annotations

import random

from reelspark.operators.names import names_within, nearest_names


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_nearest_names_equal_all_pairs(spark):
    """Made-up short names, so that many are near each other; some accented, beyond 16 bits, padded, empty or null."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abé𝒳") for _ in range(rng.randint(1, 7))) for _ in range(160)]
    people = [(k, w) for k, w in enumerate(words[:110])] + [(200, " ABBA "), (201, "abba"), (202, ""), (203, None), (0, words[0])]
    typed = [*words[110:], "Abba ", "abba", "", None, "zzzzzzzz"]
    got = nearest_names(spark.createDataFrame([(t,) for t in typed], "typed_name string"),
                        spark.createDataFrame(people, "id long, name string")).collect()
    expected = set()
    for t in {t.strip().lower() for t in typed if t}:
        near = [(distance(t, n.strip().lower()), k, n) for k, n in people if n]
        least = min(near)[0]
        expected |= {(t, k, n, d) for d, k, n in near if d == least <= 2}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert {r.distance for r in got} == {0, 1, 2}


def test_nearest_names_of_empty_tables(spark):
    none, people = spark.createDataFrame([], "typed_name string"), spark.createDataFrame([], "id long, name string")
    assert nearest_names(none, people).isEmpty()
    assert nearest_names(spark.createDataFrame([("anna",)], "typed_name string"), people).isEmpty()


def test_remainders_of_names_are_not_broadcast(spark):
    """A small table of names has many remainders, so its size says nothing about theirs."""
    names = spark.createDataFrame([("anna",), ("hannah",)], "called string")
    near = names_within(names.withColumnRenamed("called", "typed_name"), names, 2)
    assert {tuple(r) for r in near.collect()} == {(a, b) for a in ("anna", "hannah") for b in ("anna", "hannah")}
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
