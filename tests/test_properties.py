"""Property tests: laws that hold for any input, checked on generated rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelspark.functions.text import clean_text
from reelspark.operators import charts, loads
from reelspark.operators.ordering import first_by_key

# Made-up cell text for the tests: letters, white space of every kind, and control characters.
CELL = st.text(alphabet=st.sampled_from(list("ab \t\n\r\x00\x07\x0b\x1c\x1f   　é字")),
               max_size=12)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.one_of(st.none(), CELL), min_size=1, max_size=40))
def test_cleaning_is_idempotent_and_strips(spark, cells):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, v string")
    once = df.select("i", clean_text(F.col("v")).alias("v"))
    twice = once.select("i", clean_text(F.col("v")).alias("v"))
    a = sorted(once.collect())
    assert a == sorted(twice.collect())
    for _, v in a:
        assert v is not None and v == v.strip() and "\r" not in v
        assert not any(ord(ch) < 32 and ch not in "\t\n" for ch in v)


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 5), st.integers(0, 3), st.integers(0, 30)), min_size=1, max_size=60,
                unique_by=lambda t: (t[1], t[2])))
def test_first_by_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k int, f int, p int")
    got = {r.k: (r.f, r.p) for r in first_by_key(df, ["k"], ["f", "p"]).collect()}
    want = {}
    for k, f, p in rows:
        if k not in want or (f, p) < want[k]:
            want[k] = (f, p)
    assert got == want


@SETTINGS
@given(st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=15, max_size=80))
def test_histogram_bins_sum_to_rows(spark, values):
    if len(set(values)) < 15:
        return
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, x double")
    bins = charts.histogram(df, "x").collect()
    assert len(bins) == 20 and sum(b["rows"] for b in bins) == len(values)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("abc"), st.sampled_from(["x", "y", None])), min_size=1, max_size=50))
def test_shares_sum_to_one(spark, rows):
    df = spark.createDataFrame(rows, "base string, part string")
    out = charts.composition_shares(df, "base", "part").groupBy("base").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in out)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["f1.csv", "f2.csv"]), st.integers(1, 4),
                          st.sampled_from(["1", "2", "3", " 2 ", "x", "", None])), min_size=1, max_size=20))
def test_movie_load_never_inserts_twice(spark, lines):
    # Made-up incoming lines: a file, an id cell, and a title; "x" is an invalid id.
    rows = [(f, i + 2, raw, f"t{i}") for i, (f, _, raw) in enumerate(lines)]
    schema = "src_file string, line_no long, id string, title string"
    df = spark.createDataFrame(rows, schema)
    for c in loads.VALUE_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    empty = spark.createDataFrame([], "id long")
    plan = loads.plan_movie_load(df, empty)
    inserted = plan.inserted.collect()
    ids = [r.id for r in inserted]
    assert len(ids) == len(set(ids))
    again = loads.plan_movie_load(df, spark.createDataFrame([(i,) for i in ids], "id long"))
    assert again.inserted.count() == 0
    report = plan.report.collect()
    assert sum(r.inserted for r in report) == len(ids)
    assert sum(r.rows_in_csv for r in report) == len(rows)


def test_release_dates_window_edges(spark):
    from reelspark.operators.filters import filter_last_days
    today = dt.date(2026, 11, 15)
    df = spark.createDataFrame([(1, today - dt.timedelta(days=8)), (2, today - dt.timedelta(days=7)),
                                (3, today + dt.timedelta(days=1)), (4, None)], "id int, d date")
    assert sorted(r.id for r in filter_last_days(df, "d", 7, today).collect()) == [2, 3]
