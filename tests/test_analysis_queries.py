"""Questions over time, links and versions: SQL, brute force and hand-worked rows."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from reelspark.operators import changes, people_graph, reach, timelines
from reelspark.operators.aggregate import cube_counting_once
from reelspark.plans import analysis_queries as q
from tests.conftest import data_dir
from tests.sql_check import assert_same

CASES = [(q.namesake_overlaps, q.NAMESAKE_OVERLAPS_SQL), (q.last_fetch_before_listing, q.LAST_FETCH_BEFORE_LISTING_SQL),
         (q.genre_trailing_revenue, q.GENRE_TRAILING_REVENUE_SQL), (q.catalog_cube, q.CATALOG_CUBE_SQL),
         (q.costar_distance, q.COSTAR_DISTANCE_SQL)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, folder, query, sql):
    assert_same(query(spark, data_dir(folder)), sql, data_dir(folder))


@pytest.fixture
def small_parts(spark):
    """Keep range partitions small, so one key spans several of them."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_latest_before_with_a_hot_key(spark, small_parts):
    draw = random.Random(1)
    facts = [(draw.choice([1, 1, 1, 2, 3]), draw.randrange(500), draw.choice("ab")) for _ in range(400)]
    asks = [(n, draw.choice([1, 1, 1, 1, 2, 4]), draw.randrange(-5, 505)) for n in range(600)]
    got = timelines.latest_before(spark.createDataFrame(asks, "n int, k int, t int"), spark.createDataFrame(facts, "k int, at int, v string"),
                                  "k", "t", "at", F.struct("at", "v"))
    want = {n: max(((at, v) for key, at, v in facts if key == k and at <= t), default=None) for n, k, t in asks}
    assert {r.n: r.fact and tuple(r.fact) for r in got.collect()} == want


def test_overlapping_pairs_equal_all_pairs(spark):
    draw = random.Random(2)
    start = dt.date(1950, 1, 1)
    rows = []
    for k in range(150):
        first = start + dt.timedelta(draw.randrange(20_000))
        rows.append((k, draw.choice("aaab"), first, first + dt.timedelta(draw.choice([0, 1, 400, 9000]))))
    got = timelines.overlapping_pairs(spark.createDataFrame(rows, "id int, name string, first_day date, last_day date"), "name", 365)
    want = [(a[0], b[0], max(a[2], b[2]), min(a[3], b[3])) for a in rows for b in rows
            if a[0] < b[0] and a[1] == b[1] and max(a[2], b[2]) <= min(a[3], b[3])]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want) and len(want) > 100


def test_trailing_totals_by_hand(spark):
    day = [dt.date(2020, 1, d) for d in range(1, 32)]
    rows = [("a", day[0], 1), ("a", day[0], None), ("a", day[6], 5), ("a", day[7], 7), ("b", day[7], None), ("a", day[30], 1)]
    df = spark.createDataFrame(rows, "g string, d date, v int")
    totals = {(r.g, r.d.day): (r.rows, r.total) for r in timelines.trailing_totals(df, "g", "d", "v", days=7).collect()}
    assert totals == {("a", 1): (2, 1), ("a", 7): (3, 6), ("a", 8): (2, 12), ("b", 8): (1, None), ("a", 31): (1, 1)}
    single = timelines.trailing_totals(df, "g", "d", "v", days=1).agg(F.sum("rows")).first()[0]
    assert single == len(rows)


def test_cube_by_hand(spark):
    rows = spark.createDataFrame([(["x", "y", "x"], 1, 10, 4.0), (["x"], None, None, None), (None, 1, 5, 2.0)],
                                 "tags array<string>, year int, money int, vote double")
    cube = {(r.grouped_by, r.tags, r.year): (r.rows, r.total, r["mean"]) for r in
            cube_counting_once(rows, "tags", ("year",), "money", "vote").collect()}
    assert cube == {
        ("", None, None): (3, 15, 3.0), ("year", None, 1): (2, 15, 3.0), ("year", None, None): (1, None, None),
        ("tags", "x", None): (2, 10, 4.0), ("tags", "y", None): (1, 10, 4.0), ("tags", None, None): (1, 5, 2.0),
        ("tags,year", "x", 1): (1, 10, 4.0), ("tags,year", "y", 1): (1, 10, 4.0), ("tags,year", "x", None): (1, None, None),
        ("tags,year", None, 1): (1, 5, 2.0)}


def test_steps_by_hand(spark):
    """A chain 1-2-3-4, a shortcut through the extra 7, and an island."""
    films = {10: [1, 2], 11: [2, 3], 12: [3, 4, 5], 13: [1, 7], 14: [7, 5], 15: [8, 9], 16: [1, 3, 1]}
    pairs = spark.createDataFrame([(m, a) for m, cast in films.items() for a in cast], "movie_id long, actor_id long")
    steps = {r.actor_id: (r.steps, r.via) for r in people_graph.steps_from(pairs, 1, (7,)).collect()}
    assert steps == {1: (0, None), 2: (1, 1), 3: (1, 1), 7: (1, 1), 4: (2, 3), 5: (2, 3), 8: (None, None), 9: (None, None)}
    from_extra = {r.actor_id: r.steps for r in people_graph.steps_from(pairs, 7, (7,)).collect()}
    assert from_extra == {7: 0, 1: 1, 5: 1, 2: 2, 3: 2, 4: 2, 8: None, 9: None}
    assert {r.steps for r in people_graph.steps_from(pairs, 99).collect()} == {None}


def test_change_feed_by_hand(spark):
    schema = "id int, v double, t string"
    nan = float("nan")
    old = spark.createDataFrame([(1, 1.0, "a"), (2, nan, None), (3, 1.0, "a"), (3, 1.0, "a"), (4, 1.0, "a"), (6, None, None)], schema)
    new = spark.createDataFrame([(1, 2.0, "A"), (2, nan, None), (3, 1.0, "a"), (5, None, "n"), (6, None, "x"), (6, None, "x")], schema)
    feed = {r.id: (r.change, r.v, r.t, r.changed_columns, r.old_copies, r.new_copies) for r in changes.change_feed(old, new).collect()}
    assert feed == {1: ("changed", 2.0, "A", ["v", "t"], 1, 1), 3: ("recounted", 1.0, "a", [], 2, 1), 4: ("removed", 1.0, "a", [], 1, 0),
                    5: ("added", None, "n", [], 0, 1), 6: ("changed", None, "x", ["t"], 1, 2)}
    assert changes.change_feed(old, old).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_reach_is_near_the_exact_number(spark, folder):
    root = data_dir(folder)
    con = duckdb.connect()
    for name in ("films", "people", "film_cast", "film_genre", "genre_names"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    exact = {(g, d): n for g, d, n in con.execute("""
        SELECT n.name, year(release_date) // 10 * 10, count(DISTINCT actor_id) FROM films f JOIN film_cast c ON c.movie_id = f.id
        JOIN people p ON p.id = c.actor_id JOIN film_genre l ON l.movie_id = f.id JOIN genre_names n ON n.id = l.genre_id
        WHERE release_date IS NOT NULL GROUP BY ALL""").fetchall()}
    got = {(r.genre, r.period_from.year): r.people for r in q.genre_cast_reach(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_summaries_of_new_days_are_added(spark):
    day = dt.date(2001, 5, 1)
    first = spark.createDataFrame([("g", day, k) for k in range(100)], "g string, d date, m long")
    late = spark.createDataFrame([("g", day, k) for k in range(50, 120)] + [("g", dt.date(2002, 1, 1), 500)], "g string, d date, m long")
    both = reach.daily_sketches(first, "g", "d", "m").union(reach.daily_sketches(late, "g", "d", "m"))
    (row,) = reach.reach(both, [(day, dt.date(2001, 12, 31))]).collect()
    assert row.people == pytest.approx(120, abs=1)
    assert reach.reach(both, []).collect() == []


def test_periods_of_a_hot_key_across_parts(spark, small_parts):
    draw = random.Random(6)
    rows = [(draw.choice("aaaab"), draw.randrange(40_000), draw.randrange(30)) for _ in range(900)]
    df = spark.createDataFrame(rows, "k string, s long, m int").select("k", F.timestamp_seconds("s").alias("t"), "m")
    got = sorted((r.k, int(r.started_at.timestamp()), int(r.ended_at.timestamp()), r.rows, r.members)
                 for r in timelines.unbroken_periods(df, "k", "t", "m", 120).collect())
    want = []
    for key in "ab":
        period = []
        for _, at, member in sorted(r for r in rows if r[0] == key):
            if period and at - period[-1][0] >= 120:
                want.append((key, period[0][0], period[-1][0], len(period), len({m for _, m in period})))
                period = []
            period.append((at, member))
        want.append((key, period[0][0], period[-1][0], len(period), len({m for _, m in period})))
    assert got == sorted(want) and len(want) > 50
