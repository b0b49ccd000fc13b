"""Chart tables against the same results stated in SQL, and chart edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from reelspark.operators import charts
from reelspark.plans import chart_queries as q
from tests.conftest import data_dir
from tests.sql_check import assert_same, duckdb_rows

CASES = [
    (q.coerce_types, q.COERCE_TYPES_SQL),
    (q.profile_columns, q.PROFILE_COLUMNS_SQL),
    (q.drop_missing, q.DROP_MISSING_SQL),
    (q.kpi_films, q.KPI_FILMS_SQL),
    (q.release_trend, q.RELEASE_TREND_SQL),
    (q.rank_genres, q.RANK_GENRES_SQL),
    (q.compare_genres_by_decade, q.COMPARE_GENRES_BY_DECADE_SQL),
    (q.box_stats, q.BOX_STATS_SQL),
    (q.composition_shares, q.COMPOSITION_SHARES_SQL),
    (q.contingency_table, q.CONTINGENCY_TABLE_SQL),
    (q.scatter_sample, q.SCATTER_SAMPLE_SQL),
    (q.regression_line, q.REGRESSION_LINE_SQL),
    (q.histogram_runtime, q.HISTOGRAM_RUNTIME_SQL),
    (q.row_to_bars, q.ROW_TO_BARS_SQL),
    (q.film_dashboard, q.FILM_DASHBOARD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, folder, query, sql):
    root = data_dir(folder)
    assert_same(query(spark, root), sql, root)


def test_approx_profile_within_five_percent(spark):
    root = data_dir("odd")
    exact = {r["column_name"]: r["distinct_values"] for r in q.profile_columns(spark, root).collect()}
    for r in q.approx_profile_columns(spark, root).collect():
        assert abs(r["distinct_estimate"] - exact[r["column_name"]]) <= 0.05 * exact[r["column_name"]] + 1e-9


def test_approx_box_ranks_close(spark):
    root = data_dir("odd")
    cols, rows = duckdb_rows("""
        WITH f AS (SELECT DISTINCT id, runtime FROM films WHERE runtime IS NOT NULL),
        fg AS (SELECT DISTINCT movie_id, genre_id FROM film_genre)
        SELECT g.name, list(CAST(f.runtime AS DOUBLE) ORDER BY f.runtime)
        FROM fg JOIN f ON f.id = fg.movie_id JOIN genre_names g ON g.id = fg.genre_id GROUP BY 1""", root)
    values = dict(rows)
    out = q.approx_box_stats(spark, root).collect()
    assert {r["genre"] for r in out} == set(values)
    for r in out:
        vs = values[r["genre"]]
        n = len(vs)
        assert r["n"] == n
        for frac, got in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert got in vs
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert any(abs(rk - frac * n) <= 0.01 * n + 1 for rk in ranks)


def test_trend_switches_after_90_days(spark):
    def periods(days):
        start = dt.date(2020, 1, 1)
        df = spark.createDataFrame([(start, 1.0), (start + dt.timedelta(days=days), 3.0)], "d date, p double")
        return charts.time_trend(df, "d", "p").orderBy("period").collect()
    assert [r["period"] for r in periods(90)] == [dt.date(2020, 1, 1), dt.date(2020, 3, 31)]
    assert [r["period"] for r in periods(91)] == [dt.date(2020, 1, 1), dt.date(2020, 4, 1)]


def test_histogram_refusals_and_edges(spark):
    df14 = spark.createDataFrame([(i, float(i)) for i in range(14)], "id long, x double")
    with pytest.raises(charts.ChartRefused):
        charts.histogram(df14, "x")
    df15 = spark.createDataFrame([(i, float(i)) for i in range(15)] + [(99, None)], "id long, x double")
    rows = charts.histogram(df15, "x").orderBy("bin").collect()
    assert len(rows) == 20 and sum(r["rows"] for r in rows) == 15 and rows[-1]["rows"] == 1
    other = spark.createDataFrame([(i, i) for i in range(30)], "movie_id long, id long")
    with pytest.raises(charts.ChartRefused):
        charts.histogram(other, "movie_id")


def test_compare_caps_categories_and_hues(spark):
    rows = [(k, f"c{k % 21:02d}", (k // 21) % 7, 1.0) for k in range(21 * 7 * 3)]
    df = spark.createDataFrame(rows, "key long, cat string, hue int, m double")
    out = charts.compare_categories(df, "cat", "hue", "key", "m", 20, 6).collect()
    assert len({r["cat"] for r in out}) == 20 and len({r["hue"] for r in out}) == 6


def test_shares_sum_to_one(spark):
    out = q.composition_shares(spark, data_dir("odd")).groupBy("genre").sum("share").collect()
    assert out and all(abs(r[1] - 1.0) < 1e-9 for r in out)


def test_empty_input_gives_no_error(spark):
    empty = spark.createDataFrame([], "id long, cat string, x double, d date")
    assert charts.kpi(empty, "x").collect()[0][0] == 0
    assert charts.time_trend(empty, "d", "x").count() == 0
    assert charts.rank_categories(empty, "cat", "x").count() == 0
    assert charts.scatter_sample(empty, "x", "x", "id").count() == 0
    assert charts.regression_line(empty, "x", "x").collect()[0]["slope"] is None
    assert charts.box_stats(empty, "x", "cat").count() == 0
    assert charts.composition_shares(empty, "cat", "d").count() == 0


def test_histogram_value_on_an_edge_starts_the_next_bin(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 132, *range(1, 15), 176]], "x double")
    bins = {r.bin: r.rows for r in charts.histogram(df, "x").collect()}
    assert bins[15] == 0 and bins[16] == 1  # bins are 8.8 wide; 132 is the lower edge of the 16th


def test_charts_without_second_category_and_means(spark):
    df = spark.createDataFrame([("a", 1, "x", 2.0), ("a", 2, "y", 4.0), ("b", 3, "x", None), ("b", 4, "x", 9.0)],
                               "c string, k int, h string, v double")
    assert {tuple(r) for r in charts.compare_categories(df, "c", None, "k", "v").collect()} == {("a", 2, 3.0), ("b", 2, 9.0)}
    assert {tuple(r) for r in charts.contingency_table(df, "c", "h", ["x", "y"], metric="v").collect()} == {
        ("a", 2.0, 4.0), ("b", 9.0, None)}
    (box,) = charts.box_stats(df, "v").collect()
    assert tuple(box) == (3, 3.0, 4.0, 6.5, 2.0, 9.0, 0)
    assert charts.box_stats(df.limit(0), "v").collect() == []
