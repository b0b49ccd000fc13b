"""Catalogue questions against the same results stated in SQL."""

from __future__ import annotations

import json

import pytest

from reelspark.operators.joins import spread_join
from reelspark.plans import catalog_queries as q
from tests.conftest import data_dir
from tests.sql_check import assert_same

CASES = [
    (q.search_titles, q.SEARCH_TITLES_SQL),
    (q.search_people_names, q.SEARCH_PEOPLE_NAMES_SQL),
    (q.films_last_days, q.FILMS_LAST_DAYS_SQL),
    (q.films_this_year, q.FILMS_THIS_YEAR_SQL),
    (q.resolve_genre_terms, q.RESOLVE_GENRE_TERMS_SQL),
    (q.films_in_genres, q.FILMS_IN_GENRES_SQL),
    (q.film_cast_listing, q.FILM_CAST_LISTING_SQL),
    (q.film_genre_listing, q.FILM_GENRE_LISTING_SQL),
    (q.actor_filmography_stats, q.ACTOR_FILMOGRAPHY_STATS_SQL),
    (q.actor_genre_counts, q.ACTOR_GENRE_COUNTS_SQL),
    (q.co_star_pairs, q.CO_STAR_PAIRS_SQL),
    (q.films_without_cast, q.FILMS_WITHOUT_CAST_SQL),
    (q.top_genres_by_revenue_this_year, q.TOP_GENRES_BY_REVENUE_THIS_YEAR_SQL),
    (q.genre_year_revenue, q.GENRE_YEAR_REVENUE_SQL),
    (q.genre_cooccurrence, q.GENRE_COOCCURRENCE_SQL),
    (q.top_films_by_revenue, q.TOP_FILMS_BY_REVENUE_SQL),
    (q.summarize_result, q.SUMMARIZE_RESULT_SQL),
    (q.yearly_film_stats, q.YEARLY_FILM_STATS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, folder, query, sql):
    root = data_dir(folder)
    assert_same(query(spark, root), sql, root)


def test_top_genres_flagship_has_rows(spark):
    rows = q.top_genres_by_revenue_this_year(spark, data_dir("sf0.001")).collect()
    assert 0 < len(rows) <= 5


def test_co_star_blocks_give_same_pairs(spark):
    root = data_dir("sf0.001")
    plain = {tuple(r) for r in q.co_star_pairs(spark, root, min_shared=2, block_size=10_000).collect()}
    # A block size of 3 cuts every large cast into many blocks.
    blocked = {tuple(r) for r in q.co_star_pairs(spark, root, min_shared=2, block_size=3).collect()}
    assert plain == blocked and plain


def test_search_titles_treats_wildcards_literally(spark):
    root = data_dir("sf0.001")
    assert q.search_titles(spark, root, text="%").count() == 0
    everything = q.search_titles(spark, root, text="").count()
    assert everything == spark.read.parquet(f"{root}/films.parquet").where("title IS NOT NULL") \
        .select("id").distinct().count()


def test_to_json_rows_round_trip(spark):
    root = data_dir("odd")
    films = {r["id"]: r for r in spark.read.parquet(f"{root}/films.parquet").collect()}
    out = q.to_json_rows(spark, root).collect()
    assert len(out) == len(films)
    for row in out:
        parsed = json.loads(row["json"])
        film = films[row["id"]]
        assert list(parsed) == list(film.asDict())
        for key, value in film.asDict().items():
            got = parsed[key]
            if value is None:
                assert got is None
            elif key == "release_date":
                assert got == value.isoformat()
            elif key in ("popularity", "vote_average"):
                assert abs(float(got) - float(value)) <= 1e-6 * max(1.0, abs(float(value)))
            else:
                assert got == value


def test_frequent_keys_are_joined_in_parts(spark):
    """One key holds half of the rows; every row finds its partner once, keys without one drop out."""
    rows = [(7, k) for k in range(3000)] + [(k % 1500 + 10, k) for k in range(3000)]
    side = spark.createDataFrame([(k, f"n{k}") for k in range(1400)], "key long, name string")
    joined = spread_join(spark.createDataFrame(rows, "key long, v long"), side, "key")
    assert sorted((r.key, r.v, r.name) for r in joined.collect()) == sorted((k, v, f"n{k}") for k, v in rows if k < 1400)
    assert joined.columns == ["key", "v", "name"]
