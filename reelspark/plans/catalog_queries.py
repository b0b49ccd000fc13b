"""Questions over the stored catalogue: search, date filters, listings, top-N,
per-person and per-genre statistics.

Each query takes ``(spark, root)`` where ``root`` is the folder holding the
catalogue tables, plus its own parameters with defaults.  Films and people are
counted once per id and links once per pair, because stored tables may repeat
rows.  The ``*_SQL`` constants state the same results in plain SQL over the
same tables (DuckDB dialect); the tests compare each query with its SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.operators import filters, joins, pairs
from reelspark.operators.aggregate import summarize_result as summarize
from reelspark.operators.aggregate import year_of
from reelspark.operators.ordering import top_n
from reelspark.schema import FILM_COLUMNS
from reelspark.sources import catalog
from reelspark.sources.catalog import read_table

DEFAULT_AS_OF = "2026-11-15"


def _film_genre(spark, root):
    return read_table(spark, root, "film_genre")


def _film_cast(spark, root):
    return read_table(spark, root, "film_cast")


# --- search -----------------------------------------------------------------

def search_titles(spark: SparkSession, root: str, text: str = "kla") -> DataFrame:
    """Films whose title contains ``text``, ignoring case; wildcards are literal."""
    return catalog.films(spark, root, "title", where=filters.contains_ci("title", text)).select("id", "title")


SEARCH_TITLES_SQL = """
SELECT DISTINCT id, title FROM films WHERE contains(lower(title), lower('kla'))
"""


def search_people_names(spark: SparkSession, root: str, name: str = "ma ra") -> DataFrame:
    """People whose name holds the searched name's tokens in order, with any gaps."""
    cond = F.lower(F.col("name")).like(filters.name_tokens_pattern(name))
    return catalog.people(spark, root, "name", where=cond).select("id", "name")


SEARCH_PEOPLE_NAMES_SQL = """
SELECT DISTINCT id, name FROM people WHERE lower(name) LIKE '%ma%ra%'
"""


# --- date filters -----------------------------------------------------------

def films_last_days(spark: SparkSession, root: str, n: int = 30, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Films released on or after ``as_of - n`` days (no upper bound)."""
    start = filters.as_date(as_of) - dt.timedelta(days=n)
    return catalog.films(spark, root, "title", "release_date",
                         where=F.col("release_date") >= F.lit(start)).select("id", "title", "release_date")


FILMS_LAST_DAYS_SQL = """
SELECT DISTINCT id, title, release_date FROM films WHERE release_date >= DATE '2026-10-16'
"""


def films_this_year(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Films released in the calendar year of ``as_of``, later days of it included."""
    start, end = filters.year_bounds(as_of)
    cond = (F.col("release_date") >= F.lit(start)) & (F.col("release_date") < F.lit(end))
    return catalog.films(spark, root, "title", "release_date", where=cond).select("id", "title", "release_date")


FILMS_THIS_YEAR_SQL = """
SELECT DISTINCT id, title, release_date FROM films
WHERE release_date >= DATE '2026-01-01' AND release_date < DATE '2027-01-01'
"""


# --- genres -----------------------------------------------------------------

DEFAULT_TERMS = ["terror/suspenso", "ciencia ficción", "Drama", "xyz"]
# Example synonyms: Spanish user terms and the canonical genres they stand for.
DEFAULT_SYNONYMS = {"terror/suspenso": ["Horror", "Thriller"], "ciencia ficción": ["Science Fiction"]}


def resolve_genre_terms(spark: SparkSession, root: str, terms: list[str] | None = None,
                        synonyms: dict[str, list[str]] | None = None) -> DataFrame:
    """Map user terms and synonyms to canonical genres, flagging unknown terms."""
    return filters.resolve_genres(spark, DEFAULT_TERMS if terms is None else terms,
                                  DEFAULT_SYNONYMS if synonyms is None else synonyms,
                                  catalog.genre_names(spark, root))


RESOLVE_GENRE_TERMS_SQL = """
WITH terms(pos, term) AS (VALUES (0, 'terror/suspenso'), (1, 'ciencia ficción'), (2, 'Drama'), (3, 'xyz')),
syn(k, canonical) AS (VALUES ('terror/suspenso', 'Horror'), ('terror/suspenso', 'Thriller'),
                             ('ciencia ficción', 'Science Fiction')),
wanted AS (SELECT t.pos, t.term, lower(coalesce(s.canonical, lower(trim(t.term)))) AS want
           FROM terms t LEFT JOIN syn s ON s.k = lower(trim(t.term))),
m AS (SELECT w.pos, w.term, g.id AS genre_id, g.name AS genre_name, true AS matched
      FROM wanted w JOIN genre_names g ON lower(g.name) = w.want)
SELECT term, genre_id, genre_name, matched FROM m
UNION ALL
SELECT term, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), false FROM terms WHERE pos NOT IN (SELECT pos FROM m)
"""


def films_in_genres(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Existing films carrying any of the listed genres, each once."""
    wanted = ["Horror", "Thriller"] if names is None else names
    return filters.filter_by_genres(catalog.films(spark, root, "title"), _film_genre(spark, root),
                                    catalog.genre_names(spark, root), wanted).select("id", "title")


FILMS_IN_GENRES_SQL = """
SELECT DISTINCT f.id, f.title FROM films f
WHERE f.id IN (SELECT fg.movie_id FROM film_genre fg JOIN genre_names g ON g.id = fg.genre_id
               WHERE g.name IN ('Horror', 'Thriller'))
"""


# --- listings ---------------------------------------------------------------

def film_cast_listing(spark: SparkSession, root: str) -> DataFrame:
    """The cast of each film with film and person details."""
    return joins.film_cast_listing(catalog.films(spark, root, "title", "popularity"),
                                   _film_cast(spark, root),
                                   catalog.people(spark, root, "name", "popularity"))


FILM_CAST_LISTING_SQL = """
WITH f AS (SELECT DISTINCT id, title, popularity FROM films),
p AS (SELECT DISTINCT id, name, popularity FROM people),
c AS (SELECT DISTINCT movie_id, actor_id FROM film_cast)
SELECT c.movie_id, f.title, c.actor_id, p.name, f.popularity AS movie_popularity, p.popularity AS actor_popularity
FROM c JOIN f ON f.id = c.movie_id JOIN p ON p.id = c.actor_id
"""


def film_genre_listing(spark: SparkSession, root: str) -> DataFrame:
    """One row per film and genre with title, genre name, release date and revenue."""
    return joins.film_genre_listing(catalog.films(spark, root, "title", "release_date", "revenue"),
                                    _film_genre(spark, root), catalog.genre_names(spark, root))


FILM_GENRE_LISTING_SQL = """
WITH f AS (SELECT DISTINCT id, title, release_date, revenue FROM films),
fg AS (SELECT DISTINCT movie_id, genre_id FROM film_genre)
SELECT fg.movie_id, f.title, fg.genre_id, g.name AS genre_name, f.release_date, f.revenue
FROM fg JOIN f ON f.id = fg.movie_id JOIN genre_names g ON g.id = fg.genre_id
"""


# --- per person -------------------------------------------------------------

def actor_filmography_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per person: films, total revenue, mean vote, first and last release.

    Credits are aggregated per person before people are joined, so a person
    credited in a large share of all films is one row by the time of the join.
    """
    links = joins.cast_links(catalog.films(spark, root, "revenue", "vote_average", "release_date"),
                             _film_cast(spark, root), ("revenue", "vote_average", "release_date"))
    per_person = links.groupBy("actor_id").agg(
        F.count(F.lit(1)).alias("films"),
        F.sum("revenue").alias("total_revenue"),
        F.avg(F.col("vote_average").cast("double")).alias("avg_vote"),
        F.min("release_date").alias("first_release"),
        F.max("release_date").alias("last_release"))
    return joins.with_person(per_person, catalog.people(spark, root, "name"), ("name",)).select(
        "actor_id", "name", "films", "total_revenue", "avg_vote", "first_release", "last_release")


ACTOR_FILMOGRAPHY_STATS_SQL = """
WITH f AS (SELECT DISTINCT id, revenue, vote_average, release_date FROM films),
p AS (SELECT DISTINCT id, name FROM people),
c AS (SELECT DISTINCT movie_id, actor_id FROM film_cast)
SELECT c.actor_id, p.name, count(*) AS films, CAST(sum(f.revenue) AS BIGINT) AS total_revenue,
       avg(CAST(f.vote_average AS DOUBLE)) AS avg_vote, min(f.release_date) AS first_release,
       max(f.release_date) AS last_release
FROM c JOIN f ON f.id = c.movie_id JOIN p ON p.id = c.actor_id
GROUP BY c.actor_id, p.name
"""


def actor_genre_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per person and genre, the distinct films with the person in the cast and the genre."""
    films_df = catalog.films(spark, root)
    genre = joins.genre_pairs(films_df.select("id"), _film_genre(spark, root),
                              catalog.genre_names(spark, root)).select("movie_id", "genre_name")
    cast = _film_cast(spark, root).select("movie_id", "actor_id").distinct()
    counted = cast.join(genre, "movie_id").groupBy("actor_id", "genre_name").agg(
        F.count(F.lit(1)).alias("films"))
    return joins.with_person(counted, catalog.people(spark, root, "name"), ("name",)).select(
        "actor_id", "name", "genre_name", "films")


ACTOR_GENRE_COUNTS_SQL = """
WITH f AS (SELECT DISTINCT id FROM films), p AS (SELECT DISTINCT id, name FROM people),
c AS (SELECT DISTINCT movie_id, actor_id FROM film_cast),
fg AS (SELECT DISTINCT movie_id, genre_id FROM film_genre)
SELECT c.actor_id, p.name, g.name AS genre_name, count(*) AS films
FROM c JOIN f ON f.id = c.movie_id JOIN p ON p.id = c.actor_id
JOIN fg ON fg.movie_id = c.movie_id JOIN genre_names g ON g.id = fg.genre_id
GROUP BY c.actor_id, p.name, g.name
"""


def co_star_pairs(spark: SparkSession, root: str, min_shared: int = 3, block_size: int = 64) -> DataFrame:
    """Pairs of people who share at least ``min_shared`` films (actor_a < actor_b)."""
    links = joins.existing_cast(
        joins.cast_links(catalog.films(spark, root).select("id"), _film_cast(spark, root)),
        catalog.people(spark, root).select("id"))
    counted = pairs.shared_group_pairs(links, "movie_id", "actor_id", min_shared, block_size)
    return counted.select(F.col("member_a").alias("actor_a"), F.col("member_b").alias("actor_b"),
                          F.col("shared").alias("shared_films"))


CO_STAR_PAIRS_SQL = """
WITH c AS (SELECT DISTINCT movie_id, actor_id FROM film_cast
           WHERE movie_id IN (SELECT id FROM films) AND actor_id IN (SELECT id FROM people))
SELECT a.actor_id AS actor_a, b.actor_id AS actor_b, count(*) AS shared_films
FROM c a JOIN c b ON a.movie_id = b.movie_id AND a.actor_id < b.actor_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""


def films_without_cast(spark: SparkSession, root: str) -> DataFrame:
    """Films with no cast link to an existing person."""
    credited = joins.existing_cast(_film_cast(spark, root), catalog.people(spark, root).select("id"))
    return catalog.films(spark, root, "title").join(
        credited.select(F.col("movie_id").alias("id")), "id", "left_anti").select("id", "title")


FILMS_WITHOUT_CAST_SQL = """
SELECT DISTINCT f.id, f.title FROM films f
WHERE NOT EXISTS (SELECT 1 FROM film_cast c JOIN people p ON p.id = c.actor_id WHERE c.movie_id = f.id)
"""


# --- per genre and year -----------------------------------------------------

def top_genres_by_revenue_this_year(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                                    n: int = 5) -> DataFrame:
    """The ``n`` genres whose films released in ``as_of``'s year earned the most.

    The year filter is a literal date range, so it is pushed into the Parquet
    scan before films are de-duplicated and joined.
    """
    start, end = filters.year_bounds(as_of)
    this_year = catalog.films(spark, root, "revenue", where=(F.col("release_date") >= F.lit(start))
                              & (F.col("release_date") < F.lit(end)))
    linked = joins.genre_pairs(this_year, _film_genre(spark, root), catalog.genre_names(spark, root),
                               ("revenue",))
    per_genre = linked.groupBy(F.col("genre_name").alias("genre")).agg(
        F.count(F.lit(1)).alias("n_movies"), F.sum("revenue").alias("total_revenue"))
    return top_n(per_genre, [F.col("total_revenue").desc_nulls_last(), F.col("genre").asc()], n,
                 rank_col=None)


TOP_GENRES_BY_REVENUE_THIS_YEAR_SQL = """
WITH f AS (SELECT DISTINCT id, revenue FROM films
           WHERE release_date >= DATE '2026-01-01' AND release_date < DATE '2027-01-01'),
fg AS (SELECT DISTINCT movie_id, genre_id FROM film_genre)
SELECT g.name AS genre, count(*) AS n_movies, CAST(sum(f.revenue) AS BIGINT) AS total_revenue
FROM fg JOIN f ON f.id = fg.movie_id JOIN genre_names g ON g.id = fg.genre_id
GROUP BY g.name
ORDER BY total_revenue DESC NULLS LAST, genre
LIMIT 5
"""


def genre_year_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Films and revenue per genre and year, plus per-year totals counting each film once.

    Per-genre rows over-count films with several genres when summed; the rows
    with a NULL genre are the true yearly totals over films having a genre.
    """
    dated = catalog.films(spark, root, "release_date", "revenue", where=F.col("release_date").isNotNull())
    linked = joins.genre_pairs(dated, _film_genre(spark, root), catalog.genre_names(spark, root),
                               ("release_date", "revenue"))
    per_genre = linked.groupBy(F.col("genre_name").alias("genre"),
                               year_of("release_date").alias("release_year")).agg(
        F.count(F.lit(1)).alias("films"), F.sum("revenue").alias("revenue"))
    with_genre = dated.join(linked.select(F.col("movie_id").alias("id")), "id", "left_semi")
    per_year = with_genre.groupBy(year_of("release_date").alias("release_year")).agg(
        F.count(F.lit(1)).alias("films"), F.sum("revenue").alias("revenue"))
    return per_genre.unionByName(per_year.withColumn("genre", F.lit(None).cast("string")).select(
        "genre", "release_year", "films", "revenue"))


GENRE_YEAR_REVENUE_SQL = """
WITH f AS (SELECT DISTINCT id, release_date, revenue FROM films WHERE release_date IS NOT NULL),
fg AS (SELECT DISTINCT movie_id, genre_id FROM film_genre),
p AS (SELECT fg.movie_id, g.name AS genre, f.release_date, f.revenue
      FROM fg JOIN f ON f.id = fg.movie_id JOIN genre_names g ON g.id = fg.genre_id)
SELECT genre, CAST(year(release_date) AS INTEGER) AS release_year, count(*) AS films,
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM p GROUP BY 1, 2
UNION ALL
SELECT CAST(NULL AS VARCHAR), CAST(year(release_date) AS INTEGER), count(*), CAST(sum(revenue) AS BIGINT)
FROM f WHERE id IN (SELECT movie_id FROM p) GROUP BY 2
"""


def genre_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """How often two genres are given to the same film (genre_a < genre_b by name).

    A film has at most one row per genre of a fixed dictionary, so the pairs
    per film are bounded.
    """
    linked = joins.genre_pairs(catalog.films(spark, root).select("id"), _film_genre(spark, root),
                               catalog.genre_names(spark, root))
    counted = pairs.small_group_pairs(linked, "movie_id", "genre_name")
    return counted.select(F.col("a").alias("genre_a"), F.col("b").alias("genre_b"),
                          F.col("shared").alias("films"))


GENRE_COOCCURRENCE_SQL = """
WITH fg AS (SELECT DISTINCT movie_id, genre_id FROM film_genre),
p AS (SELECT fg.movie_id, g.name FROM fg JOIN genre_names g ON g.id = fg.genre_id
      WHERE fg.movie_id IN (SELECT id FROM films))
SELECT a.name AS genre_a, b.name AS genre_b, count(*) AS films
FROM p a JOIN p b ON a.movie_id = b.movie_id AND a.name < b.name
GROUP BY 1, 2
"""


# --- films ------------------------------------------------------------------

def top_films_by_revenue(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` films with the highest revenue (ties by id), ranked 1..n."""
    known = catalog.films(spark, root, "title", "revenue", where=F.col("revenue").isNotNull())
    ranked = top_n(known, [F.col("revenue").desc(), F.col("id").asc()], n)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "id", "title", "revenue")


TOP_FILMS_BY_REVENUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, id) AS INTEGER) AS rank, id, title, revenue
FROM (SELECT DISTINCT id, title, revenue FROM films WHERE revenue IS NOT NULL)
ORDER BY revenue DESC, id LIMIT 10
"""


def summarize_result(spark: SparkSession, root: str, metric: str = "revenue") -> DataFrame:
    """Count, min, max and mean of one films column, and whether the result is small."""
    return summarize(catalog.films(spark, root, metric), metric)


SUMMARIZE_RESULT_SQL = """
WITH f AS (SELECT DISTINCT id, revenue FROM films)
SELECT 'revenue' AS metric, count(*) AS rows, count(revenue) AS non_null,
       CAST(min(revenue) AS DOUBLE) AS min_value, CAST(max(revenue) AS DOUBLE) AS max_value,
       avg(CAST(revenue AS DOUBLE)) AS mean_value, count(*) = 0 AS is_empty, count(*) <= 10 AS listable
FROM f
"""


def yearly_film_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, revenue, mean vote and runtime range per release year (NULL year for undated films)."""
    df = catalog.films(spark, root, "release_date", "revenue", "vote_average", "runtime")
    return df.groupBy(year_of("release_date").alias("release_year")).agg(
        F.count(F.lit(1)).alias("films"),
        F.sum("revenue").alias("total_revenue"),
        F.avg(F.col("vote_average").cast("double")).alias("avg_vote"),
        F.min("runtime").alias("min_runtime"),
        F.max("runtime").alias("max_runtime"))


YEARLY_FILM_STATS_SQL = """
WITH f AS (SELECT DISTINCT id, release_date, revenue, vote_average, runtime FROM films)
SELECT CAST(year(release_date) AS INTEGER) AS release_year, count(*) AS films,
       CAST(sum(revenue) AS BIGINT) AS total_revenue, avg(CAST(vote_average AS DOUBLE)) AS avg_vote,
       min(runtime) AS min_runtime, max(runtime) AS max_runtime
FROM f GROUP BY 1
"""


def to_json_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each film as a JSON object of its ten columns in table order, nulls kept.

    Decimals and floats are written as JSON numbers, dates as ISO text and
    booleans as JSON booleans.
    """
    df = catalog.films(spark, root)
    return df.select("id", F.to_json(F.struct(*FILM_COLUMNS), {"ignoreNullFields": "false"}).alias("json"))
