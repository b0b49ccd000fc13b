"""Questions that follow the catalogue over time, across its links and between versions.

``*_SQL`` constants state the exact results in plain SQL (DuckDB dialect) for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.functions.text import strip_space
from reelspark.operators import aggregate, enrich, people_graph, reach, timelines
from reelspark.operators.joins import cast_links, existing_cast, genre_pairs
from reelspark.session import work_path
from reelspark.sources import catalog
from reelspark.sources.catalog import read_table


def _cast(spark: SparkSession, root: str, *film_cols: str) -> DataFrame:
    """Distinct pairs of an existing film and an existing person, with film columns."""
    pairs = existing_cast(read_table(spark, root, "film_cast"), catalog.people(spark, root, "id"))
    return cast_links(catalog.films(spark, root, "id", *film_cols), pairs, film_cols)


def _genres(spark: SparkSession, root: str, *film_cols: str) -> DataFrame:
    return genre_pairs(catalog.films(spark, root, "id", *film_cols), read_table(spark, root, "film_genre"),
                       catalog.genre_names(spark, root), film_cols)


def namesake_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of people with the same name who were active at the same time, so perhaps stored twice."""
    active = (_cast(spark, root, "release_date").where("release_date is not null").groupBy("actor_id")
              .agg(F.min("release_date").alias("first_day"), F.max("release_date").alias("last_day")))
    named = catalog.people(spark, root, "name").select(F.col("id").alias("actor_id"), F.lower(strip_space(F.col("name"))).alias("called"))
    periods = named.where("called <> ''").join(active, "actor_id").withColumnRenamed("actor_id", "id")
    return timelines.overlapping_pairs(periods, "called").withColumnsRenamed({"a_id": "person_a", "b_id": "person_b"})


def last_fetch_before_listing(spark: SparkSession, root: str) -> DataFrame:
    """The last fetch of every listed person id before its list arrived."""
    listed = enrich.list_entries(read_table(spark, root, "person_ids"))
    rank = F.create_map(*[x for s, r in enrich.STATUS_RANK.items() for x in (F.lit(s), F.lit(-r))])
    fetch = F.struct("fetched_at", F.try_element_at(rank, F.col("status")).alias("rank"), "status")
    found = timelines.latest_before(listed, read_table(spark, root, "person_landed"), "id", "listed_at", "fetched_at", fetch)
    return found.select("list_file", "pos", "id", "listed_at", "fact.status", "fact.fetched_at")


def genre_trailing_revenue(spark: SparkSession, root: str, days: int = 365) -> DataFrame:
    """Films and revenue of each genre in the ``days`` days up to each of its release dates."""
    films = _genres(spark, root, "release_date", "revenue").where("release_date is not null")
    totals = timelines.trailing_totals(films, "genre_name", "release_date", "revenue", days)
    return totals.withColumnsRenamed({"genre_name": "genre", "rows": "films", "total": "revenue"})


def catalog_cube(spark: SparkSession, root: str) -> DataFrame:
    """Films, revenue and mean vote by genre, release decade and success, with every subtotal."""
    genres = _genres(spark, root).groupBy(F.col("movie_id").alias("id")).agg(F.collect_set("genre_name").alias("genre"))
    films = catalog.films(spark, root, "release_date", "success", "revenue", "vote_average").withColumn(
        "decade", (F.floor(F.year("release_date") / 10) * 10).cast("int"))
    cube = aggregate.cube_counting_once(films.join(genres, "id", "left"), "genre", ("decade", "success"), "revenue", "vote_average")
    return cube.withColumnsRenamed({"rows": "films", "total": "revenue", "mean": "avg_vote"})


def costar_distance(spark: SparkSession, root: str, start: int | None = None, not_through: tuple[int, ...] = (7,)) -> DataFrame:
    """Shared-film steps from one person to everyone else; by default from the one with the highest id.

    Person 7 stands for uncredited parts, so no path leads through it.
    """
    pairs = _cast(spark, root).select("movie_id", "actor_id")
    if start is None:
        start = pairs.agg(F.max("actor_id")).first()[0]
    return people_graph.steps_from(pairs, -1 if start is None else start, not_through)


def genre_cast_reach(spark: SparkSession, root: str, periods: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Estimated number of different people each genre cast in each period, by default each decade.

    One summary per genre and release date is stored; periods are answered from these alone.
    """
    people = _cast(spark, root, "release_date").where("release_date is not null").select("movie_id", "actor_id", "release_date")
    credits = people.join(_genres(spark, root).select("movie_id", "genre_name"), "movie_id")
    stored = work_path(spark, "genre_cast_reach")
    reach.daily_sketches(credits, "genre_name", "release_date", "actor_id").write.parquet(stored)
    sketches = spark.read.parquet(stored)
    return reach.reach(sketches, reach.decades(sketches) if periods is None else periods).withColumnRenamed("group", "genre")


_CAST = """
f AS (SELECT DISTINCT * FROM films), p AS (SELECT DISTINCT id, name FROM people),
c AS (SELECT DISTINCT movie_id, actor_id FROM film_cast WHERE movie_id IN (SELECT id FROM f) AND actor_id IN (SELECT id FROM p))
"""
_GENRE = """
g AS (SELECT DISTINCT l.movie_id, n.name AS genre FROM film_genre l JOIN genre_names n ON n.id = l.genre_id
      WHERE l.movie_id IN (SELECT id FROM films))
"""
_WS = r"[\s\x0B\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

NAMESAKE_OVERLAPS_SQL = f"""
WITH {_CAST},
a AS (SELECT c.actor_id AS id, min(release_date) AS lo, max(release_date) AS hi FROM c JOIN f ON f.id = c.movie_id
      WHERE release_date IS NOT NULL GROUP BY 1),
n AS (SELECT a.*, lower(regexp_replace(p.name, '^{_WS}+|{_WS}+$', '', 'g')) AS called FROM a JOIN p ON p.id = a.id)
SELECT x.id AS person_a, y.id AS person_b, greatest(x.lo, y.lo) AS overlap_from, least(x.hi, y.hi) AS overlap_to
FROM n x JOIN n y ON x.called = y.called AND x.called <> '' AND x.id < y.id AND x.lo <= y.hi AND y.lo <= x.hi
"""

GENRE_TRAILING_REVENUE_SQL = f"""
WITH {_GENRE}, r AS (SELECT g.genre, f.release_date, f.revenue FROM g JOIN (SELECT DISTINCT * FROM films) f ON f.id = g.movie_id
                     WHERE f.release_date IS NOT NULL),
d AS (SELECT DISTINCT genre, release_date FROM r)
SELECT d.genre, d.release_date, count(*) AS films, CAST(sum(r.revenue) AS BIGINT) AS revenue
FROM d JOIN r ON r.genre = d.genre AND r.release_date BETWEEN d.release_date - 364 AND d.release_date GROUP BY 1, 2
"""

_CUBE_ROWS = """SELECT '{name}' AS grouped_by, {genre} AS genre, {decade} AS decade, {success} AS success, count(DISTINCT id) AS films,
  CAST(sum(revenue) AS BIGINT) AS revenue, avg(vote_average) AS avg_vote FROM {source} GROUP BY ALL HAVING count(*) > 0"""
CATALOG_CUBE_SQL = f"""
WITH {_GENRE}, f AS (SELECT DISTINCT id, success, revenue, CAST(vote_average AS DOUBLE) AS vote_average,
                            CAST(floor(year(release_date) / 10) * 10 AS INTEGER) AS decade FROM films),
w AS (SELECT f.*, g.genre FROM f LEFT JOIN g ON g.movie_id = f.id)
""" + " UNION ALL ".join(_CUBE_ROWS.format(
    name=",".join(n for n, used in (("genre", a), ("decade", b), ("success", c)) if used),
    genre="genre" if a else "CAST(NULL AS VARCHAR)", decade="decade" if b else "CAST(NULL AS INTEGER)",
    success="success" if c else "CAST(NULL AS BOOLEAN)", source="w" if a else "f")
    for a in (0, 1) for b in (0, 1) for c in (0, 1))

LAST_FETCH_BEFORE_LISTING_SQL = f"""
WITH e AS (SELECT list_file, pos, listed_at, regexp_replace(raw_id, '^{_WS}+|{_WS}+$', '', 'g') AS v
           FROM person_ids WHERE raw_id IS NOT NULL),
i AS (SELECT list_file, pos, listed_at, CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN try_cast(v AS BIGINT) END AS id FROM e),
l AS (SELECT * FROM i WHERE list_file NOT IN (SELECT list_file FROM i WHERE id IS NULL)),
r AS (SELECT l.*, d.status, d.fetched_at, row_number() OVER (PARTITION BY list_file, pos ORDER BY fetched_at DESC NULLS LAST,
        CASE status WHEN 'ok' THEN 0 WHEN 'missing' THEN 1 ELSE 2 END) AS k
      FROM l LEFT JOIN person_landed d ON d.id = l.id AND d.fetched_at <= l.listed_at)
SELECT list_file, pos, id, listed_at, status, fetched_at FROM r WHERE k = 1
"""

COSTAR_DISTANCE_SQL = f"""
WITH RECURSIVE {_CAST},
s AS (SELECT max(actor_id) AS start FROM c),
edges AS (SELECT DISTINCT x.actor_id AS a, y.actor_id AS b FROM c x JOIN c y ON x.movie_id = y.movie_id AND x.actor_id <> y.actor_id
          WHERE x.actor_id <> 7 OR x.actor_id = (SELECT start FROM s)),
walk(actor_id, steps) AS (SELECT start, 0 FROM s
    UNION SELECT e.b, w.steps + 1 FROM walk w JOIN edges e ON e.a = w.actor_id WHERE w.steps < 12),
best AS (SELECT actor_id, min(steps) AS steps FROM walk GROUP BY 1)
SELECT x.actor_id, CAST(best.steps AS INTEGER) AS steps,
       (SELECT min(e.a) FROM edges e JOIN best q ON q.actor_id = e.a WHERE e.b = x.actor_id AND q.steps = best.steps - 1) AS via
FROM (SELECT DISTINCT actor_id FROM c) x LEFT JOIN best ON best.actor_id = x.actor_id
"""
