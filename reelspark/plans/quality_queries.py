"""Integrity of the stored catalogue, and the jobs that change it.

Checks return violations instead of refusing rows, because Parquet does not
enforce keys or rules.  The update and delete jobs write changed tables to a
new location under the shared checkpoint folder.  ``*_SQL`` constants state
the exact results in plain SQL (DuckDB dialect) for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.operators import quality, tables
from reelspark.operators.publish import publish_valid
from reelspark.schema import CATALOG_TABLES, FILMS_SPEC
from reelspark.session import work_path
from reelspark.sources.catalog import read_table


def _catalog(spark: SparkSession, root: str, names=CATALOG_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts in every column declared NOT NULL, zeros included."""
    return quality.check_not_null(_catalog(spark, root))


def check_rules(spark: SparkSession, root: str) -> DataFrame:
    """Distinct films and people rows breaking a range or allowed-value rule."""
    return quality.check_rules(_catalog(spark, root, ("films", "people")))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Primary keys, link keys and genre names held by more than one stored row."""
    return quality.check_unique(_catalog(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Link values whose film, person or genre does not exist, with their row counts."""
    return quality.check_foreign_keys(_catalog(spark, root))


def catalog_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of every not-null, rule, uniqueness and reference check.

    Pass the result to :func:`reelspark.operators.quality.validate_catalog` to
    fail a pipeline on any violation.
    """
    return quality.integrity_report(_catalog(spark, root))


DEFAULT_UPDATE_CONDITION = "runtime = 0"
DEFAULT_ASSIGNMENTS = {"runtime": "NULL", "popularity": "popularity * 2"}


def update_where(spark: SparkSession, root: str, condition: str | Column = DEFAULT_UPDATE_CONDITION,
                 assignments: dict[str, str | Column] | None = None) -> DataFrame:
    """Films with an update applied, written to a new table and read back.

    Every right-hand side sees the old row.  The written table carries
    ``updated``; the job refuses an update that would break a table rule.  The
    number of updated rows is written as a one-row report beside the table.
    """
    films = read_table(spark, root, "films")
    cond = F.expr(condition) if isinstance(condition, str) else condition
    exprs = {c: F.expr(v) if isinstance(v, str) else v
             for c, v in (DEFAULT_ASSIGNMENTS if assignments is None else assignments).items()}
    out = work_path(spark, "update_where")
    written, updated = tables.apply_update(spark, films, cond, exprs, FILMS_SPEC, f"{out}/films")
    spark.range(1).select(F.lit(updated).cast("bigint").alias("updated_rows")).write.parquet(f"{out}/report")
    return written


def delete_cascade(spark: SparkSession, root: str, condition: str | Column | None = None) -> DataFrame:
    """Remove films matching a condition and their links; rows before and after per table.

    The default removes films released before 1960.  Remaining rows of all
    three tables are written to a new catalogue folder, links first.
    """
    cond = (F.col("release_date") < F.lit(dt.date(1960, 1, 1))) if condition is None else (
        F.expr(condition) if isinstance(condition, str) else condition)
    return tables.apply_delete(spark, root, cond, work_path(spark, "delete_cascade"))


def publish_valid_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the part of the catalogue that satisfies every constraint; returns the rows set aside."""
    return publish_valid(spark, root, out or work_path(spark, "publish_valid_catalog")).set_aside


CHECK_NOT_NULL_SQL = """
SELECT 'films' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_rows FROM films
UNION ALL SELECT 'films', 'title', count(*) FILTER (WHERE title IS NULL) FROM films
UNION ALL SELECT 'people', 'id', count(*) FILTER (WHERE id IS NULL) FROM people
UNION ALL SELECT 'people', 'name', count(*) FILTER (WHERE name IS NULL) FROM people
UNION ALL SELECT 'genre_names', 'id', count(*) FILTER (WHERE id IS NULL) FROM genre_names
UNION ALL SELECT 'genre_names', 'name', count(*) FILTER (WHERE name IS NULL) FROM genre_names
UNION ALL SELECT 'film_cast', 'movie_id', count(*) FILTER (WHERE movie_id IS NULL) FROM film_cast
UNION ALL SELECT 'film_cast', 'actor_id', count(*) FILTER (WHERE actor_id IS NULL) FROM film_cast
UNION ALL SELECT 'film_genre', 'movie_id', count(*) FILTER (WHERE movie_id IS NULL) FROM film_genre
UNION ALL SELECT 'film_genre', 'genre_id', count(*) FILTER (WHERE genre_id IS NULL) FROM film_genre
"""

_FILM_FAILED = """list_concat(
  CASE WHEN NOT coalesce(vote_average BETWEEN 0 AND 10, true) THEN ['vote_average'] ELSE [] END,
  CASE WHEN NOT coalesce(runtime >= 0, true) THEN ['runtime'] ELSE [] END,
  CASE WHEN NOT coalesce(budget >= 0, true) THEN ['budget'] ELSE [] END,
  CASE WHEN NOT coalesce(revenue >= 0, true) THEN ['revenue'] ELSE [] END)"""
_PEOPLE_FAILED = """list_concat(
  CASE WHEN NOT coalesce(age BETWEEN 0 AND 150, true) THEN ['age'] ELSE [] END,
  CASE WHEN NOT coalesce(gender IN ('Not set', 'Female', 'Male', 'Non-binary'), true) THEN ['gender'] ELSE [] END)"""

CHECK_RULES_SQL = f"""
WITH f AS (SELECT id, CAST({_FILM_FAILED} AS VARCHAR[]) AS failed FROM (SELECT DISTINCT * FROM films)),
p AS (SELECT id, CAST({_PEOPLE_FAILED} AS VARCHAR[]) AS failed FROM (SELECT DISTINCT * FROM people))
SELECT 'films' AS table_name, id, failed FROM f WHERE len(failed) > 0
UNION ALL SELECT 'people', id, failed FROM p WHERE len(failed) > 0
"""

CHECK_UNIQUE_SQL = """
SELECT 'films' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS rows
FROM films GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'people', 'id', CAST(id AS VARCHAR), count(*) FROM people GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'genre_names', 'id', CAST(id AS VARCHAR), count(*) FROM genre_names GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'genre_names', 'name', name, count(*) FROM genre_names GROUP BY name HAVING count(*) > 1
UNION ALL SELECT 'film_cast', 'movie_id,actor_id', CAST(movie_id AS VARCHAR) || ',' || CAST(actor_id AS VARCHAR),
                 count(*) FROM film_cast GROUP BY movie_id, actor_id HAVING count(*) > 1
UNION ALL SELECT 'film_genre', 'movie_id,genre_id', CAST(movie_id AS VARCHAR) || ',' || CAST(genre_id AS VARCHAR),
                 count(*) FROM film_genre GROUP BY movie_id, genre_id HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'film_cast' AS table_name, 'movie_id' AS column_name, movie_id AS value, count(*) AS rows
FROM film_cast WHERE movie_id NOT IN (SELECT id FROM films) GROUP BY movie_id
UNION ALL SELECT 'film_cast', 'actor_id', actor_id, count(*) FROM film_cast
          WHERE actor_id NOT IN (SELECT id FROM people) GROUP BY actor_id
UNION ALL SELECT 'film_genre', 'movie_id', movie_id, count(*) FROM film_genre
          WHERE movie_id NOT IN (SELECT id FROM films) GROUP BY movie_id
UNION ALL SELECT 'film_genre', 'genre_id', genre_id, count(*) FROM film_genre
          WHERE genre_id NOT IN (SELECT id FROM genre_names) GROUP BY genre_id
"""

CATALOG_INTEGRITY_REPORT_SQL = f"""
WITH fr AS (SELECT unnest({_FILM_FAILED}) AS r FROM (SELECT DISTINCT * FROM films)),
pr AS (SELECT unnest({_PEOPLE_FAILED}) AS r FROM (SELECT DISTINCT * FROM people))
SELECT 'films' AS table_name, 'not_null:id' AS check_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM films
UNION ALL SELECT 'films', 'not_null:title', count(*) FILTER (WHERE title IS NULL) FROM films
UNION ALL SELECT 'films', 'rule:' || x, (SELECT count(*) FROM fr WHERE r = x)
          FROM (VALUES ('vote_average'), ('runtime'), ('budget'), ('revenue')) v(x)
UNION ALL SELECT 'films', 'unique:id', count(*) FROM (SELECT id FROM films GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'people', 'not_null:id', count(*) FILTER (WHERE id IS NULL) FROM people
UNION ALL SELECT 'people', 'not_null:name', count(*) FILTER (WHERE name IS NULL) FROM people
UNION ALL SELECT 'people', 'rule:' || x, (SELECT count(*) FROM pr WHERE r = x) FROM (VALUES ('age'), ('gender')) v(x)
UNION ALL SELECT 'people', 'unique:id', count(*) FROM (SELECT id FROM people GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'genre_names', 'not_null:id', count(*) FILTER (WHERE id IS NULL) FROM genre_names
UNION ALL SELECT 'genre_names', 'not_null:name', count(*) FILTER (WHERE name IS NULL) FROM genre_names
UNION ALL SELECT 'genre_names', 'unique:id', count(*) FROM (SELECT id FROM genre_names GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'genre_names', 'unique:name', count(*) FROM (SELECT name FROM genre_names GROUP BY name HAVING count(*) > 1)
UNION ALL SELECT 'film_cast', 'not_null:movie_id', count(*) FILTER (WHERE movie_id IS NULL) FROM film_cast
UNION ALL SELECT 'film_cast', 'not_null:actor_id', count(*) FILTER (WHERE actor_id IS NULL) FROM film_cast
UNION ALL SELECT 'film_cast', 'unique:movie_id,actor_id', count(*)
          FROM (SELECT 1 FROM film_cast GROUP BY movie_id, actor_id HAVING count(*) > 1)
UNION ALL SELECT 'film_cast', 'reference:movie_id', count(*) FROM film_cast WHERE movie_id NOT IN (SELECT id FROM films)
UNION ALL SELECT 'film_cast', 'reference:actor_id', count(*) FROM film_cast WHERE actor_id NOT IN (SELECT id FROM people)
UNION ALL SELECT 'film_genre', 'not_null:movie_id', count(*) FILTER (WHERE movie_id IS NULL) FROM film_genre
UNION ALL SELECT 'film_genre', 'not_null:genre_id', count(*) FILTER (WHERE genre_id IS NULL) FROM film_genre
UNION ALL SELECT 'film_genre', 'unique:movie_id,genre_id', count(*)
          FROM (SELECT 1 FROM film_genre GROUP BY movie_id, genre_id HAVING count(*) > 1)
UNION ALL SELECT 'film_genre', 'reference:movie_id', count(*) FROM film_genre WHERE movie_id NOT IN (SELECT id FROM films)
UNION ALL SELECT 'film_genre', 'reference:genre_id', count(*) FROM film_genre
          WHERE genre_id NOT IN (SELECT id FROM genre_names)
"""

PUBLISH_VALID_CATALOG_SQL = f"""
WITH f AS (SELECT id, CAST(list_concat(CASE WHEN title IS NULL THEN ['title'] ELSE [] END, {_FILM_FAILED}) AS VARCHAR[]) AS failed
           FROM (SELECT DISTINCT * FROM films)),
p AS (SELECT id, CAST(list_concat(CASE WHEN name IS NULL THEN ['name'] ELSE [] END, {_PEOPLE_FAILED}) AS VARCHAR[]) AS failed
      FROM (SELECT DISTINCT * FROM people)),
g AS (SELECT id, id > min(id) OVER (PARTITION BY name) AS again FROM (SELECT DISTINCT * FROM genre_names)),
c AS (SELECT movie_id || ',' || actor_id AS row_key, list_concat(
        CASE WHEN movie_id NOT IN (SELECT id FROM f WHERE len(failed) = 0) THEN ['movie_id'] ELSE [] END,
        CASE WHEN actor_id NOT IN (SELECT id FROM p WHERE len(failed) = 0) THEN ['actor_id'] ELSE [] END) AS failed
      FROM (SELECT DISTINCT * FROM film_cast)),
l AS (SELECT movie_id || ',' || genre_id AS row_key, list_concat(
        CASE WHEN movie_id NOT IN (SELECT id FROM f WHERE len(failed) = 0) THEN ['movie_id'] ELSE [] END,
        CASE WHEN genre_id NOT IN (SELECT id FROM g WHERE NOT again) THEN ['genre_id'] ELSE [] END) AS failed
      FROM (SELECT DISTINCT * FROM film_genre))
SELECT 'films' AS table_name, CAST(id AS VARCHAR) AS row_key, failed FROM f WHERE len(failed) > 0
UNION ALL SELECT 'people', CAST(id AS VARCHAR), failed FROM p WHERE len(failed) > 0
UNION ALL SELECT 'genre_names', CAST(id AS VARCHAR), ['name'] FROM g WHERE again
UNION ALL SELECT 'film_cast', row_key, failed FROM c WHERE len(failed) > 0
UNION ALL SELECT 'film_genre', row_key, failed FROM l WHERE len(failed) > 0
"""

UPDATE_WHERE_SQL = """
SELECT id, title,
       CAST(CASE WHEN coalesce(runtime = 0, false) THEN popularity * 2 ELSE popularity END AS FLOAT) AS popularity,
       vote_average,
       CAST(CASE WHEN coalesce(runtime = 0, false) THEN NULL ELSE runtime END AS SMALLINT) AS runtime,
       budget, revenue, overview, release_date, success, coalesce(runtime = 0, false) AS updated
FROM films
"""

DELETE_CASCADE_SQL = """
WITH r AS (SELECT DISTINCT id FROM films WHERE coalesce(release_date < DATE '1960-01-01', false))
SELECT 'films' AS table_name, (SELECT count(*) FROM films) AS rows_before,
       (SELECT count(*) FROM films WHERE NOT coalesce(release_date < DATE '1960-01-01', false)) AS rows_after,
       (SELECT count(*) FROM films WHERE coalesce(release_date < DATE '1960-01-01', false)) AS removed
UNION ALL SELECT 'film_cast', (SELECT count(*) FROM film_cast),
       (SELECT count(*) FROM film_cast WHERE movie_id NOT IN (SELECT id FROM r)),
       (SELECT count(*) FROM film_cast WHERE movie_id IN (SELECT id FROM r))
UNION ALL SELECT 'film_genre', (SELECT count(*) FROM film_genre),
       (SELECT count(*) FROM film_genre WHERE movie_id NOT IN (SELECT id FROM r)),
       (SELECT count(*) FROM film_genre WHERE movie_id IN (SELECT id FROM r))
"""


def describe_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Columns of every catalogue table under ``root``; tables that are absent are created empty first."""
    tables.create_tables(spark, root)
    return tables.describe_tables(spark, root)
