"""Incoming movie and link rows: cleaning, staging, checks, typing and loads.

``movie_csv`` holds incoming movie lines as read from CSV files (all text,
with their file and line number); ``link_rows`` holds incoming link lines.
The ``*_SQL`` constants state the same results in plain SQL (DuckDB dialect)
for the tests.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.operators import loads
from reelspark.operators.loads import VALUE_COLUMNS
from reelspark.operators.enrich import merge_people
from reelspark.operators.keyed_table import read_keyed, upsert
from reelspark.operators.tables import LoadResult, append_load, parsed_once
from reelspark.session import work_path
from reelspark.sources.catalog import read_table, table_path
from reelspark.operators.clean import align_columns
from reelspark.sources.csv_files import read_text_csv, scan_csv, write_csv_by_file


def clean_movie_text(spark: SparkSession, root: str) -> DataFrame:
    """Every value of every incoming movie line, cleaned."""
    return loads.clean_movie_rows(read_table(spark, root, "movie_csv"))


def stage_movie_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned lines fitted to the films columns, still text; lines without id dropped."""
    return loads.stage_movie_rows(read_table(spark, root, "movie_csv"))


def quarantine_bad_movie_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every staged cell that cannot be typed or breaks its column rule, written to a quarantine table.

    A file with any row here is rejected by the load.  The cells are written under
    the shared work folder, beside a table of all files that marks the rejected ones.
    """
    checked = parsed_once(spark, loads.check_movie_rows(read_table(spark, root, "movie_csv")))
    out = work_path(spark, "quarantine_bad_movie_rows")
    loads.checked_failures(checked).write.parquet(f"{out}/cells")
    loads.checked_file_status(checked).write.parquet(f"{out}/files")
    return spark.read.parquet(f"{out}/cells")


def cast_movie_rows(spark: SparkSession, root: str) -> DataFrame:
    """Staged lines of files without a failing cell, typed to the films column types."""
    return loads.accepted_movie_rows(read_table(spark, root, "movie_csv"))


def plan_movie_csv(spark: SparkSession, root: str) -> loads.LoadPlan:
    rows = read_table(spark, root, "movie_csv")
    existing = read_table(spark, root, "films").select("id")
    return loads.plan_movie_load(rows, existing)


def load_movie_csv(spark: SparkSession, root: str) -> DataFrame:
    """The films an incoming movie batch inserts: first line per new id from accepted files.

    This states the load's outcome without writing; :func:`load_movie_files`
    runs the same plan and appends the rows to a films table.
    """
    return plan_movie_csv(spark, root).inserted


def movie_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per incoming movie file: accepted or not, lines read and films inserted."""
    return plan_movie_csv(spark, root).report


def movie_rows_from_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Incoming movie CSV files as all-text lines: src_file, line_no and the ten films columns.

    Columns are matched by their trimmed header names; a file lacking a column
    gives NULL there, unknown columns are ignored, and a file without ``id``
    is an error.
    """
    raw = scan_csv(spark, path, required=("id",))
    return align_columns(raw, VALUE_COLUMNS, required=("id",), keep=("src_file", "line_no"))


def load_movie_files(spark: SparkSession, rows: DataFrame, films_path: str,
                     quarantine_path: str | None = None) -> LoadResult:
    """Load incoming movie rows into the films table at ``films_path``, file by file, all or nothing.

    Every line is checked before anything is written; failing cells are
    appended to ``quarantine_path`` when given, unless they are there already.  Returns the inserted rows and
    the per-file report; running it again inserts nothing.
    """
    checked = parsed_once(spark, loads.check_movie_rows(rows))
    plan = loads.plan_checked_load(checked, spark.read.parquet(films_path).select("id"))
    if quarantine_path:
        failures = loads.checked_failures(checked)
        try:
            failures = failures.subtract(spark.read.parquet(quarantine_path))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        failures.write.mode("append").parquet(quarantine_path)
    return append_load(spark, plan, films_path)


def load_movie_folder(spark: SparkSession, path: str, films_path: str, quarantine_path: str | None = None) -> LoadResult:
    """Load a folder of movie CSV files as :func:`load_movie_files` does, each file by its own header.

    The report also gives ``csv_cols``: the films columns that each file has.
    """
    raw = parsed_once(spark, scan_csv(spark, path, required=("id",), header_col="csv_header"))
    rows = align_columns(raw, VALUE_COLUMNS, required=("id",), keep=("src_file", "line_no"))
    result = load_movie_files(spark, rows, films_path, quarantine_path)
    used = F.array_intersect(F.array(*[F.lit(c) for c in VALUE_COLUMNS]), F.first("csv_header"))
    headers = raw.groupBy("src_file").agg(used.alias("csv_cols"))
    return LoadResult(result.inserted, result.report.join(headers, "src_file"))


def _link_plan(spark: SparkSession, root: str, target: str, second: str, table: str, parent: str) -> loads.LoadPlan:
    return loads.plan_link_load(read_table(spark, root, "link_rows"), target, second,
                                read_table(spark, root, table), read_table(spark, root, "films").select("id"),
                                read_table(spark, root, parent).select("id"))


def load_cast_links(spark: SparkSession, root: str) -> DataFrame:
    """The film-person pairs an incoming link batch inserts into film_cast, with their file."""
    return _link_plan(spark, root, "movie_actors", "actor_id", "film_cast", "people").inserted.select(
        "movie_id", "actor_id", "src_file")


def load_genre_links(spark: SparkSession, root: str) -> DataFrame:
    """The film-genre pairs an incoming link batch inserts into film_genre, with their file."""
    return _link_plan(spark, root, "movie_genres", "genre_id", "film_genre", "genre_names").inserted.select(
        "movie_id", "genre_id", "src_file")


def cast_link_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per incoming film-person link file: accepted or not, lines and pairs inserted."""
    return _link_plan(spark, root, "movie_actors", "actor_id", "film_cast", "people").report


def genre_link_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per incoming film-genre link file: accepted or not, lines and pairs inserted."""
    return _link_plan(spark, root, "movie_genres", "genre_id", "film_genre", "genre_names").report


def load_link_files(spark: SparkSession, link_rows: DataFrame, target: str, table_path: str,
                    films_path: str, parent_path: str) -> LoadResult:
    """Load incoming link rows of ``target`` into the link table at ``table_path``.

    Returns the inserted pairs and the per-file report; running it again
    inserts nothing.
    """
    return _load_links(spark, link_rows, target, table_path, spark.read.parquet(films_path), spark.read.parquet(parent_path))


def _load_links(spark: SparkSession, link_rows: DataFrame, target: str, links_path: str, films: DataFrame,
                parents: DataFrame) -> LoadResult:
    second = "actor_id" if target == "movie_actors" else "genre_id"
    lines = parsed_once(spark, loads.parse_link_rows(link_rows, target, second))
    plan = loads.plan_parsed_links(lines, second, spark.read.parquet(links_path), films.select("id"), parents.select("id"))
    return append_load(spark, plan, links_path)


def refresh_catalog(spark: SparkSession, movie_rows: DataFrame, landed: DataFrame, link_rows: DataFrame, catalog: str) -> DataFrame:
    """Bring a whole catalogue up to date: films, then people, then the links between them.

    ``catalog`` holds the tables films, genre_names, film_cast and film_genre, and
    people as a table that takes updates (``people``, see
    :mod:`reelspark.operators.keyed_table`).  Links may refer to films and people
    that the same run added.  A rejected file changes nothing and doesn't stop the
    run; the cells at fault go to ``quarantine``.  Returns one row per table:
    distinct rows before and after, rows inserted and updated, and files rejected.
    A second run changes nothing.
    """
    def size(df: DataFrame) -> int:
        return df.distinct().count()

    report = []

    def load(name: str, run) -> None:
        before = size(read_table(spark, catalog, name))
        done: LoadResult = run(table_path(catalog, name))
        inserted, rejected = done.inserted.count(), done.report.where("not ok").count()
        report.append((name, before, inserted, 0, rejected, size(read_table(spark, catalog, name))))

    load("films", lambda path: load_movie_files(spark, movie_rows, path, f"{catalog}/quarantine"))
    people = f"{catalog}/people"
    before = size(read_keyed(spark, people))
    change = upsert(merge_people(landed, read_keyed(spark, people)).select("id", "name", "gender", "popularity"), people)
    report.append(("people", before, change.inserted, change.updated, 0, size(read_keyed(spark, people))))
    films = read_table(spark, catalog, "films")
    load("film_cast", lambda path: _load_links(spark, link_rows, "movie_actors", path, films, read_keyed(spark, people)))
    load("film_genre", lambda path: _load_links(spark, link_rows, "movie_genres", path, films, read_table(spark, catalog, "genre_names")))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, inserted bigint, updated bigint, "
                                         "rejected_files bigint, rows_after bigint")


def csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned movie lines written as quoted CSV, one file per source file, and read back as text."""
    cleaned = loads.clean_movie_rows(read_table(spark, root, "movie_csv"))
    out = work_path(spark, "csv_roundtrip")
    write_csv_by_file(cleaned, out, "src_file", ["line_no", *VALUE_COLUMNS])
    back = read_text_csv(spark, out, "src_file", ["line_no", *VALUE_COLUMNS])
    return back.select("src_file", F.col("line_no").cast("bigint").alias("line_no"), *VALUE_COLUMNS)


# --- the same results in SQL -------------------------------------------------

_WS = r"[\s\x0B\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_CTRL = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{2028}\x{2029}]"


def _clean_sql(c: str) -> str:
    v = f"coalesce({c}, '')"
    v = f"regexp_replace({v}, '\\r\\n?', chr(10), 'g')"
    v = f"regexp_replace({v}, '{_CTRL}', ' ', 'g')"
    return f"regexp_replace({v}, '^{_WS}+|{_WS}+$', '', 'g')"


_CLEANED = ("SELECT src_file, line_no, "
            + ", ".join(f"{_clean_sql(c)} AS {c}" for c in VALUE_COLUMNS) + " FROM movie_csv")
_STAGED = ("SELECT src_file, line_no, "
           + ", ".join(("coalesce(nullif(success, ''), 'false') AS success" if c == "success"
                        else f"{c}" if c in ("title", "overview") else f"nullif({c}, '') AS {c}")
                       for c in VALUE_COLUMNS)
           + " FROM cleaned")
_STAGED = f"SELECT * FROM ({_STAGED}) WHERE id IS NOT NULL"

_INT = "'[+-]?[0-9]+'"
_NUM = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'"
_TRUE = "('true', 't', 'yes', 'y', 'on', '1')"
_FALSE = "('false', 'f', 'no', 'n', 'off', '0')"
_TYPED = {
    "id": f"CASE WHEN regexp_full_match(id, {_INT}) THEN try_cast(id AS INTEGER) END",
    "popularity": (f"CASE WHEN regexp_full_match(popularity, {_NUM}) AND NOT isinf(try_cast(popularity AS FLOAT)) "
                   "THEN try_cast(popularity AS FLOAT) END"),
    "vote_average": (f"CASE WHEN regexp_full_match(vote_average, {_NUM}) "
                     "THEN round(try_cast(vote_average AS DECIMAL(38,18)), 1) END"),
    "runtime": f"CASE WHEN regexp_full_match(runtime, {_INT}) THEN try_cast(runtime AS INTEGER) END",
    "budget": f"CASE WHEN regexp_full_match(budget, {_INT}) THEN try_cast(budget AS BIGINT) END",
    "revenue": f"CASE WHEN regexp_full_match(revenue, {_INT}) THEN try_cast(revenue AS BIGINT) END",
    "release_date": ("CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                     "THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END"),
    "success": f"CASE WHEN lower(success) IN {_TRUE} THEN true WHEN lower(success) IN {_FALSE} THEN false END",
}
_RANGE = {"vote_average": "BETWEEN 0 AND 10", "runtime": "BETWEEN 0 AND 32767", "budget": ">= 0", "revenue": ">= 0"}


def _fail_sql(c: str) -> str:
    ok = f"({_TYPED[c]}) IS NOT NULL"
    if c in _RANGE:
        ok = f"coalesce(({_TYPED[c]}) {_RANGE[c]}, false)"
    return f"({c} IS NOT NULL AND NOT {ok})"


_CHECKED = [c for c in VALUE_COLUMNS if c not in ("title", "overview")]
_BAD = ("SELECT src_file, line_no, column_name, value FROM ("
        + " UNION ALL ".join(f"SELECT src_file, line_no, '{c}' AS column_name, {c} AS value, {_fail_sql(c)} AS bad "
                             "FROM staged" for c in _CHECKED)
        + ") WHERE bad")
_FILM_TYPES_SQL = {"id": "INTEGER", "title": "VARCHAR", "popularity": "FLOAT", "vote_average": "DECIMAL(3,1)",
                   "runtime": "SMALLINT", "budget": "BIGINT", "revenue": "BIGINT", "overview": "VARCHAR",
                   "release_date": "DATE", "success": "BOOLEAN"}
_TYPED_ROWS = ("SELECT src_file, line_no, "
               + ", ".join(f"CAST({_TYPED.get(c, c)} AS {_FILM_TYPES_SQL[c]}) AS {c}" for c in VALUE_COLUMNS)
               + " FROM staged WHERE src_file NOT IN (SELECT src_file FROM bad)")
_BASE = f"WITH cleaned AS ({_CLEANED}), staged AS ({_STAGED}), bad AS ({_BAD}), typed AS ({_TYPED_ROWS})"
_COLS = ", ".join(VALUE_COLUMNS)

# The cleaning rule applied to every value of movie_csv.
CLEAN_MOVIE_TEXT_SQL = f"{_BASE} SELECT * FROM cleaned"
STAGE_MOVIE_ROWS_SQL = f"{_BASE} SELECT * FROM staged"
QUARANTINE_BAD_MOVIE_ROWS_SQL = f"{_BASE} SELECT * FROM bad"
CAST_MOVIE_ROWS_SQL = f"{_BASE} SELECT * FROM typed"
_INSERTED = ("SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY src_file, line_no) AS k "
             "FROM typed) WHERE k = 1 AND id NOT IN (SELECT id FROM films)")
LOAD_MOVIE_CSV_SQL = f"{_BASE}, ins AS ({_INSERTED}) SELECT {_COLS}, src_file FROM ins"
MOVIE_LOAD_REPORT_SQL = (
    f"{_BASE}, ins AS ({_INSERTED}) "
    "SELECT m.src_file, m.src_file NOT IN (SELECT src_file FROM bad) AS ok, count(*) AS rows_in_csv, "
    "coalesce(max(i.n), 0) AS inserted FROM movie_csv m "
    "LEFT JOIN (SELECT src_file, count(*) AS n FROM ins GROUP BY 1) i ON i.src_file = m.src_file "
    "GROUP BY m.src_file")

_ASCII_TRIM = "regexp_replace({v}, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')"


def link_load_sql(target: str, second: str, table: str, parent: str, report: bool = False) -> str:
    """The pairs that the link files of ``target`` insert, or the report per file."""
    a = _ASCII_TRIM.format(v="first_id")
    b = _ASCII_TRIM.format(v="second_id")
    return f"""
WITH l AS (SELECT * FROM link_rows WHERE target = '{target}'),
p AS (SELECT src_file,
             CASE WHEN regexp_full_match({a}, {_INT}) THEN try_cast({a} AS INTEGER) END AS movie_id,
             CASE WHEN regexp_full_match({b}, {_INT}) THEN try_cast({b} AS INTEGER) END AS {second}
      FROM l WHERE first_id IS NOT NULL AND first_id <> '' AND second_id IS NOT NULL AND second_id <> ''),
fresh AS (SELECT DISTINCT p.src_file, p.movie_id, p.{second} FROM p
          WHERE p.movie_id IS NOT NULL AND p.{second} IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM {table} t WHERE t.movie_id = p.movie_id AND t.{second} = p.{second})),
rejected AS (SELECT src_file FROM p WHERE movie_id IS NULL OR {second} IS NULL
             UNION SELECT src_file FROM fresh WHERE movie_id NOT IN (SELECT id FROM films)
             UNION SELECT src_file FROM fresh WHERE {second} NOT IN (SELECT id FROM {parent}))
{_LINK_REPORT if report else _LINK_ROWS}
""".replace("{second}", second)


_LINK_ROWS = """
SELECT movie_id, {second}, min(src_file) AS src_file FROM fresh
WHERE src_file NOT IN (SELECT src_file FROM rejected)
GROUP BY movie_id, {second}"""
_LINK_REPORT = """,
ins AS (SELECT movie_id, {second}, min(src_file) AS src_file FROM fresh
        WHERE src_file NOT IN (SELECT src_file FROM rejected) GROUP BY movie_id, {second})
SELECT l.src_file, l.src_file NOT IN (SELECT src_file FROM rejected) AS ok, count(*) AS rows_in_csv,
       coalesce(max(i.n), 0) AS inserted
FROM l LEFT JOIN (SELECT src_file, count(*) AS n FROM ins GROUP BY 1) i ON i.src_file = l.src_file
GROUP BY l.src_file"""
LOAD_CAST_LINKS_SQL = link_load_sql("movie_actors", "actor_id", "film_cast", "people")
LOAD_GENRE_LINKS_SQL = link_load_sql("movie_genres", "genre_id", "film_genre", "genre_names")
CAST_LINK_LOAD_REPORT_SQL = link_load_sql("movie_actors", "actor_id", "film_cast", "people", report=True)
GENRE_LINK_LOAD_REPORT_SQL = link_load_sql("movie_genres", "genre_id", "film_genre", "genre_names", report=True)
