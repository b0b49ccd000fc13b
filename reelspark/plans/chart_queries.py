"""Chart tables over the catalogue and the incoming movie rows.

Each query reduces the tables to the small frame a chart draws.  Films are
counted once per id and film-genre links once per pair.  ``*_SQL`` constants
state the exact results in plain SQL (DuckDB dialect) for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.operators import charts, joins
from reelspark.operators.filters import as_date
from reelspark.operators.joins import cast_links, existing_cast
from reelspark.schema import FILM_COLUMNS
from reelspark.sources import catalog
from reelspark.sources.catalog import read_table

# The ten value columns of an incoming movie row.
MOVIE_VALUE_COLUMNS = list(FILM_COLUMNS)
# The decades of the genre-by-decade table: d1950 .. d2020.
DECADES = list(range(1950, 2030, 10))


def _decade(col: str):
    return (F.floor(F.year(F.col(col)) / 10) * 10).cast("int")


def _genre_rows(spark: SparkSession, root: str, *film_cols: str, where=None) -> DataFrame:
    films = catalog.films(spark, root, *film_cols, where=where)
    return joins.genre_pairs(films, read_table(spark, root, "film_genre"),
                             catalog.genre_names(spark, root), tuple(film_cols))


# --- typing and profiles ----------------------------------------------------

def coerce_types(spark: SparkSession, root: str) -> DataFrame:
    """The chart type each incoming movie text column coerces to, with non-null counts."""
    return charts.coercion_profile(read_table(spark, root, "movie_csv"), MOVIE_VALUE_COLUMNS)


_WS = r"[\s\x0B\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _coerce_sql() -> str:
    parts = []
    for c in MOVIE_VALUE_COLUMNS:
        v = f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"
        number = f"count(*) FILTER (WHERE regexp_full_match({v}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'))"
        stamp = (f"count(*) FILTER (WHERE regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?')"
                 f" AND coalesce(try_strptime({v}, '%Y-%m-%d %H:%M:%S'), try_strptime({v}, '%Y-%m-%d')) IS NOT NULL)")
        if c == "release_date":
            kind, after = "'timestamp'", stamp
        else:
            numeric = f"({number} >= 0.9 * count({c}))"
            kind = f"CASE WHEN {numeric} THEN 'double' ELSE 'string' END"
            after = f"CASE WHEN {numeric} THEN {number} ELSE count({c}) END"
        parts.append(f"SELECT '{c}' AS column_name, {kind} AS coerced_type, count({c}) AS non_null_before, "
                     f"{after} AS non_null_after FROM movie_csv")
    return "\nUNION ALL\n".join(parts)


# The coercion rule applied column by column to movie_csv.
COERCE_TYPES_SQL = _coerce_sql()


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Chart role and histogram fitness of each films column, over films as stored."""
    return charts.profile_columns(read_table(spark, root, "films"))


def _profile_sql() -> str:
    roles = {"id": "id", "release_date": "date", "popularity": "numeric", "vote_average": "numeric",
             "runtime": "numeric", "budget": "numeric", "revenue": "numeric"}
    parts = []
    for c in FILM_COLUMNS:
        n = f"count(DISTINCT {c})"
        role = f"'{roles[c]}'" if c in roles else f"CASE WHEN {n} <= 20 THEN 'category' ELSE 'text' END"
        ok = f"{n} >= 15" if roles.get(c) == "numeric" else "false"
        parts.append(f"SELECT '{c}' AS column_name, {n} AS distinct_values, {role} AS role, {ok} AS histogram_ok FROM films")
    return "\nUNION ALL\n".join(parts)


# Roles of the films columns, by type and distinct count.
PROFILE_COLUMNS_SQL = _profile_sql()


def approx_profile_columns(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """As profile_columns, from HyperLogLog++ distinct estimates.

    ``rsd`` is the relative standard deviation; 0.02 keeps 95 % of estimates
    within 4 % of the exact count.
    """
    return charts.profile_columns(read_table(spark, root, "films"), approx_rsd=rsd)


def drop_missing(spark: SparkSession, root: str) -> DataFrame:
    """Films rows (as stored) with popularity and vote present, for a popularity-vote chart."""
    df = read_table(spark, root, "films").select("id", "popularity", "vote_average")
    return charts.drop_missing(df, ["popularity", "vote_average"])


DROP_MISSING_SQL = """
SELECT id, popularity, vote_average FROM films
WHERE popularity IS NOT NULL AND NOT isnan(popularity) AND vote_average IS NOT NULL
"""


# --- single figures and trends ----------------------------------------------

def kpi_films(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct films and their total revenue."""
    return charts.kpi(catalog.films(spark, root, "revenue"), "revenue", "films", "total_revenue")


KPI_FILMS_SQL = """
WITH f AS (SELECT DISTINCT id, revenue FROM films)
SELECT count(*) AS films, CAST(sum(revenue) AS BIGINT) AS total_revenue FROM f
"""


def release_trend(spark: SparkSession, root: str, date_from=None, date_to=None) -> DataFrame:
    """Films and mean popularity per month (dates spanning more than 90 days) or per day."""
    cond = F.col("release_date").isNotNull()
    if date_from is not None:
        cond = cond & (F.col("release_date") >= F.lit(as_date(date_from)))
    if date_to is not None:
        cond = cond & (F.col("release_date") <= F.lit(as_date(date_to)))
    films = catalog.films(spark, root, "release_date", "popularity", where=cond)
    return charts.time_trend(films, "release_date", "popularity", 90, "films", "avg_popularity")


RELEASE_TREND_SQL = """
WITH f AS (SELECT DISTINCT id, release_date, popularity FROM films WHERE release_date IS NOT NULL),
s AS (SELECT max(release_date) - min(release_date) AS d FROM f)
SELECT CASE WHEN (SELECT d FROM s) > 90 THEN CAST(date_trunc('month', release_date) AS DATE)
            ELSE release_date END AS period,
       count(*) AS films, avg(CAST(popularity AS DOUBLE)) AS avg_popularity
FROM f GROUP BY 1
"""


# --- genres -----------------------------------------------------------------

def rank_genres(spark: SparkSession, root: str, agg: str = "sum", n: int = 20, bottom: bool = False) -> DataFrame:
    """The top (or bottom) ``n`` genres by total (or mean) film revenue."""
    rows = _genre_rows(spark, root, "revenue")
    ranked = charts.rank_categories(rows, "genre_name", "revenue", agg, n, bottom)
    return ranked.select("rank", F.col("category").alias("genre"), "value")


RANK_GENRES_SQL = """
WITH f AS (SELECT DISTINCT id, revenue FROM films), fg AS (SELECT DISTINCT movie_id, genre_id FROM film_genre),
v AS (SELECT g.name AS genre, CAST(sum(f.revenue) AS DOUBLE) AS value
      FROM fg JOIN f ON f.id = fg.movie_id JOIN genre_names g ON g.id = fg.genre_id
      GROUP BY g.name HAVING sum(f.revenue) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY value DESC, genre) AS INTEGER) AS rank, genre, value
FROM v ORDER BY value DESC, genre LIMIT 20
"""


def compare_genres_by_decade(spark: SparkSession, root: str, n: int = 20, max_decades: int = 6) -> DataFrame:
    """Mean revenue per genre and release decade, for the top genres and decades by films."""
    rows = _genre_rows(spark, root, "release_date", "revenue", where=F.col("release_date").isNotNull())
    rows = rows.select("movie_id", F.col("genre_name").alias("genre"), _decade("release_date").alias("decade"),
                       "revenue")
    out = charts.compare_categories(rows, "genre", "decade", "movie_id", "revenue", n, max_decades)
    return out.select("genre", "decade", F.col("keys").alias("films"), F.col("mean").alias("avg_revenue"))


COMPARE_GENRES_BY_DECADE_SQL = """
WITH f AS (SELECT DISTINCT id, release_date, revenue FROM films WHERE release_date IS NOT NULL),
fg AS (SELECT DISTINCT movie_id, genre_id FROM film_genre),
p AS (SELECT fg.movie_id, g.name AS genre, CAST(year(f.release_date) // 10 * 10 AS INTEGER) AS decade, f.revenue
      FROM fg JOIN f ON f.id = fg.movie_id JOIN genre_names g ON g.id = fg.genre_id),
tg AS (SELECT genre FROM p GROUP BY genre ORDER BY count(DISTINCT movie_id) DESC, genre LIMIT 20),
td AS (SELECT decade FROM p GROUP BY decade ORDER BY count(DISTINCT movie_id) DESC, decade LIMIT 6)
SELECT genre, decade, count(*) AS films, avg(CAST(revenue AS DOUBLE)) AS avg_revenue
FROM p WHERE genre IN (SELECT genre FROM tg) AND decade IN (SELECT decade FROM td)
GROUP BY 1, 2
"""


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Exact runtime quartiles, whiskers and outliers per genre."""
    rows = _genre_rows(spark, root, "runtime", where=F.col("runtime").isNotNull())
    return charts.box_stats(rows.select(F.col("genre_name").alias("genre"), "runtime"), "runtime", "genre")


BOX_STATS_SQL = """
WITH f AS (SELECT DISTINCT id, runtime FROM films WHERE runtime IS NOT NULL),
fg AS (SELECT DISTINCT movie_id, genre_id FROM film_genre),
p AS (SELECT g.name AS genre, CAST(f.runtime AS DOUBLE) AS v
      FROM fg JOIN f ON f.id = fg.movie_id JOIN genre_names g ON g.id = fg.genre_id),
q AS (SELECT genre, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM p GROUP BY genre),
fe AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT fe.genre, fe.n, fe.q1, fe.median, fe.q3,
       min(p.v) FILTER (WHERE p.v >= fe.lo AND p.v <= fe.hi) AS lower_whisker,
       max(p.v) FILTER (WHERE p.v >= fe.lo AND p.v <= fe.hi) AS upper_whisker,
       count(*) FILTER (WHERE p.v < fe.lo OR p.v > fe.hi) AS outliers
FROM fe JOIN p ON p.genre = fe.genre
GROUP BY fe.genre, fe.n, fe.q1, fe.median, fe.q3
"""


def approx_box_stats(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate runtime quartiles per genre, for charts over very large tables."""
    rows = _genre_rows(spark, root, "runtime", where=F.col("runtime").isNotNull())
    return charts.approx_box_stats(rows.select(F.col("genre_name").alias("genre"), "runtime"),
                                   "runtime", "genre", accuracy)


def composition_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of each cast gender within each genre's credits (distinct film, genre, person).

    Credits are counted per (genre, person) before people are joined, so a
    person credited in most films is a handful of rows at the join.
    """
    films = catalog.films(spark, root).select("id")
    genre = joins.genre_pairs(films, read_table(spark, root, "film_genre"),
                              catalog.genre_names(spark, root)).select("movie_id", "genre_name")
    cast = read_table(spark, root, "film_cast").select("movie_id", "actor_id").distinct()
    per_person = cast.join(genre, "movie_id").groupBy("genre_name", "actor_id").agg(
        F.count(F.lit(1)).alias("credits"))
    gendered = joins.with_person(per_person, catalog.people(spark, root, "gender"), ("gender",))
    rows = gendered.where(F.col("gender").isNotNull()).groupBy(
        F.col("genre_name").alias("genre"), "gender").agg(F.sum("credits").alias("credits"))
    shares = charts.composition_shares(rows, "genre", "gender", "credits")
    return shares.select("genre", "gender", F.col("value").cast("bigint").alias("credits"), "share")


COMPOSITION_SHARES_SQL = """
WITH p AS (SELECT DISTINCT id, gender FROM people),
c AS (SELECT DISTINCT movie_id, actor_id FROM film_cast WHERE movie_id IN (SELECT id FROM films)),
fg AS (SELECT DISTINCT movie_id, genre_id FROM film_genre),
k AS (SELECT g.name AS genre, p.gender, count(*) AS credits
      FROM c JOIN p ON p.id = c.actor_id JOIN fg ON fg.movie_id = c.movie_id JOIN genre_names g ON g.id = fg.genre_id
      WHERE p.gender IS NOT NULL GROUP BY 1, 2)
SELECT genre, gender, credits, CAST(credits AS DOUBLE) / sum(credits) OVER (PARTITION BY genre) AS share FROM k
"""


def contingency_table(spark: SparkSession, root: str) -> DataFrame:
    """Distinct films per genre (rows) and release decade (columns d1950 .. d2020)."""
    rows = _genre_rows(spark, root, "release_date", where=F.col("release_date").isNotNull())
    rows = rows.select(F.col("genre_name").alias("genre"), _decade("release_date").alias("decade"))
    return charts.contingency_table(rows, "genre", "decade", DECADES, [f"d{d}" for d in DECADES])


CONTINGENCY_TABLE_SQL = """
WITH f AS (SELECT DISTINCT id, release_date FROM films WHERE release_date IS NOT NULL),
fg AS (SELECT DISTINCT movie_id, genre_id FROM film_genre),
p AS (SELECT g.name AS genre, year(f.release_date) // 10 * 10 AS decade
      FROM fg JOIN f ON f.id = fg.movie_id JOIN genre_names g ON g.id = fg.genre_id)
SELECT genre,
  count(*) FILTER (WHERE decade = 1950) AS d1950, count(*) FILTER (WHERE decade = 1960) AS d1960,
  count(*) FILTER (WHERE decade = 1970) AS d1970, count(*) FILTER (WHERE decade = 1980) AS d1980,
  count(*) FILTER (WHERE decade = 1990) AS d1990, count(*) FILTER (WHERE decade = 2000) AS d2000,
  count(*) FILTER (WHERE decade = 2010) AS d2010, count(*) FILTER (WHERE decade = 2020) AS d2020
FROM p GROUP BY genre
"""


# --- films ------------------------------------------------------------------

def scatter_sample(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """At most ``n`` films' popularity and vote, chosen by the MD5 of the id."""
    films = catalog.films(spark, root, "popularity", "vote_average")
    return charts.scatter_sample(films, "popularity", "vote_average", "id", n)


SCATTER_SAMPLE_SQL = """
SELECT id, popularity, vote_average
FROM (SELECT DISTINCT id, popularity, vote_average FROM films
      WHERE popularity IS NOT NULL AND NOT isnan(popularity) AND vote_average IS NOT NULL)
ORDER BY md5(CAST(id AS VARCHAR)), id LIMIT 1000
"""


def regression_line(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of revenue on budget and their correlation, over all films."""
    return charts.regression_line(catalog.films(spark, root, "budget", "revenue"), "budget", "revenue")


REGRESSION_LINE_SQL = """
WITH f AS (SELECT DISTINCT id, CAST(budget AS DOUBLE) AS x, CAST(revenue AS DOUBLE) AS y FROM films
           WHERE budget IS NOT NULL AND revenue IS NOT NULL),
s AS (SELECT count(*) AS n, covar_samp(x, y) AS c, var_samp(x) AS vx, var_samp(y) AS vy, avg(x) AS mx, avg(y) AS my FROM f)
SELECT n, CASE WHEN vx > 0 THEN c / vx END AS slope,
       CASE WHEN vx > 0 THEN my - c / vx * mx END AS intercept,
       CASE WHEN vx > 0 AND vy > 0 THEN c / sqrt(vx * vy) END AS correlation
FROM s
"""


def histogram_runtime(spark: SparkSession, root: str, column: str = "runtime", bins: int = 20) -> DataFrame:
    """Twenty equal-width bins of a films column (runtime by default), empty bins included."""
    films = catalog.films(spark, root, column)
    return charts.histogram(films, column, bins).withColumnRenamed("rows", "films")


HISTOGRAM_RUNTIME_SQL = """
WITH f AS (SELECT DISTINCT id, CAST(runtime AS DOUBLE) AS v FROM films WHERE runtime IS NOT NULL),
b AS (SELECT min(v) AS lo, (max(v) - min(v)) / 20 AS w FROM f),
k AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21)),
c AS (SELECT k.bin, count(*) AS n FROM f, b, k
      WHERE v >= lo + (k.bin - 1) * w AND (v < lo + k.bin * w OR k.bin = 20) GROUP BY 1)
SELECT k.bin, b.lo + (k.bin - 1) * b.w AS lower, b.lo + k.bin * b.w AS upper, coalesce(c.n, 0) AS films
FROM k CROSS JOIN b LEFT JOIN c ON c.bin = k.bin
"""


def row_to_bars(spark: SparkSession, root: str) -> DataFrame:
    """Mean popularity, vote and runtime as (metric, value) bars, largest first."""
    metrics = ["popularity", "vote_average", "runtime"]
    films = catalog.films(spark, root, *metrics)
    means = films.agg(*[F.avg(F.col(m).cast("double")).alias(m) for m in metrics])
    return charts.row_to_bars(means, metrics)


ROW_TO_BARS_SQL = """
WITH f AS (SELECT DISTINCT id, popularity, vote_average, runtime FROM films),
m AS (SELECT avg(CAST(popularity AS DOUBLE)) AS a, avg(CAST(vote_average AS DOUBLE)) AS b,
             avg(CAST(runtime AS DOUBLE)) AS c FROM f)
SELECT metric, value FROM (SELECT 'popularity' AS metric, a AS value FROM m
                           UNION ALL SELECT 'vote_average', b FROM m
                           UNION ALL SELECT 'runtime', c FROM m)
ORDER BY value DESC NULLS LAST, metric
"""


def film_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """All figures of a dashboard: mean votes by genre and decade, the busiest people, and a box plot of runtimes."""
    votes = _genre_rows(spark, root, "release_date", "vote_average",
                        where=F.col("release_date").isNotNull() & F.col("vote_average").isNotNull())
    votes = votes.select("genre_name", _decade("release_date").alias("decade"), "vote_average")
    decades = sorted(r.decade for r in votes.select("decade").distinct().collect())
    names = [str(d) for d in decades]
    heat = (charts.contingency_table(votes, "genre_name", "decade", decades, names, metric="vote_average")
            .unpivot("genre_name", names, "series", "value") if names else
            votes.select("genre_name", F.lit("").alias("series"), F.lit(0.0).alias("value")).limit(0))

    films = catalog.films(spark, root, "revenue", where=F.col("revenue").isNotNull())
    credits = cast_links(films, existing_cast(catalog.read_table(spark, root, "film_cast"), catalog.people(spark, root, "id")), ("revenue",))
    people = charts.compare_categories(credits, "actor_id", None, "movie_id", "revenue")

    box = charts.box_stats(catalog.films(spark, root, "runtime"), "runtime")
    measures = charts.row_to_bars(box, box.columns)

    def rows(chart: str, df: DataFrame, category, series, measure) -> DataFrame:
        return df.select(F.lit(chart).alias("chart"), category.alias("category"), series.alias("series"),
                         measure.alias("measure"), "value").where("value is not null")

    whole, mean = F.lit("all"), F.lit("mean")
    return (rows("genre_votes", heat, F.col("genre_name"), F.col("series"), mean)
            .unionByName(rows("people_revenue", people.withColumnRenamed("mean", "value"), F.col("actor_id").cast("string"), whole, mean))
            .unionByName(rows("runtime", measures, whole, whole, F.col("metric"))))


FILM_DASHBOARD_SQL = """
WITH f AS (SELECT DISTINCT * FROM films), fg AS (SELECT DISTINCT movie_id, genre_id FROM film_genre),
fc AS (SELECT DISTINCT movie_id, actor_id FROM film_cast WHERE actor_id IN (SELECT id FROM people)),
c AS (SELECT fc.actor_id, count(*) AS n, avg(CAST(f.revenue AS DOUBLE)) AS value FROM fc JOIN f ON f.id = fc.movie_id
      WHERE f.revenue IS NOT NULL GROUP BY 1 ORDER BY n DESC, 1 LIMIT 20),
v AS (SELECT CAST(runtime AS DOUBLE) AS v FROM f WHERE runtime IS NOT NULL),
q AS (SELECT count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM v),
e AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
b AS (SELECT CAST(any_value(n) AS DOUBLE) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
             min(v) FILTER (WHERE v >= lo AND v <= hi) AS lower_whisker, max(v) FILTER (WHERE v >= lo AND v <= hi) AS upper_whisker,
             CAST(count(*) FILTER (WHERE v < lo OR v > hi) AS DOUBLE) AS outliers FROM v, e)
SELECT 'genre_votes' AS chart, g.name AS category, CAST(year(f.release_date) // 10 * 10 AS VARCHAR) AS series, 'mean' AS measure,
       avg(CAST(f.vote_average AS DOUBLE)) AS value
FROM fg JOIN f ON f.id = fg.movie_id JOIN genre_names g ON g.id = fg.genre_id
WHERE f.release_date IS NOT NULL AND f.vote_average IS NOT NULL GROUP BY 2, 3
UNION ALL SELECT 'people_revenue', CAST(actor_id AS VARCHAR), 'all', 'mean', value FROM c
UNION ALL SELECT 'runtime', 'all', 'all', measure, value FROM (UNPIVOT b ON n, q1, median, q3, lower_whisker, upper_whisker, outliers
                                                              INTO NAME measure VALUE value)
"""
