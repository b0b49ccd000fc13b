"""Row filters for search and date questions.

All are built-in Column expressions, so they run inside whole-stage code
generation, and the date filters compare against literal bounds so Catalyst
pushes them into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.functions.text import strip_space
from reelspark.sources.catalog import bounded_broadcast

# Genre lookups are broadcast after proving the dictionary side is this small.
GENRE_LOOKUP_MAX_ROWS = 10_000


def as_date(value: str | dt.date | None) -> dt.date:
    """A date parameter: ISO text, a date, or today (UTC) when None."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def escape_like(text: str) -> str:
    """Escape LIKE wildcards so ``%``, ``_`` and ``\\`` match themselves."""
    return text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def contains_ci(col: str | Column, text: str) -> Column:
    """Case-insensitive literal substring test; NULL never matches."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c).contains(F.lower(F.lit(text)))


def name_tokens_pattern(name: str) -> str:
    """LIKE pattern matching the lower-cased tokens of ``name`` in order, any gaps."""
    tokens = [escape_like(t.lower()) for t in name.split()]
    return "%" + "%".join(tokens) + ("%" if tokens else "")


def filter_last_days(df: DataFrame, col: str, n: int, as_of=None) -> DataFrame:
    """Keep ``col >= as_of - n days``; later dates pass too, NULL fails."""
    start = as_date(as_of) - dt.timedelta(days=n)
    return df.where(F.col(col) >= F.lit(start))


def year_bounds(as_of=None) -> tuple[dt.date, dt.date]:
    year = as_date(as_of).year
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def resolve_genres(spark: SparkSession, terms: list[str], synonyms: dict[str, list[str]],
                   genres: DataFrame) -> DataFrame:
    """Map user terms to canonical genres.

    Terms are trimmed of white space and lower-cased (accents kept); a repeated
    term counts once.  A term found in
    ``synonyms`` maps to each of its canonical names; any other term maps to the
    genre whose lower-cased name equals it.  Returns term (as given), genre_id,
    genre_name, matched; a term with no genre gives one row with NULL genre and
    matched false.
    """
    term_rows = spark.createDataFrame([(i, t) for i, t in enumerate(dict.fromkeys(terms))], "pos int, term string")
    syn_rows = spark.createDataFrame(
        [(k.strip().lower(), name) for k, names in synonyms.items() for name in names] or [("", None)],
        "syn_key string, canonical string").where(F.col("canonical").isNotNull())
    keyed = term_rows.withColumn("key", F.lower(strip_space(F.col("term"))))
    wanted = (keyed.join(syn_rows, keyed.key == syn_rows.syn_key, "left")
              .select("pos", "term", F.lower(F.coalesce("canonical", "key")).alias("want")))
    named = genres.select(F.col("id").alias("genre_id"), F.col("name").alias("genre_name"),
                          F.lower("name").alias("want"))
    matched = wanted.join(bounded_broadcast(named, GENRE_LOOKUP_MAX_ROWS), "want").select(
        "pos", "term", "genre_id", "genre_name", F.lit(True).alias("matched"))
    unmatched = term_rows.join(matched.select("pos"), "pos", "left_anti").select(
        "pos", "term", F.lit(None).cast("bigint").alias("genre_id"),
        F.lit(None).cast("string").alias("genre_name"), F.lit(False).alias("matched"))
    return matched.unionByName(unmatched).drop("pos")


def filter_by_genres(movies: DataFrame, film_genre: DataFrame, genres: DataFrame,
                     names: list[str]) -> DataFrame:
    """Movies (one row per id) linked to any genre named in ``names``, each once."""
    wanted = genres.where(F.col("name").isin(list(names))).select(F.col("id").alias("genre_id"))
    movie_ids = (film_genre.join(bounded_broadcast(wanted, GENRE_LOOKUP_MAX_ROWS), "genre_id", "left_semi")
                 .select(F.col("movie_id").alias("id")))
    return movies.join(movie_ids, "id", "left_semi")
