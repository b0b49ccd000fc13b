"""Incoming movie and link rows: staging, checks, and insert-if-absent loads.

Loads work file by file, all or nothing: one bad value rejects its whole
file, and accepted files insert only keys the target (or an earlier accepted
file) does not have yet.  Both rules are expressed declaratively -- a per-file
flag from one grouped aggregate, then semi- and anti-joins -- so all files of
a batch load in one distributed job, and loading the same batch again inserts
nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.functions import parse
from reelspark.functions.text import strip_ascii_space
from reelspark.operators.clean import clean_text, empty_to_null, fill_defaults
from reelspark.operators.ordering import first_by_key
from reelspark.schema import FILM_COLUMNS, FILM_TYPES

LINE = ["src_file", "line_no"]
VALUE_COLUMNS = list(FILM_COLUMNS)
# Columns whose '' means "no value"; title and overview keep ''.
NULLABLE_TEXT = [c for c in FILM_COLUMNS if c not in ("title", "overview")]


def clean_movie_rows(rows: DataFrame) -> DataFrame:
    """Clean every value cell of incoming movie rows; src_file and line_no unchanged."""
    return clean_text(rows.select(*LINE, *VALUE_COLUMNS), VALUE_COLUMNS)


def stage_movie_rows(rows: DataFrame) -> DataFrame:
    """Cleaned rows fitted to the films columns: '' to NULL, success defaults to 'false', no-id lines dropped."""
    staged = fill_defaults(empty_to_null(clean_movie_rows(rows), NULLABLE_TEXT), {"success": "false"})
    return staged.where(F.col("id").isNotNull())


# How each staged text column is parsed to its films type (NULL when not acceptable).
_PARSERS = {
    "id": lambda c: parse.integer(c, "int"),
    "popularity": parse.real,
    "vote_average": lambda c: parse.rounded_decimal(c, 1),
    "runtime": lambda c: parse.integer(c, "int"),
    "budget": lambda c: parse.integer(c, "bigint"),
    "revenue": lambda c: parse.integer(c, "bigint"),
    "release_date": parse.iso_date,
    "success": parse.boolean,
}


def _typed(col: str) -> Column:
    parser = _PARSERS.get(col)
    return parser(F.col(col)) if parser else F.col(col)


CHECKED = [c for c in VALUE_COLUMNS if c not in ("title", "overview")]


def _fails(col: str) -> Column:
    """True when a staged cell is present but not acceptable (reads the ``_t_<col>`` typed column)."""
    c, v = F.col(col), F.col(f"_t_{col}")
    bad = c.isNotNull() & v.isNull()
    if col == "vote_average":
        bad = bad | (v < 0) | (v > 10)
    elif col == "runtime":
        bad = bad | (v < 0) | (v > 32767)
    elif col in ("budget", "revenue"):
        bad = bad | (v < 0)
    return F.coalesce(bad, F.lit(False))


def _checked(staged: DataFrame) -> DataFrame:
    """Staged rows with each value parsed once (``_t_<col>``) and a ``_bad`` list of failing cells."""
    typed = staged.select("*", *[_typed(c).alias(f"_t_{c}") for c in CHECKED])
    cells = [F.when(_fails(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
             for c in CHECKED]
    return typed.withColumn("_bad", F.array_compact(F.array(*cells)))


def check_movie_rows(rows: DataFrame) -> DataFrame:
    """Incoming movie lines cleaned, typed and checked, the input of the functions below.

    Store the result when more than one of them reads it, so that lines are parsed once.
    """
    return _checked(_staged_all(rows))


def checked_failures(checked: DataFrame) -> DataFrame:
    """The failing cells of :func:`check_movie_rows`; lines without id are left out, since no load reads them."""
    checked = checked.where(F.col("id").isNotNull())
    return checked.where(F.size("_bad") > 0).select(*LINE, F.inline("_bad"))


def _typed_columns() -> list[Column]:
    return [(F.col(f"_t_{c}") if c in CHECKED else F.col(c)).cast(FILM_TYPES[c]).alias(c) for c in VALUE_COLUMNS]


def _staged_all(rows: DataFrame) -> DataFrame:
    """Staged values for every line, no-id lines included (for per-file line counts)."""
    return fill_defaults(empty_to_null(clean_movie_rows(rows), NULLABLE_TEXT), {"success": "false"})


def checked_file_status(checked: DataFrame) -> DataFrame:
    """Per source file of :func:`check_movie_rows`: ok and rows_in_csv."""
    return _file_status(checked)


def _file_status(checked: DataFrame) -> DataFrame:
    bad_line = F.col("id").isNotNull() & (F.size("_bad") > 0)
    return checked.groupBy("src_file").agg((~F.bool_or(bad_line)).alias("ok"), F.count(F.lit(1)).alias("rows_in_csv"))


def accepted_movie_rows(rows: DataFrame) -> DataFrame:
    """Typed staged rows of files without a failing cell, one row per line."""
    checked = _checked(_staged_all(rows))
    return _accepted(checked, _file_status(checked))


def _accepted(checked: DataFrame, status: DataFrame) -> DataFrame:
    good = status.where("ok").select("src_file")
    lines = checked.where(F.col("id").isNotNull()).join(good, "src_file", "left_semi")
    return lines.select(*LINE, *_typed_columns())


@dataclass
class LoadPlan:
    """A load worked out but not yet written: the rows to insert and the per-file report."""
    inserted: DataFrame
    status: DataFrame
    report: DataFrame


def plan_movie_load(rows: DataFrame, existing_ids: DataFrame) -> LoadPlan:
    """Which incoming movie lines insert into films.

    ``existing_ids`` holds the ids already in films (column ``id``).  In
    accepted files the first line of each id (by src_file, then line_no)
    inserts unless films has the id.  ``report`` gives per file: ok,
    rows_in_csv and inserted.
    """
    return plan_checked_load(check_movie_rows(rows), existing_ids)


def plan_checked_load(checked: DataFrame, existing_ids: DataFrame) -> LoadPlan:
    """As :func:`plan_movie_load`, from lines that :func:`check_movie_rows` has checked."""
    status = _file_status(checked)
    typed = _accepted(checked, status)
    firsts = first_by_key(typed, ["id"], LINE, keep=VALUE_COLUMNS + LINE)
    fresh = firsts.join(existing_ids.select(F.col("id").cast("bigint").alias("id")), "id", "left_anti")
    inserted = fresh.select(*VALUE_COLUMNS, "src_file")
    return LoadPlan(inserted, status, load_report(status, inserted))


def load_report(status: DataFrame, inserted: DataFrame) -> DataFrame:
    per_file = inserted.groupBy("src_file").agg(F.count(F.lit(1)).alias("inserted"))
    return status.join(per_file, "src_file", "left").select(
        "src_file", "ok", "rows_in_csv", F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"))


# --- link rows --------------------------------------------------------------

def _link_id(c: Column) -> Column:
    return parse.integer(strip_ascii_space(c), "int")


def plan_link_load(link_rows: DataFrame, target: str, second_name: str, existing_pairs: DataFrame,
                   film_ids: DataFrame, second_ids: DataFrame) -> LoadPlan:
    """Which incoming link lines of ``target`` insert into its link table.

    Lines with a NULL or '' value are dropped.  Any other value must be a
    32-bit integer (surrounding spaces allowed) or its file is rejected.
    Pairs already linked are skipped; every other pair of a file must have
    both parents, or the file is rejected.  The first accepted file holding a
    new pair inserts it.  ``existing_pairs`` has (movie_id, second_name);
    ``film_ids`` and ``second_ids`` have ``id``.
    """
    lines = parse_link_rows(link_rows, target, second_name)
    return plan_parsed_links(lines, second_name, existing_pairs, film_ids, second_ids)


def parse_link_rows(link_rows: DataFrame, target: str, second_name: str) -> DataFrame:
    """Lines of ``target`` with both ids as integers, null where they aren't; ``present`` is false for empty ones.

    Store the result before a load, so that lines are parsed once.
    """
    present = F.coalesce((F.col("first_id") != "") & (F.col("second_id") != ""), F.lit(False))
    return link_rows.where(F.col("target") == target).select(
        "src_file", present.alias("present"), _link_id(F.col("first_id")).alias("movie_id"), _link_id(F.col("second_id")).alias(second_name))


def plan_parsed_links(lines: DataFrame, second_name: str, existing_pairs: DataFrame, film_ids: DataFrame,
                      second_ids: DataFrame) -> LoadPlan:
    """As :func:`plan_link_load`, from lines that :func:`parse_link_rows` has parsed."""
    parsed = lines.where("present").drop("present")
    parse_bad = (parsed.where(F.col("movie_id").isNull() | F.col(second_name).isNull())
                 .select("src_file").distinct())
    pairs = parsed.where(F.col("movie_id").isNotNull() & F.col(second_name).isNotNull()).distinct()
    existing = existing_pairs.select(F.col("movie_id").cast("bigint").alias("movie_id"),
                                     F.col(second_name).cast("bigint").alias(second_name)).distinct()
    fresh = pairs.join(existing, ["movie_id", second_name], "left_anti")
    films = film_ids.select(F.col("id").cast("bigint").alias("movie_id")).distinct()
    seconds = second_ids.select(F.col("id").cast("bigint").alias(second_name)).distinct()
    # Reduce to distinct (file, id) before the parent lookups, so an id linked
    # from a large share of all rows is one row per file at the anti-join.
    film_refs = fresh.select("src_file", "movie_id").distinct()
    second_refs = fresh.select("src_file", second_name).distinct()
    orphan_files = (film_refs.join(films, "movie_id", "left_anti").select("src_file")
                    .unionByName(second_refs.join(seconds, second_name, "left_anti").select("src_file"))
                    .distinct())
    rejected = parse_bad.unionByName(orphan_files).distinct().withColumn("_rejected", F.lit(True))
    status = (lines.groupBy("src_file").agg(F.count(F.lit(1)).alias("rows_in_csv"))
              .join(rejected, "src_file", "left")
              .select("src_file", F.col("_rejected").isNull().alias("ok"), "rows_in_csv"))
    accepted = fresh.join(status.where("ok").select("src_file"), "src_file", "left_semi")
    inserted = accepted.groupBy("movie_id", second_name).agg(F.min("src_file").alias("src_file"))
    return LoadPlan(inserted, status, load_report(status, inserted))
