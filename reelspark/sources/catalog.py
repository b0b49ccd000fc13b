"""Reading the catalogue tables and their clean, de-duplicated forms.

A table named ``name`` lives at ``{root}/{name}.parquet`` (a file or a folder of
parts).  Stored tables may hold exact repeated rows; every query that counts
films, people or links counts each of them once, so the helpers here give the
de-duplicated views those queries share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table as it is."""
    return spark.read.parquet(table_path(root, name))


def distinct_by_key(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per key.

    Rows sharing a key are exact copies in the catalogue, so any one of them is
    the row.  Spark plans this as a partial aggregation on the key, so a key
    repeated many times is collapsed before the shuffle.
    """
    return df.dropDuplicates([key])


def films(spark: SparkSession, root: str, *cols: str, where=None) -> DataFrame:
    """Films, one row per id, limited to ``cols`` (all columns when empty).

    ``where`` is applied before de-duplication (copies share every value, so
    the result is the same) so that it reaches the Parquet scan and shrinks the
    shuffle.
    """
    df = read_table(spark, root, "films")
    if where is not None:
        df = df.where(where)
    if cols:
        df = df.select("id", *[c for c in cols if c != "id"])
    return distinct_by_key(df)


def people(spark: SparkSession, root: str, *cols: str, where=None) -> DataFrame:
    """People, one row per id, limited to ``cols``; ``where`` as for :func:`films`."""
    df = read_table(spark, root, "people")
    if where is not None:
        df = df.where(where)
    if cols:
        df = df.select("id", *[c for c in cols if c != "id"])
    return distinct_by_key(df)


def genre_names(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "genre_names").select("id", "name")


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger side is left to
    the planner, which picks a shuffle join (and adaptive execution may still
    broadcast it once it has measured the real size).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
