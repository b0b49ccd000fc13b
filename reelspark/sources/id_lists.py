"""Person id lists as handed to the fetch: inline lists, JSON array files, Parquet files.

Every source becomes rows of (list_file, pos, raw_id) -- the shape
:func:`reelspark.operators.enrich.list_entries` parses -- with ``pos`` the
0-based position in the list, so "first occurrence" has a meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ID_LIST_SCHEMA = "list_file string, pos bigint, raw_id string"


def inline_ids(spark: SparkSession, ids: list, name: str = "inline") -> DataFrame:
    """A caller's list of ids as one list; an empty list is an error."""
    if not ids:
        raise ValueError("the id list is empty")
    rows = [(name, i, None if v is None else str(v).strip()) for i, v in enumerate(ids)]
    return spark.createDataFrame(rows, ID_LIST_SCHEMA)


def json_id_lists(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """JSON files each holding one array of ids (numbers or strings).

    Each file is read whole (``wholetext``), parsed as ``array<string>`` and
    exploded with positions.  A file that is not a JSON array fails.
    """
    text = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("list_file"), F.col("value"))
    parsed = text.select("list_file", F.from_json("value", "array<string>").alias("ids"),
                         F.ltrim("value").startswith("[").alias("is_array"))
    checked = parsed.select(
        "list_file", F.when(F.col("is_array") & F.col("ids").isNotNull(), F.col("ids"))
        .otherwise(F.raise_error(F.concat(F.lit("not a JSON array of ids: "), F.col("list_file")))).alias("ids"))
    return checked.select("list_file", F.posexplode("ids").alias("pos", "raw_id")).select(
        "list_file", F.col("pos").cast("bigint"), F.trim("raw_id").alias("raw_id"))


def parquet_id_lists(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Parquet files whose first column holds the ids, one list per file.

    Positions follow the file's row order: rows are numbered within each file
    by their scan order (row groups are read in order within a file split).
    """
    df = spark.read.parquet(*([paths] if isinstance(paths, str) else paths))
    first = df.columns[0]
    with_file = df.select(F.col(first).cast("string").alias("raw_id"),
                          F.col("_metadata.file_path").alias("list_file"),
                          F.col("_metadata.row_index").alias("pos"))
    return with_file.select("list_file", F.col("pos").cast("bigint"), "raw_id")


def read_id_lists(spark: SparkSession, source) -> DataFrame:
    """Id lists from an inline list, or from ``.json`` / ``.parquet`` paths; other kinds are errors."""
    if isinstance(source, (list, tuple)) and source and not all(isinstance(s, str) and
                                                                s.endswith((".json", ".parquet")) for s in source):
        return inline_ids(spark, list(source))
    paths = [source] if isinstance(source, str) else list(source)
    if not paths:
        raise ValueError("the id list is empty")
    if all(p.endswith(".json") for p in paths):
        return json_id_lists(spark, paths)
    if all(p.endswith(".parquet") for p in paths):
        return parquet_id_lists(spark, paths)
    raise ValueError(f"unsupported id list source: {source}")
