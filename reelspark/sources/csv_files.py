"""CSV files: reading all-text tables and writing clean, fully quoted files.

Multi-line and gzip CSV files cannot be split, so read parallelism comes from
the number of files, and written files are one per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.functions.text import strip_space

# Reading: header row, quoted line breaks allowed, doubled quotes as escapes.
READ_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"', "mode": "PERMISSIVE",
                "encoding": "UTF-8"}
# Writing: header row, every field quoted, doubled quotes, LF line ends.
WRITE_OPTIONS = {"header": "true", "quoteAll": "true", "escape": '"', "quote": '"', "lineSep": "\n",
                 "encoding": "UTF-8"}


# Columns a file may have; wider headers are refused.
MAX_COLUMNS = 200


def scan_csv(spark: SparkSession, path: str | list[str], required: tuple[str, ...] = (), header_col: str | None = None) -> DataFrame:
    """Read CSV files (plain or .gz) as all-text columns, each file by its own trimmed header.

    The result has every column that some file has; a file without a column has
    NULL there.  Short rows are padded with NULL and long rows cut to the
    header's width.  A file without a header, or whose header lacks a
    ``required`` column, is an error.  Each row carries ``src_file`` (its file) and
    ``line_no``: the header is line 1 and data lines count from 2 within each file
    (a value spanning several physical lines counts once; blank lines are skipped).
    ``header_col`` adds the file's column names as an array.
    """
    schema = ", ".join(f"c{k} string" for k in range(MAX_COLUMNS))
    read = spark.read.options(**{**READ_OPTIONS, "header": "false"}).schema(schema).csv(path)
    in_file = Window.partitionBy("src_file").orderBy("_pos")

    def numbered(columns: list) -> DataFrame:
        lines = read.select(*columns, F.col("_metadata.file_path").alias("src_file"), F.monotonically_increasing_id().alias("_pos"))
        return lines.withColumn("line_no", F.row_number().over(in_file).cast("bigint"))

    # One row per different header, not per file.  Only first lines become arrays as wide as the schema.
    header = F.transform(F.array(*read.columns), lambda name: strip_space(name)).alias("header")
    headers = numbered(read.columns).where("line_no = 1").groupBy(header).agg(F.count(F.lit(1)).alias("files")).collect()
    if not headers or sum(h.files for h in headers) < len(set(read.inputFiles())):
        raise ValueError(f"a file without header in {path}")
    for h in headers:
        missing = set(required) - set(h.header)
        if missing or h.header[-1] is not None:
            raise ValueError(f"{path}: a header lacks {sorted(missing)}" if missing else f"{path}: more than {MAX_COLUMNS - 1} columns")
    # Lines are sorted by file, so they carry only as many cells as the widest header has.
    width = max((k for h in headers for k, name in enumerate(h.header, 1) if name is not None), default=1)
    lines = numbered([F.array(*read.columns[:width]).alias("cells")]).withColumn(
        "header", F.transform(F.first("cells").over(in_file), lambda name: strip_space(name)))
    names = dict.fromkeys(name for h in sorted(headers, key=lambda h: str(h.header)) for name in h.header if name)
    columns = [F.get("cells", F.array_position("header", F.lit(name)).cast("int") - 1).alias(name) for name in names]
    header = [F.array_compact("header").alias(header_col)] if header_col else []
    return lines.where("line_no > 1").select(*columns, "src_file", "line_no", *header)


def write_csv_by_file(df: DataFrame, path: str, file_col: str, columns: list[str]) -> None:
    """Write one quoted CSV file per value of ``file_col``, gzip where the value ends in ``.gz``.

    Rows are hash-partitioned on ``file_col`` so each value's rows sit in one
    task, and ``partitionBy`` then gives exactly one file per value.  Files
    land under ``path/gzip`` and ``path/plain``.
    """
    for folder, compressed in (("gzip", True), ("plain", False)):
        is_gz = F.col(file_col).endswith(".gz")
        part = df.where(is_gz if compressed else ~is_gz).select(file_col, *columns)
        writer = (part.repartition(file_col).write.options(**WRITE_OPTIONS)
                  .partitionBy(file_col).mode("errorifexists"))
        if compressed:
            writer = writer.option("compression", "gzip")
        writer.csv(f"{path}/{folder}")


def read_text_csv(spark: SparkSession, path: str, file_col: str, columns: list[str]) -> DataFrame:
    """Read back files written by :func:`write_csv_by_file` as all-text columns."""
    schema = ", ".join(f"`{c}` string" for c in [*columns, file_col])
    parts = [spark.read.options(**READ_OPTIONS).schema(schema).csv(f"{path}/{folder}")
             for folder in ("gzip", "plain")]
    return parts[0].unionByName(parts[1])
