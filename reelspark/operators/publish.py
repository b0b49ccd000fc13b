"""Publish a catalogue that satisfies every declared constraint.

Rows that break a constraint are set aside with the columns at fault, and links go
with the film, person or genre they refer to.  The tables that remain are written
to a folder of their own and validated there.  Only then is the release named in the
log, with one new file, so readers switch from the old tables to the new ones in one
step, and never see a release that failed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.operators.quality import integrity_report, validate_catalog
from reelspark.schema import INSERT_ORDER, SPECS, TableSpec
from reelspark.session import checkpoint_root
from reelspark.sources.catalog import read_table, table_path

_LOG = "number bigint, release string, published_at timestamp"


def mark_faults(rows: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """Add ``failed``: the columns at fault in table order, empty for valid rows.

    At fault are nulls where a value is required, values that break a rule, all but
    the lowest key of rows that share a unique value, and references without a row in
    ``parents``.  Values without a parent are found among the distinct ones first, so
    a person with a large share of all links is looked up once.
    """
    checkpoint_root(rows.sparkSession)
    faults = {c: [F.col(c).isNull()] for c in spec.not_null}
    for rule in spec.rules:
        faults.setdefault(rule.name, []).append(~F.coalesce(F.expr(rule.sql), F.lit(True)))
    marked = rows
    for (column,) in spec.unique:
        lowest = (rows.groupBy(column).agg(F.min(spec.key[0]).alias("_low"), F.max(spec.key[0]).alias("_high"))
                  .where("_low < _high").select(column, F.col("_low").alias(f"_first_{column}")).checkpoint())
        marked = marked.join(lowest, column, "left")
        faults.setdefault(column, []).append(F.coalesce(F.col(spec.key[0]) > F.col(f"_first_{column}"), F.lit(False)))
    for column, parent, parent_key in spec.references:
        known = parents[parent].select(F.col(parent_key).alias(column))
        lost = (rows.select(column).distinct().join(known, column, "left_anti")
                .withColumn(f"_lost_{column}", F.lit(True)).checkpoint())
        marked = marked.join(lost, column, "left")
        faults.setdefault(column, []).append(F.coalesce(f"_lost_{column}", F.lit(False)))
    names = [F.when(F.greatest(F.lit(False), *faults[c]), F.lit(c)) for c in spec.column_names if c in faults]
    return marked.select(*rows.columns, F.array_compact(F.array(*names)).alias("failed"))


@dataclass(frozen=True)
class Release:
    """A published catalogue: the folder of its five tables, and the rows set aside."""
    root: str
    set_aside: DataFrame


def publish_valid(spark: SparkSession, root: str, out: str) -> Release:
    """Publish the valid rows of the catalogue under ``root`` as a new release in ``out``.

    Exact repeated rows count once.  Parents are written before the links that refer
    to them.
    """
    release = f"{out}/releases/{uuid.uuid4().hex}"
    kept: dict[str, DataFrame] = {}
    for name in INSERT_ORDER:
        spec = SPECS[name]
        marked = mark_faults(read_table(spark, root, name), spec, kept)
        marked.where(F.size("failed") == 0).drop("failed").distinct().write.parquet(table_path(release, name))
        row_key = F.concat_ws(",", *[F.col(c).cast("string") for c in spec.key])
        # Rows are compared whole, so two different ones with the same key both count.
        aside = marked.where(F.size("failed") > 0).distinct().select(
            F.lit(name).alias("table_name"), row_key.alias("row_key"), "failed")
        aside.write.mode("append").parquet(f"{release}/set_aside")
        kept[name] = read_table(spark, release, name)
    validate_catalog(integrity_report(kept))
    number = 1 + max((r.number for r in _log(spark, out).agg(F.max("number").alias("number")).collect() if r.number), default=0)
    (spark.range(1).select(F.lit(number).cast("bigint").alias("number"), F.lit(release).alias("release"),
                           F.current_timestamp().alias("published_at")).coalesce(1).write.mode("append").parquet(f"{out}/log"))
    return Release(release, spark.read.parquet(f"{release}/set_aside"))


def _log(spark: SparkSession, out: str) -> DataFrame:
    try:
        return spark.read.schema(_LOG).parquet(f"{out}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LOG)


def published_root(spark: SparkSession, out: str) -> str | None:
    """The folder of the newest release in ``out``, None before the first."""
    newest = _log(spark, out).agg(F.max_by("release", "number").alias("release")).first()
    return newest.release
