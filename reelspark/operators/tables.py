"""Catalogue tables as Parquet folders: create, insert, update, delete.

Parquet tables accept appends but not in-place UPDATE or DELETE, so changed
tables are written to a new location and the caller switches to it.  Writes
are not atomic across tables: inserts write parents before children, deletes
children before parents, so a reader never sees a link without its parent
because of a half-finished job.  Everything a write depends on is
materialised (checkpointed to the shared checkpoint folder) before the write,
so counts taken afterwards do not re-evaluate against the grown table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.operators.loads import LoadPlan, load_report
from reelspark.operators.ordering import first_by_key
from reelspark.operators.quality import rule_failures
from reelspark.schema import INSERT_ORDER, SPECS, TableSpec
from reelspark.session import checkpoint_root
from reelspark.sources.catalog import table_path


def _materialise(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder, cutting its lineage."""
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def conform(df: DataFrame, like: DataFrame) -> DataFrame:
    """Select and cast ``df``'s columns to the schema of ``like`` (for appends); absent columns are NULL."""
    have = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in like.schema.fields])


# --- create and describe ----------------------------------------------------

def create_tables(spark: SparkSession, root: str, specs: list[TableSpec] | None = None) -> list[str]:
    """Create empty Parquet tables for the specs under ``root``; existing tables are kept as they are."""
    created = []
    for spec in specs or [SPECS[n] for n in INSERT_ORDER]:
        path = table_path(root, spec.name)
        try:
            spark.read.parquet(path)
            continue
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        spark.createDataFrame([], spec.ddl()).write.mode("errorifexists").parquet(path)
        created.append(spec.name)
    return created


def describe_tables(spark: SparkSession, root: str, specs: list[TableSpec] | None = None) -> DataFrame:
    """table_name, position, column_name, data_type and nullable of each table stored under ``root``.

    Names, order and types are those of the stored table.  Parquet doesn't keep
    which columns must have a value, so that comes from the specs.
    """
    rows = []
    for spec in specs or [SPECS[n] for n in INSERT_ORDER]:
        for pos, field in enumerate(spark.read.parquet(table_path(root, spec.name)).schema.fields, start=1):
            rows.append((spec.name, pos, field.name, field.dataType.simpleString(), field.name not in spec.not_null))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, "
                                       "data_type string, nullable boolean")


# --- insert -----------------------------------------------------------------


@dataclass
class LoadResult:
    """What a load wrote: the inserted rows (with their source file) and the per-file report."""
    inserted: DataFrame
    report: DataFrame


def parsed_once(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Store parsed input lines, which a load reads for its checks, its rows and its report."""
    return _materialise(spark, lines)


def append_load(spark: SparkSession, plan: LoadPlan, target_path: str) -> LoadResult:
    """Apply a load plan: append its inserted rows to the table at ``target_path``.

    Inserted rows and the per-file report are materialised first, so both
    reflect this run, not the table after the append.
    """
    inserted = _materialise(spark, plan.inserted)
    report = _materialise(spark, load_report(plan.status, inserted))
    target = spark.read.parquet(target_path)
    if not inserted.isEmpty():
        conform(inserted, target).write.mode("append").parquet(target_path)
    return LoadResult(inserted, report)


class InsertError(ValueError):
    """A plain insert found rows it may not write; nothing was written."""


def insert_rows(spark: SparkSession, root: str, batches: dict[str, DataFrame]) -> dict[str, int]:
    """Plain insert of batches into several catalogue tables, parents first.

    A NULL key or required value, a broken rule, a key repeated in the batch
    or already stored, or a link to a parent that neither the table nor the
    batch holds is an error: the whole insert fails and nothing is written.
    Batches are checkpointed first; all checks and the batch sizes are then
    one union of aggregates, so validation is a single job over fixed rows.
    Returns the rows inserted per table.
    """
    # Materialise each batch once: every check and the write then read the same rows.
    staged = {name: _materialise(spark, conform(batch, spark.read.parquet(table_path(root, name))))
              for name, batch in batches.items()}
    checks = []

    def add(name: str, label: str, bad: DataFrame) -> None:
        checks.append(bad.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), F.lit(label).alias("check"), "n"))

    for name, batch in staged.items():
        spec = SPECS[name]
        stored = spark.read.parquet(table_path(root, name))
        any_null = F.lit(False)
        for c in spec.not_null:
            any_null = any_null | F.col(c).isNull()
        rule_names = [F.when(~F.coalesce(F.expr(r.sql), F.lit(True)), F.lit(r.name)) for r in spec.rules]
        broken = F.size(F.array_compact(F.array(*rule_names))) > 0 if rule_names else F.lit(False)
        # Rows, NULLs and broken rules in one pass over the batch.
        per_row = batch.agg(F.count(F.lit(1)).alias("rows"), F.count_if(any_null).alias("null"),
                            F.count_if(broken).alias("rule"))
        checks.append(per_row.select(F.lit(name).alias("table_name"), F.inline(F.array(
            *[F.struct(F.lit(k).alias("check"), F.col(k).alias("n")) for k in ("rows", "null", "rule")]))))
        add(name, "repeated key", batch.groupBy(*spec.key).count().where("count > 1"))
        add(name, "stored key", batch.join(stored.select(*spec.key).distinct(), list(spec.key), "left_semi"))
        for col, parent, parent_col in spec.references:
            parents = spark.read.parquet(table_path(root, parent)).select(F.col(parent_col).alias(col))
            if parent in staged:
                parents = parents.unionByName(staged[parent].select(F.col(parent_col).alias(col)))
            refs = batch.select(col).distinct()
            add(name, f"{col} without parent", refs.join(parents.distinct(), col, "left_anti"))
    results = checks[0]
    for c in checks[1:]:
        results = results.unionByName(c)
    counts, problems = {}, []
    for r in results.collect():
        if r.check == "rows":
            counts[r.table_name] = r.n
        elif r.n:
            problems.append(f"{r.table_name}: {r.check} ({r.n})")
    if problems:
        raise InsertError("; ".join(problems))
    for name in [n for n in INSERT_ORDER if n in staged]:
        staged[name].write.mode("append").parquet(table_path(root, name))
    return counts


# --- update -----------------------------------------------------------------

def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Rows with the assignments applied where ``cond`` holds (NULL counts as false).

    All right-hand sides read the old row, as in SQL UPDATE.  Adds
    ``updated``, true where the condition held.
    """
    hit = F.coalesce(cond, F.lit(False))
    cols = []
    for f in df.schema.fields:
        if f.name in assignments:
            cols.append(F.when(hit, assignments[f.name]).otherwise(F.col(f.name)).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols, hit.alias("updated"))


def apply_update(spark: SparkSession, df: DataFrame, cond: Column, assignments: dict[str, Column],
                 spec: TableSpec, out_path: str) -> tuple[DataFrame, int]:
    """Update into a new table at ``out_path``; returns (the written table, rows updated).

    Refuses (writing nothing) when an updated row breaks a rule it passed before.
    """
    updated = update_where(df, cond, assignments)
    hit = F.coalesce(cond, F.lit(False))
    before = rule_failures(df.where(hit), spec).select("id", F.col("failed").alias("_before")).distinct()
    after = rule_failures(updated.where("updated").drop("updated"), spec).select("id", "failed").distinct()
    newly = after.join(before, "id", "left").where(
        F.size(F.array_except("failed", F.coalesce("_before", F.array().cast("array<string>")))) > 0)
    if not newly.isEmpty():
        raise InsertError("update would break a table rule")
    updated.write.mode("errorifexists").parquet(out_path)
    written = spark.read.parquet(out_path)
    return written, written.where("updated").count()


# --- delete -----------------------------------------------------------------

def delete_cascade(films: DataFrame, links: dict[str, DataFrame], cond: Column,
                   key: str = "id", link_key: str = "movie_id") -> tuple[DataFrame, dict[str, DataFrame]]:
    """Remove films matching ``cond`` (NULL counts as false) and the link rows referring to them."""
    hit = F.coalesce(cond, F.lit(False))
    removed_ids = films.where(hit).select(F.col(key).alias(link_key)).distinct()
    kept_links = {name: df.join(removed_ids, link_key, "left_anti") for name, df in links.items()}
    return films.where(~hit), kept_links


def apply_delete(spark: SparkSession, root: str, cond: Column, out_root: str) -> DataFrame:
    """Write the catalogue minus matching films and their links to ``out_root``.

    Link tables are written before films.  Returns table_name, rows_before,
    rows_after and removed for films, film_cast and film_genre.
    """
    films = spark.read.parquet(table_path(root, "films"))
    links = {n: spark.read.parquet(table_path(root, n)) for n in ("film_cast", "film_genre")}
    kept_films, kept_links = delete_cascade(films, links, cond)
    for name in ("film_cast", "film_genre"):
        kept_links[name].write.mode("errorifexists").parquet(table_path(out_root, name))
    kept_films.write.mode("errorifexists").parquet(table_path(out_root, "films"))
    counted = None
    for name in ("films", "film_cast", "film_genre"):
        for side, folder in (("rows_before", root), ("rows_after", out_root)):
            part = spark.read.parquet(table_path(folder, name)).select(
                F.lit(name).alias("table_name"), F.lit(side).alias("side"))
            counted = part if counted is None else counted.unionByName(part)
    out = counted.groupBy("table_name").agg(
        F.count_if(F.col("side") == "rows_before").alias("rows_before"),
        F.count_if(F.col("side") == "rows_after").alias("rows_after"))
    return out.withColumn("removed", F.col("rows_before") - F.col("rows_after"))
