"""Integrity checks: the table constraints as jobs that return violations.

Parquet tables do not enforce keys, NOT NULL or CHECK rules, so each
constraint becomes an aggregate over the stored rows.  Every check reduces
rows before any join (for example, link rows are counted per referenced
value before looking the value up), so hot keys are collapsed map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.schema import SPECS, TableSpec


def rule_failures(df: DataFrame, spec: TableSpec, keep: list[str] | None = None) -> DataFrame:
    """Rows breaking any of the spec's rules, with ``failed``: the broken rule names in rule order.

    A rule that evaluates to NULL passes, as in SQL CHECK constraints.
    """
    names = [F.when(~F.coalesce(F.expr(r.sql), F.lit(True)), F.lit(r.name)) for r in spec.rules]
    failed = F.array_compact(F.array(*names)) if names else F.array().cast("array<string>")
    cols = list(spec.key) + [c for c in (keep or []) if c not in spec.key]
    return df.select(*cols, failed.alias("failed")).where(F.size("failed") > 0)


def check_not_null(tables: dict[str, DataFrame], specs: dict[str, TableSpec] = SPECS) -> DataFrame:
    """Per declared NOT NULL column: rows holding NULL, as stored (zero counts included).  '' is a value."""
    parts = []
    for name, df in tables.items():
        spec = specs[name]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in spec.not_null])
        rows = [F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                         F.col(c).alias("null_rows")) for c in spec.not_null]
        parts.append(counts.select(F.inline(F.array(*rows))))
    return _union(parts)


def check_rules(tables: dict[str, DataFrame], specs: dict[str, TableSpec] = SPECS) -> DataFrame:
    """Distinct rows breaking range or allowed-value rules: table_name, id, failed."""
    parts = []
    for name, df in tables.items():
        spec = specs[name]
        if not spec.rules:
            continue
        parts.append(rule_failures(df.distinct(), spec).select(
            F.lit(name).alias("table_name"), F.col("id").cast("bigint").alias("id"), "failed"))
    return _union(parts)


def _key_text(cols: list[str]) -> F.Column:
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def check_unique(tables: dict[str, DataFrame], specs: dict[str, TableSpec] = SPECS) -> DataFrame:
    """Key values (primary, composite and unique) held by two or more stored rows."""
    parts = []
    for name, df in tables.items():
        spec = specs[name]
        for key in (spec.key, *spec.unique):
            key = list(key)
            counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
            parts.append(counted.select(F.lit(name).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
                                        _key_text(key).alias("key_value"), "rows"))
    return _union(parts)


def check_foreign_keys(tables: dict[str, DataFrame], specs: dict[str, TableSpec] = SPECS) -> DataFrame:
    """Per link column and value with no parent row: how many link rows hold it (repeats counted).

    Link rows are first counted per value (a partial aggregate, so a value
    held by a third of all rows is one row), then anti-joined with the
    parent's distinct keys.
    """
    parts = []
    for name, df in tables.items():
        for col, parent, parent_col in specs[name].references:
            if parent not in tables:
                continue
            per_value = df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            keys = tables[parent].select(F.col(parent_col).alias("value")).distinct()
            orphans = per_value.join(keys, "value", "left_anti")
            parts.append(orphans.select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                                        F.col("value").cast("bigint").alias("value"), "rows"))
    return _union(parts)


def integrity_report(tables: dict[str, DataFrame], specs: dict[str, TableSpec] = SPECS) -> DataFrame:
    """One row per table and check with its violation count, zero included.

    Checks are ``not_null:COLUMN`` (rows with NULL), ``rule:RULE`` (distinct
    rows breaking it), ``unique:KEY_COLUMNS`` (key values held by two or more
    rows) and ``reference:COLUMN`` (link rows without a parent).
    """
    parts = []
    for name, df in tables.items():
        spec = specs[name]
        aggs = [F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in spec.not_null]
        parts.append(_long(name, df.agg(*aggs)))
        if spec.rules:
            fails = rule_failures(df.distinct(), spec).select(F.explode("failed").alias("rule"))
            counts = fails.agg(*[F.count_if(F.col("rule") == r.name).alias(f"rule:{r.name}") for r in spec.rules])
            parts.append(_long(name, counts))
        for key in (spec.key, *spec.unique):
            key = list(key)
            repeated = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            parts.append(_long(name, repeated.agg(F.count(F.lit(1)).alias(f"unique:{','.join(key)}"))))
        for col, parent, parent_col in spec.references:
            if parent not in tables:
                continue
            per_value = df.groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("n"))
            orphans = per_value.join(tables[parent].select(F.col(parent_col).alias("v")).distinct(), "v", "left_anti")
            parts.append(_long(name, orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias(f"reference:{col}"))))
    return _union(parts)


class CatalogInvalid(ValueError):
    """The catalogue breaks at least one declared constraint."""


def validate_catalog(report: DataFrame) -> None:
    """Fail when any check in an integrity report counts a violation."""
    bad = report.where("violations > 0").collect()
    if bad:
        raise CatalogInvalid(", ".join(f"{r.table_name} {r.check_name}={r.violations}" for r in bad))


def _long(name: str, one_row: DataFrame) -> DataFrame:
    cols = one_row.columns
    rows = [F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("check_name"),
                     F.col(f"`{c}`").cast("bigint").alias("violations")) for c in cols]
    return one_row.select(F.inline(F.array(*rows)))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
