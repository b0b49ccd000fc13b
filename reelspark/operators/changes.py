"""The difference of two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def change_feed(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """One row per key whose values or number of copies differ between two versions of a table.

    ``change`` is added, removed, changed (a value differs) or recounted (only the
    number of copies does).  The columns hold the new values, or the old ones of
    removed rows; ``changed_columns`` names those that differ.  Null equals null and
    NaN equals NaN.  Rows with the same key are copies of each other.

    Both versions go through one grouping by key, which combines copies before the
    shuffle.
    """
    row = F.struct(*old.columns)
    none = F.lit(None).cast(old.select(row.alias("row")).schema["row"].dataType)
    sides = old.select(F.col(key).alias("key"), row.alias("old"), none.alias("new")).unionAll(
        new.select(old.columns).select(F.col(key).alias("key"), none.alias("old"), row.alias("new")))
    both = sides.groupBy("key").agg(F.max("old").alias("old"), F.max("new").alias("new"),
                                    F.count("old").alias("old_copies"), F.count("new").alias("new_copies"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in old.columns]))
    in_both = F.col("old").isNotNull() & F.col("new").isNotNull()
    compared = both.withColumn("changed_columns", F.when(in_both, differing).otherwise(F.array().cast("array<string>")))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.size("changed_columns") > 0, "changed").when(F.col("old_copies") != F.col("new_copies"), "recounted"))
    return (compared.withColumn("change", change).where(F.col("change").isNotNull())
            .select("change", F.coalesce("new", "old").alias("row"), "changed_columns", "old_copies", "new_copies")
            .select(f"row.{key}", "change", *[f"row.{c}" for c in old.columns if c != key],
                    "changed_columns", "old_copies", "new_copies"))
