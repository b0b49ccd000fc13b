"""Cleaning and projection of all-text input rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.functions.text import clean_text as clean_cell


def clean_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """Clean the given text columns in place (see :func:`reelspark.functions.text.clean_text`)."""
    return df.withColumns({c: clean_cell(F.col(c)) for c in cols})


def align_columns(df: DataFrame, columns: list[str], required: tuple[str, ...] = ("id",),
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Select the target columns by exact name; absent ones become NULL text.

    Raises when a required column is absent.  Columns not in the target are
    ignored.  ``keep`` columns (such as the source file) are carried in front.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks required columns: {missing}")
    picked = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in columns]
    return df.select(*keep, *picked)


def empty_to_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Empty strings become NULL in the given columns."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in cols})


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULL with a default value per column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def decode_enum(df: DataFrame, col: str, labels: dict[int, str], out: str | None = None) -> DataFrame:
    """Map integer codes to labels; codes without a label give NULL."""
    pairs = []
    for code, label in sorted(labels.items()):
        pairs += [F.lit(code), F.lit(label)]
    return df.withColumn(out or col, F.try_element_at(F.create_map(*pairs), F.col(col)))
