"""Strict text-to-type parsers for incoming values.

Spark's casts are more lenient than the loads allow (``CAST('98.0' AS INT)``
gives 98, ``'2020'`` is a date), so each parser first checks the text's shape
with a regular expression and only then casts.  Every parser returns NULL for
text it does not accept; a check compares that with the input to find bad
cells.  All run JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Accepted spellings of booleans, compared ignoring case.
TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")


def integer(c: Column, type_name: str = "int") -> Column:
    """A whole number in the range of ``type_name`` (``int`` or ``bigint``); no decimal point."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(type_name))


def real(c: Column) -> Column:
    """A finite decimal number (sign, point and exponent allowed) as a float."""
    v = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("float"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def rounded_decimal(c: Column, scale: int = 1) -> Column:
    """A decimal number rounded half up to ``scale`` places (exact, no float step)."""
    return F.round(F.when(c.rlike(NUMBER_PATTERN), c.try_cast("decimal(38,18)")), scale)


def iso_date(c: Column) -> Column:
    """A real calendar date written yyyy-MM-dd."""
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def boolean(c: Column) -> Column:
    """One of the accepted boolean words, ignoring case."""
    low = F.lower(c)
    return F.when(low.isin(*TRUE_WORDS), F.lit(True)).when(low.isin(*FALSE_WORDS), F.lit(False))
