"""Text cleaning expressions (all JVM-side regular expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CRLF or a lone CR: both become LF.
LINE_ENDS = r"\r\n?"
# C0 controls other than tab and LF, plus the Unicode line and paragraph
# separators: each becomes one space.
CONTROLS = "[\\x{0000}-\\x{0008}\\x{000B}\\x{000C}\\x{000E}-\\x{001F}\\x{2028}\\x{2029}]"
# Unicode white space (tab, LF, no-break space, ...) at either end.
EDGE_SPACE = r"(?U)\A\s+|\s+\z"


def strip_space(c: Column) -> Column:
    """Remove Unicode white space from both ends (Spark's ``trim`` removes only spaces)."""
    return F.regexp_replace(c, EDGE_SPACE, "")


def clean_text(c: Column) -> Column:
    """Clean one cell, in order: NULL to '', CRLF/CR to LF, controls to a space, strip the ends.

    Inner runs of white space stay.  Applying it twice gives the same value.
    """
    c = F.coalesce(c, F.lit(""))
    c = F.regexp_replace(c, LINE_ENDS, "\n")
    c = F.regexp_replace(c, CONTROLS, " ")
    return strip_space(c)


def strip_ascii_space(c: Column) -> Column:
    """Remove ASCII white space (space, tab, LF, VT, FF, CR) from both ends."""
    return F.regexp_replace(c, r"\A[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z", "")
