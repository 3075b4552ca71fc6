"""Text normalisation as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, including tabs and no-break spaces; Spark's trim()
# removes only ASCII spaces.
_OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
_ANY_SPACE = r"[\s\p{Z}]+"


def unicode_trim(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, "(?U)" + _OUTER_SPACE, "")


def blank_to_null(col: Column) -> Column:
    """Trimmed text, NULL when empty."""
    t = unicode_trim(col)
    return F.when(F.length(t) > 0, t)


def token_sort_key(col: Column) -> Column:
    """White-space tokens sorted by code point and joined with one space.

    Spark compares strings by UTF-8 bytes, which is code-point order.
    """
    tokens = F.filter(F.split(col, "(?U)" + _ANY_SPACE), lambda t: F.length(t) > 0)
    return F.array_join(F.array_sort(tokens), " ")
