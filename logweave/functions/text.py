"""Column expressions for splitting and cleaning text, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

def empty_strings() -> Column:
    return F.array().cast(T.ArrayType(T.StringType()))

REGEX_META = ".$|()[{^?*+\\"


def quote_regex(sep: str) -> str:
    """Java regex that matches ``sep`` literally. A single character is written so
    that Java's ``String.split`` takes its no-regex fast path (a quoted ``\\Q..\\E``
    pattern would be compiled again for every row)."""
    if len(sep) == 1:
        return "\\" + sep if sep in REGEX_META else sep
    return "\\Q" + sep + "\\E"

def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

def split_all(col: Column | str, sep: str) -> Column:
    """Split on a literal separator keeping every piece, trailing empties included."""
    return F.split(as_col(col), quote_regex(sep), -1)

def split_drop_trailing(col: Column | str, sep: str) -> Column:
    """Split on a literal separator the way line-oriented log tools do: trailing
    empty pieces are dropped, leading and inner ones stay. ``''`` gives ``['']``
    and a text made only of separators gives ``[]``."""
    c = as_col(col)
    if len(sep) == 1:
        stripped = F.rtrim(c, F.lit(sep))
    else:
        stripped = F.regexp_replace(c, "(?:" + quote_regex(sep) + ")+\\z", "")
    return F.when(stripped == "", F.when(c == "", F.array(F.lit(""))).otherwise(empty_strings())).otherwise(
        F.split(stripped, quote_regex(sep), -1))

def piece(arr: Column, index: int) -> Column:
    """0-based element, NULL when absent (never raises under ANSI mode)."""
    return F.get(arr, index)

def strip_control(col: Column | str) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.regexp_replace(as_col(col), "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z", "")

def is_digits(col: Column) -> Column:
    return col.rlike("^[0-9]+$")

def digits_to_long(col: Column) -> Column:
    """All-ASCII-digit text within bigint, else NULL."""
    return F.when(is_digits(col), col.try_cast("bigint"))

def digits_to_int(col: Column) -> Column:
    return F.when(is_digits(col), col.try_cast("int"))

def signed_int(col: Column) -> Column:
    """Optionally signed decimal integer within int, else NULL (no blanks accepted)."""
    return F.when(col.rlike("^[+-]?[0-9]+$"), col.try_cast("int"))

def lines_of(col: Column | str) -> Column:
    """Cut a text into lines at ``\\n``, dropping a ``\\r`` just before each break."""
    return F.split(as_col(col), "\\r?\\n", -1)
