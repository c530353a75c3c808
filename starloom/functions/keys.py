"""Surrogate and date keys.

Surrogate keys are the lower-case hex MD5 of the business key parts, each cast
to text, NULL replaced by a fixed marker and joined with ``-``.  The marker and
separator are the conventional ones of warehouse key macros, so keys stay
stable across engines that follow the same convention.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

# Text that stands in for a NULL part before hashing.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"
# Separator between parts.
SEPARATOR = "-"


def _as_text(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 key of one or several columns.

    Dates render as ``yyyy-MM-dd`` (Spark's string cast), integers in decimal.
    Parts are coalesced to the NULL marker first because ``concat_ws`` would
    silently skip NULLs.  Doubles should not be hashed: their text form differs
    between engines.
    """
    if not cols:
        raise ValueError("surrogate_key needs at least one column")
    parts = [F.coalesce(_as_text(c), F.lit(NULL_MARKER)) for c in cols]
    joined = parts[0] if len(parts) == 1 else F.concat_ws(SEPARATOR, *parts)
    return F.md5(joined)


def date_key(date: Column | str) -> Column:
    """Date as the integer ``yyyymmdd``; NULL stays NULL.

    Built arithmetically: pattern-based formatting with ``DD`` would read the
    day of the year.
    """
    d = F.col(date) if isinstance(date, str) else date
    d = d.cast(DateType())
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
