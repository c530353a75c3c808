"""Time decoding and calendar expressions.

Raw trade times are epoch microseconds with no zone.  They are decoded with
``timestampadd`` onto a ``TIMESTAMP_NTZ`` epoch, which keeps every microsecond
and, unlike ``timestamp_micros``, never consults the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, TimestampNTZType, TimestampType, IntegerType

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ntz_literal(value: _dt.datetime | str | None) -> Column:
    """A ``TIMESTAMP_NTZ`` literal of a wall-clock time.

    ``F.lit`` of a Python datetime gives a zoned timestamp, which compares
    with ``TIMESTAMP_NTZ`` columns through the session zone; a cast from text
    does not.
    """
    if value is None:
        return F.lit(None).cast(TimestampNTZType())
    text = value if isinstance(value, str) else value.isoformat(sep=" ", timespec="microseconds")
    return F.lit(text).cast(TimestampNTZType())


def epoch_micros_to_timestamp(col: Column | str) -> Column:
    """Epoch microseconds (no zone) to ``TIMESTAMP_NTZ``; NULL stays NULL."""
    return F.timestamp_add("MICROSECOND", _c(col).cast("long"), F.expr(_EPOCH))


def timestamp_to_epoch_micros(col: Column | str) -> Column:
    """``TIMESTAMP_NTZ`` to epoch microseconds, the raw layer's form.

    Built from the wall-clock fields (days since 1970-01-01, hour, minute and
    fractional second).  ``timestamp_diff`` would pass through the session
    zone and shift times that fall in a daylight-saving gap.
    """
    ts = _c(col).cast(TimestampNTZType())
    days = F.datediff(ts.cast("date"), F.lit(_dt.date(1970, 1, 1))).cast("long")
    seconds = F.date_part(F.lit("SECOND"), ts)  # decimal seconds with microseconds
    return (days * F.lit(86_400_000_000) + F.hour(ts).cast("long") * F.lit(3_600_000_000)
            + F.minute(ts).cast("long") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("long"))


def trade_time(col: Column | str, dtype: DataType | None = None) -> Column:
    """A trade time as ``TIMESTAMP_NTZ`` whatever its stored form.

    Integers are read as epoch microseconds; timestamps are kept as given.
    ``dtype`` is the column's type when known (from ``df.schema``).
    """
    if dtype is None or isinstance(dtype, (LongType, IntegerType)):
        return epoch_micros_to_timestamp(col)
    if isinstance(dtype, TimestampType):
        return _c(col).cast(TimestampNTZType())
    return _c(col)


def decode_epoch_micros(df: DataFrame, col: str, ts_col: str | None = None,
                        date_col: str | None = None) -> DataFrame:
    """Decode ``col`` once into a timestamp column and its calendar date.

    The column may hold epoch microseconds or already a timestamp; the result
    is ``TIMESTAMP_NTZ`` in both cases.
    """
    ts_col = ts_col or col
    dtype = df.schema[col].dataType
    out = df.withColumn(ts_col, trade_time(col, dtype))
    if date_col:
        out = out.withColumn(date_col, F.col(ts_col).cast("date"))
    return out


def month_number(date: Column | str) -> Column:
    """Calendar month as the integer ``yyyyMM``: a cheap key to group and join on."""
    return F.year(_c(date)) * 100 + F.month(_c(date))


def month_label(month: Column | str) -> Column:
    """A month number as ``yyyy-MM`` text."""
    return F.format_string("%04d-%02d", F.floor(_c(month) / 100), F.pmod(_c(month), F.lit(100)))


def date_spine(spark: SparkSession, start: str | _dt.date, end: str | _dt.date,
               col: str = "date_day") -> DataFrame:
    """One row per day from ``start`` up to ``end``, the end excluded.

    Rows are generated by ``spark.range`` so the days are spread over tasks;
    equal bounds give no rows.
    """
    s = _dt.date.fromisoformat(str(start))
    e = _dt.date.fromisoformat(str(end))
    n = max((e - s).days, 0)
    return spark.range(n).select(
        F.date_add(F.lit(s), F.col("id").cast("int")).alias(col)
    )


def date_spine_between(bounds: DataFrame, start_col: str, last_col: str,
                       col: str = "date_day") -> DataFrame:
    """Every day from ``start_col`` to ``last_col`` (both included) of a one-row frame.

    Used when the bounds come from the data; no value passes through the driver.
    """
    return bounds.select(
        F.explode(F.sequence(F.col(start_col), F.col(last_col))).alias(col)
    ).where(F.col(col).isNotNull())


def calendar_parts(df: DataFrame, date: str = "date_day") -> DataFrame:
    """Add year, quarter, month, day_of_month, day_of_week (0 = Sunday) and is_weekend."""
    d = F.col(date)
    dow = (F.dayofweek(d) - 1).cast("int")
    return (
        df.withColumn("year", F.year(d).cast("int"))
        .withColumn("quarter", F.quarter(d).cast("int"))
        .withColumn("month", F.month(d).cast("int"))
        .withColumn("day_of_month", F.dayofmonth(d).cast("int"))
        .withColumn("day_of_week", dow)
        .withColumn("is_weekend", dow.isin(0, 6))
    )


def calendar_labels(df: DataFrame, date: str = "date_day", month_style: str = "number") -> DataFrame:
    """Add month_name and day_name.

    ``month_name`` is the two-digit month (``03``) by default; ``month_style="full"``
    gives ``March``.  ``day_name`` is the full English weekday, as ``Friday``.
    """
    d = F.col(date)
    if month_style == "number":
        month_name = F.lpad(F.month(d).cast("string"), 2, "0")
    elif month_style == "full":
        month_name = F.date_format(d, "MMMM")
    else:
        raise ValueError(f"unknown month_style {month_style!r}")
    return df.withColumn("month_name", month_name).withColumn(
        "day_name", F.date_format(d, "EEEE")
    )
