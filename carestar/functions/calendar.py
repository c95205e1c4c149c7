"""Calendar attributes for the date dimension and integer date keys.

All are pure date arithmetic, independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestar import schemas


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_key(col) -> Column:
    """yyyymmdd integer of a date; null for a null date."""
    d = _c(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def date_from_key(col) -> Column:
    """Inverse of ``date_key``."""
    k = _c(col)
    return F.make_date((k / 10000).cast("int"), (k / 100 % 100).cast("int"), (k % 100).cast("int"))


def month_start(col) -> Column:
    return F.trunc(_c(col), "month")


def calendar_columns(col) -> list[Column]:
    """The date dimension's columns derived from one date column, in table order.

    week is the ISO-8601 week number while year is the calendar year, so
    2022-01-01 is year 2022, week 52.  day_of_week counts Monday as 0.
    """
    d = _c(col)
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("long").alias("year"),
        F.quarter(d).cast("long").alias("quarter"),
        F.month(d).cast("long").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).cast("long").alias("week"),
        F.weekday(d).cast("long").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.weekday(d).isin(5, 6).alias("is_weekend"),
    ]


def calendar_of_key(key, *names: str) -> list[Column]:
    """The named columns of the date dimension for the day of a yyyymmdd key.  A report that only
    needs these has no use for the dimension itself, which would be derived from the claims again."""
    return [column for name, column in zip(schemas.DIM_DATE.names, calendar_columns(date_from_key(key))) if name in names]


_MICROS_PER_DAY = 86_400_000_000


def utc_date(col) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_c(col))
    day = F.lit(_MICROS_PER_DAY)
    whole_days = F.call_function("div", micros - F.pmod(micros, day), day)
    return F.date_from_unix_date(whole_days.cast("int"))
