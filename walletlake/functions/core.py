"""Column expressions shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column, places: int = 4) -> Column:
    """Round half-up (half away from zero) once, then store as decimal(18, places)."""
    return F.round(col(c), places).cast(f"decimal(18,{places})")


def ts_lit(value: str | dt.datetime) -> Column:
    """An absolute UTC instant, independent of the session time zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def date_lit(value: str | dt.date) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.make_date(F.lit(value.year), F.lit(value.month), F.lit(value.day))


def utc_day(c: str | Column) -> Column:
    """UTC calendar date of a timestamp (the session time zone is pinned to UTC)."""
    return F.to_date(col(c))


def month_start(c: str | Column) -> Column:
    return F.trunc(F.to_date(col(c)), "month")


def week_start(c: str | Column) -> Column:
    """Monday of the UTC week; a week may span New Year."""
    return F.to_date(F.date_trunc("week", col(c)))


def hour_start(c: str | Column) -> Column:
    return F.date_trunc("hour", col(c))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Minutes from ``start`` to ``end`` as a double, microsecond exact."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(60_000_000.0)


def days_between(start: str | Column, end: str | Column) -> Column:
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(86_400_000_000.0)


def json_str(c: str | Column, path: str) -> Column:
    """A scalar at a JSON path as a string (NULL when absent or the text is not JSON)."""
    return F.get_json_object(col(c), "$." + path)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 or NULL."""
    return F.when(F.coalesce(den, F.lit(0)) == 0, F.lit(0.0)).otherwise(
        num.cast("double") / den.cast("double"))


def sorted_ids(c: str | Column) -> Column:
    """Collected ids as a sorted array of strings (alerts carry sorted evidence)."""
    return F.array_sort(F.collect_list(col(c).cast("string")))


def row_digest(cols: list[str]) -> Column:
    """A 256-bit digest of a row's columns: exact copies share it, and different rows get
    different JSON texts (escaped, NULL kept apart from text, microseconds kept), so they
    share it only by a hash collision."""
    text = F.to_json(F.struct(*[F.col(c) for c in cols]),
                     {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return F.sha2(text, 256)
