"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def parse_event_date(col: Column | str) -> Column:
    """YYYYMMDD integer -> date. Null stays null; an impossible date fails the job.

    The failure is explicit (``raise_error``) so that it does not depend on
    the session's ANSI setting.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    parsed = F.to_date(F.try_to_timestamp(text, F.lit("yyyyMMdd")))
    return (F.when(c.isNull(), F.lit(None).cast("date"))
            .when(parsed.isNull() | (F.length(text) != 8),
                  F.raise_error(F.concat(F.lit("impossible event_date: "), text)).cast("date"))
            .otherwise(parsed))


def folder_date(year: Column, month: Column, day: Column) -> Column:
    """Date from folder digits; null when the digits are no calendar date."""
    return F.to_date(F.try_to_timestamp(F.concat_ws("-", year, month, day), F.lit("yyyy-MM-dd")))


def dated_path(prefix: Column | str, day: Column | str, file_name: Column | str) -> Column:
    """``<prefix>/YYYY/MM/DD/<file_name>``: where a file lands for a day."""
    def col(c):
        return F.col(c) if isinstance(c, str) else c

    return F.concat_ws("/", col(prefix), F.date_format(col(day), "yyyy/MM/dd"), col(file_name))
