"""Date and time parsing as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civitas.functions.text import blank_to_null

DMY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
YMD_COMPACT_PATTERN = r"^[0-9]{8}$"


def parse_dmy(c: Column) -> Column:
    """Day-first ``d/m/yyyy`` text (one- or two-digit day and month) to a date.
    Null for blank text, other shapes and impossible calendar dates (``31/02/2021``)."""
    text = blank_to_null(c)
    return F.when(text.rlike(DMY_PATTERN), F.try_to_date(text, "d/M/yyyy"))


def dmy_is_bad(c: Column) -> Column:
    """True when the text is present (not blank) but is not a valid day-first date."""
    text = blank_to_null(c)
    return text.isNotNull() & parse_dmy(c).isNull()


def parse_dmy_timestamp(c: Column) -> Column:
    """Day-first date text to a timestamp at midnight."""
    return parse_dmy(c).cast("timestamp")


def parse_yyyymmdd(c: Column) -> Column:
    """Compact ``yyyymmdd`` text to a date; null when not a valid date (``00000000``)."""
    text = F.trim(c)
    return F.when(text.rlike(YMD_COMPACT_PATTERN), F.try_to_date(text, "yyyyMMdd"))


def from_epoch_millis(c: Column, shift_hours: int = 0) -> Column:
    """Epoch milliseconds (UTC) to a timestamp cut to whole seconds, shifted by ``shift_hours``
    (``-3`` gives local time in Rio de Janeiro)."""
    ts = F.date_trunc("second", F.timestamp_millis(c))
    if shift_hours:
        ts = ts + F.make_dt_interval(F.lit(0), F.lit(shift_hours))
    return ts


def month_start(c: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(c, "month")


def week_start(c: Column) -> Column:
    """Monday of the date's week."""
    return F.date_trunc("week", c).cast("date")


def yyyymm(c: Column) -> Column:
    """``yyyyMM`` label of a date."""
    return F.date_format(c, "yyyyMM")


def period_to_date(c: Column) -> Column:
    """``yyyyMM`` period label to the first day of that month."""
    return F.try_to_date(F.concat(c, F.lit("01")), "yyyyMMdd")


def split_period(c: Column, delimiter: str = " à "):
    """``01/03/2021 à 07/03/2021`` -> (start date, end date)."""
    return (parse_dmy(F.trim(F.split_part(c, F.lit(delimiter), F.lit(1)))),
            parse_dmy(F.trim(F.split_part(c, F.lit(delimiter), F.lit(2)))))


def quarter_label(c: Column) -> Column:
    """Quarter label ``T<q>_<yyyy>`` of a date."""
    return F.concat(F.lit("T"), F.quarter(c), F.lit("_"), F.year(c))
