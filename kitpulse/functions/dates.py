"""Dates and times as the study records them.

Loan dates are free text typed day-first; wearable samples are UTC epochs shown
in the study's local zone. Nothing here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kitpulse.functions.exports import once

STUDY_TIME_ZONE = "Europe/Amsterdam"

_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
# d-M-yyyy or d/M/yyyy (one separator throughout), optionally ' H:mm' or ' H:mm:ss'.
_DAY_FIRST = r"^([0-9]{1,2})([-/])([0-9]{1,2})\2([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx)


def _num(text: Column, pattern: str, idx: int, default: int | None = None) -> Column:
    s = _part(text, pattern, idx)
    val = F.when(s != "", s.cast("int"))
    return val if default is None else F.coalesce(val, F.lit(default))


def parse_iso_date(text: Column | str) -> Column:
    """A ``yyyy-MM-dd`` text as a date; anything else, impossible days included, null."""
    t = _col(text)
    return F.when(t.rlike(_ISO), F.try_to_date(t, "yyyy-MM-dd"))


def parse_day_first(text: Column | str) -> Column:
    """Parse a loan date typed day-first into a local ``TIMESTAMP_NTZ``.

    ISO ``yyyy-MM-dd`` is tried first; otherwise ``d-M-yyyy`` or ``d/M/yyyy``
    with an optional ``H:mm`` or ``H:mm:ss``. Date-only texts give midnight.
    Surrounding blanks, impossible dates and other forms give null.
    """
    t = _col(text)
    iso = F.try_make_timestamp_ntz(
        _num(t, _ISO, 1), _num(t, _ISO, 2), _num(t, _ISO, 3), F.lit(0), F.lit(0), F.lit(0)
    )
    hour = _num(t, _DAY_FIRST, 5, 0)
    minute = _num(t, _DAY_FIRST, 6, 0)
    second = _num(t, _DAY_FIRST, 7, 0)
    day_first = F.try_make_timestamp_ntz(
        _num(t, _DAY_FIRST, 4), _num(t, _DAY_FIRST, 3), _num(t, _DAY_FIRST, 1), hour, minute, second
    )
    return (
        F.when(t.rlike(_ISO), iso)
        .when(t.rlike(_DAY_FIRST), F.when((hour <= 23) & (minute <= 59) & (second <= 59), day_first))
        .cast("timestamp_ntz")
    )


def epoch_to_utc_ntz(seconds: Column | str) -> Column:
    """UTC wall-clock time of an epoch in seconds, as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("SECOND", _col(seconds), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def epoch_to_local(seconds: Column | str, tz: str = STUDY_TIME_ZONE) -> Column:
    """Local wall-clock time in ``tz`` of an epoch in seconds, as ``TIMESTAMP_NTZ``.

    Elapsed time must already be added to the epoch: localising last keeps
    offsets right across clock changes.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), epoch_to_utc_ntz(seconds))


def epochs_to_local_seconds(epochs: Column | str, tz: str = STUDY_TIME_ZONE) -> Column:
    """Local wall-clock time of each epoch of an array, in seconds since midnight of 1970-01-01.

    Clocks that differ from UTC by as much at the first as at the last epoch, at most two days later, did not
    change in between. Only the epochs of other arrays are localised one by one.
    """
    e = _col(epochs)

    def wall_clock(seconds: Column) -> Column:
        local = epoch_to_local(seconds, tz)
        return F.unix_date(F.to_date(local)).cast("bigint") * 86400 + F.hour(local) * 3600 + F.minute(local) * 60 + F.second(local)

    first, last = F.array_min(e), F.array_max(e)
    steady = F.when(last - first <= 2 * 86400, wall_clock(first) - first)
    ahead = once(steady, lambda s: F.when(s == wall_clock(last) - last, s))
    return once(ahead, lambda a: F.when(a.isNotNull(), F.transform(e, lambda s: s + a)).otherwise(F.transform(e, wall_clock)))


def epoch_to_utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant (``TIMESTAMP``), whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
