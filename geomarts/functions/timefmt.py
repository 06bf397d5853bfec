"""Parsing and converting event times without depending on the session time zone.

Event times are UTC wall-clock values held as ``TIMESTAMP_NTZ``.  Spark's
``date_trunc`` turns an NTZ value into a session-zone ``TIMESTAMP`` (and shifts
it inside a daylight-saving gap), so minutes are floored field by field with
``make_timestamp_ntz`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time text: yyyy-MM-dd HH:mm:ss, optionally a dot and one to six digits.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text) -> Column:
    """Text to ``TIMESTAMP_NTZ``; NULL unless it has the accepted form and is a real calendar time."""
    t = _col(text)
    return F.when(t.rlike(TIME_TEXT_PATTERN), t.try_cast("timestamp_ntz"))


def floor_minute(ts) -> Column:
    """Floors an NTZ timestamp to the whole minute, staying NTZ."""
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.lit(0)
    )


def utc_to_local(ts, tz) -> Column:
    """UTC wall-clock NTZ value to the wall clock of ``tz`` (an IANA id column), with the offset in force."""
    return F.convert_timezone(F.lit("UTC"), _col(tz), _col(ts))


def week_start(d) -> Column:
    """Monday on or before the date."""
    return F.trunc(_col(d), "week")


def month_start(d) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def epoch_micros(ts) -> Column:
    """Microseconds since 1970 of an NTZ timestamp, read as UTC."""
    t = _col(ts)
    minutes = (F.unix_date(F.to_date(t)).cast("long") * 24 + F.hour(t)) * 60 + F.minute(t)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")


def from_epoch_micros(micros) -> Column:
    """The NTZ timestamp whose ``epoch_micros`` is given."""
    m = _col(micros)
    second = F.pmod(m, F.lit(86_400_000_000))
    day = F.date_from_unix_date(F.floor(m / 86_400_000_000).cast("int"))
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.day(day), F.floor(second / 3_600_000_000).cast("int"),
        F.floor(second / 60_000_000).cast("int") % 60, (second % 60_000_000).cast("decimal(16,6)") / 1_000_000,
    )
