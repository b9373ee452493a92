"""Parsing incident times and deriving calendar parts.

Times are parsed by checking the shape of the text with a regular expression and
adding the clock to the parsed date.  No time zone is involved, so
a time inside a daylight-saving gap keeps its wall-clock value, and an
impossible date (31 February, month 13, 29 February of a common year) gives null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonelens.functions.lambdas import let
from zonelens.functions.text import strip_space

# Accepted shapes of incident-time text (one- or two-digit parts, four-digit year), up to its very end.
DAY_FIRST = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}\z"
DAY_FIRST_SECONDS = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}\z"
ISO = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}(:\d{1,2})?\z"

# Names of the accepted forms, in the order the flexible parse tries them.
FORMS = ("day_first", "day_first_seconds", "iso")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


_CLOCK = r"\d{1,2}:\d{1,2}(:\d{1,2})?"
_DATE_DAY_FIRST = r"\d{1,2}/\d{1,2}/\d{4}"
_DATE_ISO = r"\d{4}-\d{1,2}-\d{1,2}"
_ANY_FORM = rf"^({_DATE_DAY_FIRST}|{_DATE_ISO}) {_CLOCK}\z"


_let = let


def _assemble(text: Column, shape_pattern: str) -> Column:
    """Date part parsed as a date (no zone involved) plus the clock as an interval."""
    def build(t):
        def with_clock(clock):
            hour, minute = clock[0].cast("int"), clock[1].cast("int")
            second = F.coalesce(F.try_element_at(clock, F.lit(3)).cast("int"), F.lit(0))
            date_text = F.substring_index(t, " ", 1)
            date = F.when(date_text.contains("/"), F.try_to_date(date_text, "d/M/yyyy")).otherwise(
                F.try_to_date(date_text, "yyyy-M-d"))
            ok = (hour <= 23) & (minute <= 59) & (second <= 59)
            return F.when(ok, date.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour, minute, second))
        return F.when(t.rlike(shape_pattern), _let(F.split(F.substring_index(t, " ", -1), ":"), with_clock))
    return _let(text, build)


def parse_time_strict(c) -> Column:
    """Day-first ``d/M/yyyy H:m`` over the whole text; anything else is null."""
    return _assemble(_col(c), DAY_FIRST)


def parse_time_flexible(c) -> Column:
    """Trim white space, then accept day-first (optionally with seconds) or ISO, per row."""
    return _assemble(strip_space(_col(c)), _ANY_FORM)


def time_form(c) -> Column:
    """The name of the accepted form that parses the trimmed text, or null."""
    def label(t):
        seconds = F.size(F.split(t, ":")) == 3
        return F.when(_assemble(t, _ANY_FORM).isNotNull(), F.when(t.contains("/"), F.when(
            seconds, F.lit(FORMS[1])).otherwise(F.lit(FORMS[0]))).otherwise(F.lit(FORMS[2])))
    return _let(strip_space(_col(c)), label)


def require_strict_times(df, time_col: str = "acci_time") -> None:
    """Stop a strict run: raise ``ValueError`` when any row's time fails the strict parse."""
    bad = df.where(parse_time_strict(time_col).isNull()).limit(1).count()
    if bad:
        raise ValueError(f"column {time_col!r} holds times that do not follow d/M/yyyy H:m")


def day_of(ts) -> Column:
    return F.to_date(_col(ts))


def hour_of(ts) -> Column:
    return F.hour(_col(ts))


def day_type(ts, weekend=(1, 7)) -> Column:
    """'Weekend' for Saturday and Sunday (Spark numbers Sunday 1, Saturday 7), else 'Weekday'."""
    return F.when(_col(ts).isNull(), F.lit(None)).when(
        F.dayofweek(_col(ts)).isin(*weekend), F.lit("Weekend")
    ).otherwise(F.lit("Weekday"))


def iso_weekday(ts) -> Column:
    """1 for Monday through 7 for Sunday."""
    return ((F.dayofweek(_col(ts)) + 5) % 7 + 1).cast("int")


def as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def week_count(start, end) -> int:
    """Weeks in a study period: ``floor(days / 7) + 1``; the last week is kept whole."""
    start, end = as_date(start), as_date(end)
    if end < start:
        raise ValueError("the study period ends before it starts")
    return (end - start).days // 7 + 1


def week_index(ts, start) -> Column:
    """``floor(days since start / 7) + 1`` on the calendar date; day -1 falls in week 0."""
    days = F.datediff(F.to_date(_col(ts)), F.lit(as_date(start)))
    return (F.floor(days / F.lit(7.0)) + 1).cast("int")


def week_start(index, start) -> Column:
    """``start + 7 * (index - 1)`` days."""
    return F.date_add(F.lit(as_date(start)), ((_col(index) - 1) * 7).cast("int"))


def month_of(ts) -> Column:
    """First day of the calendar month."""
    return F.trunc(F.to_date(_col(ts)), "month")


def ntz_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to a local time without zone, from its fields.

    Calendar fields of a ``timestamp_ntz`` never depend on the session time
    zone, so neither does this value (unlike casts to an instant).
    """
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit(dt.date(1970, 1, 1))).cast("long")
    clock = F.hour(t).cast("long") * 3_600_000_000 + F.minute(t).cast("long") * 60_000_000
    secs = (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")
    return days * 86_400_000_000 + clock + secs


def micros_between(start, end) -> Column:
    """``end - start`` in microseconds for two local times without zone."""
    return ntz_micros(end) - ntz_micros(start)


def micros_to_ntz(m) -> Column:
    """Inverse of ``ntz_micros``."""
    m = _col(m).cast("long")
    days = F.floor(m / F.lit(86_400_000_000)).cast("int")
    rest = m - days.cast("long") * 86_400_000_000
    midnight = F.date_add(F.lit(dt.date(1970, 1, 1)), days).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), rest.cast("double") / F.lit(1e6))


def wall_clock_instant(ts) -> Column:
    """A local time without zone as the instant with the same wall clock in UTC.

    Streaming watermarks and windows need instants; this conversion is exact
    and independent of the session time zone.
    """
    return F.timestamp_micros(ntz_micros(ts))


def instant_wall_clock(ts) -> Column:
    """Inverse of ``wall_clock_instant``."""
    return micros_to_ntz(F.unix_micros(_col(ts)))
