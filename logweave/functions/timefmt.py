"""Strict time-text parsing and rendering.

Parsing pairs a shape regex with ``try_to_timestamp`` so impossible dates
(30 February) and malformed texts give NULL rather than an exception or a
lenient roll-over.

Spark's ``date_format`` and wall-clock parsing always use the session time zone.
When the session zone is the zone asked for (the usual UTC case) they are used
directly; otherwise the JSON writer and CSV reader expressions, which take an
explicit ``timeZone`` option, do the conversion, so results never depend on how the
session was configured (and stay exact across daylight-saving changes).
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import as_col

# Shapes of the time texts found in the logs.
ACCESS_TIME_RE = r"^\[[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\]$"
ACCESS_TIME_FMT = "'['dd/MMM/yyyy:HH:mm:ss Z']'"
PLAIN_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
PLAIN_TIME_FMT = "yyyy-MM-dd HH:mm:ss"
BRACKET_TIME_RE = r"^\[[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\]$"
BRACKET_TIME_FMT = "'['yyyy-MM-dd HH:mm:ss']'"


def session_zone() -> str | None:
    spark = SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone") if spark is not None else None


def parse_strict(col: Column | str, shape: str, fmt: str, zone: str = "UTC") -> Column:
    """Instant for a text of the given shape; wall-clock texts without an offset are
    read in ``zone``. NULL for any other text or an impossible date."""
    c = as_col(col)
    if "Z" in fmt or session_zone() == zone:
        parsed = F.try_to_timestamp(c, F.lit(fmt))
    else:
        parsed = F.from_csv(F.coalesce(c, F.lit("")), "t timestamp", {"timestampFormat": fmt, "timeZone": zone, "mode": "PERMISSIVE",
                                               "sep": "\u0001"})["t"]
    return F.when(c.rlike(shape), parsed)


def render(ts: Column | str, fmt: str, zone: str = "UTC") -> Column:
    """Text of instant ``ts`` as wall clock in ``zone``."""
    t = as_col(ts)
    if session_zone() == zone:
        return F.date_format(t, fmt)
    as_json = F.to_json(F.struct(t.alias("t")), {"timestampFormat": fmt, "timeZone": zone})
    return F.get_json_object(as_json, "$.t")


def parse_access_time(col: Column | str) -> Column:
    """``[dd/MMM/yyyy:HH:mm:ss +hhmm]`` (English month abbreviation) to an instant."""
    return parse_strict(col, ACCESS_TIME_RE, ACCESS_TIME_FMT)


def parse_plain_time(col: Column | str, zone: str = "UTC") -> Column:
    return parse_strict(col, PLAIN_TIME_RE, PLAIN_TIME_FMT, zone)


def parse_bracket_time(col: Column | str, zone: str = "UTC") -> Column:
    return parse_strict(col, BRACKET_TIME_RE, BRACKET_TIME_FMT, zone)


def valid_wall_clock(col: Column | str) -> Column:
    """True when a ``yyyy-MM-dd HH:mm:ss`` text names a real calendar date and time."""
    c = as_col(col)
    return c.rlike(PLAIN_TIME_RE) & F.try_to_timestamp(c, F.lit(PLAIN_TIME_FMT)).isNotNull()


def day_key(col: Column | str) -> Column:
    """``yyyyMMdd`` of a ``yyyy-MM-dd ...`` text, taken as written."""
    c = as_col(col)
    return F.concat(F.substring(c, 1, 4), F.substring(c, 6, 2), F.substring(c, 9, 2))


def compact_key(col: Column | str) -> Column:
    """``yyyyMMddHHmmss`` of a ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.regexp_replace(as_col(col), "[^0-9]", "")


def epoch_millis(ts: Column | str) -> Column:
    return F.unix_millis(as_col(ts))


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long epoch-aligned bucket holding instant ``ts``
    (minutes, hours, windows), independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(as_col(ts)) / seconds) * seconds)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of instant ``ts`` in UTC, whatever the session time zone."""
    if session_zone() == "UTC":
        return F.to_date(as_col(ts))
    return F.to_date(render(ts, "yyyy-MM-dd"), "yyyy-MM-dd")


def epoch_millis_of_text(col: Column | str, zone: str = "UTC") -> Column:
    """Epoch milliseconds of a plain ``yyyy-MM-dd HH:mm:ss`` time, the same in
    brackets, or whole epoch seconds; NULL for anything else."""
    c = as_col(col)
    seconds = F.when(c.rlike("^[0-9]{1,12}$"), c.try_cast("long"))
    parsed = F.coalesce(parse_plain_time(c, zone), parse_bracket_time(c, zone))
    return F.coalesce(F.unix_millis(parsed), seconds * 1000)
