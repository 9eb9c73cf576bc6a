"""Parsing of the source date strings into UTC instants and monthly periods.

The results do not depend on the session time zone: instants are parsed with
an explicit offset and calendar fields are taken from epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month names, January first.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
# English three-letter day names.
DAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
# Zones the long form may carry, with their UTC offsets.
ZONE_OFFSETS = {"PST": "-08:00", "PDT": "-07:00", "+0000": "+00:00"}

LONG_FORM = (
    r"^(?:" + "|".join(DAY_NAMES) + r") (" + "|".join(MONTH_NAMES) + r") ([0-9]{2}) "
    r"([0-9]{2}:[0-9]{2}:[0-9]{2}) (PST|PDT|\+0000) ([0-9]{4})$"
)
ISO_FORM = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})Z$"
_STAMP = "yyyy-MM-dd'T'HH:mm:ssXXX"


def parse_post_date(col: Column) -> Column:
    """UTC timestamp of a source date string, or null if it is in neither form or impossible.

    Forms: ``EEE MMM dd HH:mm:ss zzz yyyy`` with zone PST, PDT or +0000, and
    ``yyyy-MM-ddTHH:mm:ssZ``; surrounding white space is ignored.  Each form
    is recognised by one full-match test; its fields sit at fixed positions,
    so they are cut out with ``substring`` rather than further regex work.
    """
    trimmed = F.regexp_replace(col, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    # As the variable of a function the string is trimmed once, not once for each field.
    return F.get(F.transform(F.array(trimmed), _parse_trimmed), F.lit(0))


def _parse_trimmed(s: Column) -> Column:
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.substring(s, 5, 3))
    zone = F.substring(s, F.lit(21), F.length(s) - 25)
    offset = F.coalesce(*[F.when(zone == z, F.lit(off)) for z, off in ZONE_OFFSETS.items()])
    long_text = F.concat(
        F.substring(s, -4, 4), F.lit("-"), F.lpad(month_no.cast("string"), 2, "0"), F.lit("-"),
        F.substring(s, 9, 2), F.lit("T"), F.substring(s, 12, 8), offset,
    )
    iso_text = F.concat(F.substring(s, 1, 19), F.lit("Z"))
    text = F.when(s.rlike(LONG_FORM), long_text).when(s.rlike(ISO_FORM), iso_text)
    return F.try_to_timestamp(text, F.lit(_STAMP))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def period_of(ts: Column) -> Column:
    """First day of the UTC calendar month of an instant (the 'period')."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: Column) -> Column:
    """An instant truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
