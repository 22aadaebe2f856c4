"""ISO-8601 date-time text to a timestamp, with one fixed grammar.

Accepted: a calendar date and time, extended (``2026-12-03T10:15:00``) or
basic (``20261203T101500``), seconds optional, an optional fraction of any
length (kept to microseconds), and an optional ``Z`` or ``+hh:mm`` /
``-hh:mm`` offset.  Text without a zone is UTC.  Anything else, including
impossible dates, gives NULL.  Spark's own string-to-timestamp cast is
looser (it takes ``2025`` or a bare time), so the shape is checked first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXTENDED = (r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(?:[.,](\d+))?)?"
            r"(Z|[+-]\d{2}:\d{2})?$")
BASIC = (r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(?:(\d{2})(?:[.,](\d+))?)?"
         r"(Z|[+-]\d{2}:\d{2})?$")
# The usual form, which Spark's cast reads the same way and much faster.
USUAL = r"^[12]\d{3}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:[.]\d{1,6})?Z\z"
CANONICAL_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"


def _canonical(text: Column, pattern: str) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i)

    seconds = F.when(part(6) == "", F.lit("00")).otherwise(part(6))
    fraction = F.rpad(F.substring(part(7), 1, 6), 6, "0")
    zone = F.when(part(8) == "", F.lit("Z")).otherwise(part(8))
    return F.concat(part(1), F.lit("-"), part(2), F.lit("-"), part(3), F.lit(" "),
                    part(4), F.lit(":"), part(5), F.lit(":"), seconds,
                    F.lit("."), fraction, zone)


def parse_iso8601(text: Column) -> Column:
    """Timestamp of ISO-8601 text, or NULL when it does not parse."""
    canonical = (F.when(text.rlike(EXTENDED), _canonical(text, EXTENDED))
                 .when(text.rlike(BASIC), _canonical(text, BASIC)))
    return F.when(text.rlike(USUAL), text.try_cast("timestamp")).otherwise(
        F.try_to_timestamp(canonical, F.lit(CANONICAL_FORMAT)))


def iso_text(ts: Column) -> Column:
    """UTC ISO-8601 text with microseconds and a ``+00:00`` offset."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
