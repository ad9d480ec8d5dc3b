"""Strict parsing of text event ids into 32-bit event numbers.

Reply exports carry the event id as text.  An id is accepted only when it is an
optional sign followed by ASCII digits (leading zeros allowed) with a value in
the signed 32-bit range; surrounding spaces, decimal points, exponents and
overflow are all rejected.  Blank text (NULL, empty or white space only) is a
separate verdict, which the migration jobs map to event 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_blank(col: Column | str) -> Column:
    c = _c(col)
    return c.isNull() | c.rlike(r"^\s*\z")


def strict_int(col: Column | str) -> Column:
    """The 32-bit value of strictly formatted integer text, else NULL.

    The pattern check rules out everything Spark's lenient cast would accept
    but the format forbids (spaces, decimal points); ``try_cast`` then yields
    NULL on overflow.
    """
    c = _c(col)
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("int"))


def event_verdict(col: Column | str) -> Column:
    """'blank', 'ok' or 'invalid' for an event id text."""
    c = _c(col)
    return (
        F.when(is_blank(c), F.lit("blank"))
        .when(strict_int(c).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )


def lenient_event_number(col: Column | str) -> Column:
    """Event number where blank text means 0; NULL for invalid text."""
    c = _c(col)
    return F.when(is_blank(c), F.lit(0)).otherwise(strict_int(c))


def required_event_number(col: Column | str) -> Column:
    """Event number where blank text means 0 and any other bad text fails the job."""
    c = _c(col)
    failure = F.raise_error(F.concat(F.lit("event id is not a 32-bit integer: '"), c, F.lit("'")))
    return F.coalesce(lenient_event_number(c), failure).cast("int")


def archive_key(event_number: Column | str) -> Column:
    """The archive key of an event: 'rsvp-' plus the event number in decimal."""
    return F.concat(F.lit("rsvp-"), _c(event_number).cast("string"))
