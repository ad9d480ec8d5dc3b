"""Lenient registry date parsing as a native column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_MONTH = r"^[0-9]{4}-[0-9]{2}$"
_YEAR = r"^[0-9]{4}$"


def parse_registry_date(col: Column | str) -> Column:
    """Read registry date text as a date.

    The text is trimmed; ``YYYY-MM-DD`` gives that day, ``YYYY-MM`` the first
    of the month and ``YYYY`` the first of January.  Anything else, including
    impossible days such as ``2019-02-30`` and month names, gives NULL instead
    of failing the job.
    """
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    full = (
        F.when(c.rlike(_DAY), c)
        .when(c.rlike(_MONTH), F.concat(c, F.lit("-01")))
        .when(c.rlike(_YEAR), F.concat(c, F.lit("-01-01")))
    )
    return F.try_to_date(full, "yyyy-MM-dd")


def is_unreadable_date(col: Column | str) -> Column:
    """True for text that is present (non-blank) but does not parse as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (F.trim(c) != "") & parse_registry_date(c).isNull()
