"""Date expressions.

Order dates arrive as ``M/d/yyyy`` text. A value counts as a date only when it has one or two digit
month and day fields, a four-digit year and names a real calendar day; anything else becomes NULL.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mdy(c: str | Column) -> Column:
    """Parse ``M/d/yyyy`` text to DATE; invalid text (bad day, two-digit year, ISO form, junk) is NULL."""
    c = _col(c)
    return F.when(c.rlike(MDY_PATTERN), F.try_to_date(c, "M/d/yyyy"))


def month_end(d: str | Column) -> Column:
    """Label of the calendar month holding ``d``: its last day (February 29 in leap years)."""
    return F.last_day(_col(d))


def _cyclic(fn, d: str | Column) -> Column:
    # rounded to 12 places and added to 0.0 so that sin(2*pi) gives 0.0, not -2.4e-16
    angle = F.lit(2.0 * math.pi) * F.month(_col(d)) / F.lit(12.0)
    return F.round(fn(angle), 12) + F.lit(0.0)


def month_sin(d: str | Column) -> Column:
    """sin(2*pi*month/12) of the month number of ``d``."""
    return _cyclic(F.sin, d)


def month_cos(d: str | Column) -> Column:
    """cos(2*pi*month/12) of the month number of ``d``."""
    return _cyclic(F.cos, d)
