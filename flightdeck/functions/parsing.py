"""Text-to-type parsing for archive fields.

The rules follow the loader: numbers are decimal text only (``NaN``, ``x``,
``1d`` and the like become NULL), clock times and other integer fields are
parsed as numbers and rounded half to even, and a flight date is ISO
``yyyy-MM-dd`` or ``M/d/yyyy`` with an optional time of day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightdeck.functions.codes import strip_ws

# Characters a plain decimal number may contain: digits, sign, point and
# exponent.  Text with any other character (NaN, Infinity, 1d, 0x1p3, x) is
# not a number; the cast then rejects malformed arrangements (1.2.3, e5, -).
DECIMAL_CHARACTERS = "0123456789+-.eE"

# Accepted flight date text: ISO year-month-day or US month/day/year, each with
# an optional time of day (24-hour, with an optional fraction and zone for ISO
# dates, or 12-hour with AM/PM), which is ignored.
_TIME = r"( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?( ?[AaPp][Mm])?)?"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}" + r"([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?( ?(Z|[+-][0-9]{2}:?([0-9]{2})?))?)?$"
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}" + _TIME + "$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: str | Column, stripped: bool = False) -> Column:
    """Decimal text to double; anything that is not a decimal number is NULL.

    Pass ``stripped=True`` when surrounding white space is already removed.
    """
    s = _col(c) if stripped else strip_ws(_col(c))
    return F.when(F.translate(s, DECIMAL_CHARACTERS, "") == "", s.try_cast("double"))


def parse_rounded_int(c: str | Column, stripped: bool = False) -> Column:
    """Decimal text rounded half to even to an int ('851.0', '0851' give 851)."""
    return F.bround(parse_decimal(c, stripped), 0).try_cast("int")


def parse_flight_date(c: str | Column, stripped: bool = False) -> Column:
    """A flight date from ISO or US month/day/year text; NULL if neither fits.

    The text's shape picks one layout, and only the date part is parsed, so
    each value is parsed once; an impossible date (month 13) is NULL.
    """
    s = _col(c) if stripped else strip_ws(_col(c))
    date_part = F.substring_index(F.translate(s, "T", " "), " ", 1)
    return (
        F.when(s.rlike(ISO_DATE_PATTERN), F.try_to_date(date_part, "yyyy-M-d"))
        .when(s.rlike(US_DATE_PATTERN), F.try_to_date(date_part, "M/d/yyyy"))
    )
