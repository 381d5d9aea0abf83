"""Code normalisation and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_code(c: str | Column) -> Column:
    """Trim spaces and upper-case an airport or carrier code (NULL stays NULL)."""
    return F.upper(F.trim(_col(c)))


# All Unicode white space, the non-breaking space included.
WHITESPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


def strip_ws(c: str | Column) -> Column:
    """Remove all leading and trailing white space."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def month_start(c: str | Column = "fl_date") -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(c), "month")


def year_month_label(year: str | Column, month: str | Column) -> Column:
    """Zero-padded ``YYYY-MM`` label."""
    return F.format_string("%04d-%02d", _col(year), _col(month))


def in_month(date: str, month: str) -> Column:
    """Whether a date column lies in the month that starts at ``month``, as a range that scans can use."""
    start = F.to_date(F.lit(month))
    return (F.col(date) >= start) & (F.col(date) < F.add_months(start, 1))
