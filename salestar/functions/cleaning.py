"""Column functions of the cleaning step: space trimming and US date parsing.

All are built-in Spark expressions, so they stay inside whole-stage codegen and
never raise under ANSI mode unless asked to (``strict``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A US calendar date as delivered: month/day/year, 1-2 digit month and day, 4-digit year.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
US_DATE_PATTERN_GROUPS = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def trim_spaces(column: Column) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and no-break spaces stay.

    Spark's one-argument ``trim`` removes exactly the ASCII space character.
    """
    return F.trim(column)


def parse_us_date(text: Column) -> Column:
    """Parse ``M/d/yyyy`` text to a date, or NULL when it is not a real calendar date.

    The shape is checked with one regular expression and rewritten to ISO
    ``yyyy-M-d``; Spark's string-to-date cast then validates the calendar
    (``2/29/2021`` and ``13/1/2022`` give NULL).  ``try_cast`` never raises, and
    the result does not depend on the session's date-parser policy.
    """
    iso = F.regexp_replace(text, US_DATE_PATTERN_GROUPS, "$3-$1-$2")
    return F.when(text.rlike(US_DATE_PATTERN), iso.try_cast("date"))


def malformed_us_date(text: Column) -> Column:
    """True for a non-NULL text that :func:`parse_us_date` cannot read."""
    return text.isNotNull() & parse_us_date(text).isNull()


def leading_or_trailing_whitespace(column: Column) -> Column:
    """True when the first or last character is Unicode white space."""
    return column.rlike(r"(?U)^\s|\s$")
