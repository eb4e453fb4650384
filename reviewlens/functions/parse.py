"""Lenient readers for raw text fields.

Each returns a typed column, or NULL where the text is not of the expected
form. They are plain Spark expressions, so they run inside whole-stage code
generation; the patterns are Java regular expressions anchored at both ends.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole number, surrounding white space allowed: ' 4 ', '+4', '-1'.
WHOLE_NUMBER_PATTERN = r"(?s)^\s*([+-]?[0-9]+)\s*\z"
# Plain decimal text, surrounding white space allowed: '1', '1.0', '.5', '18.99'.
DECIMAL_PATTERN = r"(?s)^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*\z"
# 'YYYY', 'YYYY-MM' or 'YYYY-MM-DD', optionally followed by a space or 'T'
# and a time of day, which is ignored.
DATE_PATTERN = r"(?s)^([0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2}))?)?(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?(?:Z|[+-][0-9]{2}:?[0-9]{2})?)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c) -> Column:
    """Text read as a 32-bit integer; NULL if not a whole number or out of range.

    The pattern admits only a signed digit string with surrounding white
    space, which Spark's cast trims, so one match and one cast suffice.
    """
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), c.try_cast("int"))


def decimal_number(c) -> Column:
    """Decimal text read as a double; NULL for anything else ('true', '$18', 'N/A')."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast("double"))


def calendar_date(c) -> Column:
    """Review day from 'YYYY-MM-DD', 'YYYY-MM' or 'YYYY' text; NULL if impossible.

    Once the pattern matches, the parts sit at fixed positions: a month
    follows when the fifth character is '-', a day when the eighth is too.
    """
    c = _col(c)
    has_month = F.substring(c, 5, 1) == "-"
    has_day = has_month & (F.substring(c, 8, 1) == "-")
    iso = F.concat_ws(
        "-",
        F.substring(c, 1, 4),
        F.when(has_month, F.substring(c, 6, 2)).otherwise(F.lit("01")),
        F.when(has_day, F.substring(c, 9, 2)).otherwise(F.lit("01")),
    )
    return F.when(c.rlike(DATE_PATTERN), iso.try_cast("date"))
