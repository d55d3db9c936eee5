"""Parsing of raw snapshot fields.

Dates are strict and day-first: ``d/M/yyyy`` with a real calendar day, so
``3/1/2024`` and ``03/01/2024`` are both 3 January while ISO text, impossible
days and padded text are invalid.  Numbers are lenient: a JSON number or a
decimal literal with optional outer white space is a value, anything else
(``NaN``, ``n/d``, decimal commas, type suffixes) is not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first date text: 1-2 digit day, 1-2 digit month, 4-digit year.
DAY_FIRST_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# Decimal literal with optional sign, fraction and exponent, allowing outer
# white space: 5, -5.25, .5, 5., 1e-3.
DECIMAL_LITERAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

OK, MISSING, INVALID = "ok", "missing", "invalid"


def parse_day_first_date(text: Column) -> Column:
    """The date named by day-first text, null unless it is a valid date."""
    return F.when(text.rlike(DAY_FIRST_DATE), F.try_to_date(text, "d/M/yyyy"))


def date_status(text: Column) -> Column:
    """``missing`` for null or empty text, ``ok`` for a valid date, else ``invalid``."""
    return (
        F.when(text.isNull() | (text == ""), F.lit(MISSING))
        .when(parse_day_first_date(text).isNotNull(), F.lit(OK))
        .otherwise(F.lit(INVALID))
    )


def parse_value(text: Column, is_number: Column, number: Column | None = None) -> Column:
    """The double named by a JSON number (``number`` when given) or decimal text, else null."""
    as_text = F.when(text.rlike(DECIMAL_LITERAL), F.trim(text, F.lit(" \t\n\r\f")).try_cast("double"))
    if number is None:
        return F.when(is_number, text.try_cast("double")).otherwise(as_text)
    return F.when(is_number, number).otherwise(as_text)


def value_status(text: Column, is_number: Column) -> Column:
    """``missing`` for null or empty, ``ok`` for a number or decimal text, else ``invalid``."""
    return (
        F.when(text.isNull() | ((text == "") & ~is_number), F.lit(MISSING))
        .when(is_number | text.rlike(DECIMAL_LITERAL), F.lit(OK))
        .otherwise(F.lit(INVALID))
    )
