"""Date parsers that return null for invalid input, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_from_number(column: str) -> Column:
    """Convert an eight-digit yyyyMMdd integer to a date.

    Uses arithmetic to avoid a per-row formatter call on the largest tables. The day is added as an
    offset from the first of the month, so an invalid day is detected when it rolls over into
    another month.
    """
    month = f"int({column} div 100 % 100)"
    month_start = f"make_date(int({column} div 10000 % 10000), least(greatest({month}, 1), 12), 1)"
    parsed_date = f"date_add({month_start}, int({column} % 100) - 1)"
    has_eight_digits = f"{column} >= 10000000 and {column} <= 99999999"
    return F.expr(
        f"if({has_eight_digits} and month({parsed_date}) = {month}, {parsed_date}, null)"
    )


def date_from_digits(text: Column) -> Column:
    """Parse a yyyyMMdd string of eight ASCII digits as a date."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def date_from_dashed(text: Column) -> Column:
    """Parse a manually entered date such as ``2018-7-1``, ignoring any text after a space."""
    date_str = F.regexp_extract(
        text, r"\A((?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?: |\z)", 1
    )
    return date_str.try_cast("date")


def to_year_month(column: str) -> Column:
    """Convert a date to a yyyyMM integer."""
    return F.year(column) * 100 + F.month(column)
