"""Season, weekday and holiday features derived from the date alone.

Holiday dates are inlined into the expressions as literals, which avoids a join.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def _first_matching_holiday(
    date_col: str, operator: str, holidays: Iterable[date]
) -> Column:
    """Return the first holiday for which ``<date_col> <operator> <holiday>`` is true, or null."""
    branches = [
        f"when {date_col} {operator} date'{day}' then date'{day}'" for day in holidays
    ]
    return F.expr(
        f"case {' '.join(branches)} end" if branches else "cast(null as date)"
    )


def days_to_next_holiday(holidays: Iterable[date], date_col: str = "dt") -> Column:
    """Return the days until the nearest strictly later holiday, or null if there is none."""
    return F.datediff(
        _first_matching_holiday(date_col, "<", sorted(holidays)), date_col
    )


def days_to_last_holiday(holidays: Iterable[date], date_col: str = "dt") -> Column:
    """Return the days since the nearest strictly earlier holiday, or null if there is none."""
    return F.datediff(
        date_col, _first_matching_holiday(date_col, ">", sorted(holidays, reverse=True))
    )


def is_holiday(holidays: Iterable[date], date_col: str = "dt") -> Column:
    """Return 1 if the date is a holiday, otherwise 0."""
    return F.col(date_col).isin(list(holidays)).cast("int")


def holiday_position(days_since_last: Column, days_until_next: Column) -> Column:
    """Return the elapsed fraction (0 to 1) of the interval between two holidays."""
    return F.try_divide(days_since_last, days_since_last + days_until_next)


def month_cosine(date_col: str = "dt") -> Column:
    """Return the cyclical cosine encoding of the month: 1 in December, -1 in June."""
    return F.cos(F.month(date_col) * F.pi() / 6)
