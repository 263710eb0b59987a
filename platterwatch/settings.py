"""Default parameters for labelling, training and scoring. The jobs take them as arguments."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of calendar days. Empty if ``last`` precedes ``first``."""

    first: date
    last: date

    @classmethod
    def spanning(cls, days: Sequence[date]) -> "DayRange":
        """Return the range from the min to the max of ``days``, or an empty range in 1900 if none."""
        return cls(
            min(days, default=date(1900, 1, 2)), max(days, default=date(1900, 1, 1))
        )

    @classmethod
    def of_month(cls, period: int) -> "DayRange":
        """Return the range covering a yyyyMM period."""
        month_start = date(*divmod(period, 100), 1)
        return cls(
            month_start, (month_start + timedelta(31)).replace(day=1) - timedelta(1)
        )

    def __len__(self) -> int:
        return max(0, (self.last - self.first).days + 1)

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(offset) for offset in range(len(self)))

    def reaching_back(self, num_days: int) -> "DayRange":
        """Return the range with its start moved ``num_days`` earlier."""
        return DayRange(
            date.fromordinal(max(1, self.first.toordinal() - num_days)), self.last
        )

    def until(self, end_date: date) -> "DayRange":
        """Return the part of the range up to and including ``end_date``."""
        return DayRange(self.first, min(self.last, end_date))

    def with_lookback(self) -> "DayRange":
        """Return the file dates needed to score these days, including the lookback window."""
        return self.reaching_back(LOOKBACK_DAYS)

    def holds(self, column: str) -> Column:
        """Return a predicate that is true when the date in ``column`` is within the range."""
        return F.col(column).between(self.first, self.last)

    def to_frame(self, spark: SparkSession, column: str) -> DataFrame:
        """Build a date spine with one row per day, so reports can include days without data."""
        date_col = F.date_add(F.lit(self.first), F.col("id").cast("int"))
        return spark.range(0, len(self), numPartitions=1).select(date_col.alias(column))


# Maps each training window number to its yyyyMM periods.
Windows = Mapping[int, Sequence[int]]


def get_required_periods(windows: Windows) -> list[int]:
    """Return the sorted, distinct periods used by the training windows."""
    return sorted({period for periods in windows.values() for period in periods})


# A disk-day is labelled positive when the disk fails within this many days (both ends inclusive).
HORIZON_DAYS = 30

# Lags, in calendar days, used to compute slopes.
SLOPE_LAGS = (1, 2, 3)

# Each scoring day reads its own daily file plus those of this many preceding days.
LOOKBACK_DAYS = 4

TRAINING_WINDOWS: Windows = {0: (201805, 201806), 1: (201806, 201807)}
TRAINING_PERIODS = get_required_periods(TRAINING_WINDOWS)
SCORING_DAYS = DayRange(date(2018, 8, 20), date(2018, 9, 30))

# Minimum probability for an ensemble member to predict failure, unless saved with its own threshold.
DETECTION_THRESHOLD = 0.0077

# The holiday calendar for fleets that do not supply one.
DEFAULT_HOLIDAYS = tuple(date.fromisoformat(day) for day in """
        2017-07-01 2017-09-01 2017-10-01 2017-10-08 2017-11-01 2017-12-30
        2018-01-01 2018-02-15 2018-02-21 2018-03-02 2018-04-05 2018-04-07
        2018-04-29 2018-05-01 2018-06-16 2018-06-18 2018-07-01 2018-08-01
        2018-09-01 2018-09-22 2018-09-24 2018-10-01 2018-10-07
    """.split())
