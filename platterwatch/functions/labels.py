"""Training label expressions, derived from a row's ``dt`` and its disk's ``fault_time``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from platterwatch.settings import HORIZON_DAYS


def days_to_fault() -> Column:
    """Return the days until the fault: negative after the fault, null if the disk has none."""
    return F.datediff("fault_time", "dt")


def failure_label(horizon_days: int = HORIZON_DAYS) -> Column:
    """Return 1 if the fault is 0 to ``horizon_days`` days ahead, otherwise 0."""
    return F.when(days_to_fault().between(0, horizon_days), 1).otherwise(0)


def is_after_fault() -> Column:
    """Check whether the row was logged after the fault. False (not null) if the disk has none."""
    return F.coalesce(F.col("dt") > F.col("fault_time"), F.lit(False))
