"""Expressions for disk keys and for the composite ids and numeric serials used by other systems.

Always use the three key columns as the join key: neither derived id uniquely identifies every disk.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from platterwatch.schema import DISK


def has_complete_key() -> Column:
    """Check that manufacturer, model and serial number are all non-null."""
    return F.expr(" and ".join(f"{name} is not null" for name in DISK))


def parse_unsigned_int(text: Column, max_digits: int = 18) -> Column:
    """Parse a string of 1 to ``max_digits`` ASCII digits as a bigint; otherwise return null."""
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def _split_token(text: Column, position: int) -> Column:
    return F.split_part(text, F.lit("_"), F.lit(position))


def numeric_serial() -> Column:
    """Extract the number after the serial's first underscore (7 for ``disk_007``), or null."""
    return parse_unsigned_int(_split_token(F.col("serial_number"), 2))


def compose_disk_id() -> Column:
    """Concatenate a complete disk key into a composite id such as ``A_1_disk_007``."""
    return F.concat_ws(
        "_", "manufacturer", F.col("model").cast("string"), "serial_number"
    )


def split_disk_id(disk_id: Column) -> tuple[Column, Column, Column]:
    """Split a composite id into manufacturer, model (as a string) and ``disk_<n>`` serial."""
    return (
        _split_token(disk_id, 1),
        _split_token(disk_id, 2),
        F.concat(F.lit("disk_"), _split_token(disk_id, -1)),
    )
