"""Expressions over SMART attribute columns.

These are applied to dozens of columns at once, so each is parsed from a single SQL string to avoid
the Py4J round trips of building it with the Column API.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from platterwatch.functions.columns import quoted
from platterwatch.schema import ATTRIBUTES


def finite_columns(columns: Sequence[str]) -> list[Column]:
    """Cast the columns to double, replacing infinities and NaN (which Spark sorts last) with null."""
    return [
        F.expr(f"if(abs({name}) < double('inf'), double({name}), null) as {name}")
        for name in map(quoted, columns)
    ]


def log_scaled(name: str) -> Column:
    """Apply ln(1 + x) to a raw counter (null for x <= -1). Normalized values are unchanged."""
    return F.expr(f"log1p({name})" if "raw" in name else name)


def fingerprint(columns: Sequence[str] = ATTRIBUTES) -> Column:
    """Compute a 64-bit hash of finite-or-null columns for detecting duplicate rows.

    xxhash64 skips nulls, so they are replaced with NaN to distinguish (null, 1) from (1, null).
    The collision probability for two distinct rows is 2^-64.
    """
    hash_inputs = ", ".join(f"coalesce({name}, double('nan'))" for name in columns)
    return F.expr(f"xxhash64({hash_inputs})")


def count_positive(columns: Sequence[str]) -> Column:
    """Count the finite-or-null columns that are greater than zero. Never returns null."""
    return F.expr(" + ".join(f"if({name} > 0, 1, 0)" for name in columns))


def raw_to_normalized_ratios(columns: Sequence[str] = ATTRIBUTES) -> dict[str, Column]:
    """Build ``smart_<n>_ratio`` (raw / normalized) for each attribute that has both columns."""
    smart_ids = sorted(
        int(name.removeprefix("smart_").removesuffix("raw"))
        for name in columns
        if name.endswith("raw") and name.replace("raw", "_normalized") in columns
    )
    return {
        f"smart_{n}_ratio": F.try_divide(f"smart_{n}raw", f"smart_{n}_normalized")
        for n in smart_ids
    }


def to_feature_array(columns: Sequence[str], fill_value: float | None = None) -> Column:
    """Assemble the columns into an array of doubles, filling nulls if ``fill_value`` is given."""
    values = [f"double({name})" for name in columns]
    if fill_value is not None:
        values = [f"coalesce({value}, double('{fill_value!r}'))" for value in values]
    return F.expr(f"array({', '.join(values)})")
