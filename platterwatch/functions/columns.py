"""Helpers for writing column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def with_optimizer_barrier(expr: Column) -> Column:
    """Wrap an expression in a single-row generator so that it is evaluated once per row.

    Predicate pushdown inlines a column's expression into every downstream filter on it. For parsing
    expressions, this repeats the work and pushes the generated code past the JVM's compilation
    size limit.
    """
    return F.explode(F.array(expr))
