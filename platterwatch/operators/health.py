"""Disk health summaries: each disk's full history aggregated to one row per attribute."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterwatch.operators.trends import with_slopes_prepartitioned
from platterwatch.schema import ATTRIBUTES, SERIAL_FIRST_KEY, append_site_column


def summarize_disk_attributes(
    readings: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per disk, ``within`` group and ``attribute`` that has any non-null value.

    Each row has ``present_days``, ``last_dt``, the untransformed ``last_value``, ``peak_slope`` and
    ``changed_on``: the last date the value differed from the previous non-null one, however old.

    All attributes share one sort and one aggregation, and are exploded only after each disk is
    reduced to one row. Readings already partitioned by disk or by ``within`` are not shuffled.
    """
    keys = [*append_site_column(readings, SERIAL_FIRST_KEY), *within]
    over_clause = f"over (partition by {', '.join(keys)} order by dt)"
    change_exprs = [
        f"{name} != lag({name}) ignore nulls {over_clause} as {name}"
        for name in ATTRIBUTES
    ]
    flagged_df = readings.selectExpr(
        "*",
        f"struct({', '.join(ATTRIBUTES)}) as raw",
        f"struct({', '.join(change_exprs)}) as changed",
    )

    def build_summary_expr(name: str) -> str:
        dt_if_present = f"if(raw.{name} is null, null, dt)"
        return f"""struct(
            '{name}' as attribute,
            count(raw.{name}) as present_days,
            max({dt_if_present}) as last_dt,
            max_by(raw.{name}, {dt_if_present}) as last_value,
            max(if(changed.{name}, dt, null)) as changed_on,
            max({name}_slope) as peak_slope)"""

    return (
        with_slopes_prepartitioned(flagged_df, within)
        .groupBy(keys)
        .agg(
            F.expr(
                f"array({', '.join(map(build_summary_expr, ATTRIBUTES))}) as records"
            )
        )
        .select(*keys, F.inline("records"))
        .filter("present_days > 0")
    )
