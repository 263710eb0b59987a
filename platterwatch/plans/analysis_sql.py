"""DuckDB SQL reference implementations of the exact (non-approximate) queries in `analysis`."""

from platterwatch.plans import common_sql as sql
from platterwatch.plans.common_sql import DISK_KEY, FAULTS, ATTRIBUTE_COLUMNS, readings
from platterwatch.schema import ATTRIBUTES

_DISK_DAYS_UNTIL_FAULT = f"""(
    FROM {sql.DISK_DAYS} LEFT JOIN {FAULTS} USING ({DISK_KEY}) WHERE {sql.NOT_AFTER_FAULT})"""

PRUNE_CONSTANT_COLUMNS = """
    SELECT column_name, count(x) AS present_rows, min(x) AS min_value, max(x) AS max_value,
           count(DISTINCT x) > 1 AS kept
    FROM (SELECT column_name, CASE WHEN isfinite(raw) THEN raw END AS x
          FROM (FROM (SELECT 1) LEFT JOIN smart_monthly ON true)
               UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS('smart'))))
    GROUP BY column_name"""


def _drift_sql(source_sql: str, baseline: int, periods: list[int]) -> str:
    """Build the Kolmogorov-Smirnov drift subquery.

    ``source_sql`` must select the attributes and a ``logged_in`` period column.
    """
    return f"""(
        WITH cells AS (
            SELECT logged_in, attribute, x FROM ({source_sql}) UNPIVOT (x FOR attribute IN ({ATTRIBUTE_COLUMNS}))),
        wanted AS (
            SELECT *, unnest({ATTRIBUTES}) AS attribute FROM (SELECT unnest({periods}) AS period)),
        shares AS (
            SELECT period, attribute, logged_in,
                   count(*) FILTER (logged_in = period) OVER upto
                       / nullif(count(*) FILTER (logged_in = period) OVER whole, 0) AS own,
                   count(*) FILTER (logged_in = {baseline}) OVER upto
                       / nullif(count(*) FILTER (logged_in = {baseline}) OVER whole, 0) AS usual
            FROM wanted LEFT JOIN cells USING (attribute)
            WINDOW whole AS (PARTITION BY period, attribute),
                   upto AS (PARTITION BY period, attribute ORDER BY x))
        SELECT period, attribute, count(*) FILTER (logged_in = period) AS value_count,
               count(*) FILTER (logged_in = {baseline}) AS baseline_count,
               max(abs(own - usual)) AS ks_distance
        FROM shares GROUP BY period, attribute)"""


_READINGS_BY_MONTH = f"SELECT strftime(dt, '%Y%m')::INT AS logged_in, * FROM {readings(sql.MONTHLY_ROWS)}"

ATTRIBUTE_DRIFT_BY_MONTH = f"""
    SELECT * RENAME (baseline_count AS july_value_count)
    FROM {_drift_sql(_READINGS_BY_MONTH, 201807, [201803, 201804, 201805, 201806])}"""

_READINGS_BY_WEEK = f"""
    SELECT 0 AS logged_in, {ATTRIBUTE_COLUMNS} FROM {readings(sql.staged_rows_sql("201806, 201807"))}
    UNION ALL
    SELECT (dt - DATE '2018-08-20') // 7 + 1, {ATTRIBUTE_COLUMNS}
    FROM {readings(sql.DAILY_ROWS)} JOIN {sql.SCORING_DAYS} ON dt = scoring_day"""

SCORING_DRIFT_BY_WEEK = f"""
    SELECT * RENAME (period AS week_no, baseline_count AS training_value_count)
    FROM {_drift_sql(_READINGS_BY_WEEK, 0, [1, 2, 3, 4, 5, 6])}"""

FEATURE_LABEL_CORRELATION = f"""
    SELECT window_no, feature, count(x) AS present_rows, count(*) - count(x) AS missing_rows,
           avg(x) FILTER (label = 1) AS mean_positive, avg(x) FILTER (label = 0) AS mean_negative,
           CASE WHEN max(x) - min(x) >= 1e-9 AND count(DISTINCT label) FILTER (x IS NOT NULL) = 2
                THEN corr(x, label) END AS correlation
    FROM {sql.TRAINING_ROWS} UNPIVOT INCLUDE NULLS (x FOR feature IN ({sql.INPUT_COLUMNS}))
    GROUP BY window_no, feature"""

PRE_FAILURE_PROFILE = f"""
    SELECT days_to_fault, attribute, count(*) AS disks, avg(x) AS mean_value,
           count(*) FILTER (x > 0) / count(*) AS positive_share
    FROM (SELECT (fault_time - dt)::INT AS days_to_fault, {sql.LOG_SCALED}
          FROM {readings(sql.ALL_ROWS)} JOIN {FAULTS} USING ({DISK_KEY}))
         UNPIVOT (x FOR attribute IN ({ATTRIBUTE_COLUMNS}))
    WHERE days_to_fault BETWEEN 0 AND 60 GROUP BY days_to_fault, attribute"""

FLEET_GROWTH_BY_MONTH = f"""
    WITH disks AS (
        SELECT coalesce(period, strftime(file_day, '%Y%m')::INT) AS period, {DISK_KEY},
               count(DISTINCT dt) AS days
        FROM {sql.ALL_ROWS} GROUP BY ALL),
    spans AS (SELECT {DISK_KEY}, min(period) AS came, max(period) AS went FROM disks GROUP BY ALL)
    SELECT period, manufacturer, model, count(*) AS disks, sum(days)::BIGINT AS disk_days,
           count(*) FILTER (period = came) AS new_disks,
           count(*) FILTER (period = went) AS leaving_disks,
           count(*) / sum(count(*)) OVER (PARTITION BY period) AS fleet_share
    FROM disks JOIN spans USING ({DISK_KEY}) GROUP BY period, manufacturer, model"""

FAILURE_RATE_BY_AGE = f"""
    SELECT manufacturer, model,
           CASE WHEN dt >= dt_first THEN (dt - dt_first) // 180 ELSE -1 END::INT AS age_band,
           count(*) AS disk_days, count(DISTINCT serial_number) AS disks,
           sum({sql.LABEL})::BIGINT AS positive_days,
           count(*) FILTER (dt = fault_time) AS fault_days,
           365 * count(*) FILTER (dt = fault_time) / count(*) AS annual_failure_rate
    FROM {_DISK_DAYS_UNTIL_FAULT} LEFT JOIN {sql.FIRST_USE} USING ({DISK_KEY}) GROUP BY ALL"""

FAULT_RATE_BY_HOLIDAY_DISTANCE = f"""
    SELECT side, distance_days, count(*) AS disk_days, count(*) FILTER (failed) AS fault_days,
           count(*) FILTER (failed) / count(*) AS fault_rate
    FROM (SELECT dt = fault_time AS failed,
                 {sql.DAYS_TO_NEXT_HOLIDAY} AS "next", {sql.DAYS_TO_LAST_HOLIDAY} AS "last"
          FROM {_DISK_DAYS_UNTIL_FAULT}) UNPIVOT (distance_days FOR side IN ("next", "last"))
    GROUP BY side, distance_days"""

QUARTERLY_RELIABILITY_REPORT = f"""
    SELECT grouping(manufacturer, model, quarter_start, vintage)::INT AS total_level,
           manufacturer, model, quarter_start, vintage, count(*) AS disk_days,
           count(DISTINCT disk) AS disks, count(*) FILTER (dt = fault_time) AS failures,
           365 * failures / disk_days AS annual_failure_rate
    FROM (SELECT *, ({DISK_KEY}) AS disk, date_trunc('quarter', dt)::DATE AS quarter_start,
                 year(dt_first)::INT AS vintage
          FROM {sql.HISTORY_DAYS} LEFT JOIN {FAULTS} USING ({DISK_KEY})
          LEFT JOIN {sql.FIRST_USE} USING ({DISK_KEY}) WHERE {sql.NOT_AFTER_FAULT})
    GROUP BY ROLLUP (manufacturer, model), CUBE (quarter_start, vintage) HAVING count(*) > 0"""
