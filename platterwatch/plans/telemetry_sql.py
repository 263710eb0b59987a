"""DuckDB SQL reference queries for `telemetry`."""

from platterwatch.plans import common_sql as sql
from platterwatch.plans.common_sql import (
    ALL_ROWS,
    DAILY_ROWS,
    DISK_KEY,
    MONTHLY_ROWS,
    PARSED_DT,
    SCORING_DAYS,
    ATTRIBUTE_COLUMNS,
    each,
    readings,
)
from platterwatch.schema import LIFETIME_COUNTERS

CLEAN_TELEMETRY_HISTORY = f"""
    SELECT {DISK_KEY}, dt, {ATTRIBUTE_COLUMNS}, count(*) AS copies FROM {ALL_ROWS} GROUP BY {DISK_KEY}, dt, {ATTRIBUTE_COLUMNS}
    QUALIFY count(*) OVER (PARTITION BY {DISK_KEY}, dt) = 1"""

CONFLICTING_DISK_DAYS = f"""
    SELECT {DISK_KEY}, dt, count(*) AS row_count, count(DISTINCT [{ATTRIBUTE_COLUMNS}]) AS versions,
           {each("(count(DISTINCT [{0}]) > 1)::INT", between=" + ")} AS differing_attributes,
           count(DISTINCT period) + count(DISTINCT file_day) AS files
    FROM {ALL_ROWS} GROUP BY {DISK_KEY}, dt HAVING versions > 1"""

DISTINCT_DAILY_ROWS = f"""
    SELECT * EXCLUDE (file_day), count(*) AS copies, min(file_day) AS first_file_day
    FROM (SELECT {DISK_KEY}, dt, file_day,
                 CASE WHEN NOT isnan(COLUMNS('^smart.*')) THEN COLUMNS('^smart.*') END AS "\\0"
          FROM smart_daily)
    GROUP BY ALL"""

REPORTING_GAPS = f"""
    WITH days AS (SELECT 'monthly' AS source, {DISK_KEY}, dt FROM {readings(MONTHLY_ROWS)}
                  UNION ALL SELECT 'daily', {DISK_KEY}, dt FROM {readings(DAILY_ROWS)})
    SELECT source, {DISK_KEY}, dt + 1 AS gap_start, resumed - 1 AS gap_end,
           (resumed - dt - 1)::INT AS gap_days
    FROM (SELECT *, lead(dt) OVER (PARTITION BY source, {DISK_KEY} ORDER BY dt) AS resumed FROM days)
    WHERE resumed - dt > 1"""

COUNTER_RESETS = f"""
    SELECT {DISK_KEY}, dt, attribute,
           lag(x) OVER (PARTITION BY {DISK_KEY}, attribute ORDER BY dt) AS previous_value, x AS "value"
    FROM {readings(ALL_ROWS)} UNPIVOT (x FOR attribute IN ({each("{0}", LIFETIME_COUNTERS)}))
    WHERE x >= 0 QUALIFY x < previous_value"""

SCORING_CALENDAR_FILES = f"""
    SELECT *, row_count > 0 AS file_found,
           sum(row_count) OVER (PARTITION BY scoring_day) = 0 AS day_skipped
    FROM (SELECT scoring_day, days_back, strftime(scoring_day - days_back, '%Y%m%d') AS stamp,
                 (SELECT count(*) FROM smart_daily WHERE file_day = scoring_day - days_back)
                     AS row_count
          FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS days_back FROM {SCORING_DAYS}))"""

EXPORT_SORTED_TELEMETRY = f"""
    SELECT row_number() OVER (ORDER BY model NULLS LAST, serial_number NULLS LAST,
                                       dt NULLS LAST, manufacturer NULLS LAST) AS row_no, *
    FROM (SELECT {DISK_KEY}, {PARSED_DT} AS dt FROM smart_daily)"""

NON_FUTURE_ROWS = f"""(
    FROM {sql.HISTORY_ROWS} WHERE year(dt) * 100 + month(dt) <= period OR dt <= file_day)"""

_QUOTED_ATTRIBUTE_NAMES = sql.each("'{0}'")

DISK_HEALTH_RECORDS = f"""
    WITH present AS (
        SELECT *, lag(value) OVER (PARTITION BY {DISK_KEY}, attribute ORDER BY dt) AS previous
        FROM (SELECT {DISK_KEY}, dt, unnest([{_QUOTED_ATTRIBUTE_NAMES}]) AS attribute, unnest([{sql.ATTRIBUTE_COLUMNS}]) AS value
              FROM {sql.readings(NON_FUTURE_ROWS)})
        WHERE value IS NOT NULL),
    slopes AS (
        SELECT {DISK_KEY}, dt, unnest([{_QUOTED_ATTRIBUTE_NAMES}]) AS attribute, unnest([{sql.SLOPE_COLUMNS}]) AS slope
        FROM {sql.with_slopes(NON_FUTURE_ROWS)})
    SELECT {DISK_KEY}, attribute, count(*) AS present_days, max(dt) AS last_dt,
           arg_max(value, dt) AS last_value, max(dt - dt_first)::INT AS days,
           max(dt) FILTER (value <> previous) AS changed_on, max(slope) AS peak_slope
    FROM present JOIN slopes USING ({DISK_KEY}, dt, attribute) LEFT JOIN {sql.FIRST_USE} USING ({DISK_KEY})
    GROUP BY {DISK_KEY}, attribute"""
