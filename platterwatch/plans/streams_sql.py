"""DuckDB SQL reference queries for the final output of `streams`."""

from platterwatch.plans import common_sql as sql
from platterwatch.plans.common_sql import KEY_NOT_NULL, DAILY_ROWS, DISK_KEY, each
from platterwatch.plans.scoring_sql import ALERTS_FROM_CSV, VOTED_ALERTS
from platterwatch.plans.site_files_sql import VALIDATED_LINES, DAILY_FILES

STREAM_CSV_INGEST = f"""
    SELECT split_part(file_path, '/', 1) AS site, file_day,
           count(line_no) - count(reason) AS accepted_rows, count(reason) AS rejected_lines,
           count(DISTINCT ({DISK_KEY})) FILTER (line_no IS NOT NULL AND reason IS NULL) AS disks
    FROM {DAILY_FILES} LEFT JOIN {VALIDATED_LINES} USING (file_path) GROUP BY file_path, file_day"""

STREAM_HISTORY_MERGE = f"""
    SELECT {DISK_KEY}, dt, {each("CASE WHEN count(*) = 1 THEN any_value({0}) END AS {0}")},
           sum(copies)::BIGINT AS deliveries, min(first_file) AS first_file_day,
           max(last_file) AS last_file_day, count(*) > 1 AS conflicting
    FROM (SELECT {DISK_KEY}, dt, {sql.ATTRIBUTE_COLUMNS}, count(*) AS copies,
                 min(file_day) AS first_file, max(file_day) AS last_file
          FROM {DAILY_ROWS} GROUP BY ALL)
    GROUP BY {DISK_KEY}, dt"""

STREAM_REGISTRY_UPDATES = f"""
    SELECT {DISK_KEY}, dt AS dt_first, file_day AS added_on
    FROM {DAILY_ROWS} ANTI JOIN first_use USING ({DISK_KEY})
    QUALIFY row_number() OVER (PARTITION BY {DISK_KEY} ORDER BY file_day, dt) = 1"""

_BATCH_PER_FILE = sql.scoring_batches_sql(
    "(SELECT DISTINCT file_day AS scoring_day FROM smart_daily)"
)

STREAM_SLOPES = f"""
    SELECT {DISK_KEY}, dt, {sql.SLOPE_COLUMNS}
    FROM {sql.with_slopes(_BATCH_PER_FILE, f"scoring_day, {DISK_KEY}")} WHERE dt = scoring_day"""

STREAM_DELIVERY_COUNTS = f"""
    SELECT file_day, count(*) AS row_count, count(*) FILTER (NOT keyed) AS bad_key_rows,
           count(*) FILTER (keyed AND delay IS NULL) AS bad_date_rows,
           count(*) FILTER (keyed AND delay < 0) AS early_rows,
           count(*) FILTER (keyed AND delay = 0) AS on_time_rows,
           count(*) FILTER (keyed AND delay BETWEEN 1 AND 3) AS late_rows,
           count(*) FILTER (keyed AND delay > 3) AS too_late_rows
    FROM (SELECT file_day, {KEY_NOT_NULL} AS keyed, file_day - {sql.PARSED_DT} AS delay FROM smart_daily)
    GROUP BY file_day"""

STREAM_LOOKBACK_WINDOWS = f"""
    WITH disks AS (
        SELECT dt + ahead AS window_end, {DISK_KEY}, count(DISTINCT dt) AS days
        FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS ahead FROM {DAILY_ROWS})
        WHERE file_day - dt BETWEEN 0 AND 4 GROUP BY ALL)
    SELECT window_end, manufacturer, model, sum(days)::BIGINT AS disk_days, count(*) AS disks,
           count(*) FILTER (days = 5) AS complete_disks
    FROM disks GROUP BY window_end, manufacturer, model"""

STREAM_FAULT_LABELS = f"""
    SELECT {DISK_KEY}, dt, fault_time, tag, (fault_time - dt)::INT AS days_to_fault
    FROM {sql.DISK_DAYS} JOIN {sql.FAULTS} USING ({DISK_KEY}) WHERE fault_time - dt BETWEEN 0 AND 30"""

STREAM_DAILY_ALERTS = f"SELECT * FROM {VOTED_ALERTS}"

STREAM_ALERT_DELIVERY = f"""
    SELECT run_no, manufacturer, model, {sql.SERIAL_NO} AS serial_number, dt
    FROM {VOTED_ALERTS}, (VALUES (1), (2)) runs(run_no)
    WHERE run_no = 2
       OR dt <= (SELECT max(file_day) FROM smart_daily WHERE file_day <= DATE '2018-09-10')"""

STREAM_CSV_ALERTS = f"SELECT * EXCLUDE (unique_disk_id) FROM ({ALERTS_FROM_CSV})"

STREAM_SILENT_DISKS = f"""
    WITH heard AS (
        SELECT {DISK_KEY}, file_day AS last_heard,
               lead(file_day) OVER (PARTITION BY {DISK_KEY} ORDER BY file_day) AS cleared_on
        FROM (SELECT DISTINCT {DISK_KEY}, file_day FROM smart_daily WHERE {KEY_NOT_NULL}))
    SELECT {DISK_KEY}, min(file_day) AS raised_on, last_heard, cleared_on
    FROM heard JOIN (SELECT DISTINCT file_day FROM smart_daily)
      ON file_day >= last_heard + 5 AND (cleared_on IS NULL OR file_day < cleared_on)
    GROUP BY ALL"""

STREAM_CSV_SILENT_DISKS = f"""
    WITH lines AS (FROM {VALIDATED_LINES} JOIN {DAILY_FILES} USING (file_path)),
    heard AS (
        SELECT {DISK_KEY}, site, file_day AS last_heard,
               lead(file_day) OVER (PARTITION BY {DISK_KEY}, site ORDER BY file_day) AS cleared_on
        FROM (SELECT DISTINCT {DISK_KEY}, site, file_day FROM lines
              WHERE reason IS NULL OR reason = 'date'))
    SELECT {DISK_KEY}, min(file_day) AS raised_on, last_heard, cleared_on, site
    FROM heard JOIN (SELECT DISTINCT site, file_day FROM lines) USING (site)
    WHERE file_day >= last_heard + 5 AND (cleared_on IS NULL OR file_day < cleared_on)
    GROUP BY ALL"""
