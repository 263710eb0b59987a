"""DuckDB reference SQL for the queries in `registry`."""

from platterwatch.plans import common_sql as sql
from platterwatch.plans.common_sql import DISK_KEY

UPDATE_REGISTRY_DAILY = f"SELECT * FROM {sql.REGISTRY}"

MERGE_REGISTRY_EDITS = f"""
    WITH sighted AS (
        SELECT {DISK_KEY}, scoring_day, min(dt) AS first_logged FROM {sql.scoring_batches_sql()}
        GROUP BY {DISK_KEY}, scoring_day
        QUALIFY row_number() OVER (PARTITION BY {DISK_KEY} ORDER BY scoring_day) = 1),
    listed AS (
        SELECT *, if(dt_first <= DATE '2018-05-31', DATE '2018-08-20', DATE '2018-09-10') AS entered
        FROM {sql.FIRST_USE})
    SELECT {DISK_KEY}, coalesce(listed.dt_first, first_logged) AS dt_first,
           if(entered <= scoring_day, NULL, scoring_day) AS added_on,
           if(entered <= scoring_day, NULL, first_logged) AS sighted_first,
           coalesce(listed.dt_first <> sighted_first, false) AS corrected
    FROM sighted FULL JOIN listed USING ({DISK_KEY})"""

EXPORT_REGISTRY_CSV = f"SELECT {DISK_KEY}, dt_first FROM {sql.REGISTRY}"

NEW_DISK_RUNNING_TOTAL = f"""
    SELECT scoring_day, count(*) FILTER (added_on = scoring_day) AS new_disks,
           count(added_on) AS total_new_disks
    FROM {sql.SCORING_DAYS} LEFT JOIN {sql.REGISTRY} ON added_on <= scoring_day
    GROUP BY scoring_day"""

BOOTSTRAP_REGISTRY = f"""
    SELECT {DISK_KEY}, CASE WHEN listed THEN known.dt_first ELSE first_logged END AS dt_first,
           first_logged, listed IS NULL AS inserted,
           coalesce(first_logged < known.dt_first, false) AS logged_before_first
    FROM (SELECT *, true AS listed FROM {sql.FIRST_USE}) known
    FULL JOIN (SELECT {DISK_KEY}, min(dt) AS first_logged FROM {sql.MONTHLY_ROWS} GROUP BY ALL)
    USING ({DISK_KEY})"""

REBUILD_LAST_SEEN = f"""
    WITH logged AS (
        SELECT {DISK_KEY}, max(dt) AS observed FROM {sql.ALL_ROWS} SEMI JOIN fault_log USING ({DISK_KEY})
        WHERE dt <= coalesce(file_day, last_day(make_date(period // 100, period % 100, 1)))
        GROUP BY ALL)
    SELECT {DISK_KEY}, greatest(kept.dt_last, observed) AS dt_last,
           CASE WHEN listed IS NULL THEN 'insert'
                WHEN observed IS NULL OR observed <= kept.dt_last THEN 'keep'
                ELSE 'update' END AS change
    FROM (SELECT *, true AS listed FROM {sql.LAST_SEEN}) kept FULL JOIN logged USING ({DISK_KEY})"""

DISK_ID_ROUND_TRIP = f"""
    WITH disks AS (
        SELECT *, manufacturer || '_' || model || '_' || serial_number AS unique_disk_id,
               string_split(unique_disk_id, '_') AS tokens
        FROM (SELECT {DISK_KEY} FROM smart_monthly UNION SELECT {DISK_KEY} FROM smart_daily
              UNION SELECT {DISK_KEY} FROM first_use)
        WHERE {sql.KEY_NOT_NULL})
    SELECT {DISK_KEY}, unique_disk_id, tokens[1] AS split_manufacturer, tokens[2] AS split_model,
           'disk_' || tokens[-1] AS split_serial,
           split_manufacturer = manufacturer AND split_model = model::VARCHAR
               AND split_serial = serial_number AS round_trips,
           {sql.SERIAL_NO} AS serial_no
    FROM disks"""
