"""DuckDB reference SQL for the queries in `labels`."""

from platterwatch.plans import common_sql as sql
from platterwatch.plans.common_sql import (
    KEY_NOT_NULL,
    DISK_KEY,
    FAULTS,
    LABEL,
    NOT_AFTER_FAULT,
    staged_rows_sql,
)
from platterwatch.plans.site_files_sql import READ_MONTHLY_CSV, READ_SIDE_CSV

_EARLIER_FAULTS = "(FROM fault_log WHERE fault_time <= DATE '2018-06-30')"

FIRST_FAULT_PER_DISK = f"""
    SELECT * FROM {FAULTS}
    JOIN (SELECT {DISK_KEY}, count(*) AS reports, min(fault_time) AS earliest_fault
          FROM fault_log GROUP BY ALL) USING ({DISK_KEY})"""

CONCAT_FAULT_TAGS = """
    SELECT serial_number, model, fault_time AS fault_time_1,
           string_agg(tag::VARCHAR, '|' ORDER BY seq) AS tag
    FROM fault_log WHERE serial_number IS NOT NULL AND model IS NOT NULL AND fault_time IS NOT NULL
    GROUP BY serial_number, model, fault_time"""

ATTACH_FAULT_TAGS = f"""
    SELECT period, {DISK_KEY}, dt, label, fault_time_1, tag
    FROM {staged_rows_sql()} LEFT JOIN ({CONCAT_FAULT_TAGS}) USING (serial_number, model)"""

STAGE_TRAINING_MONTHS = f"SELECT * FROM {staged_rows_sql()}"

STAGE_MONTHS_FROM_CSV = f"""
    WITH listed AS ({READ_SIDE_CSV}),
    faults AS (
        SELECT site, {DISK_KEY}, listed_date AS fault_time FROM listed WHERE kind = 'fault_log'
        QUALIFY row_number() OVER (PARTITION BY site, {DISK_KEY} ORDER BY line_no) = 1),
    seen AS (
        SELECT site, {DISK_KEY}, max(listed_date) AS dt_last FROM listed WHERE kind = 'last_seen'
        GROUP BY ALL)
    SELECT logs.*, fault_time, {LABEL} AS label, dt_last
    FROM ({READ_MONTHLY_CSV}) logs
    LEFT JOIN faults USING (site, {DISK_KEY}) LEFT JOIN seen USING (site, {DISK_KEY})
    WHERE {NOT_AFTER_FAULT}"""

STAGE_MONTHS_RESUME = f"""
    SELECT period, written_by_run, count(*) AS row_count, sum(label)::BIGINT AS positive_rows,
           count(DISTINCT ({DISK_KEY})) AS disks
    FROM (SELECT 1 AS written_by_run, * FROM {staged_rows_sql("201805, 201806", _EARLIER_FAULTS)}
          UNION ALL SELECT 2, * FROM {staged_rows_sql("201807")})
    GROUP BY period, written_by_run"""

POSITIVES_ONLY_MONTHS = f"""
    SELECT * EXCLUDE (fault_time, dt_last) FROM {staged_rows_sql("201803, 201804, 201805, 201806, 201807")}
    WHERE period >= 201805 OR label = 1"""

STAGE_ROW_COUNTS = f"""
    WITH judged AS (
        SELECT *, {KEY_NOT_NULL} AND dt IS NOT NULL AS usable, usable AND {NOT_AFTER_FAULT} AS kept
        FROM (SELECT file_month AS period, {DISK_KEY}, {sql.PARSED_DT} AS dt FROM smart_monthly)
        LEFT JOIN {FAULTS} USING ({DISK_KEY}) LEFT JOIN {sql.LAST_SEEN} USING ({DISK_KEY}))
    SELECT period, count(*) AS input_rows, count(*) FILTER (NOT usable) AS rejected_rows,
           count(*) FILTER (usable AND NOT kept) AS after_fault_rows,
           count(*) FILTER (kept) AS kept_rows,
           count(*) FILTER (kept AND {LABEL} = 1) AS positive_rows,
           count(*) FILTER (kept AND dt = dt_last) AS last_day_rows,
           count(DISTINCT ({DISK_KEY})) FILTER (kept) AS kept_disks
    FROM judged GROUP BY period"""

RELABEL_AFTER_NEW_FAULTS = f"""
    WITH earlier AS (
        SELECT period, {DISK_KEY}, dt, label AS old_label, count(*) AS old_rows
        FROM {staged_rows_sql(fault_log=_EARLIER_FAULTS)} GROUP BY ALL),
    later AS (
        SELECT period, {DISK_KEY}, dt, label AS new_label, count(*) AS new_rows
        FROM {staged_rows_sql()} GROUP BY ALL)
    SELECT period, {DISK_KEY}, dt,
           CASE WHEN new_rows IS NULL THEN 'delete' WHEN old_rows IS NULL THEN 'insert'
                ELSE 'relabel' END AS change,
           old_label, new_label, coalesce(old_rows, new_rows) AS row_count
    FROM earlier FULL JOIN later USING (period, {DISK_KEY}, dt)
    WHERE old_label IS DISTINCT FROM new_label"""

UNREPORTED_DEPARTURES = f"""
    SELECT {DISK_KEY}, max(dt) AS dt_last,
           min(dt) FILTER (smart_5raw > 0 OR smart_187raw > 0 OR smart_198raw > 0) AS damaged_since
    FROM {sql.ALL_ROWS} ANTI JOIN fault_log USING ({DISK_KEY})
    WHERE dt <= coalesce(file_day, last_day(make_date(period // 100, period % 100, 1)))
    GROUP BY {DISK_KEY} HAVING dt_last < DATE '2018-09-16'"""

FAULTS_KNOWN_BY_DAY = f"""
    WITH known AS (
        SELECT {DISK_KEY}, dt, count(*) OVER same_day AS reports, seq, fault_time, tag,
               max(known_on) OVER same_day AS last_known_on
        FROM {sql.HISTORY_DAYS} JOIN {sql.DATED_REPORTS} USING ({DISK_KEY}) WHERE known_on <= dt
        WINDOW same_day AS (PARTITION BY {DISK_KEY}, dt) QUALIFY seq = min(seq) OVER same_day),
    firsts AS (
        SELECT {DISK_KEY}, fault_time AS first_fault, known_on AS first_known
        FROM {sql.DATED_REPORTS} SEMI JOIN {FAULTS} USING (seq))
    SELECT {DISK_KEY}, dt, coalesce(reports, 0) AS known_reports, seq, fault_time, tag, last_known_on,
           coalesce(first_fault <= dt AND first_known > dt, false) AS report_pending
    FROM {sql.HISTORY_DAYS} LEFT JOIN known USING ({DISK_KEY}, dt) LEFT JOIN firsts USING ({DISK_KEY})"""

_DISK_JOIN_CONDITION = sql.each("fault.{0} = logged.{0}", DISK_KEY.split(", "), " AND ")

NEAREST_FAULTS = f"""
    SELECT file_day, {DISK_KEY}, dt,
           (SELECT max(fault_time) FROM fault_log fault
            WHERE {_DISK_JOIN_CONDITION} AND fault_time < dt) AS last_fault,
           (SELECT min(fault_time) FROM fault_log fault
            WHERE {_DISK_JOIN_CONDITION} AND fault_time - dt BETWEEN 0 AND 30) AS next_fault
    FROM {sql.DAILY_ROWS} logged"""
