"""DuckDB reference SQL for the final results of the queries in `follow_up`."""

from platterwatch.plans.common_sql import DATED_REPORTS, DISK_KEY, SCORING_ROWS
from platterwatch.plans.scoring_sql import VOTED_ALERTS

# The recursive CTE advances one day per step, accumulating all work orders from earlier days.
PLAN_DAILY_REPLACEMENTS = f"""
    WITH RECURSIVE
    alerts AS MATERIALIZED (
        SELECT struct_pack({DISK_KEY}) AS disk, dt, voting,
               count(*) OVER (PARTITION BY {DISK_KEY} ORDER BY dt) AS alert_days, budget
        FROM {VOTED_ALERTS}
        JOIN (SELECT dt, ceil(count(*) / 500)::BIGINT AS budget FROM {SCORING_ROWS} GROUP BY dt)
        USING (dt)),
    steps(day, ordered) AS (
        SELECT DATE '2018-08-20', coalesce(list(disk) FILTER (false), []) FROM alerts
        UNION ALL
        SELECT day + 1,
               ordered || coalesce(list_slice(
                   list(disk ORDER BY voting DESC, alert_days DESC, disk), 1, max(budget)), [])
        FROM steps LEFT JOIN alerts ON dt = day AND NOT list_contains(ordered, disk)
        WHERE day < DATE '2018-09-30' GROUP BY day, ordered)
    SELECT disk.*, dt,
           row_number() OVER (PARTITION BY dt ORDER BY voting DESC, alert_days DESC, disk) AS slot,
           voting, alert_days, budget, count(*) OVER (PARTITION BY dt) AS candidates
    FROM steps JOIN alerts ON dt = day AND NOT list_contains(ordered, disk)
    QUALIFY slot <= budget"""

STREAM_ALERT_EPISODES = f"""
    WITH marked AS (
        SELECT *, coalesce(dt - lag(dt) OVER (PARTITION BY {DISK_KEY} ORDER BY dt) > 3, true) AS opens
        FROM {VOTED_ALERTS})
    SELECT {DISK_KEY}, min(dt) AS first_alert, max(dt) AS last_alert, count(*) AS alert_days,
           max(voting) AS max_voting
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY {DISK_KEY} ORDER BY dt) AS episode FROM marked)
    GROUP BY {DISK_KEY}, episode"""

STREAM_ALERT_OUTCOMES = f"""
    WITH alerts AS MATERIALIZED (SELECT {DISK_KEY}, dt FROM {VOTED_ALERTS}),
    confirmed AS (
        FROM alerts JOIN {DATED_REPORTS} USING ({DISK_KEY})
        WHERE fault_time - dt BETWEEN 0 AND 30 AND known_on - dt BETWEEN 0 AND 60
        QUALIFY row_number() OVER (PARTITION BY {DISK_KEY}, dt ORDER BY known_on, seq) = 1)
    SELECT {DISK_KEY}, dt, CASE WHEN seq IS NULL THEN 'expired' ELSE 'confirmed' END AS outcome,
           seq, fault_time, known_on, (fault_time - dt)::INT AS lead_days
    FROM alerts LEFT JOIN confirmed USING ({DISK_KEY}, dt)"""
