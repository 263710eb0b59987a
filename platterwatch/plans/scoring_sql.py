"""DuckDB SQL reference queries that reproduce the results of `scoring` exactly."""

from platterwatch.plans import common_sql as sql
from platterwatch.plans.common_sql import (
    DISK_KEY,
    FAULTS,
    LABEL,
    NOT_AFTER_FAULT,
    SCORING_ROWS,
)
from platterwatch.plans.site_files_sql import (
    VALIDATED_LINES,
    DAILY_FILES,
    READ_SIDE_CSV,
)
from platterwatch.schema import ATTRIBUTES, NUMERIC_INPUTS

_MEMBERS = "(SELECT DISTINCT member_no FROM ensemble_trees)"
_MEMBER_COUNT = f"(SELECT count(*) FROM {_MEMBERS})"


def leaves(rows: str, columns: str) -> str:
    """Build SQL that selects ``columns`` and the predicted ``leaf_value`` per row and tree."""
    return f"""(
        WITH RECURSIVE
        numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM {rows}),
        cells AS MATERIALIZED (
            SELECT row_id, unnest({NUMERIC_INPUTS}) AS feature, unnest([{sql.INPUT_COLUMNS}]) AS x
            FROM numbered),
        tree_nodes AS MATERIALIZED (
            SELECT member_no, tree_id, (generate_subscripts(nodes, 1) - 1)::INT AS node,
                   unnest(nodes, recursive := true)
            FROM ensemble_trees),
        walk AS (
            SELECT row_id, tree_id, 0 AS node FROM numbered, ensemble_trees
            UNION ALL
            SELECT row_id, tree_id,
                   CASE WHEN coalesce(x <= threshold, missing_left) THEN left_node
                        ELSE right_node END
            FROM walk JOIN tree_nodes USING (tree_id, node) JOIN cells USING (row_id, feature))
        SELECT row_id, {columns}, member_no, tree_id, leaf_value
        FROM walk JOIN tree_nodes USING (tree_id, node) JOIN numbered USING (row_id)
        WHERE feature IS NULL)"""


def probabilities(rows: str = SCORING_ROWS) -> str:
    return f"""(
        SELECT {DISK_KEY}, dt, days, member_no, 1 / (1 + exp(-sum(leaf_value))) AS probability,
               (probability >= 0.0077)::INT AS detected
        FROM {leaves(rows, f"{DISK_KEY}, dt, days")} GROUP BY {DISK_KEY}, dt, days, member_no)"""


def _votes_sql(rows: str = SCORING_ROWS) -> str:
    return f"""(
        SELECT *, voting > {_MEMBER_COUNT} / 2 AS alert
        FROM (SELECT {DISK_KEY}, dt, days, sum(detected)::INT AS voting
              FROM {probabilities(rows)} GROUP BY ALL))"""


def _auc_sql(scored_rows: str, group_columns: str) -> str:
    """Build SQL for ROC AUC using the rank-sum formula, with ties assigned their average rank."""
    return f"""(
        SELECT {group_columns}, sum(label)::BIGINT AS positive_rows,
               sum(1 - label)::BIGINT AS negative_rows,
               (sum(label * place) - positive_rows * (positive_rows + 1) / 2)
                   / nullif(positive_rows * negative_rows, 0) AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_columns} ORDER BY score)
                        + (count(*) OVER (PARTITION BY {group_columns}, score) - 1) / 2 AS place
              FROM {scored_rows})
        GROUP BY {group_columns})"""


VOTED_ALERTS = f"(SELECT * EXCLUDE (alert) FROM {_votes_sql()} WHERE alert)"

BACKFILL_VOTED_ALERTS = f"""
    SELECT {DISK_KEY}, dt, manufacturer || '_' || model || '_' || serial_number AS unique_disk_id,
           days, voting
    FROM {VOTED_ALERTS}"""

SAVED_PIPELINE_VOTES = f"SELECT * FROM {_votes_sql()}"

# Prefix the manufacturer with the site during scoring, so the disk key is unique across sites.
ALERTS_FROM_CSV = f"""
    WITH smart_daily AS MATERIALIZED (
        SELECT * REPLACE (strftime(dt, '%Y%m%d')::INT AS dt,
                          site || '/' || manufacturer AS manufacturer)
        FROM {VALIDATED_LINES} JOIN {DAILY_FILES} USING (file_path) WHERE reason IS NULL),
    first_use AS MATERIALIZED (
        SELECT site || '/' || manufacturer AS manufacturer, model, serial_number,
               listed_date AS dt_first
        FROM ({READ_SIDE_CSV}) WHERE kind = 'first_use')
    SELECT regexp_replace(manufacturer, '^[^/]*/', '') AS manufacturer, model, serial_number, dt,
           regexp_replace(unique_disk_id, '^[^/]*/', '') AS unique_disk_id,
           split_part(manufacturer, '/', 1) AS site, days, voting
    FROM ({BACKFILL_VOTED_ALERTS})"""

_HINDSIGHT_ROWS = f"""(
    SELECT {DISK_KEY}, dt, {sql.ATTRIBUTE_COLUMNS}, {sql.SLOPE_COLUMNS}, (dt - dt_first)::INT AS days,
           {sql.CALENDAR_INPUTS}
    FROM {sql.with_slopes(sql.DAILY_ROWS)} LEFT JOIN {sql.REGISTRY} USING ({DISK_KEY})
    WHERE dt IN {sql.SCORING_DAYS})"""

RECONCILE_LATE_ALERTS = f"""
    SELECT {DISK_KEY}, dt, if(hindsight.alert, 'missed', 'unfounded') AS change,
           daily.voting AS daily_voting, hindsight.voting AS final_voting
    FROM {_votes_sql()} daily FULL JOIN {_votes_sql(_HINDSIGHT_ROWS)} hindsight USING ({DISK_KEY}, dt)
    WHERE coalesce(daily.alert, false) <> coalesce(hindsight.alert, false)"""

_ONE_DAY = "(SELECT DATE '2018-09-20' AS scoring_day)"
_ONE_DAY_REGISTRY = f"""(
    FROM {sql.FIRST_USE} UNION ALL
    SELECT {DISK_KEY}, min(dt) FROM {sql.scoring_batches_sql(_ONE_DAY)} ANTI JOIN first_use USING ({DISK_KEY})
    GROUP BY ALL)"""

SCORE_ONE_DAY = (
    f"SELECT * FROM {_votes_sql(sql.scoring_rows(_ONE_DAY, _ONE_DAY_REGISTRY))}"
)

EXPORT_ALERTS_CSV = f"""
    SELECT manufacturer, model, {sql.SERIAL_NO} AS serial_number, dt FROM {probabilities()}
    WHERE detected = 1 AND member_no = (SELECT min(member_no) FROM ensemble_trees)"""

MEMBER_PROBABILITIES = f"SELECT * EXCLUDE (days) FROM {probabilities()}"

DAILY_ALERT_COUNTS = f"""
    SELECT scoring_day, scored_disks, alerts, tied_votes,
           alerted_disks - lag(alerted_disks, 1, 0) OVER (ORDER BY scoring_day) AS first_alerts,
           alerted_disks
    FROM (SELECT scoring_day, count(*) FILTER (dt = scoring_day) AS scored_disks,
                 count(*) FILTER (dt = scoring_day AND alert) AS alerts,
                 count(*) FILTER (dt = scoring_day AND voting = {_MEMBER_COUNT} / 2) AS tied_votes,
                 count(DISTINCT ({DISK_KEY})) FILTER (alert) AS alerted_disks
          FROM {sql.SCORING_DAYS} LEFT JOIN {_votes_sql()} ON dt <= scoring_day GROUP BY scoring_day)"""

ALERTED_DISKS = f"""
    WITH marked AS (
        SELECT *, coalesce(dt - lag(dt) OVER (PARTITION BY {DISK_KEY} ORDER BY dt) > 1, true) AS begins
        FROM {VOTED_ALERTS})
    SELECT {DISK_KEY}, min(dt) AS first_alert, max(dt) AS last_alert, count(*) AS alert_days,
           max(dt - began + 1) AS longest_run, max(voting) AS max_voting
    FROM (SELECT *, max(dt) FILTER (begins) OVER (PARTITION BY {DISK_KEY} ORDER BY dt) AS began
          FROM marked)
    GROUP BY ALL"""

_ABLATED_ALERTS = f"""(
    SELECT * REPLACE ({sql.each("if(attribute = '{0}', NULL, {0}) AS {0}")},
                      {sql.each("if(attribute = '{0}', NULL, {0}_slope) AS {0}_slope")})
    FROM (SELECT scored.*, unnest([NULL] || {ATTRIBUTES}) AS attribute
          FROM {SCORING_ROWS} scored JOIN {VOTED_ALERTS} USING ({DISK_KEY}, dt)))"""


def _log_odds_sql(rows: str, group_columns: str) -> str:
    """Build SQL for the ensemble's mean log-odds and the number of members predicting failure."""
    return f"""(
        SELECT {group_columns}, avg(total) AS log_odds, count_if(1 / (1 + exp(-total)) >= 0.0077) AS votes
        FROM (SELECT {group_columns}, member_no, sum(leaf_value) AS total FROM {leaves(rows, group_columns)}
              GROUP BY ALL)
        GROUP BY ALL)"""


ALERT_REASONS = f"""
    WITH variants AS MATERIALIZED {_log_odds_sql(_ABLATED_ALERTS, f"{DISK_KEY}, dt, attribute")}
    SELECT {DISK_KEY}, dt, blanked.attribute,
           round(whole.log_odds - blanked.log_odds, 12) AS log_odds_drop,
           (whole.votes - blanked.votes)::INT AS votes_lost,
           blanked.votes <= {_MEMBER_COUNT} / 2 AS decisive,
           (row_number() OVER (PARTITION BY {DISK_KEY}, dt ORDER BY log_odds_drop DESC,
                               blanked.attribute NULLS FIRST))::INT AS rank
    FROM variants blanked JOIN variants whole USING ({DISK_KEY}, dt)
    WHERE whole.attribute IS NULL
    QUALIFY rank = 1 OR log_odds_drop > 0"""

ALERT_PRECISION_RECALL = f"""
    WITH disks AS (
        SELECT {DISK_KEY}, max({LABEL}) AS failing, bool_or(alert) AS alerted,
               arg_min({LABEL}, dt) FILTER (alert) AS correct, max({LABEL}) FILTER (alert) AS caught
        FROM {_votes_sql()} LEFT JOIN {FAULTS} USING ({DISK_KEY}) WHERE {NOT_AFTER_FAULT} GROUP BY {DISK_KEY}),
    models AS (
        SELECT manufacturer, model, count(*) AS scored_disks,
               count(*) FILTER (failing = 1) AS failing_disks,
               count(*) FILTER (alerted) AS alerted_disks,
               count(*) FILTER (correct = 1) AS correct_disks,
               count(*) FILTER (caught = 1) AS caught_disks
        FROM disks GROUP BY manufacturer, model)
    SELECT *, correct_disks / nullif(alerted_disks, 0) AS alert_precision,
           caught_disks / nullif(failing_disks, 0) AS alert_recall,
           CASE WHEN alert_precision + alert_recall = 0 THEN 0
                ELSE 2 * alert_precision * alert_recall / (alert_precision + alert_recall) END AS f1
    FROM models"""

ALERT_LEAD_TIME_BY_TAG = f"""
    WITH leads AS (
        SELECT {DISK_KEY}, (fault_time - min(dt))::INT AS lead_days
        FROM {VOTED_ALERTS} JOIN {FAULTS} USING ({DISK_KEY})
        WHERE fault_time - dt BETWEEN 0 AND 30 GROUP BY {DISK_KEY}, fault_time)
    SELECT coalesce(tag, -1) AS tag, count(*) AS faults, count(lead_days) AS warned_faults,
           min(lead_days) AS min_lead_days, max(lead_days) AS max_lead_days,
           avg(lead_days) AS mean_lead_days
    FROM {FAULTS} LEFT JOIN leads USING ({DISK_KEY})
    WHERE fault_time BETWEEN DATE '2018-08-20' AND DATE '2018-09-30' GROUP BY 1"""

THRESHOLD_SENSITIVITY = f"""
    WITH tested AS (
        SELECT {DISK_KEY}, dt, {LABEL} AS label, list(probability ORDER BY member_no) AS chances
        FROM {probabilities()} LEFT JOIN {FAULTS} USING ({DISK_KEY})
        WHERE {NOT_AFTER_FAULT} GROUP BY ALL),
    decided AS (
        SELECT *, CASE rule
            WHEN 'single' THEN chances[1] >= threshold_bp / 10000
            WHEN 'mean' THEN list_avg(chances) >= threshold_bp / 10000
            ELSE len([p FOR p IN chances IF p >= threshold_bp / 10000]) > len(chances) / 2
            END AS alert
        FROM (SELECT rule, unnest([60, 70, 77, 85, 100, 150, 300]) AS threshold_bp
              FROM (SELECT unnest(['single', 'vote', 'mean']) AS rule))
        LEFT JOIN tested ON true)
    SELECT rule, threshold_bp, count(*) FILTER (alert) AS alert_rows,
           count(*) FILTER (alert AND label = 1) AS true_alert_rows,
           count(DISTINCT ({DISK_KEY})) FILTER (alert) AS alerted_disks,
           true_alert_rows / nullif(alert_rows, 0) AS row_precision,
           true_alert_rows / nullif(sum(label), 0) AS row_recall
    FROM decided GROUP BY rule, threshold_bp"""

QUORUM_SENSITIVITY = f"""
    WITH tested AS (
        SELECT {DISK_KEY}, voting, {LABEL} AS label
        FROM {_votes_sql()} LEFT JOIN {FAULTS} USING ({DISK_KEY}) WHERE {NOT_AFTER_FAULT})
    SELECT quorum, count(*) FILTER (voting >= quorum) AS alert_rows,
           count(*) FILTER (voting >= quorum AND label = 1) AS true_alert_rows,
           count(DISTINCT ({DISK_KEY})) FILTER (voting >= quorum) AS alerted_disks,
           count(DISTINCT ({DISK_KEY})) FILTER (voting >= quorum AND label = 1) AS caught_disks,
           true_alert_rows / nullif(alert_rows, 0) AS row_precision,
           true_alert_rows / nullif(sum(label), 0) AS row_recall
    FROM (SELECT (row_number() OVER ())::INT AS quorum FROM {_MEMBERS}) LEFT JOIN tested ON true
    GROUP BY quorum"""

_HOLDOUT_ROWS = f"""(
    SELECT *, {LABEL} AS label FROM {SCORING_ROWS} LEFT JOIN {FAULTS} USING ({DISK_KEY})
    WHERE {NOT_AFTER_FAULT})"""

MEMBER_CALIBRATION = f"""
    SELECT member_no, floor(score)::BIGINT AS band, count(*) AS scored_rows,
           avg(1 / (1 + exp(-score))) AS mean_probability, avg(label) AS failure_share
    FROM (SELECT member_no, row_id, label, sum(leaf_value ORDER BY tree_id) AS score
          FROM {leaves(_HOLDOUT_ROWS, "label")} GROUP BY ALL)
    GROUP BY ALL"""

MEMBER_AGREEMENT = f"""
    WITH flagged AS (
        SELECT coalesce(list(member_no) FILTER (detected = 1), []) AS detectors
        FROM {probabilities()} GROUP BY {DISK_KEY}, dt),
    verdicts AS (
        SELECT x.member_no AS member_a, y.member_no AS member_b,
               list_contains(detectors, x.member_no) AS a,
               list_contains(detectors, y.member_no) AS b
        FROM {_MEMBERS} x JOIN {_MEMBERS} y ON x.member_no < y.member_no LEFT JOIN flagged ON true)
    SELECT member_a, member_b, count(*) FILTER (a AND b) AS both_rows,
           count(*) FILTER (a AND NOT b) AS only_a_rows,
           count(*) FILTER (b AND NOT a) AS only_b_rows,
           count(*) FILTER (NOT a AND NOT b) AS neither_rows,
           both_rows / nullif(count(*) FILTER (a OR b), 0) AS jaccard
    FROM verdicts GROUP BY member_a, member_b"""

_MEMBER_SCORES = f"""(
    SELECT member_no, window_no, row_id, label, sum(leaf_value) AS score
    FROM {leaves(sql.TRAINING_ROWS, "window_no, label")} GROUP BY ALL)"""

MEMBER_AUC = f"SELECT * FROM {_auc_sql(_MEMBER_SCORES, 'member_no, window_no')}"

_ROUND_SCORES = f"""(
    SELECT member_no, label, (row_number() OVER so_far)::INT AS round_no,
           sum(leaf_value) OVER so_far AS score
    FROM {leaves(f"(FROM {sql.TRAINING_ROWS} WHERE window_no = 0)", "label")}
    WINDOW so_far AS (PARTITION BY member_no, row_id ORDER BY tree_id))"""

AUC_EARLY_STOPPING = f"""
    WITH curves AS (
        SELECT *, max(round_no) OVER (PARTITION BY member_no) AS trees,
               max(auc) OVER (PARTITION BY member_no ORDER BY round_no
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 10 FOLLOWING) AS unbeaten
        FROM {_auc_sql(_ROUND_SCORES, "member_no, round_no")})
    SELECT member_no, trees, round_no AS best_round, auc AS best_auc,
           least(round_no + 10, trees) AS stop_round
    FROM curves WHERE auc = unbeaten
    QUALIFY row_number() OVER (PARTITION BY member_no ORDER BY round_no) = 1"""
