"""DuckDB reference SQL for the queries in `features`."""

from platterwatch.plans import common_sql as sql
from platterwatch.plans.common_sql import DISK_KEY, each, readings
from platterwatch.schema import RAW_COUNTERS

BUILD_TRAINING_FEATURES = f"SELECT * FROM {sql.TRAINING_ROWS}"

BUILD_SCORING_FEATURES = f"SELECT * FROM {sql.SCORING_ROWS}"

ASSEMBLE_FEATURE_VECTORS = f"""
    SELECT *, (54 - list_count(features))::INT AS missing_inputs
    FROM (SELECT window_no, {DISK_KEY}, dt, label,
                 [serial_no, model, {sql.INPUT_COLUMNS}]::DOUBLE[] AS features
          FROM {sql.TRAINING_ROWS})"""

ENCODE_CATEGORICALS = f"""
    WITH sides AS (
        SELECT true AS trained, model, serial_no FROM {sql.TRAINING_ROWS} WHERE window_no = 0
        UNION ALL SELECT false, model, serial_no FROM {sql.SCORING_ROWS}),
    counted AS (
        SELECT feature, category, count(*) FILTER (trained) AS train_rows,
               count(*) FILTER (NOT trained) AS scoring_rows
        FROM sides UNPIVOT (category FOR feature IN (model, serial_no)) GROUP BY ALL)
    SELECT feature, category,
           CASE WHEN train_rows > 0 THEN
               row_number() OVER (PARTITION BY feature, train_rows > 0 ORDER BY category) - 1
           END AS code, train_rows, scoring_rows
    FROM counted"""

HISTORY_SLOPES = f"SELECT * FROM {sql.with_slopes(sql.ALL_ROWS)}"

CALENDAR_LAG_VALUES = f"""
    WITH trusted AS MATERIALIZED {readings(sql.ALL_ROWS)}
    SELECT {DISK_KEY}, dt, found IS NOT NULL AS lag_found, {each("earlier.{0} AS {0}_shift_3")}
    FROM trusted
    LEFT JOIN (SELECT * REPLACE (dt + 3 AS dt), 1 AS found FROM trusted) earlier
    USING ({DISK_KEY}, dt)"""

CALENDAR_FEATURES = f"""
    SELECT *, days_to_last_holiday / (days_to_last_holiday + days_to_next_holiday) AS day_position
    FROM (SELECT {DISK_KEY}, dt, {sql.MONTH_COSINE} AS month, (isodow(dt) - 1)::INT AS day_of_week,
                 (dt IN (SELECT holiday FROM holidays))::INT AS is_holiday,
                 {sql.DAYS_TO_NEXT_HOLIDAY} AS days_to_next_holiday,
                 {sql.DAYS_TO_LAST_HOLIDAY} AS days_to_last_holiday
          FROM {sql.DISK_DAYS})"""

COUNT_POSITIVE_ATTRIBUTES = f"""
    SELECT {DISK_KEY}, dt, len([x FOR x IN [{sql.ATTRIBUTE_COLUMNS}] IF x > 0])::INT AS positive_attributes,
           len([x FOR x IN [{each("{0}", RAW_COUNTERS)}] IF x > 0])::INT AS positive_raw_attributes
    FROM {readings(sql.MONTHLY_ROWS)}"""

_RATIOS = each(
    "smart_{0}raw / nullif(smart_{0}_normalized, 0) AS smart_{0}_ratio",
    ["1", "7", "187", "188", "189"],
)

RAW_NORMALIZED_RATIOS = (
    f"SELECT {DISK_KEY}, dt, {_RATIOS} FROM {readings(sql.MONTHLY_ROWS)}"
)
