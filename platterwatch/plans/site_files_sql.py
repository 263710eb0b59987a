"""DuckDB SQL reference queries for `site_files`."""

from platterwatch.plans.common_sql import (
    KEY_NOT_NULL,
    DISK_KEY,
    SCORING_DAYS,
    ATTRIBUTE_COLUMNS,
)
from platterwatch.schema import ATTRIBUTES, LOG_COLUMNS

_LINES = """(
    SELECT file_path, line.line_no, line.line_text,
           split_part(file_path, '/', 1) AS site, split_part(file_path, '/', 2) AS file_name,
           regexp_extract(file_path, '/smart_log_([0-9]+)[.]csv$', 1) AS stamp,
           string_split(line.line_text, ',') AS fields, string_split(head.line_text, ',') AS names
    FROM csv_lines line JOIN csv_lines head USING (file_path) WHERE head.line_no = 1)"""

_NUMBER_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _field_sql(name: str) -> str:
    return f"nullif(fields[list_position(names, {name})], '')"


def _matching_field_sql(name: str, pattern: str) -> str:
    return f"nullif(regexp_extract({_field_sql(repr(name))}, '^(?:{pattern})$'), '')"


def _decimal_field_sql(name: str) -> str:
    text_expr = _matching_field_sql(name, _NUMBER_PATTERN)
    number_expr = f"try_cast({text_expr} AS DOUBLE)"
    return f"CASE WHEN isfinite({number_expr}) THEN {number_expr} END AS {name}"


_DISK_FIELDS = f"""
    {_field_sql("'manufacturer'")} AS manufacturer,
    {_matching_field_sql("model", "[0-9]{1,18}")}::BIGINT AS model,
    {_field_sql("'serial_number'")} AS serial_number"""

VALIDATED_LINES = f"""(
    SELECT *, CASE WHEN len(fields) <> len(names) THEN 'width'
                   WHEN NOT ({KEY_NOT_NULL}) THEN 'key' WHEN dt IS NULL THEN 'date' END AS reason
    FROM (SELECT *, {_DISK_FIELDS},
                 try_strptime({_matching_field_sql("dt", "[0-9]{8}")}, '%Y%m%d')::DATE AS dt,
                 {", ".join(map(_decimal_field_sql, ATTRIBUTES))}
          FROM {_LINES} WHERE stamp <> '' AND line_no > 1 AND line_text <> ''))"""

DAILY_FILES = f"""(
    SELECT file_path, try_strptime(stamp, '%Y%m%d')::DATE AS file_day
    FROM {_LINES} WHERE line_no = 1 AND len(stamp) = 8)"""

READ_MONTHLY_CSV = f"""
    SELECT site, stamp::INT AS period, {DISK_KEY}, dt, {ATTRIBUTE_COLUMNS} FROM {VALIDATED_LINES}
    WHERE reason IS NULL AND stamp IN ('201805', '201806', '201807')"""

READ_DAILY_CSV_LOOKBACK = f"""
    SELECT scoring_day, site, file_day, {DISK_KEY}, dt, {ATTRIBUTE_COLUMNS}
    FROM {VALIDATED_LINES} JOIN {DAILY_FILES} USING (file_path)
    JOIN {SCORING_DAYS} ON file_day BETWEEN scoring_day - 4 AND scoring_day
    WHERE reason IS NULL"""

QUARANTINE_CSV_LINES = f"""
    SELECT file_path, line_no, reason, line_text FROM {VALIDATED_LINES} WHERE reason IS NOT NULL"""

_LISTED_DATE_FIELD = _field_sql(
    "CASE kind WHEN 'fault_log' THEN 'fault_time' WHEN 'first_use' THEN 'dt_first' "
    "ELSE 'dt_last' END"
)

READ_SIDE_CSV = f"""
    SELECT *, {KEY_NOT_NULL} AND listed_date IS NOT NULL AS is_valid
    FROM (SELECT site, kind, line_no, {_DISK_FIELDS},
                 try_strptime(
                     regexp_extract({_LISTED_DATE_FIELD}, '^([0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?)( |$)', 1),
                     '%Y-%m-%d')::DATE AS listed_date,
                 CASE kind WHEN 'fault_log' THEN {_matching_field_sql("tag", "[0-9]{1,9}")}::INT END AS tag
          FROM (SELECT *, replace(file_name, '.csv', '') AS kind FROM {_LINES})
          WHERE kind IN ('fault_log', 'first_use', 'last_seen')
            AND line_no > 1 AND len(fields) = len(names))"""

CSV_LAYOUT_REPORT = f"""
    SELECT file_path, len(names)::INT AS column_count,
           coalesce(array_to_string([n FOR n IN {sorted(LOG_COLUMNS)} IF n NOT IN names], ','), '')
               AS missing_columns,
           len([n FOR n IN names IF n NOT IN {LOG_COLUMNS}])::INT AS unused_columns,
           count(*) FILTER (line_no > 1 AND line_text <> '') AS data_lines,
           list_has_all(names, ['manufacturer', 'model', 'serial_number', 'dt']) AS loadable
    FROM {_LINES} WHERE stamp <> '' GROUP BY file_path, names"""

INGEST_UNLISTED_ATTRIBUTES = f"""
    SELECT *, CASE WHEN regexp_full_match(value_text, '{_NUMBER_PATTERN}')
                    AND isfinite(try_cast(value_text AS DOUBLE))
                   THEN try_cast(value_text AS DOUBLE) END AS value
    FROM (SELECT file_path, line_no, {DISK_KEY}, dt,
                 unnest(names) AS column_name, unnest(fields) AS value_text
          FROM {VALIDATED_LINES} WHERE reason IS NULL)
    WHERE value_text <> '' AND column_name NOT IN {tuple(LOG_COLUMNS)}"""

UNLISTED_COLUMN_INVENTORY = f"""
    SELECT column_name, count(DISTINCT split_part(file_path, '/', 1)) AS sites,
           count(*) AS filled_fields, count(value) AS numeric_fields, min(value) AS min_value,
           max(value) AS max_value, count(DISTINCT value) > 1 AS varies
    FROM ({INGEST_UNLISTED_ATTRIBUTES}) GROUP BY column_name"""
