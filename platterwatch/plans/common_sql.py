"""DuckDB SQL fragments shared by several query definitions.

Each rule is implemented naively (self-joins, one batch per day, all-pairs comparisons) to provide
an independent check on the Spark plans. Intended for test-sized data only.
"""

from collections.abc import Iterable

from platterwatch.schema import ATTRIBUTES, NUMERIC_INPUTS


def each(template: str, names: Iterable[str] = ATTRIBUTES, between: str = ", ") -> str:
    """Format ``template`` with each name as ``{0}`` and join the results with ``between``."""
    return between.join(template.format(name) for name in names)


DISK_KEY = "manufacturer, model, serial_number"
KEY_NOT_NULL = (
    "manufacturer IS NOT NULL AND model IS NOT NULL AND serial_number IS NOT NULL"
)
ATTRIBUTE_COLUMNS = each("{0}")
SLOPE_COLUMNS = each("{0}_slope")
INPUT_COLUMNS = each("{0}", NUMERIC_INPUTS)
PARSED_DT = """CASE WHEN dt BETWEEN 10000000 AND 99999999
                  THEN try_strptime(dt::VARCHAR, '%Y%m%d')::DATE END"""
LABEL = "CASE WHEN fault_time - dt BETWEEN 0 AND 30 THEN 1 ELSE 0 END"
NOT_AFTER_FAULT = "(fault_time IS NULL OR dt <= fault_time)"
SERIAL_NO = """CASE WHEN regexp_full_match(split_part(serial_number, '_', 2), '[0-9]{1,18}')
                    THEN try_cast(split_part(serial_number, '_', 2) AS BIGINT) END"""
LOG_SCALED = ", ".join(
    (
        f"CASE WHEN {name} > -1 THEN ln(1 + {name}) END AS {name}"
        if "raw" in name
        else name
    )
    for name in ATTRIBUTES
)
MONTH_COSINE = "cos(month(dt) * pi() / 6)"
DAYS_TO_NEXT_HOLIDAY = (
    "((SELECT min(holiday) FROM holidays WHERE holiday > dt) - dt)::INT"
)
DAYS_TO_LAST_HOLIDAY = (
    "(dt - (SELECT max(holiday) FROM holidays WHERE holiday < dt))::INT"
)
CALENDAR_INPUTS = f"""{MONTH_COSINE} AS month, {DAYS_TO_NEXT_HOLIDAY} AS days_to_next_holiday,
                      {DAYS_TO_LAST_HOLIDAY} AS days_to_last_holiday"""


def _valid_rows_sql(table: str, file_column: str) -> str:
    finite_columns = each("CASE WHEN isfinite({0}) THEN {0} END AS {0}")
    return f"""(
        SELECT {file_column}, {DISK_KEY}, {PARSED_DT} AS dt, {finite_columns}
        FROM {table} WHERE {KEY_NOT_NULL} AND {PARSED_DT} IS NOT NULL)"""


MONTHLY_ROWS = _valid_rows_sql("smart_monthly", "file_month AS period")
DAILY_ROWS = _valid_rows_sql("smart_daily", "file_day")
ALL_ROWS = f"(FROM {MONTHLY_ROWS} UNION ALL BY NAME FROM {DAILY_ROWS})"
DISK_DAYS = f"(SELECT DISTINCT {DISK_KEY}, dt FROM {ALL_ROWS})"
INTERIM_ROWS = _valid_rows_sql("smart_interim", "file_day")
HISTORY_ROWS = f"(FROM {ALL_ROWS} UNION ALL BY NAME FROM {INTERIM_ROWS})"
HISTORY_DAYS = f"(SELECT DISTINCT {DISK_KEY}, dt FROM {HISTORY_ROWS})"
DATED_REPORTS = """(
    SELECT fault_log.*, coalesce(filed_on, fault_time) AS known_on
    FROM fault_log LEFT JOIN fault_filings USING (seq))"""


def readings(source: str, keys: str = DISK_KEY) -> str:
    """Return SQL that deduplicates ``source`` and drops disk-days with conflicting values."""
    return f"""(
        SELECT * FROM (SELECT DISTINCT {keys}, dt, {ATTRIBUTE_COLUMNS} FROM {source})
        QUALIFY count(*) OVER (PARTITION BY {keys}, dt) = 1)"""


def with_slopes(source: str, keys: str = DISK_KEY) -> str:
    """Return SQL that log-scales the readings in ``source`` and adds slope columns."""
    lag_joins = " ".join(
        f"LEFT JOIN scaled b{lag} ON b{lag}.dt + {lag} = t.dt AND "
        + each(f"b{lag}.{{0}} = t.{{0}}", keys.split(", "), " AND ")
        for lag in (1, 2, 3)
    )
    slopes = each(
        "((t.{0} - b1.{0}) + (t.{0} - b2.{0}) + (t.{0} - b3.{0})) / 3 AS {0}_slope"
    )
    return f"""(
        WITH scaled AS MATERIALIZED (SELECT {keys}, dt, {LOG_SCALED} FROM {readings(source, keys)})
        SELECT t.*, {slopes} FROM scaled t {lag_joins})"""


def first_filed_faults_sql(fault_log: str = "fault_log") -> str:
    return f"""(
        SELECT {DISK_KEY}, seq, fault_time, tag FROM {fault_log} WHERE {KEY_NOT_NULL}
        QUALIFY row_number() OVER (PARTITION BY {DISK_KEY} ORDER BY seq) = 1)"""


FAULTS = first_filed_faults_sql()
LAST_SEEN = f"(SELECT {DISK_KEY}, max(dt_last) AS dt_last FROM last_seen WHERE {KEY_NOT_NULL} GROUP BY ALL)"
FIRST_USE = f"""(
    SELECT {DISK_KEY}, min(dt_first) AS dt_first FROM first_use WHERE {KEY_NOT_NULL} GROUP BY ALL)"""


def staged_rows_sql(
    periods: str = "201805, 201806, 201807", fault_log: str = "fault_log"
) -> str:
    return f"""(
        SELECT period, {DISK_KEY}, dt, {ATTRIBUTE_COLUMNS}, fault_time, {LABEL} AS label, dt_last
        FROM {MONTHLY_ROWS}
        LEFT JOIN {first_filed_faults_sql(fault_log)} USING ({DISK_KEY}) LEFT JOIN {LAST_SEEN} USING ({DISK_KEY})
        WHERE period IN ({periods}) AND {NOT_AFTER_FAULT})"""


_WINDOW_ROWS = f"""(
    FROM {staged_rows_sql()}
    JOIN (VALUES (0, 201805), (0, 201806), (1, 201806), (1, 201807)) w(window_no, period)
    USING (period))"""

TRAINING_ROWS = f"""(
    SELECT window_no, {DISK_KEY}, dt, {LABEL} AS label, {SERIAL_NO} AS serial_no, {ATTRIBUTE_COLUMNS}, {SLOPE_COLUMNS},
           (dt - dt_first)::INT AS days, {CALENDAR_INPUTS}
    FROM {with_slopes(_WINDOW_ROWS, f"window_no, {DISK_KEY}")}
    LEFT JOIN {FAULTS} USING ({DISK_KEY}) LEFT JOIN {FIRST_USE} USING ({DISK_KEY}))"""

SCORING_DAYS = "(SELECT DATE '2018-08-20' + range::INT AS scoring_day FROM range(42))"


def scoring_batches_sql(days: str = SCORING_DAYS) -> str:
    """Return SQL for the daily rows in the lookback window of each ``scoring_day`` in ``days``."""
    return f"(FROM {days} JOIN {DAILY_ROWS} ON file_day BETWEEN scoring_day - 4 AND scoring_day)"


REGISTRY = f"""(
    SELECT *, NULL::DATE AS added_on FROM {FIRST_USE}
    UNION ALL
    SELECT {DISK_KEY}, min(dt), scoring_day FROM {scoring_batches_sql()} ANTI JOIN first_use USING ({DISK_KEY})
    GROUP BY {DISK_KEY}, scoring_day
    QUALIFY row_number() OVER (PARTITION BY {DISK_KEY} ORDER BY scoring_day) = 1)"""


def scoring_rows(days: str = SCORING_DAYS, registry: str = REGISTRY) -> str:
    return f"""(
        SELECT {DISK_KEY}, dt, {SERIAL_NO} AS serial_no, {ATTRIBUTE_COLUMNS}, {SLOPE_COLUMNS},
               (dt - dt_first)::INT AS days, {CALENDAR_INPUTS}
        FROM {with_slopes(scoring_batches_sql(days), f"scoring_day, {DISK_KEY}")}
        LEFT JOIN {registry} USING ({DISK_KEY}) WHERE dt = scoring_day)"""


SCORING_ROWS = scoring_rows()
