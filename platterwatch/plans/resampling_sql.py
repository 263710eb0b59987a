"""DuckDB reference SQL for the exact Tomek link query in `resampling`."""

from platterwatch.plans.common_sql import DISK_KEY, TRAINING_ROWS, each

_SQUARED_DISTANCE = each(
    "pow(coalesce(a.{0}, 0) - coalesce(b.{0}, 0), 2)", between=" + "
)

REMOVE_TOMEK_LINKS = f"""
    WITH points AS MATERIALIZED (FROM {TRAINING_ROWS} WHERE window_no = 0),
    nearest AS MATERIALIZED (
        SELECT manufacturer, model, dt, a.serial_number, b.serial_number AS partner,
               a.label <> b.label AS across
        FROM points a JOIN points b USING (manufacturer, model, dt)
        WHERE a.serial_number <> b.serial_number
        QUALIFY row_number() OVER (PARTITION BY manufacturer, model, dt, a.serial_number
                                   ORDER BY {_SQUARED_DISTANCE}, b.serial_number) = 1),
    links AS (
        SELECT {DISK_KEY}, dt, partner FROM nearest WHERE across
        INTERSECT SELECT manufacturer, model, partner, dt, serial_number FROM nearest)
    SELECT {DISK_KEY}, dt, label, partner AS removed_serial
    FROM points LEFT JOIN links USING ({DISK_KEY}, dt) WHERE label = 1 OR partner IS NULL"""
