"""Column names and schemas shared across the library."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Composite disk key: serial numbers are not unique across models and manufacturers.
DISK = ["manufacturer", "model", "serial_number"]
DISK_DAY_KEY = [*DISK, "dt"]
DISK_MODEL_KEY = ["manufacturer", "model"]

# Disk key for window partitioning: Spark sorts fastest with a high-cardinality column first.
SERIAL_FIRST_KEY = ["serial_number", "model", "manufacturer"]

# The SMART attributes that the failure model uses, in code-point order.
ATTRIBUTES = [
    "smart_10_normalized",
    "smart_184raw",
    "smart_187_normalized",
    "smart_187raw",
    "smart_188_normalized",
    "smart_188raw",
    "smart_189_normalized",
    "smart_189raw",
    "smart_192raw",
    "smart_193raw",
    "smart_194raw",
    "smart_195_normalized",
    "smart_198raw",
    "smart_199raw",
    "smart_1_normalized",
    "smart_1raw",
    "smart_240raw",
    "smart_241raw",
    "smart_242raw",
    "smart_3_normalized",
    "smart_5raw",
    "smart_7_normalized",
    "smart_7raw",
    "smart_9raw",
]
RAW_COUNTERS = [name for name in ATTRIBUTES if "raw" in name]
SLOPES = [f"{name}_slope" for name in ATTRIBUTES]

# Monotonic counters: head parks, head flying hours, sectors written and read, power-on hours.
LIFETIME_COUNTERS = [f"smart_{number}raw" for number in (192, 193, 240, 241, 242, 9)]

# Media damage counters: reported errors, uncorrectable sectors, reallocated sectors.
DAMAGE_COUNTERS = [f"smart_{number}raw" for number in (187, 198, 5)]

# Columns expected in every log.
LOG_COLUMNS = [*DISK_DAY_KEY, *ATTRIBUTES]

# The model inputs, in the order of the feature vector.
CATEGORICAL_INPUTS = ["serial_no", "model"]
DATE_INPUTS = ["days", "month", "days_to_next_holiday", "days_to_last_holiday"]
NUMERIC_INPUTS = [*ATTRIBUTES, *SLOPES, *DATE_INPUTS]
ALL_INPUTS = [*CATEGORICAL_INPUTS, *NUMERIC_INPUTS]

DISK_SCHEMA = "manufacturer string, model bigint, serial_number string"
ATTRIBUTE_SCHEMA = ", ".join(f"{name} double" for name in ATTRIBUTES)
DAILY_LOG_SCHEMA = f"{DISK_SCHEMA}, dt int, {ATTRIBUTE_SCHEMA}, file_day date"
FAULT_LOG_SCHEMA = f"seq bigint, {DISK_SCHEMA}, fault_time date, tag int"
DATED_REPORT_SCHEMA = f"{FAULT_LOG_SCHEMA}, known_on date"
ALERT_SCHEMA = f"{DISK_SCHEMA}, dt date, voting int"
FIRST_USE_SCHEMA = f"{DISK_SCHEMA}, dt_first date"
LAST_SEEN_SCHEMA = f"{DISK_SCHEMA}, dt_last date"


def append_site_column(df: DataFrame, columns: Sequence[str] = ()) -> list[str]:
    """Return ``columns``, with ``site`` appended if ``df`` has that column.

    Disk keys are only unique within a site: the same key at two sites refers to two drives.
    """
    return [*columns, "site"] if "site" in df.columns else list(columns)
