"""A small test fleet with a clear failure signal and a wide range of data quality issues.

All data, including the corrupted CSV lines, is synthetic.
"""

import math
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from platterwatch.schema import ATTRIBUTES, DISK, LOG_COLUMNS
from platterwatch.settings import DayRange

PLACEHOLDER_DISK = ("A", 1, "disk_0")
MONTHLY_DAYS = DayRange(date(2018, 3, 20), date(2018, 7, 31))
DAILY_DAYS = DayRange(date(2018, 8, 14), date(2018, 9, 29))
# One missing file, and an outage that is longer than the lookback window.
MISSING_FILE_DAYS = {date(2018, 8, 18), *DayRange(date(2018, 9, 5), date(2018, 9, 10))}

EDGE_CASE_DISKS = [
    ("A", 1, "disk_007"),
    ("B", 1, "disk_7"),
    ("A", 1, "DISK_7"),
    ("A", 1, "disk_7 "),
    ("A", 2, "disk_7_b"),
    ("A", 2, ""),
    ("", 2, "nounderscore"),
    ("A_B", 1, "disk_1234567890123456789"),
    (' Acme, "the" maker\\', 2, "disk_٧"),
    ("A", 1, "disk_8\n"),
    ("A", 1, "Ａ_9"),
    ("A", 1, "\U0001f4be_9"),
]
DISKS = [
    ("AB"[n % 2], 1 + n % 3, f"disk_{100 + n // 2}") for n in range(36)
] + EDGE_CASE_DISKS
LATE_ADDED_DISKS = [("C", 9, f"disk_{900 + n}") for n in range(6)]
FAULT_DATES = {
    disk: date(2018, 5, 10) + timedelta(7 * n) for n, disk in enumerate(DISKS[::2])
}

_DISK_KEY_FIELDS = {
    "manufacturer": pa.string(),
    "model": pa.int64(),
    "serial_number": pa.string(),
}
_LOG_FIELDS = _DISK_KEY_FIELDS | {"dt": pa.int32()}
_LOG_FIELDS |= dict.fromkeys(
    [*ATTRIBUTES, "smart_2raw", "smart_3raw", "smart_12raw"], pa.float64()
)
_NODE_FIELDS = {
    "feature": pa.string(),
    "threshold": pa.float64(),
    "missing_left": pa.bool_(),
    "left_node": pa.int32(),
    "right_node": pa.int32(),
    "leaf_value": pa.float64(),
}
SCHEMAS = {
    "smart_monthly": _LOG_FIELDS | {"file_month": pa.int32()},
    "smart_daily": _LOG_FIELDS | {"file_day": pa.date32()},
    "smart_interim": _LOG_FIELDS | {"file_day": pa.date32()},
    "fault_filings": {"seq": pa.int64(), "filed_on": pa.date32()},
    "fault_log": {"seq": pa.int64()}
    | _DISK_KEY_FIELDS
    | {"fault_time": pa.date32(), "tag": pa.int32()},
    "first_use": _DISK_KEY_FIELDS | {"dt_first": pa.date32()},
    "last_seen": _DISK_KEY_FIELDS | {"dt_last": pa.date32()},
    "csv_lines": {
        "file_path": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    },
    "holidays": {"holiday": pa.date32()},
    "ensemble_trees": {
        "tree_id": pa.int64(),
        "member_no": pa.int64(),
        "nodes": pa.list_(pa.struct(_NODE_FIELDS)),
    },
}


def make_disk_row(disk: tuple, **columns) -> dict:
    return dict(zip(DISK, disk, strict=True)) | columns


def stamp(day: date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def _generate_reading(disk: tuple, day: date, rng: random.Random) -> dict:
    """Generate a SMART reading. Three error counters rise in the 30 days before a fault."""
    days_to_fault = (FAULT_DATES.get(disk, date.max) - day).days
    errors = float(max(0, 31 - days_to_fault))
    row = make_disk_row(disk, dt=stamp(day), smart_3raw=0.0, smart_12raw=1.0)
    row |= {name: 0.0 if "raw" in name else 100.0 for name in ATTRIBUTES}
    row |= {"smart_5raw": errors, "smart_187raw": errors, "smart_198raw": errors}
    row |= {
        "smart_1raw": float(rng.randrange(10**6)),
        "smart_7_normalized": rng.randrange(40) / 2,
    }
    if disk[1] == 3:
        row["smart_240raw"] = None
    if rng.random() < 0.1:
        edge_case_values = [
            None,
            math.nan,
            math.inf,
            -math.inf,
            -1.0,
            -5.0,
            -0.5,
            2.0**48,
        ]
        row[rng.choice(["smart_7raw", "smart_188raw", "smart_9raw"])] = rng.choice(
            edge_case_values
        )
    return row


def _inject_data_errors(row: dict, rng: random.Random) -> list[dict]:
    """Occasionally drop the row or emit duplicate, conflicting or invalid versions of it."""
    null_attributes = dict.fromkeys(ATTRIBUTES)
    invalid_dates = [
        None,
        0,
        -20180501,
        2018050,
        20180231,
        20181301,
        20180500,
        120180501,
    ]
    out_of_range_dates = [10000101, 15821010, 19700101, 20200229, 99991231]
    variants = [
        [],
        [row, row, row],
        [row, row | {"smart_12raw": 2.0}],
        [row | {"smart_9raw": missing} for missing in (math.nan, None, math.inf)],
        [row | {"smart_9raw": 0.0}, row | {"smart_9raw": -0.0}],
        [row | {"smart_9raw": -1.0}, row | {"smart_9raw": -2.0}],
        [row | {"smart_241raw": None}, row | {"smart_242raw": None}],
        [row, row | {rng.choice(DISK): None}],
        [row, row | {"dt": rng.choice(invalid_dates)}],
        [row, row | null_attributes | {"dt": rng.choice(out_of_range_dates)}],
    ]
    return rng.choice(variants) if rng.random() < 0.15 else [row]


def _generate_day_rows(day: date, disks: list[tuple], rng: random.Random) -> list[dict]:
    """Generate one day's log rows, a third of which belong to the placeholder disk."""
    rows = [
        row
        for disk in disks
        for row in _inject_data_errors(_generate_reading(disk, day, rng), rng)
    ]
    return rows + [
        _generate_reading(PLACEHOLDER_DISK, day, rng) for _ in range(len(rows) // 2)
    ]


def _generate_monthly_logs(rng: random.Random) -> list[dict]:
    return [
        row
        | {
            "file_month": min(
                stamp(day + timedelta(rng.choice([0, 0, 0, 2]))) // 100, 201807
            )
        }
        for day in MONTHLY_DAYS
        for row in _generate_day_rows(day, DISKS[: 30 + 3 * day.month], rng)
    ]


def _generate_daily_logs(rng: random.Random) -> list[dict]:
    rows = [
        row
        | {
            "file_day": day
            + timedelta(rng.randint(-5, 6) if rng.random() < 0.15 else 0)
        }
        for day_index, day in enumerate(DayRange(DAILY_DAYS.first, date(2018, 10, 1)))
        for row in _generate_day_rows(
            day, DISKS + LATE_ADDED_DISKS[: day_index // 7 + 1], rng
        )
    ]
    delivered_days = set(DAILY_DAYS) - MISSING_FILE_DAYS
    return [row for row in rows if row["file_day"] in delivered_days]


def _generate_fault_log(rng: random.Random) -> list[dict]:
    initial_reports = [
        make_disk_row(disk, fault_time=day) for disk, day in FAULT_DATES.items()
    ]
    initial_reports += [
        make_disk_row(DISKS[1], fault_time=None),
        make_disk_row(("Z", 1, "disk_100"), fault_time=FAULT_DATES[DISKS[0]]),
        make_disk_row(("Z", 1, "disk_404"), fault_time=date(2018, 9, 1)),
        make_disk_row((None, 1, "disk_100"), fault_time=date(2018, 4, 1)),
        make_disk_row(("A", None, None), fault_time=date(2018, 4, 1)),
        make_disk_row(PLACEHOLDER_DISK, fault_time=date(2018, 7, 20)),
    ]
    follow_up_reports = [make_disk_row(DISKS[1], fault_time=date(2018, 6, 10))]
    follow_up_reports += [
        make_disk_row(disk, fault_time=day + timedelta(rng.choice([0, 0, 9, -45])))
        for disk, day in [*FAULT_DATES.items()] * 2
    ]
    return [
        report | {"seq": 70_001 * position - 5, "tag": rng.choice([None, 0, 1, 3, 3])}
        for position, report in enumerate(initial_reports + follow_up_reports)
    ]


def _generate_interim_logs(rng: random.Random) -> list[dict]:
    """Generate logs overlapping the monthly and daily logs by a day each, with different values."""
    return [
        row
        | {
            "file_day": max(
                day + timedelta(rng.choice([0] * 8 + [-1, 3])), date(2018, 8, 1)
            )
        }
        for day in DayRange(MONTHLY_DAYS.last, DAILY_DAYS.first)
        for row in _generate_day_rows(day, DISKS[day.day % 7 :], rng)
    ]


def _generate_report_filings(fault_log: list[dict], rng: random.Random) -> list[dict]:
    """Generate filings that are on time, late, dated before the fault, undated or missing."""
    delays = [0, 0, 1, 1, 2, 2, 3, 3, 30, 61, -2, None]
    return [
        {
            "seq": report["seq"],
            "filed_on": None if delay is None else fault_date + timedelta(delay),
        }
        for report in rng.sample(fault_log, len(fault_log) - 8)
        for fault_date, delay in [
            (report["fault_time"] or date(2018, 6, 20), rng.choice(delays))
        ]
    ]


def _generate_manual_records(
    column: str, start_date: date, disks: list[tuple], rng: random.Random
) -> list[dict]:
    unmatched_disks = [("Z", 1, "disk_404"), (None, 1, "disk_100")]
    return [
        make_disk_row(
            disk,
            **{column: None if rng.random() < 0.15 else start_date + timedelta(days)},
        )
        for disk in disks + unmatched_disks
        for days in rng.sample(range(400), rng.choice([0, 1, 1, 1, 2]))
    ]


def _make_csv_file_lines(
    path: str, header: list[str], rows: list[dict], extra_lines: list[str] = ()
) -> list[dict]:
    def format_row(row: dict) -> str:
        fields = ["" if row.get(name) is None else str(row[name]) for name in header]
        return ",".join(fields).replace("\n", "")

    lines = [",".join(header), *map(format_row, rows), *extra_lines]
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]


def _generate_log_file_lines(
    path: str, rows: list[dict], rng: random.Random
) -> list[dict]:
    header = rng.sample([*LOG_COLUMNS, "smart_2raw", " dt"], len(LOG_COLUMNS) + 2)
    header.remove(rng.choice(["smart_2raw", "smart_193raw"]))
    numeric_edge_cases = [
        "1.25e3",
        "+4",
        "-.5",
        "7.",
        "1E-2",
        "1e999",
        " 3",
        "3d",
        "0x1p3",
        "n/a",
        "1_0",
        ".",
    ]
    base_row = rows[0] | {"serial_number": "disk_555"}
    edge_case_rows = [
        base_row | dict(zip(ATTRIBUTES, numeric_edge_cases)),
        *(
            base_row | {"model": model}
            for model in ["m?", "-1", "1.0", "007", "1" * 19, "١"]
        ),
        *(
            base_row | {"dt": dt}
            for dt in ["2018-05-01", "20180501 ", "09990101", "20180431"]
        ),
    ]
    return _make_csv_file_lines(
        path,
        header,
        rows + edge_case_rows,
        ["", " ", ",".join(header), "cut,short", ""],
    )


def _generate_csv_lines(
    tables: dict[str, list[dict]], rng: random.Random
) -> list[dict]:
    """Generate CSV lines: the same fleet for site 'main', a few malformed files for 'far out+1'."""
    lines = []
    for table, column in (("smart_monthly", "file_month"), ("smart_daily", "file_day")):
        for period in sorted({row[column] for row in tables[table]}):
            rows = [row for row in tables[table] if row[column] == period]
            lines += _generate_log_file_lines(
                f"main/smart_log_{str(period).replace('-', '')}.csv", rows, rng
            )
    for table in ("fault_log", "first_use", "last_seen"):
        header = [name for name in reversed(SCHEMAS[table]) if name != "seq"]
        lines += _make_csv_file_lines(
            f"main/{table}.csv", header, tables[table], ["", "cut,short"]
        )

    june_rows = [row for row in tables["smart_monthly"] if row["file_month"] == 201806][
        :300
    ]
    dates = [
        "2018-6-3",
        "2018-06-02 00:00:00",
        "2018-06-00",
        "unknown",
        "2018-06-02T0",
        "18-6-2",
    ]
    tags = ["4", "-1", "1234567890", "123456789", "x", None]
    faults = [
        make_disk_row(disk, fault_time=day, tag=tag)
        for disk, day, tag in zip(DISKS, dates, tags)
    ]
    lines += _make_csv_file_lines(
        "far out+1/smart_log_201806.csv", LOG_COLUMNS, june_rows
    )
    lines += _make_csv_file_lines(
        "far out+1/smart_log_201807.csv", [*DISK, "date"], june_rows[:5]
    )
    lines += _make_csv_file_lines("far out+1/smart_log_20180818.csv", LOG_COLUMNS, [])
    lines += _make_csv_file_lines(
        "far out+1/smart_log_20180819.csv", [""], [], ["A", "A,1"]
    )
    lines += _make_csv_file_lines(
        "far out+1/fault_log.csv", [*DISK, "fault_time", "tag"], faults
    )
    lines += _make_csv_file_lines(
        "far out+1/first_use.csv", [*DISK, "fault_time", "tag"], faults
    )
    return lines


def _generate_ensemble_trees(rng: random.Random) -> list[dict]:
    """Generate four ensemble members with different tree counts.

    Leaf values are multiples of 1/64, so floating-point sums are exact.
    """
    splits = [
        ("smart_5raw", 1.5),
        ("smart_187raw_slope", 0.051),
        ("smart_1raw_slope", 0.31),
        ("smart_240raw", 0.5),
        ("smart_7_normalized", 10.0),
        ("days", 200.0),
        ("month", -0.7),
        ("days_to_next_holiday", 5.0),
    ]

    def make_tree(base_value: float) -> list[dict]:
        split_nodes = [
            {
                "feature": name,
                "threshold": threshold,
                "missing_left": rng.random() < 0.5,
            }
            for name, threshold in rng.sample(splits, 2)
        ]
        leaves = [
            {"leaf_value": base_value + rng.randint(-16, 16) / 64} for _ in range(3)
        ]
        root = split_nodes[0] | {"left_node": 4, "right_node": 2}
        return [
            root,
            leaves[0],
            split_nodes[1] | {"left_node": 1, "right_node": 3},
            *leaves[1:],
        ]

    members = {
        3: [make_tree(-5), *(make_tree(0) for _ in range(24))],
        5: [make_tree(-4.875)],
        8: [[{"leaf_value": -4.75}], *(make_tree(0) for _ in range(13))],
        2**40: [make_tree(-5), make_tree(0), make_tree(0)],
    }
    return [
        {
            "tree_id": 100 * position + member_no % 97,
            "member_no": member_no,
            "nodes": nodes,
        }
        for member_no, trees in members.items()
        for position, nodes in enumerate(trees)
    ]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every table, in arbitrary order."""
    rng = random.Random(seed)
    holidays = [
        date(2018, 4, 5),
        date(2018, 6, 16),
        date(2018, 6, 17),
        date(2018, 9, 24),
    ]
    tables = {
        "smart_monthly": _generate_monthly_logs(rng),
        "smart_daily": _generate_daily_logs(rng),
        "fault_log": _generate_fault_log(rng),
        "first_use": _generate_manual_records("dt_first", date(2017, 5, 1), DISKS, rng),
        "last_seen": _generate_manual_records(
            "dt_last", date(2017, 10, 1), DISKS[::2] + DISKS[:5], rng
        ),
        "holidays": [{"holiday": day} for day in holidays],
        "ensemble_trees": _generate_ensemble_trees(rng),
    }
    tables["csv_lines"] = _generate_csv_lines(tables, rng)
    shuffled = {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    return shuffled | {
        "smart_interim": _generate_interim_logs(rng),
        "fault_filings": _generate_report_filings(tables["fault_log"], rng),
    }


def write(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to ``folder`` as Parquet. Any missing from ``tables`` are written empty."""
    folder.mkdir(exist_ok=True)
    for name, columns in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(columns))
        # Parquet min/max statistics exclude NaN, which misleads some readers.
        pq.write_table(table, folder / f"{name}.parquet", write_statistics=False)
    return str(folder)


def write_site_folders(folder: Path, csv_lines: list[dict]) -> str:
    """Write archived lines to their CSV files under ``folder``."""
    for line in sorted(csv_lines, key=lambda line: line["line_no"]):
        path = folder / line["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("a", encoding="utf-8") as file:
            file.write(line["line_text"] + "\n")
    return str(folder)
