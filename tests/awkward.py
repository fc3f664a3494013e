"""Generate a small deployment with a high rate of data quality issues. All data, even malformed text, is synthetic."""

import math
from datetime import date, datetime, timedelta
from itertools import cycle
from random import Random

from loamflow.schemas import INPUT_SCHEMAS, SENSOR_MEASURES
from loamflow.sources.raw_files import (
    SENSOR_FILE_HEADERS,
    STATION_HEADERS,
    build_export_headers,
)

NULL_AND_NON_FINITE_VALUES = [None, None, math.nan, math.inf, -math.inf]
MALFORMED_NUMBERS = [
    "",
    "NA",
    "NaN",
    "nan",
    "Inf",
    "12,5",
    "21f",
    "1d",
    "0x1p3",
    "1e999",
    "\t7",
    "7\n",
    "-",
    ".",
    "1e",
    "٣",
]
MALFORMED_TIMESTAMPS = [
    "clock not set",
    "2025",
    "2025-02-30T10:00:00Z",
    "2025-04-05T24:00:00",
    "2025-04-05T10:00:60",
    "2025-04-05T10:00:00+10:00",
    "2025-4-5 10:00:00",
    "0000-01-01 00:00:00",
]

SITE_SETTINGS = [
    (1, 1800.0, " australia/perth", 10.0),
    (2, math.nan, "ask the farmer", 0.0),
    (3, None, "Australia/Adelaide", 2.0),
    (5, 300.0, None, None),
    (99, 0.0, "UTC", 3.0),
]

# Sites that share stations, have identical coordinates, straddle the date line, or lack coordinates or a station.
SITES = [
    (1, -35.125, 149.02, 10, 11),
    (2, -35.125, 149.02, 11, 12),
    (3, None, 149.1, 12, None),
    (4, math.nan, math.inf, 10, 10),
    (5, -35.3, 149.2, 13, 14),
    (6, -16.5, 179.99, 14, None),
    (7, -16.5, -179.99, 12, 13),
    (8, -35.2, 149.1, 99, None),
]
SENSOR_REGISTRY = [
    ("WS-a", 1, "rested", "ridge", 1),
    ("WS-b", 1, "grazed", "ridge", 1),
    ("WS-c", 1, "rested", "ridge", 1),
    ("WS-d", 1, "rested", "ridge", 1),
    ("WS-e", 3, "grazed", None, 1),
    ("WS-f", 1, "grazed", "ridge", None),
    ("ws-a", 2, "Rested", "gully", 2),
    ("NA", 1, None, "all", 1),
    ("", 1, "unknown", "all", 1),
    (' WS-"é", x ', 4, "rested", "ridge", 1),
    ("two\r\nlines", 55, "grazed", "gully", 2),
    ("#\\", 5, "grazed", "gully", 2),
]
SENSORS = [*[entry[0] for entry in SENSOR_REGISTRY], "WS-unlisted"]

CLOCK_RESET_TS = datetime(2025, 1, 1)

# Both periods include a daylight saving transition in south-eastern Australia.
PERIODS = [(datetime(2025, 3, 28), 19), (datetime(2025, 10, 3), 3)]


def _generate_timestamps(rng: Random, step_minutes: list[int]) -> list[datetime]:
    timestamps = []
    for start, days in PERIODS:
        ts = start + timedelta(hours=rng.randrange(30))
        while ts < start + timedelta(days=days):
            timestamps.append(
                ts + timedelta(microseconds=rng.choice([0, 0, 0, 1, 250_000]))
            )
            gap_minutes = (
                rng.choice([360, 361, 1500, 4000]) if rng.random() < 0.02 else 0
            )
            ts += timedelta(minutes=gap_minutes or rng.choice(step_minutes))
    return timestamps


def _maybe_corrupt(rng: Random, value, replacements: list, rate: float = 0.08):
    return rng.choice(replacements) if rng.random() < rate else value


def _simulate_arrival_order(rng: Random, rows: list[dict]) -> list[dict]:
    """Assign a sparse ``seq`` in arrival order, with some late rows and null or reset timestamps, then shuffle."""
    rows = sorted(
        rows, key=lambda row: row["ts"] + timedelta(days=_maybe_corrupt(rng, 0, [1, 9]))
    )
    seq = -(10**8)
    for row in rows:
        seq += rng.choice([1, 1, 2, 10**5])
        row.update(
            seq=seq,
            ts=_maybe_corrupt(rng, row["ts"], [None, None, CLOCK_RESET_TS], 0.01),
        )
    rng.shuffle(rows)
    return rows


def _generate_station_readings(rng: Random) -> list[dict]:
    rows = []
    for station_id in range(10, 16):
        for ts in _generate_timestamps(rng, [0, 5, 30, 60, 60, 61]):
            temperature = round(15 + 8 * math.sin(ts.hour / 4) + rng.random(), 1)
            values = {
                "lat": rng.choice([-35.125, -35.121, -35.115, -35.3]),
                "lon": rng.choice([149.02, 149.025, 149.015, 149.2]),
                "temp_primary": None if station_id % 2 else temperature,
                "temp_secondary": temperature + rng.choice([0.25, 0.5, 6]),
                "pressure": 94.5,
                "rain": rng.choice([0, 0.25, 2, -0.25]) if ts.day % 7 == 0 else 0,
                "rh": rng.choice([0, 40, 65, 100, 104]),
                "vp": round(rng.uniform(0.5, 2), 2),
                "wind": rng.choice([0, 1.5, 4, -0.5]),
            }
            null_columns = list(values)[(ts.day + station_id) % 12 :][:2]
            sentinels = (
                [*NULL_AND_NON_FINITE_VALUES, -9999]
                if ts.day % 3 == 0
                else [None, math.nan]
            )
            corrupted = {
                name: (
                    None
                    if name in null_columns
                    else _maybe_corrupt(rng, value, sentinels)
                )
                for name, value in values.items()
            }
            rows.append({"station_id": station_id, "ts": ts, **corrupted})
    return rows


def _generate_sensor_readings(rng: Random) -> list[dict]:
    rows = [{"sensor": "WS-b", "ts": datetime(2024, 12, 1), "lux": 5.0}]
    for index, sensor in enumerate([*SENSORS, None]):
        for ts in _generate_timestamps(
            rng, [0, 20, 60, 60, 75] if index % 4 else [300, 600]
        ):
            hours = (ts - PERIODS[0][0]) / timedelta(hours=1)
            shallow, deep = (
                round(20 + 6 * math.sin((hours - lag) / 30) + rng.random(), 1)
                for lag in (0, 5)
            )
            is_stuck = ts.day // 3 % 4 == index % 4
            edge_values = (
                [*NULL_AND_NON_FINITE_VALUES]
                if is_stuck
                else [*NULL_AND_NON_FINITE_VALUES, 0, -3, 18, 22, 60, 100, 655]
            )
            lux = _maybe_corrupt(
                rng,
                rng.choice([0, 900, 20_000, 64_000]),
                [*NULL_AND_NON_FINITE_VALUES, -5],
            )
            vwc1 = _maybe_corrupt(rng, 17.5 if is_stuck else shallow, edge_values)
            vwc2 = _maybe_corrupt(rng, deep, edge_values)
            rows.append(
                {
                    "sensor": sensor,
                    "ts": ts,
                    "vwc1": vwc1,
                    "vwc2": None if index == 5 else vwc2,
                    "lux": lux,
                }
            )
    return rows


def _format_number(rng: Random, value: float | None, malformed_rate: float) -> str:
    if value is None or not math.isfinite(value):
        return rng.choice(["", "NA", "nan"])
    return _maybe_corrupt(
        rng,
        rng.choice(["{}", " {} ", "{:+}", "{:e}"]).format(value),
        MALFORMED_NUMBERS,
        malformed_rate,
    )


def _format_timestamp(rng: Random, ts: datetime, malformed_rate: float) -> str:
    ts_format = rng.choice(
        ["%Y-%m-%dT%H:%M:%S.%fZ", "%Y-%m-%d %H:%M:%S", " %Y-%m-%d %H:%M:%S.%f999Z "]
    )
    return _maybe_corrupt(
        rng,
        _maybe_corrupt(rng, ts.strftime(ts_format), ["", " ", "NA"], 0.03),
        MALFORMED_TIMESTAMPS,
        malformed_rate,
    )


def _generate_backup_readings(rng: Random, readings: list[dict]) -> list[dict]:
    rows = []
    for row in [*readings[::3], *_generate_sensor_readings(rng)[::2]]:
        raw_values = {
            name: _maybe_corrupt(rng, _format_number(rng, row.get(name), 0.1), [None])
            for name in SENSOR_MEASURES
        }
        sensor = _maybe_corrupt(rng, row["sensor"], ["WS-old"], 0.02)
        rows += [
            {
                "sensor": sensor,
                "ts": _maybe_corrupt(rng, row["ts"], [None], 0.02),
                **raw_values,
            }
        ] * rng.choice([1, 1, 2])
    return rows


def _generate_vwc_in_both_units(rng: Random, row: dict) -> dict:
    values = {}
    for column in ("vwc1", "vwc2"):
        percent = row.get(column)
        fraction = (
            None if percent is None else _maybe_corrupt(rng, percent / 100, [0.25, 1])
        )
        logged_values = rng.choice(
            [(percent, None), (None, fraction), (percent, fraction)]
        )
        values[column], values[f"{column}_frac"] = logged_values
    return values


def _generate_soil_lines(rng: Random, readings: list[dict]) -> list[dict]:
    file_names = [
        "WS-a.csv",
        "WS-b.csv",
        "WS-c.csv",
        "WS-d.csv",
        "WS-e.csv",
        "WS-f.csv",
        "ws-a.csv",
        "WS-a.CSV",
        "WS-.csv",
    ]
    lines = []
    for file_name, sensor in zip(file_names, SENSORS, strict=False):
        sensor_rows = [row for row in readings if row["sensor"] == sensor]
        for line_no, row in enumerate(sensor_rows, 1):
            time_text = _format_timestamp(
                rng,
                row["ts"],
                0.3 if file_name in ("WS-c.csv", "ws-a.csv") and line_no > 300 else 0,
            )
            line = {
                "file_name": file_name,
                "line_no": line_no,
                "time_text": _maybe_corrupt(rng, time_text, [None], 0.02),
            }
            lines.append({**line, **_generate_vwc_in_both_units(rng, row)})
    return lines


def _to_csv_bytes(
    rng: Random, headers: dict, rows: list[dict], encoding: str, malformed_rate: float
) -> bytes:
    def escape_cell(text: str) -> str:
        text = text.replace("\r", "").replace("\n", "")
        should_quote = "," in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    def format_value(row: dict, column: str) -> str:
        if column == "ts":
            return _format_timestamp(rng, row["ts"], malformed_rate)
        if column in ("sensor", "remark"):
            return row.get(column, 'lid "off", 12°C') or ""
        return _format_number(rng, row.get(column), malformed_rate)

    first_column, *other_columns = [*headers, "remark", "remark"]
    rng.shuffle(other_columns)
    columns = [first_column, *other_columns[rng.choice([0, 0, 0, 0, 1]) :]]
    lines = [
        ",".join(
            escape_cell(rng.choice(headers.get(column, [" Remark °", ""])))
            for column in columns
        )
    ]
    for row in rows:
        cells = [escape_cell(format_value(row, column)) for column in columns]
        lines += [
            ",".join(cells[: _maybe_corrupt(rng, None, [2, 3], 0.03)]),
            *_maybe_corrupt(rng, [], [[""]], 0.03),
        ]
    line_ending = rng.choice(["\n", "\r\n"])
    text = (
        rng.choice(["", line_ending])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )
    return rng.choice([b"", b"\xef\xbb\xbf"]) + text.encode(encoding, "replace")


def _generate_raw_files(
    rng: Random, station_rows: list[dict], sensor_rows: list[dict]
) -> list[dict]:
    files = [
        (1, "station", 10, "empty.csv", b""),
        (1, "export", None, "blank.csv", b"\r\n\n"),
        (1, "sensor", None, "WS-bare.csv", b"Time,Soil Moisture 1 (VWC)"),
        (1, "notes", None, "notes.txt", b"caf\xe9,x,x\n1"),
        (1, "notes", None, "notes.txt", b"caf\xe9,x,x\n1"),
    ]
    for site_id in (1, 1, 2, 3, 5, 77):
        for station_id in (10, 11, 12, 13):
            rows = [row for row in station_rows if row["station_id"] == station_id][
                rng.randrange(9) :: 9
            ]
            content = _to_csv_bytes(rng, STATION_HEADERS, rows, "utf-8", 0.05)
            files.append(
                (site_id, "station", station_id, f"weather-{station_id}.csv", content)
            )
        for kind, file_name in (
            ("export", "recent.csv"),
            ("export", "more.csv"),
            ("backup", "earlier.csv"),
        ):
            rows = sensor_rows[rng.randrange(2) :: 25]
            files.append(
                (
                    site_id,
                    kind,
                    None,
                    file_name,
                    _to_csv_bytes(rng, build_export_headers(), rows, "latin-1", 0.05),
                )
            )
        for sensor in ("WS-a", "WS-b", "WS-f", "ws-a"):
            rows = [
                {**row, **_generate_vwc_in_both_units(rng, row)}
                for row in sensor_rows
                if row["sensor"] == sensor
            ][::4]
            headers = {"ts": ["", "Time", "Timestamp"], **SENSOR_FILE_HEADERS}
            content = _to_csv_bytes(
                rng, headers, rows, "utf-8", rng.choice([0, 0, 0, 0.02])
            )
            files.append((site_id, "sensor", None, f"{sensor}.csv", content))
    columns = ("file_id", "site_id", "kind", "station_id", "file_name", "file_bytes")
    return [
        dict(zip(columns, (file_id, *file), strict=True))
        for file_id, file in enumerate(files)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    station_rows = _generate_station_readings(rng)
    sensor_rows = _generate_sensor_readings(rng)
    site_columns = ("site_id", "lat", "lon", "preferred_station", "fallback_station")
    sensors = [
        {
            **dict(
                zip(
                    ("sensor", "site_id", "treatment", "terrain", "replicate"),
                    entry,
                    strict=True,
                )
            ),
            "installed_on": rng.choice([None, date(2025, 3, 1), date(2025, 4, 1)]),
            "interval_s": rng.choice([None, 0, -1, 900, 3600]),
        }
        for entry in [*SENSOR_REGISTRY, ("WS-spare", 8, None, None, None)]
    ]
    field_checks = [
        {
            "sensor": row["sensor"] or "WS-gone",
            "check_date": row["ts"].date(),
            "faulty": is_faulty,
        }
        for row, is_faulty in zip(sensor_rows[::20], cycle([True, False, None]))
    ]
    soil_samples = [
        {
            "sensor": check["sensor"],
            "sample_date": check["check_date"],
            "depth": depth,
            "vwc": vwc,
        }
        for check, depth, vwc in zip(
            field_checks,
            cycle([1, 2, 1]),
            cycle([21.5, 18, 30, 12, 0, -9999, None, math.nan]),
        )
    ]
    return {
        "sites": [dict(zip(site_columns, site, strict=True)) for site in SITES],
        "stations": [
            {"station_id": station_id, "has_rain_gauge": station_id != 11}
            for station_id in (10, 11, 12, 14)
        ],
        "sensors": sensors,
        "backup_readings": _generate_backup_readings(rng, sensor_rows),
        "soil_lines": _generate_soil_lines(rng, sensor_rows),
        "raw_files": _generate_raw_files(rng, station_rows, sensor_rows),
        "field_checks": field_checks,
        "site_settings": [
            dict(zip(INPUT_SCHEMAS["site_settings"], site, strict=True))
            for site in SITE_SETTINGS
        ],
        "soil_samples": soil_samples,
        "station_readings": _simulate_arrival_order(rng, station_rows),
        "sensor_readings": _simulate_arrival_order(rng, sensor_rows),
    }
