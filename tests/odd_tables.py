"""Generate small standard tables with edge cases and hot keys that hold a third of the rows.

All rows are synthetic test data, including the deliberately corrupted text.
"""

import json
import math
from collections.abc import Iterator
from datetime import timedelta
from pathlib import Path
from random import Random

from gaugeline.functions.clock import DAY, HOUR, MINUTE, QUARTER_HOUR, SECOND
from gaugeline.plans.standard import NOW, SPAN_START
from tests.support import at, write_table

INVALID_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "inf",
    "1e999",
    "1,5",
    "1.5d",
    "0x1F",
    "٣",
    "1\n",
    "--1",
]
EDGE_CASE_NUMBERS = [
    " 4 ",
    "+4",
    "-0",
    "4.",
    ".5",
    "1E2",
    "0007",
    "2147483647",
    "2147483648",
    "-1",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2026-02-30T10:00:00",
    "2026-07-30T24:00:00",
    "2026-07-30 10:00:00",
    "2026",
]
MAX_ID = 2**63 - 1


def _generate_observations(rng: Random) -> Iterator[tuple]:
    """Yield (station, event time, temperature, precipitation) tuples."""
    current_hour = NOW.replace(minute=0)
    for offset in range(-3, 24 * 40):
        if offset % 97 > 8 or offset % 3 == 0:
            spike = -40 if 140 < offset < 165 else 35 if offset % 151 == 0 else 0
            yield "Alpha", current_hour - offset * HOUR, round(
                rng.gauss(10, 2) + spike, 1
            ), offset % 3 / 2
    for offset in range(-2, 900):
        precipitation = None if offset % 11 == 0 else 0.1
        yield "hot mast", NOW - offset * 7 * MINUTE, round(
            rng.gauss(5, 3), 2
        ), precipitation
    for step in range(300):
        seasonality = 12 * math.sin(step * 37 / 24 / 365.25 * 2 * math.pi)
        yield "a,b=c \\É", SPAN_START + (
            step - 1
        ) * 37 * HOUR, seasonality + rng.random(), None
    for offset in range(60):
        yield "constant", current_hour - offset * HOUR, 0.1, 0.0
        yield "alpha", current_hour - offset * HOUR, 0.3 if offset == 2 else 0.1, None
        yield "", current_hour - offset * 5 * HOUR, None, 1e-7 * offset
    for i, value in enumerate([-2.0, 2.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]):
        yield "on the threshold", current_hour - i * HOUR, value, None
    for event_time in (
        NOW - 30 * DAY,
        NOW - 30 * DAY - SECOND,
        NOW - 6 * HOUR,
        at("1969-12-31T23:30"),
    ):
        yield "borders", event_time, -999.0, 1e12
    yield "single", current_hour, 3.0, None
    yield "no values", current_hour, math.nan, math.inf
    for _ in range(1000):
        yield "hot mast", NOW - 7 * MINUTE, rng.choice([None, math.nan, 4.0, 6.5]), None


def _generate_climate_points(rng: Random) -> list[tuple]:
    points = []
    for station, event_time, temperature, precipitation in _generate_observations(rng):
        delay = rng.choice([MINUTE] * 12 + [9 * HOUR, 3 * DAY, timedelta(0), -HOUR])
        points.append(
            (
                "climate",
                station,
                event_time,
                temperature,
                precipitation,
                event_time + delay,
            )
        )
        if station == "Alpha" and rng.random() < 0.1:
            measurement = rng.choice(["climate", "climate", "Climate", "other, m=1"])
            points.append(
                (
                    measurement,
                    station,
                    event_time,
                    rng.random(),
                    None,
                    event_time + 2 * DAY,
                )
            )
    points.sort(key=lambda point: point[-1])
    return [(2**40 + 3 * i, *point) for i, point in enumerate(points)]


def _generate_climate_lines() -> list[tuple]:
    header = "time,temperature,rain"
    valid_line = "2026-08-12T09:00,1.5,0.00"
    long_file = [
        f"{NOW - offset * 7 * MINUTE:%Y-%m-%dT%H:%M},{offset},0" for offset in range(90)
    ]
    files = [
        (
            "Alpha",
            [
                "latitude,longitude",
                "2026-08-01T00:00,9,9",
                "times,x",
                "",
                header,
                valid_line,
                "",
            ],
        ),
        ("Alpha", ['"time","t","p"', '"2026-08-12T09:00:00.999"," 2.5 ","1e-1"']),
        ("new", ["time", "1969-12-31T23:59:59.500,1,1", "1969-12-31T23:59:59,2,2"]),
        ("hot mast", [header, *long_file]),
        ("header only", [header]),
        ("no header", [" time,a,b", "Time,a,b", '"time,x",a', valid_line]),
        ("empty", [""]),
    ]
    invalid_lines = [
        header,
        " ",
        ",,",
        valid_line + ",",
        "2026-08-12T09:00,1",
        "2026-02-29T09:00,1,1",
    ]
    invalid_lines += [
        " " + valid_line,
        "2026-08-12T09:00,NaN,1",
        "2026-08-12T09:00:00.5,1,1",
    ]
    files += [
        ("Alpha", [header, valid_line, invalid_line, valid_line, invalid_line])
        for invalid_line in invalid_lines
    ]
    return [
        (10 * file_id, line_no, station, text)
        for file_id, (station, lines) in enumerate(files)
        for line_no, text in enumerate(lines, 1)
    ]


def _generate_weather_rows(
    rng: Random, time_col: str, tag_col: str, fields: list[str], timestamps: list
) -> list:
    rows = []
    for row_id in range(500):
        field_values = {name: str(round(rng.gauss(3, 8), 1)) for name in fields}
        default_tag = "snow" if float(field_values[fields[0]]) < 0 else "rain"
        if row_id % 9 == 0:
            field_values[rng.choice(fields)] = rng.choice(
                INVALID_NUMBERS + EDGE_CASE_NUMBERS
            )
        tags = [default_tag] * 12 + [
            None,
            "",
            "none",
            "null",
            "Rain",
            " rain",
            "Fog, a=b",
        ]
        record = {
            time_col: rng.choice(timestamps),
            tag_col: rng.choice(tags),
            **field_values,
        }
        rows.append(
            {
                "row_id": row_id * 7,
                "site": rng.choice(["hot", "hot", "B", ""]),
                **record,
            }
        )
    return [*rows, {"row_id": -1, "site": "nothing loads"}]


def _generate_offset_weather_rows(rng: Random) -> list[dict]:
    timestamps = [
        f"2026-07-{day:02} 0{h}:00:00.000 +0200"
        for day in range(1, 25)
        for h in range(3)
    ]
    timestamps += [
        "2026-07-01 00:30:00.999 +0230",
        "2026-06-30 18:30:00.000 -0330",
        None,
        "",
    ]
    timestamps += ["1969-12-31 23:59:59.500 +0000", "2027-01-01 00:00:00.000 -0000"]
    timestamps += [
        "2026-02-30 00:00:00.000 +0100",
        "2026-07-01 00:00:00 +0200",
        "2026-07-01",
    ]
    fields = ["temperature_c", "humidity", "wind_speed_kmh", "pressure_mb"]
    return _generate_weather_rows(
        rng, "formatted_date", "precip_type", fields, timestamps
    )


def _generate_local_weather_rows(rng: Random) -> list[dict]:
    timestamps = [
        f"7/13/2026 {hour}:{minute}" for hour in range(24) for minute in ("00", "20")
    ]
    timestamps += [
        "07/13/2026 03:00",
        "2/29/2012 0:00",
        "2/29/2011 0:00",
        "13/7/2026 1:00",
        None,
    ]
    timestamps += [
        "7/13/26 1:00",
        "7/13/2026 24:00",
        "7/13/2026 1:0",
        "7/13/2026 1:00 ",
    ]
    fields = ["temp_c", "humidity_pct", "wind_speed_kmh", "pressure_kpa"]
    return _generate_weather_rows(rng, "date_time", "weather", fields, timestamps)


def _generate_views() -> list[tuple]:
    views = [
        (at("1960-01-01"), NOW + DAY, 7 * 86400),
        (NOW - 9 * DAY, NOW, 3600),
        (NOW - 9 * DAY, NOW, 3600),
        (NOW - 50 * HOUR + SECOND / 3, NOW + SECOND / 2, 2242),
        (NOW - DAY, NOW, 0),
        (NOW - DAY, NOW, 2**31 - 1),
        (NOW, NOW - DAY, 60),
        (NOW, NOW, -5),
        (at("2009-01-01"), at("2009-02-01"), 60),
    ]
    return [(view_id, *view) for view_id, view in enumerate(views)]


def _generate_traffic_counts(rng: Random) -> list[dict]:
    peak_hours = {"1000": 8, "10002": 8, "010002": 17, "É": 17, "night": 2, "noon": 12}
    rows = []
    for interval in range(3 * 96):
        event_time = at("2026-07-28") + interval * QUARTER_HOUR
        for sensor in [*peak_hours, "1000", "1000"]:
            volume = 40 * math.exp(
                -((event_time.hour - peak_hours[sensor]) ** 2) / 8
            ) + rng.randrange(3)
            row = {
                "record_id": f"r{rng.randrange(1500)}" if sensor != "1000" else "hot",
                "atd_device_id": sensor,
                "read_date": f"{event_time:%Y-%m-%dT%H:%M:%S}{rng.choice(['', '.000', '.001'])}",
                "intersection_name": rng.choice(['A "B", C\\', "Ñ\t😀", None]),
                "direction": rng.choice(["EASTBOUND", "eastbound", "", None]),
                "movement": rng.choice(["THRU", None]),
                "heavy_vehicle": rng.choice(
                    ["true", "TRUE", "false", " true", "yes", None]
                ),
                "volume": str(int(volume)),
                "speed_average": rng.choice(
                    [f"{rng.uniform(0, 60):.2f}"] * 6 + ["", "0"]
                ),
                "bin_duration": "900",
            }
            if interval % 50 or sensor == "1000":
                rows.append(row)
    edge_cases = {
        name: INVALID_NUMBERS + EDGE_CASE_NUMBERS
        for name in ("speed_average", "bin_duration")
    }
    edge_cases |= {
        "volume": INVALID_NUMBERS + EDGE_CASE_NUMBERS * 2,
        "record_id": [None, ""],
    }
    edge_cases |= {
        "atd_device_id": [None, ""],
        "read_date": [*INVALID_TIMESTAMPS, "1969-12-31T23:50:00"],
    }
    base_row = {**rows[0], "atd_device_id": "faulty", "record_id": "revised"}
    rows += [
        {**base_row, name: value}
        for name, values in edge_cases.items()
        for value in values
    ]
    rows.append({**base_row, "atd_device_id": "negative", "volume": "-1"})
    rng.shuffle(rows)
    return [{"row_id": 5 * i, **row} for i, row in enumerate(rows)]


def _generate_traffic_messages(rng: Random) -> list[tuple]:
    payloads = []
    for step in range(500):
        lag = rng.choice([timedelta(0)] * 10 + [9 * SECOND, 16 * MINUTE, 3 * HOUR])
        event_time = at("2026-08-11T18:00") + step * 50 * SECOND - lag
        record = {
            "record_id": rng.choice([f"r{step}"] * 5 + ["", None, 7]),
            "atd_device_id": rng.choice(["1000"] * 4 + ["1", "01", "a", "A", "É", " "]),
            "read_date": f"{event_time:%Y-%m-%dT%H:%M:%S}",
            "volume": rng.choice([1, 2, 3, -1, 2**31 - 1]),
        }
        payloads.append(json.dumps(record))
        if step % 2:
            payloads.append(rng.choice([payloads[0], rng.choice(payloads)]))
    edge_cases = {
        "volume": ["1", 1.5, 2**31, None, True],
        "atd_device_id": [1, "", None, ["1"]],
    }
    edge_cases |= {
        "read_date": [*INVALID_TIMESTAMPS, 5, "1969-12-31T23:50:00"],
        "extra": [{"volume": "x"}],
    }
    edge_case_payloads = [
        json.dumps({**record, name: value})
        for name in edge_cases
        for value in edge_cases[name]
    ]
    edge_case_payloads += [
        None,
        "",
        "null",
        "{}",
        "junk",
        payloads[0][:-1],
        payloads[0] + "x",
        f"[{payloads[0]}]",
    ]
    payloads[-40:-40] = edge_case_payloads
    return [
        (10**12 + 9 * i, 4 if i < 50 else i % 2, None, payload, NOW + i * SECOND)
        for i, payload in enumerate(payloads)
    ]


def _generate_web_lines(rng: Random) -> list[tuple]:
    links = [
        (site + rng.randrange(20), site + rng.randrange(20))
        for site in range(100, 600, 100)
        for _ in range(70)
    ]
    links += [(site + page, 7) for site in (100, 200, 300) for page in range(20)]
    links += [
        (7, 100),
        (7, 200),
        (7, 400),
        (0, 7),
        (55, 55),
        (10**18 - 1, 56),
        (56, 10**18 - 1),
    ]
    links += [
        (400, 1000),
        *((page, page + 1) for page in range(1000, 1020)),
        (1020, 1010),
    ]
    lines = [f"{src}\t{dst}" for src, dst in links + [(100, 7)] * 200]
    lines += [
        "# 1\t2",
        "",
        " \t",
        " 0100  007\t",
        "1",
        "1\t2\t3",
        "1,2",
        "-1\t2",
        "+1\t2",
        "١\t2",
    ]
    lines += ["1234567890123456789\t2", "1\t2 # note"]
    return [(rng.randrange(1, 7), line) for line in lines]


def _generate_citations(rng: Random) -> list[tuple]:
    edges = [
        (citing, rng.randrange(citing)) for citing in range(1, 120) for _ in range(3)
    ]
    edges += [(citing, 1) for citing in range(2, 120)] + [
        (500, cited) for cited in range(300)
    ]
    edges += [(501, cited) for cited in range(20, 320)] + [
        (citing, citing - 1) for citing in range(501, 520)
    ]
    edges += [(3, 3), (900, 900), (5, 80), (80, 5), (MAX_ID, 519), (0, -MAX_ID)]
    edges += [(None, 777), (778, None), (None, None)] + [(7, 1)] * 400
    rng.shuffle(edges)
    return [(2 * i, *edge) for i, edge in enumerate(edges)]


def _generate_lookups() -> list[tuple]:
    lookups = [
        (119, 0, "out"),
        (119, 0, "out"),
        (1, 119, "in"),
        (3, 3, "both"),
        (5, 80, "both"),
    ]
    lookups += [(MAX_ID, -MAX_ID, "BOTH"), (777, 777, "in"), (None, 1, "in")]
    lookups += [(900, 1, None), (80, None, "in"), (-MAX_ID, -MAX_ID, "out")]
    return [(lookup_id, *lookup) for lookup_id, lookup in enumerate(lookups)]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write all ten tables with their rows in random order."""
    rng = Random(seed)
    tables = {
        "climate_points": _generate_climate_points(rng),
        "climate_lines": _generate_climate_lines(),
        "weather_offset_rows": _generate_offset_weather_rows(rng),
        "weather_local_rows": _generate_local_weather_rows(rng),
        "dashboard_views": _generate_views(),
        "traffic_counts": _generate_traffic_counts(rng),
        "traffic_messages": _generate_traffic_messages(rng),
        "web_link_lines": _generate_web_lines(rng),
        "patent_citations": _generate_citations(rng),
        "patent_lookups": _generate_lookups(),
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rng.sample(rows, len(rows)))
    return str(data_dir)
