"""A small synthetic dataset of edge cases, much of it deliberately malformed.

Values are drawn from short lists, so ties, duplicates, exact thresholds, area and day boundaries,
the poles and the antimeridian all occur often. The data is skewed: one MMSI has a third of the rows.
"""

from random import Random

from tests.building import (
    HEADERS,
    MIDNIGHT_SECONDS,
    to_csv_text,
    format_day_first,
    to_datetime,
    make_zip,
)

NAN = float("nan")
HOT_MMSI = 280000000
MMSIS = [HOT_MMSI] * 6 + [
    0,
    21,
    219,
    219000001,
    219000006,
    211000002,
    992191003,
    2**53 + 1,
    -2190004,
]
TIME_STEPS_SECONDS = [
    0,
    0,
    1,
    29,
    30,
    31,
    300,
    600,
    600,
    899,
    900,
    1200,
    1799,
    1800,
    1800,
    1801,
]
POSITIONS = [(x / 32, y / 32) for x in range(-2, 4) for y in range(-1, 3)]
EXTREME_POSITIONS = [
    (180.0, 0.0),
    (-180.0, 0.001),
    (179.9995, 0.0),
    (10.0, 90.0),
    (-170.0, 89.999),
]
INVALID_POSITIONS = [
    (181.0, 91.0),
    (0.0, None),
    (None, 0.0),
    (NAN, 0.0),
    (0.0, NAN),
    (181.0, -91.0),
]
INVALID_TIMES = [
    None,
    "N/A",
    "31/02/2024 00:00:00",
    "1/1/24 0:0:0",
    "01/01/2024 23:59:60",
    " 1/1/2024 1:1:1",
]
TEXTS = [
    None,
    "",
    "NULL",
    "Unknown",
    "Undefined",
    "Alpha",
    "alpha",
    " alpha ",
    'A, "B"',
    "Ærø",
    "  ",
]
NUMBERS = [None, NAN, 0.0, -0.0, 1.9, -1.9, 90.2, 90.7, 3e10]
SPEEDS = [None, -1.0, 0.0, 0.0, 0.0, 0.5, 0.5, 0.6, 2.0, 10.0, 102.2, 102.3]


def generate_tables(seed: int = 7) -> dict[str, list]:
    rng = Random(seed)
    lookup_rows = [(2, "Alpha"), (3, None), (5, "Alpha"), (9, None), (11, "unused")]
    return {
        "ais_reports": _generate_reports(rng),
        "report_archives": _generate_archives(rng),
        "report_lines": _generate_report_lines(rng),
        "country_codes": [
            (5, 219, "Later"),
            (2, 219, "Norland"),
            (3, 211, "N/A"),
            (4, 211, "Too late"),
            (6, None, "Footnote"),
            (7, 21, "Shortland"),
            (8, 280, "Hotland"),
        ],
        "sea_areas": _build_areas(),
        "stored_ship_type": lookup_rows,
        "stored_mobile_type": lookup_rows[:1],
        "stored_nav_status": lookup_rows,
        "stored_mid": [(219, "Old Norland", None), (300, "Gone", "GN")],
        "stored_vessel": [
            {
                "mmsi": HOT_MMSI,
                "name": "Alpha",
                "ship_type_id": 2,
                "width": 1,
                "country_id": 280,
            },
            {"mmsi": 219000001, "ship_type_id": 4, "country_id": 219},
            {"mmsi": 21, "ship_type_id": 3, "imo": "7"},
            {"mmsi": 555, "name": "é" * 40_000, "ship_type_id": 11, "country_id": 1},
        ],
        "stored_message": _generate_messages(rng),
        "stored_trajectory": _generate_stored_lines(rng),
    }


def _generate_track(
    rng: Random, mmsi: int, start_seconds: int, num_reports: int
) -> list[dict]:
    seconds = start_seconds
    row = {"mmsi": mmsi}
    rows = []
    for _ in range(num_reports):
        seconds += rng.choice(TIME_STEPS_SECONDS)
        for name in sorted(HEADERS.keys() - {"mmsi"}):
            if name not in row or rng.random() < 0.15:
                is_numeric = HEADERS[name] in (
                    "ROT",
                    "COG",
                    "Heading",
                    "Width",
                    "Length",
                    "Draught",
                )
                row[name] = rng.choice(
                    NUMBERS if is_numeric or len(HEADERS[name]) == 1 else TEXTS
                )
        if not rows or rng.random() < 0.4:
            position = rng.choice(
                POSITIONS if rng.random() < 0.85 else EXTREME_POSITIONS
            )
            speed = rng.choice(SPEEDS)
        eta = rng.choice(
            [None, "", format_day_first(seconds + rng.choice(TIME_STEPS_SECONDS))]
        )
        row |= {
            "longitude": position[0],
            "latitude": position[1],
            "sog": speed,
            "eta": eta,
        }
        rows.append(row | {"report_time": format_day_first(seconds)})
    return rows


def _generate_reports(rng: Random) -> list[dict]:
    rows = []
    for mmsi in MMSIS + [None]:
        for midnight in (0, MIDNIGHT_SECONDS, MIDNIGHT_SECONDS + 3 * 86_400):
            rows += _generate_track(
                rng, mmsi, midnight - rng.choice([1_800, 7_200, 9_000]), 22
            )
    for mmsi, (longitude, latitude) in zip(MMSIS[-5:], EXTREME_POSITIONS):
        encounter = {
            "report_time": format_day_first(MIDNIGHT_SECONDS + 86_400 - mmsi % 2),
            "sog": 2.0,
            "eta": None,
        }
        rows.append(
            rows[0]
            | encounter
            | {"mmsi": mmsi, "longitude": longitude, "latitude": latitude}
        )
    for row in rng.sample(rows, 240):
        longitude, latitude = rng.choice(INVALID_POSITIONS)
        overrides = [
            {},
            {},
            {name: "n/a" for name, value in row.items() if value == ""},
            {"report_time": row["report_time"].replace("/0", "/")},
            {"report_time": rng.choice(INVALID_TIMES)},
            {"eta": rng.choice(INVALID_TIMES)},
            {"longitude": longitude, "latitude": latitude},
        ]
        rows.append(row | rng.choice(overrides))
    rows += [rows[5]] * 60 + [rows[5] | {"mmsi": 444, "longitude": None}]
    rows += [
        rows[5] | {"report_time": time}
        for time in ("1/1/1800 0:0:0", "31/12/2200 23:59:59")
    ]
    seq_numbers = rng.sample(range(-1_000, 10_000), len(rows))
    return [
        row | {"seq": seq, "batch_id": rng.choice([-1, 2, 7])}
        for row, seq in zip(rows, seq_numbers)
    ]


def _build_areas() -> list[tuple]:
    def make_ring(*vertices: tuple[float, float], scale: float = 1 / 32) -> list[dict]:
        return [{"x": x * scale, "y": y * scale} for x, y in vertices]

    return [
        (1, "Square", "port", make_ring((0, 0), (1, 0), (1, 1), (0, 1))),
        (2, "Overlap", "port", make_ring((1, 1), (1, 2), (3, 2), (3, 1), (1, 1))),
        (3, None, "port", make_ring((-2, -1), (0, -1), (-2, 1))),
        (
            4,
            "Edge",
            "port",
            make_ring((179, -1), (185, -1), (185, 1), (179, 1), scale=1),
        ),
        (5, "Bow tie", "protected", make_ring((-2, -1), (2, 3), (2, -1), (-2, 3))),
        (6, "Thin", "cable", make_ring((0.4, -5), (0.41, -5), (0.61, 5), (0.6, 5))),
        (7, "Flat", "cable", make_ring((-1, 0), (2, 0), (-1, 0))),
        (8, "Notch", "anchorage", make_ring((-2, 0), (3, 0), (3, 2), (1, 1), (-2, 2))),
        (
            9,
            "World",
            "district",
            make_ring((-180, -90), (180, -90), (180, 90), (0, 0), scale=1),
        ),
        (10, "Ocean", None, make_ring((-20, -20), (20, -20), (0, 1 / 32), scale=1)),
        (11, "Line", "port", make_ring((0, 0), (3, 2))),
        (12, "Nothing", "port", None),
        (13, "Off the map", "port", make_ring((200, 0), (201, 0), (200, 1), scale=1)),
    ]


def _generate_messages(rng: Random) -> list[dict]:
    rows = [
        {
            "report_time": to_datetime(
                MIDNIGHT_SECONDS - 4 * 86_400 + rng.randrange(-12, 12) * 300
            ),
            "vessel_mmsi": rng.choice(MMSIS + [None]),
            "mobile_type_id": rng.choice([1, 2]),
            "nav_status_id": rng.choice([3, 4, 9]),
            "sog": rng.choice(SPEEDS),
            "destination": rng.choice(TEXTS),
        }
        for _ in range(200)
    ]
    return rows + rows[:30] + [rows[0]] * 50


def _generate_stored_lines(rng: Random) -> list[tuple]:
    def make_trajectory(num_vertices: int) -> list[dict]:
        positions = rng.choices(
            POSITIONS + EXTREME_POSITIONS + [(181.0, 0.0), (-1e-9, -91.0)],
            k=num_vertices,
        )
        return [
            {
                "x": x,
                "y": y,
                "m": MIDNIGHT_SECONDS - 4 * 86_400 + rng.randrange(-6, 6) * 900.0,
            }
            for x, y in positions
        ]

    typical_rows = [(mmsi, make_trajectory(6)) for mmsi in MMSIS[-6:-1]]
    return [
        (HOT_MMSI, make_trajectory(4_200)),
        (0, make_trajectory(1)),
        (21, None),
        (555, []),
        (666, make_trajectory(2)),
        *typical_rows,
    ]


def _generate_csv_records(rng: Random) -> tuple[list[dict], list[str]]:
    rows = [
        row
        for mmsi in rng.sample(MMSIS[:-1], 3)
        for row in _generate_track(rng, mmsi, MIDNIGHT_SECONDS, 3)
    ]
    rows += [row | {"Channel": rng.choice(["", "N/A", "B"])} for row in rows[:4]]
    columns = [*HEADERS, "Channel"][: rng.choice([26, 27])]
    return rows, rng.sample(columns, len(columns))


def _generate_archives(rng: Random) -> list[tuple]:
    contents = [
        make_zip(to_csv_text(*_generate_csv_records(rng), rng.choice(["\n", "\r\n"])))
        for _ in range(25)
    ]
    rows, columns = _generate_csv_records(rng)
    valid_csv = to_csv_text(rows, columns)
    contents += [
        contents[0],
        contents[0],
        make_zip(
            "﻿" + to_csv_text([rows[0] | {"name": 'two\n\n"lines"\r\n'}]) + "\n\r\n"
        ),
        make_zip(to_csv_text([])),
        make_zip(
            to_csv_text(
                [rows[0] | {"latitude": 91, "mmsi": None, "report_time": "never"}]
            )
        ),
        None,
        contents[1][:-30],
        make_zip(),
        make_zip(""),
        make_zip(valid_csv, valid_csv),
        make_zip(valid_csv.encode("utf-16")),
        make_zip(to_csv_text(rows, [*columns, "mmsi"])),
        make_zip(valid_csv + "too,few\n"),
        make_zip(valid_csv + '"never closed\n' + valid_csv.replace('"', "")),
        make_zip(
            to_csv_text(
                [rows[0] | {"eta": "soon"}, rows[0] | {"latitude": 91, "sog": "1 "}]
            )
        ),
        make_zip(to_csv_text([rows[0] | {"eta": "soon"}, rows[0] | {"mmsi": None}])),
        make_zip(to_csv_text([*rows, rows[0] | {"eta": "soon"}])),
    ]
    archive_ids = rng.sample(range(-20, 200), len(contents))
    return [
        (archive_id, "same name.zip", content)
        for archive_id, content in zip(archive_ids, contents)
    ]


def _generate_report_lines(rng: Random) -> list[tuple]:
    files = {}
    for name in ("plain.csv", "_hidden", "../a b/%20é*.csv", ""):
        header, *lines = to_csv_text(*_generate_csv_records(rng)).splitlines()
        malformed_lines = [
            "",
            header,
            lines[0][:20],
            lines[0] + lines[1],
            '"' + lines[2].replace('"', ""),
            " ",
        ]
        files[name] = [
            header,
            *rng.sample(lines + malformed_lines, len(lines + malformed_lines)),
        ]
    files["short.csv"] = to_csv_text(
        _generate_csv_records(rng)[0], list(HEADERS)[1:]
    ).splitlines()
    files["blank first.csv"] = ["", *files["plain.csv"]]
    files["header only.csv"] = files["plain.csv"][:1]
    rows = [
        (line_index * 10 + file_index, name, line)
        for file_index, (name, lines) in enumerate(files.items())
        for line_index, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))
