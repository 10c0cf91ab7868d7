"""Small synthetic tables, deliberately corrupted so that every kind of data quality issue is common.

Low key cardinality makes duplicates, overlaps and ties frequent. Codes contain quotes, commas, line
breaks and non-BMP characters. The registry is skewed, with one point accounting for a third of its rows.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

NAN = float("nan")
MISSING_VALUES = [None, "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan"]
INVALID_DATES = [
    "20240230",
    "00000101",
    "2024011",
    "2024011 ",
    "2024011T",
    "+2024011",
    "２０２４０１１５",
    "20240115\n",
    "1/2/24",
]
EDGE_CASE_STRINGS = [
    'a"b',
    "x,y",
    "two\nlines",
    "cr\r\nlf",
    " padded ",
    "back\\slash",
    "#hash",
    "\U0001d11eclef",
    "\uffee",
]

PROFILES = ["C1", "C2", "T1", "c1", "C1 ", "\U0001d11eclef", 'a"b', "two\nlines"]
STATIONS = [
    ("101", "101", "05", "A"),
    ("102", "102", "06", "B"),
    ("102", "102", "06", "B"),
    ("103", "103", "05", "A"),
    ("103", "103", "07", "C"),
    ("103", "101", "05", None),
    ("104", "104", "5", "B"),
    ("105", "105", None, "NA"),
    ("105", "105", "06", "A"),
    ("106", "106", "08", "C"),
    ("x,y", "x,y", "2 ", "A"),
    ("201", "101", "09", "A"),
    ("202", "201", "09", "B"),
    ("202", "999", "09", "B"),
    ("203", "202", None, None),
    ("204", "104", "05", "A"),
    ("301", "302", "05", "A"),
    ("302", "301", "05", "A"),
    ("303", "301", "05", "A"),
    ("401", "999", "05", "A"),
    ("402", None, "05", "A"),
    ("403", "402", "05", "A"),
    (None, None, "05", "A"),
    ("NA", "NA", "05", "A"),
]
HEADER = "pdr,station,piva,trattamento,profilo,consumo_annuo,data_inizio,data_fine"


class _RowGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, typical_values, edge_cases=(), rate=0.15):
        return self.random.choice(
            [*edge_cases, *MISSING_VALUES]
            if self.random.random() < rate
            else list(typical_values)
        )

    def number(self, typical_value: float, *edge_cases: float) -> float | None:
        return (
            self.random.choice([None, NAN, *edge_cases])
            if self.random.random() < 0.1
            else typical_value
        )

    def day(self, day: date) -> str | None:
        return self.pick(
            [f"{day:%Y%m%d}", f"{day:%Y%m%d}", f"{day}", f"-{day:%Y%m-%d}-"],
            INVALID_DATES,
            0.05,
        )

    def point(self, min_start_date: date, start_range_days: int) -> tuple:
        point_id = self.random.choice(
            [7, self.random.randrange(40), self.random.randrange(400)]
        )
        valid_from = min_start_date + timedelta(
            days=self.random.choice([0, self.random.randrange(start_range_days)])
        )
        valid_to = valid_from + timedelta(
            days=self.random.choice([-3, 0, 0, 1, 5, 13, 30, 60, 400])
        )
        return (
            self.pick(
                [str(point_id), f"{point_id:014d}", f"{point_id}.0"],
                ["123456789012345", "00", "1.00", *EDGE_CASE_STRINGS],
                0.1,
            ),
            self.pick(
                ["101", "102", "103", self.random.choice(STATIONS)[0]],
                ["999", "101.0", " 101"],
                0.1,
            ),
            self.pick(
                ["11", "00000000011", "22.0", "33", "44", "55"], EDGE_CASE_STRINGS
            ),
            self.pick("YYMG", ["ND", "y", "Y ", *EDGE_CASE_STRINGS]),
            self.pick([*PROFILES, "C1", "C1", "C2"], ["OLD", "ZZ"], 0.1),
            self.number(
                self.random.choice([500.0, self.random.lognormvariate(6, 1)]),
                0.0,
                -0.0,
                -250.5,
                4e6,
            ),
            self.day(valid_from),
            self.pick([self.day(valid_to)], ["99991231"] * 20 + ["00010101"], 0.1),
            self.pick([f"M{self.random.randrange(900)}"], rate=0.4),
        )

    def publication(self) -> tuple:
        day = date(2023, 12, 10) + timedelta(days=self.random.randrange(100))
        kind, slot = self.random.choice(
            [("C", "WKR_18"), ("I", "WKR_11"), (None, None)]
        )
        issue_date = day + timedelta(days=self.random.choice([-2, -1, 1, 1, 20]))
        return (
            self.pick(
                ["Z05", "1005", "06", "ZC07", "Z12 "], ["5", "ZNA", "é\U0001d11e"], 0.05
            ),
            self.day(day),
            kind or self.pick(["C", "I", "P", "P1", "P1", "P5"], ["c", "X", "P6"]),
            slot or self.pick(["WKR_11", "WKR_18"], ["WKR_12"]),
            self.pick(
                [f"{issue_date:%Y%m%d}110000"], ["9", "\uffee", "\U0001d11e"], 0.1
            ),
            self.number(round(self.random.uniform(0.7, 1.4), 4), 1.0, 0.0, -0.5),
        )

    def message(self, update_id: int) -> tuple:
        # The second time range covers the daylight saving gap in the test session's time zone.
        start = self.random.choice([datetime(2024, 2, 14, 20), datetime(2024, 3, 10)])
        changed_at = start + timedelta(
            minutes=10 * self.random.randrange(40),
            microseconds=self.random.choice([0, 0, 1]),
        )
        received_at = changed_at + timedelta(
            hours=self.random.choice([-1, 0, 24, 24.001, 400])
        )
        return (
            update_id,
            changed_at,
            received_at,
            self.pick("UUUD", "uX"),
            *self.point(date(2024, 1, 1), 4)[:8],
        )

    def reading(self, reading_id: int) -> tuple:
        point_id = self.random.choice([7, *self.random.choices(range(60), k=2)])
        elapsed_fraction = self.random.random()
        return (
            reading_id,
            self.pick(
                [str(point_id), f"{point_id:014d}", f"{point_id}.0"],
                ["00", *EDGE_CASE_STRINGS],
                0.1,
            ),
            self.pick(["M1"], ["M2", "m1", "M1 "]),
            self.pick(
                [self.day(date(2023, 9, 25) + timedelta(days=380 * elapsed_fraction))],
                ["00010101", "99991231"],
                0.05,
            ),
            self.number(
                round(1000 * elapsed_fraction, -1), 0.0, -0.0, -5.0, float("inf"), 9e4
            ),
        )

    def lines(self) -> list[tuple]:
        valid_line = "7,101,11.0,Y,C1,1.5e3,2024-01-01,20241231"
        data_lines = [
            valid_line,
            valid_line,
            ",,,,,,,",
            '"7","1,01","","Y ""x""",NA,"-.5","20240101",nan',
            "7,101,11,Y,C1,+5.,20240101,20240230",
            '7,101,11,Y,C1,"1.250,5",x,20241231',
            "7,101,11,Y,C1, 5,20240101,20241231",
            "7,101,11,Y,C1,inf,20240101,20241231",
            '7,1"01,11,Y,C1,5,20240101,20241231',
            '7,"101,11,Y,C1,5,20240101,20241231',
            '7,"101"x,11,Y,C1,5,20240101,20241231',
            valid_line + ",",
            valid_line + ',"' + 'long, "" ' * 5000 + '"',
            valid_line[:9],
            " ",
            "",
            None,
        ]
        quoted_header = ",".join(f'"{name}"' for name in HEADER.title().split(","))
        headers = [
            HEADER,
            f"\ufeff{quoted_header},Note",
            HEADER.upper().replace("PDR,STATION", "STATION,PDR"),
            HEADER + ",PDR",
            HEADER[4:],
            HEADER + ',"open',
            " " + HEADER,
            "",
            None,
        ]
        return [
            *(
                (f"f{file_index}", line_no, text)
                for file_index, header in enumerate(headers)
                for line_no, text in enumerate([header, *data_lines], 1)
            ),
            ("header only", 1, HEADER),
            ("headless", 2, valid_line),
        ]

    def repeated(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 10)
        self.random.shuffle(rows)
        return rows


def generate_adversarial_tables(seed: int = 1) -> dict[str, list[tuple]]:
    generator = _RowGenerator(seed)
    days = [date(2023, 10, 1) + timedelta(days=offset) for offset in range(366)]
    rand = generator.random.random
    profiles = [
        (
            profile,
            generator.day(day),
            generator.number(rand() / 3, 0.0),
            generator.number(rand() / 5),
            day.year,
        )
        for profile in [*PROFILES, "OLD", None]
        for day in days
        if rand() < 0.9 and (profile != "OLD" or day.year == 2023)
    ]
    observations = [
        (code, generator.day(day), generator.number(0.5 + rand()))
        for code in ("A", "B", None)
        for day in days[:170]
    ]
    return {
        "delivery_points": generator.repeated(
            [generator.point(date(2024, 1, 1), 120) for _ in range(600)]
        ),
        "fallback_points": generator.repeated(
            [generator.point(date(2023, 9, 20), 110) for _ in range(300)]
        ),
        "snapshot_points": generator.repeated(
            [generator.point(date(2024, 1, 1), 1)[:6] for _ in range(60)]
        ),
        "point_updates": generator.repeated(
            [generator.message(update_id) for update_id in range(400)]
        ),
        "registry_lines": generator.lines(),
        "weather_feed": generator.repeated(
            [generator.publication() for _ in range(2500)]
        ),
        "load_profiles": generator.repeated(profiles),
        "stations": STATIONS,
        "observatory_weather": generator.repeated(observations),
        "company_classes": [
            ("00000000011", "parent"),
            ("00000000022", "affiliate"),
            ("00000000033", "affiliate"),
        ],
        "meter_readings": generator.repeated(
            [generator.reading(reading_id) for reading_id in range(900)]
        ),
    }
