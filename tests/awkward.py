"""Generate a small dataset in which nearly every row is an edge case.

All data is synthetic, including the deliberately corrupted payloads. Timestamps lie on a coarse
grid around both DST transitions, so that ties and gaps exactly equal to a threshold are common.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from tests.builders import (
    parse_timestamp,
    make_observation,
    make_reading,
    make_topic_record,
    response,
    as_utc,
    write_tables,
)

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)

STATIONS = ["9020"] * 6 + [
    "A",
    "A",
    "B",
    "B",
    "a",
    "A ",
    "",
    "010",
    "10",
    "é",
    "Ａ",
    "🚲",
    None,
]
MUNICIPALITIES = ["Paris"] * 14 + ["paris", "Paris ", "Évry", "Évry", "all", "", None]
FLAGS = ["OUI"] * 8 + ["NON", "oui", "", None]
SKY_CONDITIONS = [
    "clear",
    "clear",
    "rain",
    " Rain ",
    "SNOW",
    "fog",
    "\tfog",
    "all",
    "",
    "  ",
    None,
]
HOUR_LABELS = [
    "0:00",
    "9:00",
    "09:30",
    "23:59",
    "24:00",
    "9h",
    "9:0",
    " 9:00",
    "9:00\n",
    9,
    None,
]
EXTREME_TIMESTAMPS = ["1900-01-01", "1969-12-31 23:57", "1970-01-01", "2000-01-01"]
INVALID_TIMESTAMPS = [
    "",
    "n/a",
    "9:00",
    "2024",
    "2024-13-45",
    "2024-02-30T10:00:00Z",
    1.5,
    True,
    [],
    None,
]
INVALID_NUMBERS = ["3", 3.5, 4.0, True, INT_MAX + 1, 10**30, [1], {"n": 1}, ""]
NON_OBJECT_PAYLOADS = [
    "",
    " ",
    "null",
    "[]",
    "[{}]",
    "7",
    '"{}"',
    "{oops",
    "{} {}",
    "{'a': 1}",
    "<html>",
]


class _EdgeCaseGenerator(random.Random):
    def sometimes(self, probability: float) -> bool:
        return self.random() < probability

    def time(self) -> datetime:
        if self.sometimes(0.02):
            return parse_timestamp(self.choice(EXTREME_TIMESTAMPS))
        start, hours = self.choice(
            [("2024-03-30 12:00", 60)] * 4 + [("2023-10-28 20:00", 30)]
        )
        hour_start = parse_timestamp(start) + timedelta(hours=self.randrange(hours))
        offset_seconds = self.choice(
            [0] * 8 + [-300, -1e-6, 1e-6, 0.25, 299, 300, 600, 1800]
        )
        return hour_start + timedelta(seconds=offset_seconds)

    def arrival(self, event_time: datetime) -> datetime:
        delay = timedelta(minutes=self.choice([0, 0, 1, 1, 5, 60, -30, 2000, 9000]))
        sent_at = (
            event_time
            if event_time.year > 2000
            else self.choice(
                [parse_timestamp("2023-10-28"), parse_timestamp("2024-04-01")]
            )
        )
        return sent_at + delay

    def number(self, typical_values: list[int]) -> int | None:
        if self.sometimes(0.88):
            return self.choice(typical_values)
        return self.choice([None, None, None, -1, 0, 255, INT_MAX, INT_MIN])

    def json_number(self, typical_values: list[int]):
        return (
            self.choice(INVALID_NUMBERS)
            if self.sometimes(0.04)
            else self.number(typical_values)
        )

    def json_time(self, time: datetime):
        if self.sometimes(0.05):
            return self.choice(INVALID_TIMESTAMPS)
        local_time = as_utc(time).astimezone(
            timezone(timedelta(minutes=self.choice([0, 60, 120, -210])))
        )
        variants = [local_time.isoformat()] * 5 + [
            f"{time.isoformat()}Z",
            time.isoformat(),
        ]
        variants += [
            local_time.isoformat(timespec="minutes"),
            f"{time.year}-{time.month}-{time.day}",
        ]
        return self.choice([*variants, int(local_time.timestamp())])

    def flawed(self, fields: dict) -> dict:
        pairs = [pair for pair in fields.items() if self.sometimes(0.98)]
        if self.sometimes(0.1):
            pairs += [
                ("relay", {"capacity": 1, "wind": [2]}),
                ("Capacity", 1),
                ("WIND", 1),
            ]
            self.shuffle(pairs)
        return dict(pairs)

    def text(self, payload: dict) -> str | None:
        text = json.dumps(
            payload, ensure_ascii=self.sometimes(0.5), indent=self.choice([None, 1])
        )
        if self.sometimes(0.9):
            return text
        truncated = text[: self.randrange(len(text))]
        return self.choice(
            [None, truncated, truncated, f"{text} x", self.choice(NON_OBJECT_PAYLOADS)]
        )

    def station_members(self, event_time: datetime) -> dict:
        return {
            "duedate": self.json_time(event_time),
            "stationcode": self.choice([*STATIONS, 9020, True]),
            "numbikesavailable": self.json_number([0, 0, 1, 5, 20]),
            "numdocksavailable": self.json_number([0, 3, 15]),
            "capacity": self.json_number([20]),
            "nom_arrondissement_communes": self.choice(MUNICIPALITIES),
        }

    def weather_members(self, event_time: datetime) -> dict:
        return {
            "date": self.json_time(event_time),
            "hour_data": self.choice(HOUR_LABELS),
            "temperature": self.json_number([-6, -5, -1, 0, 4, 5, 12]),
            "wind": self.json_number([0, 9, 10, 25]),
        }


def _generate_station_readings(rng: _EdgeCaseGenerator) -> list[dict]:
    rows = []
    for _ in range(1500):
        event_time = rng.time()
        rows.append(
            make_reading(
                None if rng.sometimes(0.02) else event_time,
                rng.choice(STATIONS),
                rng.number([0, 0, 0, 1, 5, 20]),
                received_at=rng.arrival(event_time),
                numdocksavailable=rng.number([0, 3, 15]),
                capacity=rng.number([20] * 8 + [30]),
                nom_arrondissement_communes=rng.choice(MUNICIPALITIES),
                name=rng.choice(
                    ["Quai"] * 20 + ['Place "A", nord', "", "x" * 2000, None]
                ),
                is_installed=rng.choice(FLAGS),
                is_renting=rng.choice(FLAGS),
                is_returning=rng.choice(FLAGS),
                mechanical=rng.number([0, 1, 4]),
                ebike=rng.number([0, 1]),
            )
        )
    start = parse_timestamp("2024-03-29 23:00")
    flatline_hours = {
        "frozen": range(0, 73, 3),
        "a day": range(25),
        "nearly": range(24),
    }
    for station, hours in flatline_hours.items():
        rows += [
            make_reading(start + timedelta(hours=hour), station, 0) for hour in hours
        ]
    return rows + rng.sample(rows, 60)


def _generate_weather_readings(rng: _EdgeCaseGenerator) -> list[dict]:
    rows = []
    for _ in range(130):
        event_time = rng.time()
        rows.append(
            make_observation(
                None if rng.sometimes(0.03) else event_time,
                rng.number([-6, -5, -1, 0, 4, 5, 12]),
                rng.number([0, 9, 10, 25]),
                rng.number([55, 70, 99, 104]),
                rng.choice(SKY_CONDITIONS),
                received_at=rng.arrival(event_time),
            )
        )
    return rows + rng.sample(rows, 8)


def _generate_messages(
    rng: _EdgeCaseGenerator, generate_fields, num_messages: int
) -> list[dict]:
    rows = [
        make_topic_record(b"\x8b\xff\xfe"),
        make_topic_record(b'{"hour_data": "\xe9", "stationcode": "\xe9"}'),
    ]
    for _ in range(num_messages):
        event_time = rng.time()
        rows.append(
            make_topic_record(
                rng.text(rng.flawed(generate_fields(event_time))),
                rng.arrival(event_time),
            )
        )
    return rows


def _generate_station_responses(rng: _EdgeCaseGenerator) -> list[dict]:
    def generate_record():
        extra_fields = {
            "is_installed": rng.choice(FLAGS),
            "name": "Q",
            "ebike": rng.json_number([1]),
        }
        if rng.sometimes(0.08):
            return rng.choice(
                [None, 5, "text", [], {}, {"fields": None}, {"fields": [1]}]
            )
        return {"fields": rng.flawed(rng.station_members(rng.time()) | extra_fields)}

    sizes = [0, 1, 10, 1200] + [11, 12] * 30
    bodies = [
        {"nhits": size, "records": [generate_record() for _ in range(size)]}
        for size in sizes
    ]
    bodies += [
        {},
        {"records": None},
        {"records": {"a": 1}},
        {"records": "[1]"},
        {"error": "busy"},
    ]
    return [
        response(rng.text(body), fetched_at=rng.arrival(rng.time())) for body in bodies
    ]


def _generate_weather_responses(rng: _EdgeCaseGenerator) -> list[dict]:
    def generate_entry():
        extra_fields = {
            "humidity": rng.json_number([70]),
            "sky": rng.choice(SKY_CONDITIONS),
        }
        if rng.sometimes(0.08):
            return rng.choice([None, 5, "{text", [], {}])
        return rng.flawed(rng.weather_members(rng.time()) | extra_fields)

    keys = ["hour1", "hour2", "hour10", "hour11", "hour999999999"]
    keys += ["hour0", "hour011", "hour1000000000", "Hour3", "hour4 ", "now"]
    bodies = [
        {"hour_hour": {key: generate_entry() for key in rng.sample(keys, 9)}}
        for _ in range(60)
    ]
    bodies += [
        {},
        {"hour_hour": {}},
        {"hour_hour": None},
        {"hour_hour": [{}]},
        {"hour_hour": 3},
    ]
    return [
        response(rng.text(body), fetched_at=rng.arrival(rng.time())) for body in bodies
    ]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write all six tables to ``folder`` and return its path."""
    rng = _EdgeCaseGenerator(seed)
    tables = {
        "station_readings": _generate_station_readings(rng),
        "weather_readings": _generate_weather_readings(rng),
        "station_messages": _generate_messages(rng, rng.station_members, 1200),
        "weather_messages": _generate_messages(rng, rng.weather_members, 400),
        "station_snapshots": _generate_station_responses(rng),
        "weather_snapshots": _generate_weather_responses(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(folder, **tables)
