"""Small input tables with many ties, boundary values, duplicates and malformed records.

All data is synthetic, including the deliberately corrupted JSON and field values.
Keys are skewed: one object and one station each account for about a third of the rows.
"""

import json
import random
from datetime import date, datetime, timedelta

from tests.support import at

_NAN, _INF = float("nan"), float("inf")
_ONE_MICROSECOND = timedelta(microseconds=1)

_OBJECT_IDS = [-(2**63), -5, 0, *range(1, 22), 2**63 - 1]
_UNREGISTERED_IDS = [900, 901]
_STATION_IDS = [-(2**63), -1, 0, *range(1, 14), 2**63 - 1]
_HOT_KEY = 7
_MIN_ROWS = {"registry_objects": 20, "status_codes": 4, "station_state": 3}

_REGISTRY_BOUNDARY_TIMES = [
    *(
        "2023-03-31",
        "2023-06-01",
        "2023-06-30",
        "2023-07-01",
        "2023-12-31",
        "2024-02-29",
        "2024-03-10T02:30",
    ),
    *(
        "2024-05-15",
        "2024-06-01",
        "2024-06-14",
        "2024-06-15",
        "2024-06-16",
        "2024-07-15",
        "2024-07-16",
    ),
]
_EDGE_CASE_INTEGERS = [
    None,
    "",
    "  ",
    "007",
    " +3 ",
    "-5",
    "1.5",
    "1e2",
    "４２",
    "\t4",
    "5\n",
    "-",
    str(2**63),
    "0" * 30 + "9",
]
_EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        " ",
        "2024",
        "2024-02-30",
        "2024-6-1",
        "2024-06-01T24:00:00",
        "2024-06-01 23:59:60",
        "0000-01-01",
    ),
    *(
        "2024-06-01  10:00:00",
        "2024-06-01T10:00",
        "2024-06-01T10:00:00Z",
        "2024-06-01\n",
        " 2024-03-10 02:30:00 ",
    ),
]
_PAYLOADS = [
    *(
        None,
        "",
        "{}",
        "[1,2]",
        "null",
        "T=4",
        '{"temperature":1} x',
        "{'temperature':1}",
        '{"temperature":NaN}',
    ),
    '{"temperature":1,}',
    '{"temperature":-3.25,"humidity":80,"wind_speed":1e1,"precipitation":0}',
    ' {"temperature":"2.5","humidity":80.0,"Wind_speed":3,"precipitation":null} ',
    '{"temperature":true,"temperature":12,"humidity":2147483648,"a.b":{"temperature":9},"":[],"ž":"ū"}',
    '{"humidity":-2147483648,"wind_speed":123456789012345678901234567890,"precipitation":[0.5]}',
]
_INVALID_BODIES = [
    None,
    "",
    "null",
    "<html>",
    "[",
    "[]]",
    "[] []",
    "[,]",
    "{}",
    '"[]"',
    "[17]",
    "[null]",
    "[[]]",
]
_INVALID_IDS = ['"7"', "7.0", "7e0", "null", "true", str(2**63)]
_INVALID_UPDATE_TIMES = [
    '"2024-01-15"',
    '"2024-01-15 10:00:00"',
    '"2023-02-29T10:00:00"',
    "20240115",
    '""',
    "{}",
]


def generate_edge_case_tables(
    seed: int, fraction: float = 1.0
) -> dict[str, list[tuple]]:
    """Return shuffled rows for every table. A small ``fraction`` also leaves out keys and entire groups."""
    rng = random.Random(seed)
    tables = _registry(rng) | _generate_feed_tables(rng) | _generate_reading_tables(rng)
    for rows in tables.values():
        rng.shuffle(rows)
    tables |= _generate_revision_tables(rng)
    return {
        name: rows[: max(round(len(rows) * fraction), _MIN_ROWS.get(name, 0))]
        for name, rows in tables.items()
    }


def _random_skewed_id(rng: random.Random, ids: list[int]) -> int:
    return _HOT_KEY if rng.random() < 1 / 3 else rng.choice(ids)


def _random_period(rng: random.Random) -> tuple[datetime, datetime | None]:
    def random_ts() -> datetime:
        boundary_ts = (
            at(rng.choice(_REGISTRY_BOUNDARY_TIMES))
            + rng.choice([0, 0, -1, 1]) * _ONE_MICROSECOND
        )
        return (
            boundary_ts
            if rng.random() < 0.6
            else at("2023-01-01") + timedelta(hours=6 * rng.randrange(2_300))
        )

    start = random_ts()
    nearby_end = start + timedelta(hours=rng.choice([-30, -1, 0, 5, 24, 48, 720]))
    return start, rng.choices([None, random_ts(), nearby_end], [1, 4, 9])[0]


def _registry(rng: random.Random) -> dict[str, list[tuple]]:
    object_ids = _OBJECT_IDS[:-3] + _OBJECT_IDS[-1:] + _UNREGISTERED_IDS
    statuses = [
        (
            _random_skewed_id(rng, object_ids),
            rng.choice([1, 2, 2, 2, 3, 4, 9]),
            *_random_period(rng),
        )
        for _ in range(260)
    ]
    statuses += rng.sample(statuses, 15)
    plans = [
        (_random_skewed_id(rng, object_ids), *_random_period(rng)) for _ in range(70)
    ]
    for object_id in (_HOT_KEY, 3, 900):
        plan_start = at("2023-01-05T08:00")
        for _ in range(25):
            duration = timedelta(days=rng.choice([0, 0, 6, 29]))
            plans.append(
                (
                    object_id,
                    plan_start,
                    plan_start + duration - timedelta(hours=rng.choice([0, 3])),
                )
            )
            plan_start += duration + timedelta(
                days=rng.choices([1, 2, 30, 31], [12, 1, 1, 1])[0]
            )
    plans += rng.sample(plans, 10)
    rng.shuffle(plans)

    def random_int_string(values: list[int]) -> str | None:
        return (
            rng.choice(_EDGE_CASE_INTEGERS)
            if rng.random() < 0.15
            else str(rng.choice(values))
        )

    def random_ts_string(value: datetime) -> str | None:
        formats = ["%Y-%m-%d", "%Y-%m-%dT%H:%M:%S", " %Y-%m-%d %H:%M:%S"]
        return (
            rng.choice(_EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.15
            else value.strftime(rng.choice(formats))
        )

    imports = []
    for import_id in range(400):
        object_id, code, start, _ = rng.choice(statuses)
        imports.append(
            (
                import_id,
                rng.choices(
                    ["object", "status", "plan", "code", None, "Plan", "code "],
                    [8, 12, 5, 3, 1, 1, 1],
                )[0],
                (
                    rng.choice([None, " "])
                    if rng.random() < 0.4
                    else random_int_string([*range(15, 45), *range(270, 330), 900])
                ),
                random_int_string([object_id, object_id, object_id, 30, 31, 32]),
                random_int_string(list(range(115, 150))),
                random_int_string([code, code, 5]),
                rng.choice([None, " ", "new text", " spaced "]),
                random_ts_string(rng.choice([start, _random_period(rng)[0]])),
                rng.choice([None, None, "", random_ts_string(start)]),
                rng.choice([None, " ", "2024-03-10 02:30:00", " 2024-06-15"]),
                at("2024-06-15T23:59:59.999999"),
            )
        )
    return {
        "registry_objects": [
            (key, key + 100 if abs(key) < 100 else key) for key in _OBJECT_IDS
        ],
        "status_codes": [
            (1, "active"),
            (2, "inactive"),
            (3, " Ąžuolas "),
            (4, "active"),
            (5, "2024-01-01"),
        ],
        "object_statuses": [(key, *row) for key, row in enumerate(statuses)],
        "object_plans": [(key, *row) for key, row in enumerate(plans)],
        "registry_imports": imports,
    }


def _generate_revision_tables(rng: random.Random) -> dict[str, list[tuple]]:
    noon = at("2024-06-22T12:00")
    object_ids = [*_OBJECT_IDS, *_UNREGISTERED_IDS]

    def add_revision_metadata(rows: list[tuple]) -> list[tuple]:
        timestamps = [
            at("2024-06-16"),
            noon,
            noon,
            noon + _ONE_MICROSECOND,
            at("2024-06-29"),
        ]
        return [
            (key, *row, rng.choice(timestamps))
            for key, row in zip(rng.sample(range(1_000), len(rows)), rows)
        ]

    def random_revision_period() -> tuple:
        start, end = _random_period(rng)
        return start, rng.choice(
            [end, end, at("2024-06-22"), at("2024-06-22") - _ONE_MICROSECOND]
        )

    statuses = [
        (
            rng.randrange(-5, 40),
            _random_skewed_id(rng, object_ids),
            rng.choice([1, 2, 9]),
            *random_revision_period(),
        )
        for _ in range(90)
    ]
    return {
        "object_revisions": add_revision_metadata(
            [(rng.choice([1, _HOT_KEY, 900, -9]), 5_000 + i) for i in range(10)]
        ),
        "status_revisions": add_revision_metadata(statuses),
        "plan_revisions": add_revision_metadata(
            [
                (
                    rng.randrange(-5, 30),
                    _random_skewed_id(rng, object_ids),
                    *random_revision_period(),
                )
                for _ in range(50)
            ]
        ),
    }


def _generate_feed_tables(rng: random.Random) -> dict[str, list[tuple]]:
    update_times = [
        None,
        "2024-01-14T23:59:59",
        "2024-01-15T00:00:00",
        "2024-01-15T06:00:00",
        "2024-01-17T00:00:00",
    ]

    def random_json_record(station_id: int) -> str:
        fields = {
            "station_id": str(station_id),
            "data": json.dumps(rng.choice(_PAYLOADS)),
        }
        fields["last_updated"] = json.dumps(
            rng.choice([*update_times, "2024-03-10T02:30:00"])
        )
        members = list(fields.items())
        rng.shuffle(members)
        if rng.random() < 0.2:
            members.insert(
                0,
                rng.choice(
                    [("station_id", '"first"'), ("relay", '{"data":1,"data":[2]}')]
                ),
            )
        if rng.random() < 0.08:
            invalid_members = [
                ("station_id", rng.choice(_INVALID_IDS)),
                ("last_updated", rng.choice(_INVALID_UPDATE_TIMES)),
            ]
            members = rng.choice(
                [
                    members[:-1],
                    [*members, rng.choice([*invalid_members, ("data", "5")])],
                ]
            )
        return "{" + " ,\n".join(f'"{key}":\t{value}' for key, value in members) + "}"

    def random_response(body: str, failure_rate: float) -> tuple:
        status = rng.choice([200, 200, 399])
        if rng.random() < failure_rate:
            status, body = rng.choice(
                [
                    (None, None),
                    (400, body),
                    (500, body),
                    (200, rng.choice(_INVALID_BODIES)),
                ]
            )
        return (
            status,
            None if status is None else rng.choice([None, *range(1, 30)]),
            body,
        )

    def random_json_array(max_size: int) -> str:
        return (
            " ["
            + ",".join(
                random_json_record(_random_skewed_id(rng, _STATION_IDS))
                for _ in range(rng.randint(0, max_size))
            )
            + "]\r\n"
        )

    # Per run day: maximum records per response and failure rate, for the roster feed and then the bulk feed.
    runs = {
        15: (4, 0.2, 3, 0.2),
        16: (6, 0.2, 3, 0.2),
        17: (4, 0.2, 3, 1),
        18: (4, 0.2, 0, 0),
        20: (4, 1, 3, 0.2),
    }
    runs |= {
        21: (0, 0, 3, 0.2),
        25: (6, 0.2, 2, 0.2),
        26: (6, 0.2, 2, 0.2),
        27: (6, 0.2, 2, 0.2),
        28: (4, 1, 3, 1),
    }
    roster_rows, bulk_rows, station_rows = [], [], []
    for day, (
        roster_size,
        roster_failure_rate,
        bulk_size,
        bulk_failure_rate,
    ) in runs.items():
        run_date = date(2024, 1, day)
        roster_rows += [
            (
                run_date,
                *random_response(random_json_array(roster_size), roster_failure_rate),
            )
            for _ in range(14)
        ]
        bulk_rows += [
            (
                run_date,
                *random_response(random_json_array(bulk_size), bulk_failure_rate),
            )
            for _ in range(14)
        ]
        for station_id in _STATION_IDS:
            reported_ids = [station_id, station_id, rng.choice(_STATION_IDS)]
            station_rows += [
                (
                    run_date,
                    station_id,
                    *random_response(
                        random_json_record(rng.choice(reported_ids)), 0.75
                    ),
                )
                for _ in range(rng.choice([0, 1, 9]))
            ]

    def add_unique_ids(rows: list[tuple]) -> list[tuple]:
        return [
            (key, *row)
            for key, row in zip(rng.sample(range(10_000), len(rows)), rows, strict=True)
        ]

    state_times = [
        None,
        at("2024-01-15") - _ONE_MICROSECOND,
        at("2024-01-17") - _ONE_MICROSECOND,
        at("2025-01-01"),
    ]
    return {
        "roster_responses": add_unique_ids(roster_rows),
        "bulk_responses": add_unique_ids(bulk_rows),
        "station_responses": add_unique_ids(station_rows),
        "station_state": [
            (key, rng.choice(_PAYLOADS), rng.choice(state_times))
            for key in [*_STATION_IDS[::2], _HOT_KEY, 99]
        ],
    }


def _generate_reading_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def random_measurements() -> tuple:
        edge_values = [
            None,
            _NAN,
            _INF,
            -_INF,
            -999.9,
            -90.0,
            60.0,
            60.1,
            -0.0,
            -0.4,
            0.5,
            2.5,
            1e23,
        ]
        return (
            (
                rng.choice(edge_values)
                if rng.random() < 0.3
                else rng.randrange(-20, 20) / 4
            ),
            rng.choice([None, -1, 0, 50, 60, 70, 100]),
            rng.choice(edge_values) if rng.random() < 0.2 else rng.randrange(8) / 2,
            rng.choice([*edge_values[:-1], 0.0, 0.25]),
            rng.choice([None, "", "Fog", "fog ", "šalna\n"]),
        )

    def random_ts(first_day: int, days: int) -> datetime:
        on_the_hour = datetime(2024, 1, first_day) + timedelta(
            hours=6 * rng.randrange(4 * days)
        )
        return on_the_hour + rng.choice([0, 0, -1]) * _ONE_MICROSECOND

    history = {
        (_random_skewed_id(rng, _STATION_IDS), random_ts(1, 16)): random_measurements()
        for _ in range(450)
    }
    for day, station_ids in enumerate([(20, 21), (21, 22, 23), (23, 19), (30, 31)], 1):
        for station_id in station_ids:
            for hour in range(3):
                history[station_id, datetime(2024, 1, day, hour)] = (
                    rng.choice([0.0, -0.0]),
                    50,
                    1.0,
                    rng.random(),
                    None,
                )

    readings = []
    for delivery_id in rng.sample(range(10_000), 600):
        key = (
            rng.choice(list(history))
            if rng.random() < 0.4
            else (_random_skewed_id(rng, _STATION_IDS), random_ts(12, 8))
        )
        if rng.random() < 0.02:
            key = (key[0], at(rng.choice(["2000-01-01", "2023-03-12T02:30"])))
        received_at = rng.choice(
            [
                key[1] + timedelta(hours=rng.choice([-30, 0, 1, 2, 100])),
                at("2024-01-15T12:00"),
            ]
        )
        measurements = (
            history[key]
            if key in history and rng.random() < 0.5
            else random_measurements()
        )
        key = rng.choices(
            [key, (None, key[1]), (key[0], None), (None, None)], [20, 1, 1, 1]
        )[0]
        readings.append((delivery_id, *key, received_at, *measurements))
    return {
        "reading_history": [
            (*key, *measurements) for key, measurements in history.items()
        ],
        "station_readings": readings + rng.choices(readings, k=80),
    }
