"""A small synthetic fleet dataset that covers the jobs' edge cases.

Tracks cross the pole, the prime meridian, the antimeridian and midnight. Gaps equal the limits or
exceed them by as little as a microsecond, speeds are exactly on the thresholds, one hot key holds
over a third of the rows, and some rows and messages are deliberately corrupted.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone

from tests.building import KM_PER_DEGREE

TOWNS = [
    (48.8566, 2.3522),
    (48.87, 2.36),
    (-16.8, 179.999),
    (0.0005, -0.0005),
    (89.998, 30.0),
]
VEHICLES = ["a", "A", "a ", "", "7", "é", "é", "車", "\U0001f697", "￮", 'q"', "true"]
SHARED_ID = "default"
START_TIMES = [
    datetime(2025, month, day, 23, 52, tzinfo=UTC)
    for month, day in [(2, 27), (2, 28), (3, 4), (3, 5), (3, 7), (3, 9)]
] + [datetime(2025, 3, 9, 2, 25, tzinfo=UTC), datetime(2025, 3, 9, 5, 25, tzinfo=UTC)]
EDGE_CASE_GAPS_S = [2, 5, 5.000001, 10, 59, 60, 60.001, 299.999, 300, 300.001, 2000]
SPEEDS = [0.0, 0.0, 2.999, 3.0, 15.0, 27.0, 50.0, 100.0, 100.5, 112.5, 300.0]
EDGE_CASE_NUMBERS = [math.nan, math.inf, -math.inf, 0.0, 91.0, 181.0, -1.0, 300.5, 1e15]
# Synthetic message corruption: payloads that are not valid records, and wrongly typed fields.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"{}",
    b"[1]",
    b"hello",
    b'{"vehicle_id": "a", "lati',
]
MISTYPED_VALUES = [None, True, "n/a", "12,5", [1], {"a": 1}, "2025-02-30T10:00:00"]


def _generate_track(
    rng: random.Random, vehicle_id: str, origin: tuple, ts: datetime
) -> list[list]:
    (latitude, longitude), speed, heading = origin, 0.0, rng.uniform(0, math.tau)
    ts += timedelta(microseconds=rng.choice([0, 0, 250_000, rng.randrange(10**6)]))
    rows = []
    for _ in range(rng.choice([1, 2, 150, 150, 200])):
        rows.append([vehicle_id, latitude, longitude, ts, speed / 3600, speed])
        if rng.random() < 0.05:
            speed = rng.choice(SPEEDS)
            heading = rng.uniform(0, math.tau)
        step_deg = speed / 3600 / KM_PER_DEGREE
        longitude += (
            step_deg * math.sin(heading) / max(math.cos(math.radians(latitude)), 1e-4)
        )
        latitude = min(latitude + step_deg * math.cos(heading), 90.0)
        longitude = (longitude + 180) % 360 - 180
        ts += timedelta(
            seconds=rng.choice(EDGE_CASE_GAPS_S) if rng.random() < 0.03 else 1
        )
    return rows


def _generate_scenario_rows(rng: random.Random) -> list[list]:
    rows = []
    for start_time in START_TIMES:
        towns = rng.sample(TOWNS, 2)
        for vehicle_id in [SHARED_ID] * 4 + rng.sample(VEHICLES, 4):
            track = _generate_track(rng, vehicle_id, rng.choice(towns), start_time)
            rows += track
        rows += [[rng.choice(["twin", "Twin"]), *row[1:]] for row in track]
    for row in rng.sample(rows, len(rows) // 12):
        duplicate = list(row)
        if rng.random() < 0.6:
            duplicate[rng.choice([1, 2, 4, 5])] = rng.choice(EDGE_CASE_NUMBERS)
        rows.append(duplicate)
    return rows + [rows[20]] * 40


def _inject_nulls(rng: random.Random, row: list) -> tuple:
    return tuple(None if rng.random() < 0.004 else value for value in row)


def _format_timestamp_randomly(rng: random.Random, ts: datetime) -> str | int:
    iso_variants = [
        ts.replace(tzinfo=None).isoformat(),
        ts.isoformat().replace("+00:00", "Z"),
        ts.astimezone(timezone(timedelta(hours=5, minutes=45))).isoformat(),
    ]
    return rng.choice(
        iso_variants if ts.microsecond else [*iso_variants, int(ts.timestamp())]
    )


def _generate_topic_messages(
    rng: random.Random, events: list[tuple[datetime, dict]]
) -> list[tuple]:
    messages = []
    for offset, (ts, record) in enumerate(events):
        key = rng.choices([record["vehicle_id"].encode(), None, b"relay"], [30, 1, 1])[
            0
        ]
        if record["vehicle_id"] == "7":
            record["vehicle_id"] = rng.choice([7, "7"])
        if rng.random() < 0.02:
            record[rng.choice(list(record))] = rng.choice(MISTYPED_VALUES)
        payload = json.dumps(record).encode()
        if rng.random() < 0.01:
            payload = rng.choice(
                [*MALFORMED_PAYLOADS, payload + b" x", payload + payload, payload[:-1]]
            )
        arrived_at = _truncate_to_millis(ts) + timedelta(
            seconds=rng.choices([0, 10, 900], [50, 1, 1])[0]
        )
        messages.append((offset, offset % 3, key, payload, arrived_at))
    return messages


def _truncate_to_millis(ts: datetime) -> datetime:
    return ts.replace(microsecond=ts.microsecond // 1000 * 1000)


def _generate_locations(rng: random.Random) -> list[tuple]:
    geofences = [
        (
            min(latitude + rng.uniform(-0.004, 0.004), 90.0),
            longitude * rng.choice([1, -1]),
            radius,
        )
        for latitude, longitude in TOWNS
        for radius in (0.05, 0.3, 0.3, 2.0, 2.5)
    ]
    geofences += [
        (90.0, 0.0, 0.2),
        (-16.8, -180.0, 0.5),
        (-48.8566, -177.6478, 20_015.0),
    ]
    geofences += [
        (40.0, 0.0, radius) for radius in (1002.0, 1e300, math.inf, math.nan, 0.0, -1.0)
    ]
    geofences += [
        (None, 2.0, 9e3),
        (48.0, None, 9e3),
        (48.0, 2.0, None),
        (148.0, 2.0, 9e3),
    ]
    geofences += [(math.nan, 2.0, 9e3), geofences[1]]
    return [(f"place {index}", *geofence) for index, geofence in enumerate(geofences)]


def tables(seed: int = 5) -> dict[str, list[tuple]]:
    """Generate the rows of all tables, keyed by table name."""
    rng = random.Random(seed)
    staged = _generate_scenario_rows(rng)
    rng.shuffle(staged)
    raw, enriched = [], []
    for vehicle_id, latitude, longitude, ts, distance, speed in staged:
        position = {
            "vehicle_id": vehicle_id,
            "latitude": latitude,
            "longitude": longitude,
        }
        raw.append((ts, {**position, "timestamp": _format_timestamp_randomly(rng, ts)}))
        motion = {
            "timestamp": _truncate_to_millis(ts).isoformat(),
            "distance_km": distance,
            "speed": speed,
        }
        enriched.append((ts, {**position, **motion}))
    metric_values = [None, None, 1.5, 2.5, math.nan]
    minutes = sorted({row[3].strftime("%Y-%m-%dT%H:%M:00") for row in staged})
    return {
        "staged_fixes": [tuple(row) for row in staged],
        "gps_fixes": [_inject_nulls(rng, row[:4]) for row in staged] + [(None,) * 4],
        "location_messages": _generate_topic_messages(rng, raw),
        "enriched_messages": _generate_topic_messages(rng, enriched),
        "locations": _generate_locations(rng),
        "vehicle_store": [
            (vehicle_id, *rng.choices(metric_values, k=2))
            for vehicle_id in [*VEHICLES[:6], "sold"]
        ],
        "summary_updates": [
            (
                rng.randrange(3),
                rng.choice([*VEHICLES[2:], None]),
                *rng.choices(metric_values, k=2),
            )
            for _ in range(40)
        ]
        + [(9, "never set", None, None)],
        "fastest_store": [
            (minute, "stale", rng.choice([*SPEEDS, math.nan, 1e20]))
            for minute in [*minutes[::2], "2020-01-01T00:00:00"]
        ],
    }
