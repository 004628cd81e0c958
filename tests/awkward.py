"""A small trial dataset of edge cases. All data, including the malformed text, is synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from lidwise.schemas import (
    GASES,
    LOGGER_HEADERS,
    MEASUREMENT_COLUMNS,
    TABLE_TYPES,
    VALUE_COLUMNS,
)
from tests.support import INF, NAN, write_trial

# Closures overlap New York's daylight saving gap and cross midnight.
_START_TIMES = [
    datetime(2024, 3, 10, 1, 58),
    datetime(2024, 3, 31, 23, 57),
    datetime(2024, 4, 4, 9),
]
_HOUR = timedelta(hours=1)


def write_edge_case_trial(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    readings = _generate_readings(rng)
    keyed_rows = [row for row in readings if row["chamber_id"] and row["reading_time"]]

    def sample_time() -> datetime:
        return rng.choice(keyed_rows)["reading_time"]

    def to_records(table: str, values) -> list[dict]:
        return [dict(zip(TABLE_TYPES[table], row)) for row in values]

    fixes = [
        row
        | {
            "fix_id": fix_id,
            "issued_at": rng.choice(_START_TIMES),
            "is_delete": rng.random() < 0.4,
        }
        | {
            "chamber_status": rng.choice([0, 1, None]),
            "chamber_id": rng.choice([1, 2, 77]),
        }
        for fix_id, row in enumerate(rng.choices(keyed_rows, k=60) * 2)
    ]
    hours = [
        start.replace(minute=0) + _HOUR * offset
        for start in _START_TIMES
        for offset in range(-30, 3)
    ]
    weather = [
        (
            site,
            hour,
            _maybe_corrupt(rng, 25, 0.1),
            _maybe_corrupt(rng, rng.randint(999, 1001), 0.1),
            500,
            0,
        )
        for site in (1, 2)
        for hour in rng.sample(hours, 75)
    ]
    probes = [
        (
            plot,
            time,
            _maybe_corrupt(rng, rng.uniform(-9, 5), 0.1),
            _maybe_corrupt(rng, rng.uniform(15, 30), 0.1),
        )
        for plot in (1, 2, 3)
        for time in sorted(
            {
                *rng.sample(hours, 5),
                *(sample_time() - 24 * _HOUR * (n % 2) for n in range(20)),
            }
        )
    ]
    activities = ["drain", " Flood ", "FERTILISE", "weed", None]
    activity_starts = [
        sample_time() - _HOUR * rng.choice([0, 0, 0.5, 24, 21 * 24, 100])
        for _ in range(20)
    ] * 2
    verdicts = ["clean", " Bubble", "LEAK ", "noisy", "unsure", None]
    return write_trial(
        folder,
        readings=readings,
        logger_lines=to_records(
            "logger_lines", _generate_logger_lines(rng, keyed_rows)
        ),
        reading_fixes=fixes,
        slice_requests=to_records(
            "slice_requests",
            [
                (n, rng.choice([1, 2, 3, None]), sample_time(), sample_time())
                for n in range(30)
            ]
            + [
                (30, 1, None, sample_time()),
                (31, 2, datetime(1900, 1, 1), datetime(9000, 1, 1)),
            ]
            + [
                (
                    32,
                    keyed_rows[0]["chamber_id"],
                    keyed_rows[0]["reading_time"],
                    keyed_rows[0]["reading_time"],
                )
            ],
        ),
        chambers=to_records(
            "chambers",
            [
                (1, 1, 1, 0.2, 0.25),
                (2, 1, 1, 0.3, 0.25),
                (3, 2, 1, 0.2, 0.16),
                (4, 3, 2, 0.2, 0.2),
            ]
            + [(5, 4, 2, 0.2, 0.2), (6, 5, None, 0.2, 0.2), (7, None, 2, 0.2, 0.2)]
            + [(8, 1, 3, None, 0.2), (9, 2, 3, 0.2, 0), (10, 99, 3, 0.1, 0.1)]
            + [(50, 6, 4, 0.2, 0.2)],
        ),
        plots=to_records(
            "plots",
            [
                (1, 1, "flooded", date(2024, 3, 1), date(2024, 4, 4), 6.5),
                (2, 1, "flooded", date(2024, 3, 31), None, 0),
                (3, 1, "midseason_drain", date(2024, 3, 10), date(2024, 4, 1), NAN),
                (4, 1, "midseason_drain", None, date(2024, 8, 1), None),
                (5, 2, None, date(2024, 3, 1), date(2024, 7, 1), 7),
                (6, 2, "Flooded", date(2024, 3, 1), date(2024, 3, 1), 7),
            ],
        ),
        soil_probes=to_records("soil_probes", probes + probes[:9]),
        weather=to_records("weather", weather + weather[:40]),
        field_log=to_records(
            "field_log",
            [
                (
                    n,
                    rng.randint(1, 4),
                    start,
                    rng.choice([None, start - _HOUR, start + _HOUR]),
                )
                + (rng.choice(activities), rng.choice([None, "", 'a "note",\nñ']))
                for n, start in enumerate(activity_starts)
            ],
        ),
        span_checks=to_records(
            "span_checks",
            [
                (n, rng.choice([1, 1, 2]), time, rng.choice([*GASES, "CH4"]), 100)
                + (rng.choice([0, -5, None, INF, *range(90, 110)]),)
                for n, time in enumerate([sample_time() for _ in range(12)] * 3)
            ],
        ),
        closure_reviews=to_records(
            "closure_reviews",
            [
                (n, row["chamber_id"], row["reading_time"], rng.choice(verdicts))
                for n, row in enumerate(rng.sample(keyed_rows, 70))
            ],
        ),
    )


def _maybe_corrupt(
    rng: random.Random, value: float, probability: float = 0.03
) -> float | None:
    return (
        rng.choice([None, None, NAN, NAN, INF, -INF])
        if rng.random() < probability
        else value
    )


def _generate_readings(rng: random.Random) -> list[dict]:
    rows = []
    for chamber_id in [*range(1, 11), -3, 2**40]:
        for time in _START_TIMES:
            for _ in range(4 if chamber_id in (1, 2, 3) else 1):
                time = _add_closure(
                    rng, rows, chamber_id, time + timedelta(seconds=rng.randint(0, 9))
                )
    # Add exact duplicates, and rows with the same chamber and timestamp but conflicting statuses.
    rows += rng.choices(rows, k=80) + [rows[20]] * 40
    for row in rng.sample(rows, 12):
        statuses = rng.sample([None, -1, 0, 2, NAN], rng.randint(1, 5))
        rows += [row | {"chamber_status": status, "ch4": 2000.5} for status in statuses]
    rows += [
        row | {"loaded_at": row["loaded_at"] + 200 * _HOUR}
        for row in rng.sample(rows, 30)
    ]
    rows += [
        row | {rng.choice(MEASUREMENT_COLUMNS[:2]): None}
        for row in rng.sample(rows, 20)
    ]
    rng.shuffle(rows)
    return rows


def _add_closure(
    rng: random.Random, rows: list[dict], chamber_id: int, time: datetime
) -> datetime:
    """Append one closure's readings to ``rows`` and return the last reading time.

    The surrounding idle readings are occasionally omitted to simulate data loss.
    """
    interval = rng.choice([0.4, 1, 2.5, 5])
    rate = rng.choice([0, -0.3, 0.8, 3, 6])
    ch4 = 2000.0
    idle_statuses = [0] * rng.choice([0, 1, 1, 3, 3, 3])
    for status in (
        idle_statuses
        + [rng.choice([1, 2, -1])] * rng.choice([1, 2, 9, 30, 45, 70])
        + idle_statuses
    ):
        time += timedelta(seconds=rng.choices([interval, 10, 30, 31], [60, 1, 1, 1])[0])
        if rate:
            ch4 += rate * interval + rng.gauss(0, 1) + rng.choices([0, 300], [25, 1])[0]
        values = [
            25 + rng.random(),
            ch4 + rng.choices([0, 900], [60, 1])[0],
            400 + rng.random(),
        ]
        values += [
            330,
            20_000 + rng.randint(0, 900),
            rng.choice([-9999, 20_100, 20_400, 21_000]),
        ]
        values += [
            rng.choice([-9999, 0, 700, 1500]),
            rng.choices([990, 991], [15, 1])[0],
        ]
        delay = _HOUR * rng.choices([1, 24, 25, 900, -2], [40, 1, 1, 1, 1])[0]
        rows.append(
            {"reading_time": time, "chamber_id": chamber_id, "chamber_status": status}
            | {
                name: _maybe_corrupt(rng, value)
                for name, value in zip(VALUE_COLUMNS[1:], values)
            }
            | {
                "loaded_at": rng.choice([time, time.replace(second=0, microsecond=0)])
                + delay
            }
        )
    return time


def _generate_logger_lines(rng: random.Random, readings: list[dict]) -> list[tuple]:
    texts = [",".join(LOGGER_HEADERS.values()), "", "   ", "þÿ#,,@" * 500]
    for row in sorted(readings, key=lambda row: row["reading_time"])[:500]:
        fields = [
            "" if row[name] is None else str(row[name]) for name in MEASUREMENT_COLUMNS
        ]
        fields[1] = rng.choice([fields[1], f" {fields[1]}.0 ", f"{fields[1]}00"])
        if rng.random() < 0.1:
            corrupt_value = rng.choice(["", "1.5", "1d", "2024-02-30 10:00:00", "1,2"])
            fields[rng.choice([0, 1, 5])] = corrupt_value
        texts.append(",".join(fields))
    lines = [(index % 3, index // 3 + 1, text) for index, text in enumerate(texts)]
    return lines + rng.sample(lines, 40)
