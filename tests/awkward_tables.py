"""Small edge-case input tables that guarantee only schema conformance. All values and corruption are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from ebbline.schemas import ACTIVITY_EXPORT
from tests.support import INF, NAN, week, write_tables

RIDER_IDS = [*range(1, 40), -7, 0, 2**62 + 1]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    weeks = rider_weeks(rng)
    return write_tables(
        output_dir,
        rider_weeks=weeks,
        rider_first_orders=generate_first_orders(rng),
        activity_files=activity_files(
            rng, rng.sample(weeks, 100) + rider_weeks(rng)[::3]
        ),
        first_order_files=_generate_first_order_files(),
        scored_weeks=_generate_scored_weeks(rng),
        rider_risks=_generate_rider_risks(rng),
        hazard_models=_generate_hazard_models(),
        orders=_generate_orders(rng),
    )


def rider_weeks(rng: random.Random) -> list[dict]:
    """Generate rider histories with gaps, partial weeks, and restated and late-arriving rows.

    One row is duplicated until it makes up a third of the table.
    """
    calendar = [
        (year, week_number)
        for year in (2019, 2020, 2021, 2022)
        for week_number in range(54)
    ][48:]
    rows = []
    for rider_id in [*RIDER_IDS, None]:
        week_idx = rng.choice(
            [0, 5, 50, rng.randrange(len(calendar)), len(calendar) - 15]
        )
        for _ in range(rng.choice([1, 2, 8, 30])):
            if week_idx >= len(calendar):
                break
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                exported_at = datetime(2019, 12, 9, 2, 30, 0, 7) + timedelta(
                    weeks=week_idx + rng.choice([0, 0, 0, 2])
                )
                rows.append(
                    week(
                        rider_id,
                        *calendar[week_idx],
                        exported_at=exported_at,
                        **_generate_week_values(rng),
                    )
                )
            week_idx += rng.choice([1, 1, 1, 1, 2, 4, 5, 6, 11])
    rows += [rows[3]] * (len(rows) // 2)
    rng.shuffle(rows)
    # Add a rider missing from rider_first_orders, whose week must not count as the latest.
    return [*rows, week(999, 2023, 9, exported_at=datetime(2021, 1, 1))]


def _generate_week_values(rng: random.Random) -> dict:
    def random_float(upper_bound: float) -> float | None:
        return rng.choice(
            [
                None,
                NAN,
                INF,
                -INF,
                0.0,
                -0.0,
                *[round(rng.uniform(0, upper_bound), 2)] * 20,
            ]
        )

    return {
        "country_code": rng.choice(["xa", "xa", "XA", "xa ", "", "ñ", "0", None]),
        "city_id": rng.choice([9, 9, 9, 10, 0, None, 2**40]),
        "batch_number": rng.choice([*range(1, 9), *range(1, 9), None]),
        "completed_deliveries": rng.choice(
            [None, 0, -2, 5000, *[7] * 6, *[rng.randrange(1, 60)] * 14]
        ),
        "cancelled_deliveries": rng.choice([None, 0, 1, 3]),
        "working_hours": random_float(50),
        "utr": random_float(4),
        "avg_distance_pickup_to_vendor_m": random_float(3000),
        "stacked_orders": None,
        "rider_delivery_time": random_float(40),
        "late_shift_ratio": random_float(1),
    }


def generate_first_orders(rng: random.Random) -> list[dict]:
    dates = [None, date(1970, 1, 1), date(2020, 5, 17), date(2021, 2, 3)]
    rider_ids = [
        rider_id
        for rider_id in [*RIDER_IDS, 500]
        for _ in range(rng.choice([0, *[1] * 8, 2, 3]))
    ]
    return [
        {"rider_id": rider_id, "first_order": rng.choice(dates)}
        for rider_id in rider_ids
    ]


def activity_files(rng: random.Random, rows: list[dict]) -> list[dict]:
    names = [
        "plain.csv",
        "_hidden.csv",
        ".dotted.csv",
        "a b+c%41=d:e.csv",
        "año [1].csv",
    ]
    contents = {
        name: _format_csv_export(rng, rows[index :: len(names)])
        for index, name in enumerate(names)
    }
    contents |= {
        "empty.csv": "",
        "blank.csv": "﻿\r\n\n",
        "bare.csv": ",".join(ACTIVITY_EXPORT.names),
        "no_period.csv": "rider_id,Year\n1,2021\n",
        "twice.csv": '\n"week",year,week,rider_id,,é\n3,2021,x,5,,\n',
    }
    return [
        {
            "file_name": name,
            "exported_at": datetime(2020 + index % 4, 3, 14, 2, 30, 0, index),
            "content": content,
        }
        for index, (name, content) in enumerate(contents.items())
    ]


def _format_csv_export(rng: random.Random, rows: list[dict]) -> str:
    columns = [
        name
        for name in [*ACTIVITY_EXPORT.names, "remark"]
        if name != rng.choice(["utr", "remark", ""])
    ]
    rng.shuffle(columns)
    header = ",".join(columns)
    lines = [rng.choice(["", "﻿"]) + header]
    for row in rows:
        line = ",".join(
            _format_csv_field(rng, row.get(name, 'said "no, thanks" 🛵'))
            for name in columns
        )
        malformed_lines = [
            line[: rng.randrange(len(line))],
            f"{line},0",
            header,
            "",
            " ",
            line.replace("2", "#2", 1),
        ]
        lines.append(rng.choice([*malformed_lines, *[line] * 30]))
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join(lines) + rng.choice(["", line_ending])


def _format_csv_field(rng: random.Random, value: object) -> str:
    if value is None:
        return rng.choice(["", "NA", "NaN", "NULL", '""', '"NA"'])
    if isinstance(value, int):
        return rng.choice(
            [
                f"{value}",
                f"{value}.0",
                f'"{value}"',
                f"{value}0e-1" if value < 10**6 else f"{value}",
            ]
        )
    return (
        '"' + value.replace('"', '""') + '"' if isinstance(value, str) else repr(value)
    )


def _generate_first_order_files() -> list[dict]:
    dates = [
        "2021-02-30",
        "0000-01-01",
        "0001-01-01",
        "2021-2-3",
        "2021-02-03 ",
        "pending",
        "",
        "2020-02-29",
    ]
    contents = {
        "a.csv": "rider_id,first_order\n"
        + "".join(f"{rider}.0,{dates[rider % 8]}\n" for rider in RIDER_IDS[2:]),
        "b.csv": '﻿first_order,rider_id\r\n,5\r\n,5.5\r\n,\r\n,9223372036854775808\r\n"2021-01-01,6\r\n7',
    }
    return [
        {"file_name": name, "exported_at": datetime(2022, 1, 1), "content": content}
        for name, content in contents.items()
    ]


def _generate_scored_weeks(rng: random.Random) -> list[dict]:
    score_generators = {
        "logistic": rng.random,
        "Logistic ": lambda: rng.choice([0.5, 0.5, 0.0, -0.0, -3.0]),
        "crowded": lambda: 1 - rng.random() * 1e-9,
    }
    rows = []
    for _ in range(900):
        model = rng.choice(list(score_generators))
        rows.append(
            {
                "rider_id": rng.randrange(20),
                "year": 2021,
                "week": rng.choice([1, 1, 2, rng.randrange(54)]),
                "model": model,
                "split": rng.choice(["train", "train", "test", "TEST"]),
                "label": rng.choice([0, 0, 0, 0, 1, 1, None, 2]),
                "score": rng.choice(
                    [None, NAN, INF, *[score_generators[model]()] * 20]
                ),
            }
        )
    return [
        *rows,
        *rows[:40],
        {**rows[0], "model": "one_class", "split": "train", "label": 1, "score": 0.1},
    ]


def _generate_rider_risks(rng: random.Random) -> list[dict]:
    risk_generators = {
        "base": lambda: rng.choice([-1.0, 0.0, -0.0, 0.25, 0.25 + 1e-10]),
        "tuned": lambda: rng.gauss(0, 1),
        "crowded": lambda: 5 + rng.random() * 1e-4,
    }
    rows = [
        {
            "rider_id": rider,
            "model": model,
            "split": rng.choice(["train", "train", "test", "test", "other"]),
            "duration": rng.choice([0, 3, 3, rng.randrange(140)]),
            "event": rng.random() < 0.7,
            "risk": rng.choice([None, NAN, -INF, *[generate_risk()] * 20]),
        }
        for model, generate_risk in risk_generators.items()
        for rider in range(200)
    ]
    edge_cases = [
        # The last training observation is censored, so a later event has zero probability of being observed.
        ("short", "train", 4, False),
        ("short", "test", 2, True),
        ("short", "test", 6, True),
        ("short", "test", 9, False),
        ("untrained", "test", 1, True),
        ("untrained", "test", 5, False),
        ("untested", "train", 1, False),
    ]
    return rows + [
        {
            "rider_id": rider,
            "model": model,
            "split": split,
            "duration": duration,
            "event": event,
            "risk": -0.1 * rider,
        }
        for rider, (model, split, duration, event) in enumerate(edge_cases)
    ]


def _generate_hazard_models() -> list[dict]:
    terms = [
        ("a", "working_hours", 40.0, 30.0, -0.2),
        ("a", "completed_deliveries", 60.0, 5000.0, 0.1),
        ("a", "Working_Hours", 0.0, 1.0, 9.0),
        ("b", "late_shift_ratio", 0.5, 0.0, 1.0),
        ("b", "cancelled_deliveries", 2.0, 2.5, 0.3),
        ("c", "working_hours", NAN, 1.0, 1.0),
        ("B", "utr", 0.0, 1.0, 1.0),
    ]
    return [
        dict(zip(("model", "feature", "center", "spread", "weight"), term))
        for term in terms
    ]


def _generate_orders(rng: random.Random) -> list[dict]:
    def random_timestamp() -> datetime:
        return datetime(1995, 1, 1) + timedelta(
            weeks=13 * rng.randrange(30), hours=rng.randrange(170)
        )

    return [
        {
            "o_custkey": rng.choice([None, 1, 1, *[rng.randrange(60)] * 4]),
            "o_orderdate": rng.choice([None, *[random_timestamp()] * 9]),
        }
        for _ in range(600)
    ]
