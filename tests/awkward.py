"""Small random tables with a high density of edge cases. All malformed text is synthetic test data."""

import json
import math
import random
from datetime import date, datetime, timedelta

from gridtide.feeds import ALL_METRICS, EMISSIONS_METRICS, FIELD_METRICS, POWER_METRICS
from tests.samples import CATALOG

# Codes that differ only in case, padding or Unicode form, and some that need escaping in a path or a CSV.
REGIONS = ["NORTH", "north", " NORTH ", "S\u00e9", "Se\u0301", 'a/b=c,\n"d"%', ""]
# These dates span a month boundary, a DST transition and both ends of the default backfill window.
DAYS = [date(2025, 3, day) for day in (10, 11, 29, 30, 31)] + [
    date(2025, 4, day) for day in (3, 8, 9, 10)
]
NON_FINITE = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_NUMBERS = [
    " 12 ",
    "+1.2E1",
    ".5",
    "7.",
    "-0",
    "",
    "NaN",
    "inf",
    "1e999",
    "12d",
    "0x1F",
    "1,204",
    "１２",
    "\t3",
]
BAD_BODIES = [
    None,
    "",
    "[]",
    "null",
    "<html>",
    '{"Rows": [',
    '{"rows": []}',
    '{"Rows": "[]"}',
    '{"Rows": []}',
]
BAD_TIMES = [
    "2025-02-30 00:00:00",
    "2025-04-09 24:00:00",
    "9-Apr-2025 00:00:00",
    "2025-04-09",
    20250409,
    "",
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "feed_catalog": [
            *CATALOG,
            ("prices", "prices", "day ahead", [None]),
            ("tide", "tide", "", ["T", "T"]),
        ],
        "feed_responses": _responses(rng),
        "feed_readings": _generate_readings(rng),
        "grid_series": _generate_series(rng),
        "emissions_history": _generate_history(rng),
        "hourly_history": _generate_hourly_rows(rng),
        "daily_exports": _generate_exports(rng),
    }


def _generate_region_days(
    rng: random.Random, regions: list[str] = REGIONS
) -> list[tuple[str, date]]:
    return [(region, day) for region in regions for day in DAYS if rng.random() < 0.8]


def _times(rng: random.Random, day: date) -> list[datetime]:
    """Generate timestamps near both day boundaries and in the DST gap, not all aligned to 15 minutes."""
    minutes = [
        0,
        15,
        30,
        45,
        60,
        75,
        82.51,
        90,
        120,
        135,
        360,
        1380,
        1395,
        1410,
        1425,
        1440,
    ]
    midnight = datetime.combine(day, datetime.min.time())
    return [
        midnight + timedelta(minutes=minute)
        for minute in minutes
        if rng.random() < 0.85
    ]


def _generate_arrival_time(rng: random.Random, day: date) -> datetime:
    """Pick an arrival time from a small set so that ties are common."""
    return datetime.combine(day, datetime.min.time()) + timedelta(
        hours=rng.choice([12, 24, 24, 24.5, 48, 72])
    )


def _value(rng: random.Random, name: str) -> float:
    """Pick a metric value from a small set so that ratios fall exactly on their thresholds."""
    if "demand" in name.lower():
        return rng.choice([0.0, 100.0, 100.0, 100.0, 200.0, 200.0, -50.0])
    return rng.choice([-20.0, -20.0, 0.0, 10.0, 10.0, 20.0, 30.0, 50.5, 90.0])


def _generate_records(rng: random.Random, day: date, feed: str) -> list[tuple]:
    fields = [
        field
        for field in FIELD_METRICS.get(feed, ["WIND_ACTUAL"])
        if rng.random() < 0.85
    ]
    fields += rng.choice(
        [[], [], ["BATTERY"], ["wind_actual", None], ["SYSTEM_DEMAND"], fields[:1]]
    )
    records = [
        (time if rng.random() < 0.97 else None, field, _value(rng, field or ""))
        for time in _times(rng, day)
        for field in fields
    ]
    rng.shuffle(records)
    return records


def _generate_responses(rng: random.Random) -> list[dict]:
    fetches = [
        {
            "region": region,
            "date": day,
            "feed": feed,
            "fetched_at": _generate_arrival_time(rng, day),
        }
        for region, day in _generate_region_days(rng)
        for feed in [*FIELD_METRICS, "Generation"]
        for _ in range(rng.choice([0, 1, 1, 1, 2, 2, 2, 2, 3, 3, 4, 5]))
    ]
    fetches.append(
        {
            "region": "LONE",
            "date": DAYS[4],
            "feed": "prices",
            "fetched_at": _generate_arrival_time(rng, DAYS[4]),
        }
    )
    rng.shuffle(fetches)
    return fetches


def _generate_body(rng: random.Random, day: date, feed: str) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(BAD_BODIES)
    time_format = rng.choice(
        ["%d-%b-%Y %H:%M:%S", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S"]
    )
    apply_case = rng.choice([str, str.upper])
    rows = [
        {
            "Value": (
                value
                if rng.random() < 0.85
                else rng.choice([*EDGE_CASE_NUMBERS, None, True, [1], str(value)])
            ),
            "EffectiveTime": time and apply_case(time.strftime(time_format)),
            "FieldName": field,
        }
        for time, field, value in _generate_records(rng, day, feed)
    ]
    if rng.random() < 0.15:
        rows.insert(
            0, rng.choice([None, 7, "", [], {}, json.dumps(rows[:1]).strip("[]")])
        )
    if rng.random() < 0.05:
        rows.append({"EffectiveTime": rng.choice(BAD_TIMES)})
    if rng.random() < 0.02:
        rows = [{"effectivetime": "2025-04-09 00:00:00"}, 3]
    body = json.dumps(
        {"Notice": {"Rows": 1}, "Rows": rows}, indent=rng.choice([None, 1])
    )
    return rng.choice(
        [body] * 60
        + [f" {body}\n", body[:-1], f"{body}}}", f"{body},{body}", f"[{body}]"]
    )


def _responses(rng: random.Random) -> list[dict]:
    return [
        {
            **fetch,
            "response_id": response_id,
            "status": rng.choice([200] * 30 + [None, 206, 500]),
            "body": _generate_body(rng, fetch["date"], fetch["feed"]),
            "error": rng.choice([None] * 9 + ["timeout"]),
        }
        for response_id, fetch in enumerate(_generate_responses(rng))
    ]


def _generate_readings(rng: random.Random) -> list[dict]:
    rows = []
    for fetch in _generate_responses(rng):
        for time, field, value in _generate_records(rng, fetch["date"], fetch["feed"]):
            reported_value = value if rng.random() < 0.85 else rng.choice(NON_FINITE)
            rows.append(
                {
                    **fetch,
                    "reading_id": len(rows),
                    "time": time,
                    "field": field,
                    "value": reported_value,
                }
            )
    rows += rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_series(rng: random.Random) -> list[dict]:
    rows = {}
    for region, day in _generate_region_days(rng):
        metrics = [metric for metric in ALL_METRICS if rng.random() < 0.85]
        values = {metric: _value(rng, metric) for metric in metrics}
        for time in _times(rng, day):
            values |= {
                metric: _value(rng, metric) for metric in metrics if rng.random() < 0.3
            }
            missing_values = {
                metric: rng.choice(NON_FINITE)
                for metric in metrics
                if rng.random() < 0.1
            }
            spikes = {
                metric: 10 ** rng.uniform(2, 5)
                for metric in metrics
                if rng.random() < 0.03
            }
            rows[region, time] = {
                "region": region,
                "time": time,
                **values,
                **missing_values,
                **spikes,
            }
    constant_values = dict.fromkeys(ALL_METRICS, 0.1) | {"actual_demand": 0.7}
    for day in DAYS:
        rows |= {
            ("FROZEN", time): {"region": "FROZEN", "time": time, **constant_values}
            for time in _times(rng, day)
        }
    return [*rows.values(), {"region": "BLANK", "time": datetime(2025, 4, 3)}]


def _generate_history(rng: random.Random) -> list[dict]:
    def get_region_overrides(region: str, day: date) -> dict:
        rising_co2 = str(rng.choice([-30, -20, -10]) + 5 * DAYS.index(day))
        return {
            "NO_CO2": {"co2emission": rng.choice(["0", "0.0", None])},
            "NULL_CO2": {"co2emission": "n/a"},
            "RISING_CO2": {
                "co2emission": rng.choice([rising_co2, rising_co2, rising_co2, None])
            },
            "NO_DEMAND": {"actual_demand": "0"},
            "FLAT": dict.fromkeys(EMISSIONS_METRICS, "5")
            | {"renewable_percentage": rng.choice([7.0, None])},
        }.get(region, {})

    rows = []
    for region, day in _generate_region_days(
        rng, [*REGIONS, "NO_CO2", "NULL_CO2", "RISING_CO2", "NO_DEMAND", "FLAT"]
    ):
        for time in _times(rng, day)[:-1] * rng.choice([1, 1, 2, 3]):
            raw_values = {
                metric: (
                    str(_value(rng, metric))
                    if rng.random() < 0.9
                    else rng.choice([*EDGE_CASE_NUMBERS, None])
                )
                for metric in EMISSIONS_METRICS
            }
            renewable_pct = (
                rng.uniform(0, 100) if rng.random() < 0.9 else rng.choice(NON_FINITE)
            )
            row = {
                "region": region,
                "time": time,
                "loaded_at": _generate_arrival_time(rng, day),
                "renewable_percentage": renewable_pct,
            }
            rows.append(row | raw_values | get_region_overrides(region, day))
    row_ids = rng.sample(range(-5_000_000, 5_000_000), len(rows))
    return [row | {"row_id": row_id} for row, row_id in zip(rows, row_ids, strict=True)]


def _generate_hourly_rows(rng: random.Random) -> list[dict]:
    rows = []
    for region, day in _generate_region_days(rng):
        label = f"{day:%d-%b-%Y}"
        label = rng.choice(
            [label] * 20 + [label.upper(), f"{label} ", str(day), f"{day:%d-%B-%Y}"]
        )
        for time in sorted(
            {
                time.replace(minute=0, second=0, microsecond=0)
                for time in _times(rng, day)
            }
        ):
            values = {
                metric: (
                    _value(rng, metric)
                    if rng.random() < 0.7
                    else rng.choice(NON_FINITE)
                )
                for metric in (*POWER_METRICS, "renewable_ratio")
            }
            rows.append({"region": region, "day_label": label, "time": time, **values})
    return [
        *rows,
        {"region": "LONE", "day_label": "31-Apr-2025", "time": datetime(2025, 4, 30)},
    ]


def _generate_export_content(rng: random.Random, region: str, day: date) -> str | None:
    header = [name for name in ("time", *EMISSIONS_METRICS) if rng.random() < 0.95]
    header += rng.choice(
        [
            [],
            [],
            ["INTER_NET_ROI", "INTER_EWIC", "INTER_GRNLK"],
            ["wind", "Solar", "note"],
        ]
    )
    rng.shuffle(header)

    def generate_cell(name: str, time: datetime) -> str:
        if name == "time":
            return rng.choice(
                [str(time)] * 20 + [time.isoformat(), f" {time}", "2025-02-30 00:00:00"]
            )
        valid_value = (
            rng.choice(["5", "5.0", "5.004"])
            if region == "FLAT"
            else str(_value(rng, name))
        )
        return (
            valid_value
            if rng.random() < 0.95
            else rng.choice([*EDGE_CASE_NUMBERS, '"5"'])
        )

    lines = [
        ",".join(generate_cell(name, time) for name in header)
        for time in _times(rng, day)
    ]
    lines += [*rng.sample(lines, 2), "", ",".join(header), f"{lines[0]},"]
    rng.shuffle(lines)
    content = rng.choice(["\n", "\r\n"]).join([",".join(header), *lines, ""])
    return rng.choice(
        [content] * 8
        + [None, "", content[:-1], content[: len(content) // 2], f"\n{content}"]
    )


def _generate_exports(rng: random.Random) -> list[dict]:
    region_days = _generate_region_days(rng, [*REGIONS, "FLAT"]) * 2
    return [
        {
            "export_id": export_id,
            "region": region,
            "file_name": f"{rng.choice(['emissions_'] * 4 + ['ratios_', 'emissions-'])}{day}.csv",
            "content": _generate_export_content(rng, region, day),
            "written_at": _generate_arrival_time(rng, day),
        }
        for export_id, (region, day) in enumerate(region_days)
    ]
