"""Builders for small input tables. All readings and responses here are synthetic test data."""

import itertools
import json
import uuid
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridtide.feeds import DEFAULT_FEED_CATALOG
from gridtide.schemas import INPUT_TABLES

DAY = date(2025, 4, 9)
CATALOG = [tuple(feed) for feed in DEFAULT_FEED_CATALOG]

_ARROW_TYPES = {
    "array<string>": pa.list_(pa.string()),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_id_counter = itertools.count(1)


def at(time_of_day: str, day: date = DAY) -> datetime:
    return datetime.fromisoformat(f"{day} {time_of_day}")


def _to_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or the name of an input table."""
    ddl = INPUT_TABLES.get(schema, schema)
    return spark.createDataFrame(_to_arrow_table(ddl, rows), ddl)


def write_tables(data_dir: Path | str, **tables: list) -> str:
    """Append one Parquet file to each of the given input tables and return the data directory."""
    for name, rows in tables.items():
        path = Path(data_dir, f"{name}.parquet")
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(INPUT_TABLES[name], rows),
            path / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)


def body(*records: tuple) -> str:
    """Serialize (time, field, value) records as a JSON response body."""
    rows = [
        {"EffectiveTime": str(time), "FieldName": field, "Value": value}
        for time, field, value in records
    ]
    return json.dumps({"Rows": rows})


def make_response(
    feed: str, payload: str | None, region: str = "NORTH", day: date = DAY, **overrides
) -> dict:
    """Build a response row with status 200. IDs increase with each call, so later rows count as newer."""
    metadata = {
        "response_id": next(_id_counter),
        "fetched_at": datetime(2025, 4, 10, 1),
        "status": 200,
    }
    return {
        **metadata,
        "region": region,
        "date": day,
        "feed": feed,
        "body": payload,
        **overrides,
    }


def make_day_responses(
    region: str = "NORTH",
    day: date = DAY,
    wind: float | None = 100,
    **body_overrides: str | None,
) -> list[dict]:
    """Build one response per feed with readings at 00:00 and 00:15.

    ``body_overrides`` replaces response bodies by feed name. Pass None to omit a feed.
    """
    values_by_feed = {
        "generation": {"WIND_ACTUAL": wind, "SOLAR_ACTUAL": 20},
        "demand": {"SYSTEM_DEMAND": 400},
        "interconnection": {"INTER_EWIC": 30, "INTER_GRNLK": 10, "INTER_NET_ROI": 40},
        "co2": {"CO2_EMISSIONS": 250},
    }
    times = [at("00:00", day), at("00:15", day)]
    default_bodies = {
        feed: body(
            *((time, field, value) for time in times for field, value in fields.items())
        )
        for feed, fields in values_by_feed.items()
    }
    return [
        make_response(feed, payload, region, day)
        for feed, payload in (default_bodies | body_overrides).items()
        if payload is not None
    ]


def make_reading(
    field: str | None,
    value: float | None,
    time: datetime | None,
    feed: str,
    **overrides,
) -> dict:
    """Build a decoded reading row. IDs increase with each call, so later rows count as newer."""
    metadata = {
        "reading_id": next(_id_counter),
        "fetched_at": datetime(2025, 4, 10, 1),
        "region": "NORTH",
        "date": DAY,
    }
    return {
        **metadata,
        "feed": feed,
        "time": time,
        "field": field,
        "value": value,
        **overrides,
    }


def stored(
    time: datetime, renewable_pct, flow, demand, co2, region: str = "NORTH", **overrides
) -> dict:
    """Build an emissions history row, with the flow, demand and CO2 metrics cast to strings."""
    metrics = {"interconnection": flow, "actual_demand": demand, "co2emission": co2}
    string_metrics = {
        name: None if value is None else str(value) for name, value in metrics.items()
    }
    metadata = {"row_id": next(_id_counter), "loaded_at": datetime(2025, 4, 10, 1)}
    return {
        **metadata,
        **string_metrics,
        "region": region,
        "time": time,
        "renewable_percentage": renewable_pct,
        **overrides,
    }
