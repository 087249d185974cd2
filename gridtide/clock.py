"""Grid-local time, used for both request date boundaries and response timestamps."""

from datetime import UTC, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

TIME_ZONE_KEY = "spark.gridtide.timeZone"


def to_grid_time(spark: SparkSession, timestamp: datetime | None = None) -> datetime:
    """Convert ``timestamp`` (default: now) to a naive datetime in ``spark.gridtide.timeZone``.

    Falls back to the system time zone if that is not set. A naive input is assumed to be in grid time already.
    """
    timestamp = timestamp or datetime.now(UTC)
    if timestamp.tzinfo is None:
        return timestamp
    time_zone = spark.conf.get(TIME_ZONE_KEY, None)
    return timestamp.astimezone(ZoneInfo(time_zone) if time_zone else None).replace(
        tzinfo=None
    )
