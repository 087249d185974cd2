"""Resumable, checkpointed backfill of the hourly table for the last 30 days."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit

from gridtide import defaults, schemas
from gridtide.feeds import RATIO_FEEDS, get_feed_metrics
from gridtide.operators.calendar import date_spine, get_previous_days
from gridtide.operators.cleaning import REGION_DAY_KEY
from gridtide.operators.derive import build_hourly_rows
from gridtide.operators.responses import (
    current_readings,
    decode_responses,
    get_feed_arrivals,
    missing_feeds,
)
from gridtide.plans.loads import quarantine
from gridtide.sources import files
from gridtide.sources.exports import write_csv_snapshot
from gridtide.sources.inputs import read_responses, read_table
from gridtide.sources.tables import StoredTable
from gridtide.sources.warehouse import Warehouse
from gridtide.workspace import materialized, run_concurrently

log = logging.getLogger(__name__)

BACKFILL_DAYS = 30

REPORT_SCHEMA = """
    region string, date date, missing_feeds string, n_rows bigint, n_empty_hours bigint,
    first_hour timestamp_ntz, last_hour timestamp_ntz"""
_ARRIVALS_SCHEMA = ", ".join(
    ["region string", "date date", *(f"{feed} timestamp_ntz" for feed in RATIO_FEEDS)]
)


class Outcome(Enum):
    """The outcome of a backfill run."""

    REPLACED = "the hourly table was replaced"
    PAUSED = "dates remain, so the hourly table was left as it was"
    REFUSED = "no region-date is complete, so the hourly table was left as it was"


def get_hourly_table(warehouse: Warehouse) -> StoredTable:
    """Return the hourly table, partitioned by request date."""
    return warehouse.table("hourly", schemas.RATIOS_SCHEMA)


@dataclass(frozen=True)
class Backfill:
    """A resumable backfill of the ``days`` before ``run_date``.

    Each step stages a batch of dates and records them in a checkpoint. The hourly table, its CSV snapshot and
    the report are overwritten only once all dates are staged. The checkpoint is then cleared, so that the next
    run starts from scratch and picks up corrections.
    """

    data_dir: str
    warehouse: Warehouse
    run_date: date
    days: int = BACKFILL_DAYS

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError("a backfill covers at least one day")

    @property
    def dates(self) -> list[date]:
        """The request dates to rebuild, oldest first."""
        return get_previous_days(self.run_date, self.days)

    def run(
        self, days_per_step: int = BACKFILL_DAYS, max_steps: int | None = None
    ) -> Outcome:
        """Stage the pending dates and publish the result. With ``max_steps``, pause after that many steps."""
        completed_steps = self.finished_steps()
        completed_dates = {day for step in completed_steps for day in step}
        pending_dates = [day for day in self.dates if str(day) not in completed_dates]
        steps = [
            pending_dates[start : start + days_per_step]
            for start in range(0, len(pending_dates), days_per_step)
        ]
        self._note(completed_steps)
        for step in steps[:max_steps]:
            self._stage(step, len(completed_steps))
            completed_steps.append([str(day) for day in step])
            self._note(completed_steps)
        if max_steps is not None and max_steps < len(steps):
            return Outcome.PAUSED
        outcome = self._publish(len(completed_steps))
        self._note([])
        return outcome

    def finished_steps(self) -> list[list[str]]:
        """Return the dates of each step checkpointed by earlier runs over the same date range."""
        checkpoint = (
            files.read_json_metadata(
                self.warehouse.spark, self.warehouse.path("backfill/progress.json")
            )
            or {}
        )
        return checkpoint["steps"] if checkpoint.get("span") == self._span else []

    def report(self) -> DataFrame:
        """Read the report of hour counts, or the missing feeds that caused a skip, for each known region and date."""
        return self.warehouse.spark.read.schema(REPORT_SCHEMA).parquet(
            self.warehouse.path("hourly_report")
        )

    @property
    def _span(self) -> str:
        return f"{self.dates[0]}/{self.dates[-1]}"

    def _note(self, steps: list[list[str]]) -> None:
        checkpoint = {"span": self._span, "steps": steps}
        files.write_json_metadata(
            self.warehouse.spark,
            self.warehouse.path("backfill/progress.json"),
            checkpoint,
        )

    def _stage(self, dates: Sequence[date], step: int) -> None:
        spark = self.warehouse.spark
        save = self.warehouse.save
        with materialized(
            decode_responses(read_responses(spark, self.data_dir, dates), RATIO_FEEDS)
        ) as decoded:
            run_concurrently(
                spark,
                partial(quarantine, decoded, self.warehouse),
                partial(
                    save,
                    f"backfill/{step}/hours",
                    build_hourly_rows(current_readings(decoded, RATIO_FEEDS)),
                ),
                partial(
                    save,
                    f"backfill/{step}/arrivals",
                    get_feed_arrivals(decoded, RATIO_FEEDS),
                ),
            )

    def _staged(self, name: str, schema: str, n_steps: int) -> DataFrame:
        paths = [
            self.warehouse.path(f"backfill/{step}/{name}") for step in range(n_steps)
        ]
        return self.warehouse.spark.read.schema(schema).parquet(*paths)

    def _publish(self, n_steps: int) -> Outcome:
        hourly = self._staged("hours", schemas.RATIOS_SCHEMA, n_steps)
        report = self._describe(
            hourly, self._staged("arrivals", _ARRIVALS_SCHEMA, n_steps)
        )
        if hourly.isEmpty():
            log.warning("backfill of %s: %s", self._span, Outcome.REFUSED.value)
            self.warehouse.save("hourly_report", report)
            return Outcome.REFUSED
        run_concurrently(
            self.warehouse.spark,
            partial(get_hourly_table(self.warehouse).overwrite, hourly),
            partial(write_csv_snapshot, hourly, self.warehouse.path("hourly_csv")),
            partial(self.warehouse.save, "hourly_report", report),
        )
        return Outcome.REPLACED

    def _describe(self, hourly: DataFrame, arrivals: DataFrame) -> DataFrame:
        regions = (
            read_table(self.warehouse.spark, self.data_dir, "feed_responses")
            .select("region")
            .distinct()
        )
        expected = date_spine(regions, lit(self.dates[0]), lit(self.dates[-1]))
        missing = missing_feeds(RATIO_FEEDS).alias("missing_feeds")
        return with_hour_counts(
            expected.join(arrivals, list(REGION_DAY_KEY), "left").select(
                *REGION_DAY_KEY, missing
            ),
            hourly,
        )


def with_hour_counts(days: DataFrame, hourly: DataFrame) -> DataFrame:
    """Add each region-day's row count, empty hour count, and first and last hour from ``hourly``."""
    counts = hourly.groupBy(*REGION_DAY_KEY).agg(
        count("*").alias("n_rows"),
        count_if(coalesce(*get_feed_metrics(RATIO_FEEDS)).isNull()).alias(
            "n_empty_hours"
        ),
        F.min("time").alias("first_hour"),
        F.max("time").alias("last_hour"),
    )
    return days.join(counts, list(REGION_DAY_KEY), "left").fillna(
        0, ["n_rows", "n_empty_hours"]
    )


def hourly_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Overwrite the hourly table with the 30 days before ``run_date``, and return the stored table.

    An empty result never overwrites the table. Skipped region-days and daily row counts are written to ``hourly_report``.
    """
    warehouse = Warehouse.at(spark, output_dir)
    Backfill(data_dir, warehouse, run_date).run()
    return get_hourly_table(warehouse).read()


def backfill_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Pause the backfill halfway, resume it in a second run, and count the stored hours per region and day."""
    backfill = Backfill(data_dir, Warehouse.at(spark, output_dir), run_date)
    if backfill.run(days_per_step=BACKFILL_DAYS // 2, max_steps=1) is Outcome.PAUSED:
        backfill.run()
    return with_hour_counts(
        backfill.report().select(*REGION_DAY_KEY),
        get_hourly_table(backfill.warehouse).read(),
    )
