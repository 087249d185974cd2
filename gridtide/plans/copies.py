"""CSV exports of stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridtide import defaults
from gridtide.functions.times import day_label
from gridtide.operators.calendar import get_previous_days, with_date_from_label
from gridtide.operators.cleaning import with_date
from gridtide.plans.backfill import BACKFILL_DAYS
from gridtide.sources.exports import (
    DailyCsvExport,
    read_csv_snapshot,
    write_csv_snapshot,
)
from gridtide.sources.inputs import read_table
from gridtide.sources.warehouse import Warehouse


def series_csv_copy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the wide series as one CSV directory per day, and read it back."""
    series = with_date(read_table(spark, data_dir, "grid_series"))
    export = DailyCsvExport(
        spark, Warehouse.at(spark, output_dir).path("series_csv"), series.schema.toDDL()
    )
    export.rebuild(series)
    return export.read()


def month_csv_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Export the hourly history of the 30 days before ``run_date`` as one CSV snapshot, and read it back."""
    day_labels = [
        day_label(lit(day)) for day in get_previous_days(run_date, BACKFILL_DAYS)
    ]
    month_history = with_date_from_label(
        read_table(spark, data_dir, "hourly_history"), day_labels
    ).drop("day_label")
    snapshot_dir = Warehouse.at(spark, output_dir).path("month_csv")
    write_csv_snapshot(month_history, snapshot_dir)
    return read_csv_snapshot(spark, snapshot_dir, month_history.schema.toDDL())
