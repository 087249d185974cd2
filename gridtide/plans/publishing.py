"""End-to-end jobs that turn stored history and landed responses into dashboard and report page data."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, struct, when

from gridtide import defaults
from gridtide.functions.times import parse_day_label, parse_iso_day
from gridtide.operators import trends
from gridtide.operators.calendar import get_available_dates, filter_day
from gridtide.operators.cleaning import REGION_KEY, REGION_DAY_KEY, with_date
from gridtide.operators.distribution import join_summary
from gridtide.operators.ordering import with_position
from gridtide.operators.payloads import (
    SCORE_SERIES,
    build_daily_series,
    fill_missing_series,
)
from gridtide.operators.responses import find_complete_days, decode_responses
from gridtide.operators.scoring import score_scale, with_scores_from_scale
from gridtide.plans.backfill import hourly_backfill
from gridtide.plans.loads import EMISSIONS_LOAD
from gridtide.plans.upkeep import to_appended_schema, sync_history_copy
from gridtide.sources.exports import read_json_documents, write_json_documents
from gridtide.sources.inputs import read_responses, read_table
from gridtide.sources.warehouse import Warehouse
from gridtide.workspace import materialize, materialized, run_concurrently


def load_and_publish_day(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: str | None = defaults.PUBLISHED_DAY,
) -> DataFrame:
    """Backfill a copy of the history from the responses, rescore it, and publish ``day`` (``yyyy-MM-dd``).

    Writes a full and a score-only JSON document per region, with empty series if the region has no rows that day.
    If ``day`` is None or empty, every stored day is published; if it is malformed, nothing is. A rerun picks up new
    history and corrected responses, and overwrites all documents. Returns the full documents, read back from storage.
    """
    warehouse = Warehouse.at(spark, output_dir)
    table = sync_history_copy(spark, data_dir, warehouse, "emissions_published")
    existing_days_df = get_available_dates(
        with_date(read_table(spark, data_dir, "emissions_history"))
    )
    backfill_responses_df = join_summary(
        read_responses(spark, data_dir),
        existing_days_df,
        REGION_DAY_KEY,
        "left_anti",
        salt="response_id",
    )
    with materialized(
        decode_responses(backfill_responses_df, EMISSIONS_LOAD.feeds)
    ) as decoded:
        table.replace_groups(
            find_complete_days(decoded, EMISSIONS_LOAD.feeds),
            to_appended_schema(EMISSIONS_LOAD.rows(decoded), None),
        )

    # Break timestamp ties with history rows first (by row_id), then backfilled rows (by request date).
    emissions_df = table.read().withColumn(
        "row_id", struct(isnull("row_id"), "row_id", "date")
    )
    scale_df = materialize(score_scale(emissions_df))
    documents_df = build_daily_series(
        with_scores_from_scale(filter_day(emissions_df, day), scale_df)
    )
    if day:
        region_days_df = scale_df.select(
            "region", parse_iso_day(lit(day)).alias("date")
        ).dropna()
        documents_df = fill_missing_series(documents_df, region_days_df)

    with materialized(documents_df) as materialized_df:
        scores_df = materialized_df.select(*REGION_DAY_KEY, "time", *SCORE_SERIES)
        run_concurrently(
            spark,
            partial(
                write_json_documents, materialized_df, warehouse.path("dashboards")
            ),
            partial(write_json_documents, scores_df, warehouse.path("score_series")),
        )
    return read_json_documents(
        spark, warehouse.path("dashboards"), documents_df.schema.toDDL()
    )


def responses_to_month_page(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = defaults.RUN_DATE,
    day: str | None = None,
) -> DataFrame:
    """Backfill the hourly table, save its ``month_report``, and return one day's full rows ordered by time.

    ``day`` is a label such as ``09-Apr-2025`` and defaults to each region's latest day. Each row also includes
    its region's available and missing day counts, and the day's mean renewable ratio.
    """
    warehouse = Warehouse.at(spark, output_dir)
    hourly_df = hourly_backfill(spark, data_dir, warehouse.root, run_date)
    report_df = warehouse.save(
        "month_report",
        trends.build_month_calendar(trends.compute_daily_trend(hourly_df)),
    )

    is_selected_day = (
        col("date") == parse_day_label(lit(day)) if day else col("is_selected")
    )
    summary_df = report_df.groupBy(*REGION_KEY).agg(
        F.max(when(is_selected_day, col("date"))).alias("date"),
        count_if(~col("is_missing")).alias("n_available_days"),
        count_if("is_missing").alias("n_missing_days"),
        F.max(when(is_selected_day, col("avg_ratio"))).alias("avg_ratio"),
    )
    page_df = with_position(
        join_summary(hourly_df, summary_df, REGION_DAY_KEY),
        keys=(),
        order=["time", "region"],
    )
    return page_df.select(
        *hourly_df.columns, "position", *summary_df.drop(*REGION_DAY_KEY).columns
    ).orderBy("position")
