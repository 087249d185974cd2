"""Daily loads of landed responses into the emissions and ratio tables and their CSV exports."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from gridtide import defaults, schemas
from gridtide.feeds import EMISSIONS_FEEDS, RATIO_FEEDS
from gridtide.functions.numbers import zero_if_null
from gridtide.operators.calendar import count_rows_per_day
from gridtide.operators.cleaning import REGION_DAY_KEY
from gridtide.operators.derive import emissions_rows, ratio_rows
from gridtide.operators.responses import (
    find_complete_days,
    current_readings,
    decode_responses,
    get_feed_arrivals,
    is_ok,
    missing_feeds,
)
from gridtide.operators.scoring import SCORE_COLUMNS, with_scores
from gridtide.sources.exports import DailyCsvExport
from gridtide.sources.inputs import read_responses, read_table
from gridtide.sources.tables import StoredTable, get_partition_dates
from gridtide.sources.warehouse import Warehouse
from gridtide.workspace import materialized, run_concurrently

NIGHTLY_REPORT_SCHEMA = "job string, region string, date date, outcome string, missing_feeds string, n_rows bigint"


@dataclass(frozen=True)
class DailyLoad:
    """Load definition for a table in which each region-day is derived from one response per feed."""

    name: str
    schema: str
    feeds: Sequence[str]
    derive: Callable[[DataFrame], DataFrame]

    def table(self, warehouse: Warehouse) -> StoredTable:
        """Return the target table, partitioned by data date and region bucket."""
        return warehouse.table(self.name, self.schema, by_region=True)

    def csv_copy(self, warehouse: Warehouse) -> StoredTable:
        """Return the CSV export of the target table."""
        return DailyCsvExport(
            warehouse.spark, warehouse.path(f"{self.name}_csv"), self.schema
        )

    def rows(self, decoded: DataFrame) -> DataFrame:
        """Derive the output rows for each region-day that has all required feeds in ``decoded``."""
        return self.derive(current_readings(decoded, self.feeds))

    def store(
        self, decoded: DataFrame, warehouse: Warehouse, with_csv: bool = True
    ) -> None:
        """Overwrite the region-days that are complete in ``decoded``, leaving all others unchanged.

        The CSV export for each affected date is rebuilt from the table, so a rerun brings the two back in sync.
        """
        table = self.table(warehouse)
        affected_dates = get_partition_dates(
            table.replace_groups(
                find_complete_days(decoded, self.feeds), self.rows(decoded)
            )
        )
        if with_csv:
            self.csv_copy(warehouse).overwrite(
                table.read(affected_dates), affected_dates
            )


EMISSIONS_LOAD = DailyLoad(
    "emissions", schemas.EMISSIONS_SCHEMA, EMISSIONS_FEEDS, emissions_rows
)
RATIOS_LOAD = DailyLoad("ratios", schemas.RATIOS_SCHEMA, RATIO_FEEDS, ratio_rows)


def get_rejects_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of invalid responses, with their outcome, error and body."""
    return warehouse.table(
        "rejected_responses",
        schemas.REJECTED_RESPONSES_SCHEMA,
        order=("region", "feed"),
    )


def quarantine(decoded: DataFrame, warehouse: Warehouse) -> None:
    """Append invalid responses to the rejects table, idempotently by ``response_id``."""
    rejected_df = decoded.filter(~is_ok()).drop("records")
    get_rejects_table(warehouse).append_absent(
        rejected_df, "response_id", source=["region", "feed"]
    )


def run_loads(
    decoded: DataFrame,
    warehouse: Warehouse,
    loads: Sequence[DailyLoad],
    with_csv: bool = True,
) -> None:
    """Quarantine invalid responses and run ``loads`` concurrently. ``decoded`` should already be materialized."""
    load_tasks = [partial(load.store, decoded, warehouse, with_csv) for load in loads]
    run_concurrently(
        warehouse.spark, partial(quarantine, decoded, warehouse), *load_tasks
    )


def _load(
    load: DailyLoad,
    responses_df: DataFrame,
    warehouse: Warehouse,
    with_csv: bool = True,
) -> DataFrame:
    with materialized(decode_responses(responses_df, load.feeds)) as decoded:
        run_loads(decoded, warehouse, [load], with_csv)
    return load.table(warehouse).read()


def emissions_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Collection[date] | None = None,
) -> DataFrame:
    """Load all four feeds into the 15-minute emissions table for ``dates`` (default: all dates).

    A region-day is loaded only when every feed has a valid response, using the latest one per feed. Returns the
    full stored table.
    """
    return _load(
        EMISSIONS_LOAD,
        read_responses(spark, data_dir, dates),
        Warehouse.at(spark, output_dir),
    )


def ratio_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Collection[date] | None = None,
) -> DataFrame:
    """Load generation, demand and interconnection into the 15-minute ratio table for ``dates`` (default: all dates).

    The CO2 feed is ignored. Returns the full stored table.
    """
    return _load(
        RATIOS_LOAD,
        read_responses(spark, data_dir, dates),
        Warehouse.at(spark, output_dir),
    )


def responses_to_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the emissions table from raw responses, then score every stored 15-minute interval."""
    emissions_df = _load(
        EMISSIONS_LOAD,
        read_responses(spark, data_dir),
        Warehouse.at(spark, output_dir),
        with_csv=False,
    )
    return with_scores(emissions_df).select(
        *REGION_DAY_KEY, "time", "renewable_percentage", *SCORE_COLUMNS
    )


def nightly_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Load the day before ``run_date`` into both tables and return the load status of each known region.

    A region with ``missing_feeds`` is skipped and its existing data is left unchanged. The report is also
    written to the ``nightly_reports`` table.
    """
    warehouse = Warehouse.at(spark, output_dir)
    loads = (EMISSIONS_LOAD, RATIOS_LOAD)
    load_date = run_date - timedelta(days=1)
    expected_df = (
        read_table(spark, data_dir, "feed_responses")
        .select("region", lit(load_date).alias("date"))
        .distinct()
    )
    reports_table = warehouse.table(
        "nightly_reports", NIGHTLY_REPORT_SCHEMA, order=("job", "region")
    )
    with materialized(
        decode_responses(read_responses(spark, data_dir, [load_date]))
    ) as decoded:
        run_loads(decoded, warehouse, loads)
        status_df = expected_df.join(
            get_feed_arrivals(decoded, EMISSIONS_FEEDS), list(REGION_DAY_KEY), "left"
        )
        for load in loads:
            row_counts_df = count_rows_per_day(
                load.table(warehouse).read([str(load_date)])
            )
            status_df = status_df.join(
                row_counts_df.withColumnRenamed("n_rows", load.name),
                list(REGION_DAY_KEY),
                "left",
            )
        report_df = status_df.select(
            *REGION_DAY_KEY, inline(array(*map(_load_status, loads)))
        )
        reports_table.update([str(load_date)], lambda _: report_df)
    return reports_table.read([str(load_date)])


def _load_status(load: DailyLoad) -> Column:
    missing = missing_feeds(load.feeds)
    return struct(
        lit(load.name).alias("job"),
        when(missing == "", "loaded").otherwise("skipped").alias("outcome"),
        missing.alias("missing_feeds"),
        zero_if_null(when(missing == "", col(load.name))).alias("n_rows"),
    )
