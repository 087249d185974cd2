"""Maintenance jobs for the stored emissions history and its CSV export archive."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, struct

from gridtide import schemas
from gridtide.feeds import POWER_METRICS, RATIO_FEEDS, get_feed_metrics
from gridtide.functions import measures
from gridtide.operators import archive
from gridtide.operators.calendar import get_available_dates
from gridtide.operators.cleaning import (
    REGION_DAY_KEY,
    fill_absent_metrics,
    union_batches,
    with_date,
)
from gridtide.operators.derive import with_ratio_measures
from gridtide.operators.distribution import join_summary
from gridtide.operators.ordering import keep_first, keep_last, sort_by_time
from gridtide.operators.pivots import WIDE_KEY
from gridtide.operators.responses import decode_responses
from gridtide.plans.loads import EMISSIONS_LOAD
from gridtide.sources.exports import DailyCsvExport
from gridtide.sources.inputs import (
    read_history,
    read_responses,
    read_table,
    repartition_small_scan,
)
from gridtide.sources.tables import StoredTable
from gridtide.sources.warehouse import Warehouse
from gridtide.workspace import run_concurrently

_METRIC_COLUMNS_DDL = """
    actual_demand double, interconnection double, solar double, wind double, co2emission double,
    renewable_percentage double"""
MERGED_EMISSIONS_SCHEMA = f"region string, date date, time timestamp_ntz, row_id bigint, {_METRIC_COLUMNS_DDL}, origin string"
APPENDED_EMISSIONS_SCHEMA = f"{schemas.EMISSIONS_SCHEMA}, row_id bigint, run_id string"
COMPACTED_EMISSIONS_SCHEMA = f"""
    region string, time timestamp_ntz, date date, row_id bigint, {_METRIC_COLUMNS_DDL},
    loaded_at timestamp_ntz, n_dropped bigint"""
RESTORED_EXPORTS_SCHEMA = """
    export_id bigint, line_no bigint, region string, date date, time timestamp_ntz, wind double,
    solar double, actual_demand double, inter_ewic double, inter_grnlk double, interconnection double,
    co2emission double"""


def _find_uncopied_rows(history_df: DataFrame, table: StoredTable) -> DataFrame:
    missing_ids_df = history_df.select("row_id").subtract(
        table.read().select("row_id").dropna()
    )
    return join_summary(history_df, missing_ids_df, ["row_id"], "left_semi", salt=None)


def upsert_days(table: StoredTable, responses_df: DataFrame) -> None:
    """Upsert the emissions rows decoded from ``responses_df``, replacing whole region-dates.

    ``origin`` is ``replaced`` if the region-date already existed, else ``inserted``. Other rows are unchanged.
    """

    def merge_days(stored_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
        unchanged_df = join_summary(
            stored_df, get_available_dates(loaded_df), REGION_DAY_KEY, "left_anti"
        )
        stored_days_df = get_available_dates(stored_df).withColumn(
            "origin", lit("replaced")
        )
        upserted_df = join_summary(
            loaded_df, stored_days_df, REGION_DAY_KEY, "left"
        ).fillna("inserted", ["origin"])
        return union_batches(unchanged_df, upserted_df)

    table.merge(
        EMISSIONS_LOAD.rows(decode_responses(responses_df, EMISSIONS_LOAD.feeds)),
        merge_days,
    )


def emissions_day_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the history to a separate table and upsert newly loaded region-days into it.

    A rerun also copies new history rows, unless their region-day has already been upserted.
    """
    table = Warehouse.at(spark, output_dir).table(
        "emissions_merged", MERGED_EMISSIONS_SCHEMA, by_region=True
    )
    history_df = with_date(read_history(spark, data_dir)).withColumn(
        "origin", lit("kept")
    )
    if not table.create(history_df):
        loaded_days_df = get_available_dates(table.read().filter(isnull("row_id")))
        table.append(
            join_summary(
                _find_uncopied_rows(history_df, table),
                loaded_days_df,
                REGION_DAY_KEY,
                "left_anti",
            )
        )
    upsert_days(table, read_responses(spark, data_dir))
    return table.read()


def sync_history_copy(
    spark: SparkSession, data_dir: str, warehouse: Warehouse, name: str
) -> StoredTable:
    """Create or update a full copy of the history that loaded days can be appended to, and return the table.

    If the table exists, new history rows are merged in and replace any loaded rows for the same region-days.
    """

    def merge_new_history(stored_df: DataFrame, new_history_df: DataFrame) -> DataFrame:
        is_loaded = isnull("row_id")
        loaded_df = join_summary(
            stored_df.filter(is_loaded),
            get_available_dates(new_history_df),
            REGION_DAY_KEY,
            "left_anti",
        )
        return union_batches(stored_df.filter(~is_loaded), loaded_df, new_history_df)

    table = warehouse.table(name, APPENDED_EMISSIONS_SCHEMA, by_region=True)
    missing_columns = {
        "renewable_contribution": measures.renewable_contribution(),
        "interconnection_status": measures.interconnection_status(
            col("interconnection")
        ),
        "run_id": lit(None).cast("string"),
    }
    history_df = with_date(read_history(spark, data_dir)).withColumns(missing_columns)
    if not table.create(history_df):
        table.merge(_find_uncopied_rows(history_df, table), merge_new_history)
    return table


def to_appended_schema(loaded_df: DataFrame, run_id: str | None) -> DataFrame:
    """Add ``run_id`` and a null ``row_id`` to match the schema of a :func:`sync_history_copy` table."""
    return loaded_df.withColumns(
        {"row_id": lit(None).cast("long"), "run_id": lit(run_id).cast("string")}
    )


def append_missing_days(table: StoredTable, responses_df: DataFrame) -> DataFrame:
    """Append the complete region-dates missing from ``table`` and return their rows as stored.

    Responses for days already stored are filtered out before their bodies are parsed.
    """
    run_id = uuid.uuid4().hex
    new_responses_df = join_summary(
        responses_df,
        get_available_dates(table.read()),
        REGION_DAY_KEY,
        "left_anti",
        salt="response_id",
    )
    table.append_groups(
        to_appended_schema(
            EMISSIONS_LOAD.rows(
                decode_responses(new_responses_df, EMISSIONS_LOAD.feeds)
            ),
            run_id,
        ),
        ["region"],
    )
    return table.read().filter(col("run_id") == run_id).drop("row_id", "run_id")


def emissions_catch_up_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the history to a separate table and backfill the region-days from missed nightly loads."""
    table = sync_history_copy(
        spark, data_dir, Warehouse.at(spark, output_dir), "emissions_appended"
    )
    return append_missing_days(table, read_responses(spark, data_dir))


def history_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the history with typed columns, deduplicated to the first-appended row per region and time."""
    table = Warehouse.at(spark, output_dir).table(
        "emissions_compacted", COMPACTED_EMISSIONS_SCHEMA
    )
    history_df = read_history(spark, data_dir)
    table.rebuild(
        with_date(
            keep_first(
                history_df,
                ["region", "time"],
                archive.LOAD_ORDER,
                n_dropped=count("*") - 1,
            )
        )
    )
    return table.read()


def numeric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every history row with its string metrics cast to numbers. Unparseable values become null."""
    return read_history(spark, data_dir)


def history_number_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values lost when the history's string metrics are cast to numbers."""
    return archive.profile_numeric_columns(
        read_table(spark, data_dir, "emissions_history")
    )


def _load_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "daily_exports"), "export_id"
    )


def _parse_archived_lines(exports_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse archived files and return the valid lines and the rejected lines with their rejection reason."""
    lines_df = archive.parse_exports(exports_df)
    is_valid = isnull("reason")
    rejected_df = lines_df.filter(~is_valid).select(
        "export_id", "region", "file_name", "line_no", "reason", "line"
    )
    return lines_df.filter(is_valid), rejected_df


def export_archive_restore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the archived daily CSV exports into one typed table. Invalid lines go to ``rejected_lines``."""
    warehouse = Warehouse.at(spark, output_dir)
    table = warehouse.table("restored_exports", RESTORED_EXPORTS_SCHEMA)
    valid_df, rejected_df = _parse_archived_lines(_load_exports(spark, data_dir))
    run_concurrently(
        spark,
        partial(table.rebuild, valid_df),
        partial(warehouse.save, "rejected_lines", rejected_df),
    )
    return table.read()


def ratio_history_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the historical ratio table and its CSV export from the archive, using the correct net flow.

    The archived files contain a flow of 0 alongside the correct one, so all their labels were wrong. Duplicate
    timestamps resolve to the first matching line of the latest file. Invalid lines go to
    ``rejected_ratio_lines``. Returns the table sorted by time.
    """
    warehouse = Warehouse.at(spark, output_dir)
    table = warehouse.table("repaired_ratios", schemas.RATIOS_SCHEMA)
    valid_df, rejected_df = _parse_archived_lines(
        _load_exports(spark, data_dir).filter(col("file_name").startswith("ratios_"))
    )
    precedence = struct("written_at", "export_id", -col("line_no")).alias("precedence")
    latest_df = keep_last(
        valid_df.select(*WIDE_KEY, *get_feed_metrics(RATIO_FEEDS), precedence),
        WIDE_KEY,
        ["precedence"],
    )
    repaired_df = with_ratio_measures(fill_absent_metrics(latest_df, POWER_METRICS))
    run_concurrently(
        spark,
        partial(table.rebuild, repaired_df),
        partial(warehouse.save, "rejected_ratio_lines", rejected_df),
    )
    DailyCsvExport(
        spark, warehouse.path("repaired_ratios_csv"), schemas.RATIOS_SCHEMA
    ).rebuild(table.read())
    return sort_by_time(table.read(), keys=(), ties=["region"])


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the emissions CSV exports against the independently written history, day by day."""
    exports_df = _load_exports(spark, data_dir).filter(
        col("file_name").startswith("emissions_")
    )
    valid_df = archive.parse_exports(exports_df).filter(col("reason").isNull())
    return archive.reconcile_exports(valid_df, read_history(spark, data_dir))
