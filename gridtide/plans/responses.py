"""Jobs that fetch feed responses and report on landed responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, sha2

from gridtide import defaults
from gridtide.functions.fields import metric_name
from gridtide.operators import requests
from gridtide.operators.calendar import get_previous_days
from gridtide.operators.requests import REQUEST_KEYS
from gridtide.operators.responses import (
    decode_responses,
    explode_records,
    judge_responses,
)
from gridtide.plans.backfill import BACKFILL_DAYS
from gridtide.plans.loads import quarantine
from gridtide.schemas import INPUT_TABLES
from gridtide.sources.inputs import (
    read_catalog,
    read_responses,
    read_table,
    repartition_small_scan,
    table_path,
)
from gridtide.sources.service import (
    FeedService,
    HttpService,
    ReplayService,
    ingest_responses,
    plan_requests,
)
from gridtide.sources.tables import StoredTable
from gridtide.sources.warehouse import Warehouse
from gridtide.workspace import materialize

DECODED_READINGS_SCHEMA = """
    response_id bigint, seq bigint, region string, date date, feed string, time timestamp_ntz,
    field string, metric string, value double"""

# The .invalid TLD is reserved, so this host never resolves.
_OFFLINE_URL = "https://feeds.invalid/chart"


def response_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all landed responses, quarantine the invalid ones, and flag those that a load would use."""
    validated_df = materialize(judge_responses(read_responses(spark, data_dir)))
    quarantine(validated_df, Warehouse.at(spark, output_dir))
    return requests.mark_current(validated_df).select(
        "response_id", *REQUEST_KEYS, "outcome", "n_rows", "is_current"
    )


def response_decode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode all valid responses, including superseded ones, into a long-format table partitioned by request date."""
    table = Warehouse.at(spark, output_dir).table(
        "readings", DECODED_READINGS_SCHEMA, order=("response_id", "seq")
    )
    records_df = explode_records(
        decode_responses(read_responses(spark, data_dir)), "response_id", *REQUEST_KEYS
    )
    table.rebuild(
        records_df.withColumns(
            {"seq": col("seq").cast("long"), "metric": metric_name()}
        )
    )
    return table.read()


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses by request date, feed and outcome to show the service's common failure modes."""
    validated_df = judge_responses(read_responses(spark, data_dir))
    return validated_df.groupBy("date", "feed", "outcome").agg(
        count("*").alias("n_responses")
    )


def feed_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts, failures and valid records per region, day and feed, with zeros where there is no response."""
    return requests.count_rows_per_feed(
        read_responses(spark, data_dir), read_catalog(spark, data_dir)
    )


def refetch_requests(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """List the requests to retry in order to complete the 30 days before ``run_date``."""
    dates = get_previous_days(run_date, BACKFILL_DAYS)
    responses_df = read_responses(spark, data_dir)
    return requests.find_requests_to_retry(
        responses_df, read_catalog(spark, data_dir), dates[0], dates[-1]
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sequence of consecutive failed fetches per region and feed, with its recovery time."""
    return requests.find_outages(judge_responses(read_responses(spark, data_dir)))


def fetch_backfill(
    spark: SparkSession,
    data_dir: str,
    service: FeedService,
    landing_dir: str,
    run_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Fetch every catalog feed for every known region for the 30 days before ``run_date``, and land the responses.

    Returns each request with its status, error and the SHA-256 hash of the landed response body.
    """
    dates = get_previous_days(run_date, BACKFILL_DAYS)
    regions_df = read_table(spark, data_dir, "feed_responses")
    requests_df = plan_requests(
        regions_df, dates[0], dates[-1], read_catalog(spark, data_dir)
    )
    landed_df = ingest_responses(requests_df, service, landing_dir)
    fetch_results_df = landed_df.select(
        *REQUEST_KEYS, "status", "error", sha2("body", 256).alias("body_sha256")
    )
    return requests_df.join(fetch_results_df, list(REQUEST_KEYS))


def saved_feed_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Save the latest response for each request, then run a full backfill by replaying the saved responses."""
    warehouse = Warehouse.at(spark, output_dir)
    service = ReplayService(spark, warehouse.path("saved_responses"))
    service.save(
        repartition_small_scan(
            read_table(spark, data_dir, "feed_responses"), *REQUEST_KEYS
        )
    )
    return fetch_backfill(spark, data_dir, service, warehouse.root, run_date)


def live_feed_fetch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = defaults.RUN_DATE,
    url: str | None = None,
) -> DataFrame:
    """Fetch a full backfill over HTTP into a copy of the responses table, then count the responses per request.

    Without ``url``, the job runs offline and serves each request URL from its latest stored response.
    """
    responses_df = read_table(spark, data_dir, "feed_responses")
    landing_dir = Warehouse.at(spark, output_dir).path("landing")
    landing_table_path = table_path(landing_dir, "feed_responses")
    StoredTable(
        spark,
        landing_table_path,
        INPUT_TABLES["feed_responses"],
        order=("region", "feed"),
    ).rebuild(responses_df)

    service = HttpService(url or _OFFLINE_URL)
    if not url:
        service = service.offline(
            repartition_small_scan(responses_df, *REQUEST_KEYS),
            read_catalog(spark, data_dir),
        )
    fetch_results_df = fetch_backfill(spark, data_dir, service, landing_dir, run_date)
    counts_df = (
        read_table(spark, landing_dir, "feed_responses")
        .groupBy(*REQUEST_KEYS)
        .agg(count("*").alias("n_responses"))
    )
    return fetch_results_df.join(counts_df, list(REQUEST_KEYS))
