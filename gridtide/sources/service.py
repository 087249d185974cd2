"""Feed service clients that take a DataFrame of requests and return a DataFrame of responses."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial
from typing import Protocol, Self
from urllib.parse import urlsplit
from urllib.request import urlopen

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    struct,
    url_encode,
    when,
    xxhash64,
)

from gridtide.clock import to_grid_time
from gridtide.feeds import DEFAULT_FEED_CATALOG, Feed
from gridtide.functions.times import timestamp_ntz_literal
from gridtide.operators.calendar import date_spine
from gridtide.operators.ordering import keep_last
from gridtide.operators.requests import REQUEST_KEYS, expand_feed_requests
from gridtide.operators.responses import ARRIVAL_ORDER
from gridtide.schemas import INPUT_TABLES
from gridtide.sources import files
from gridtide.sources.http import get_all
from gridtide.sources.inputs import read_table, table_path
from gridtide.sources.tables import StoredTable, append_files
from gridtide.workspace import materialize

TIMEOUT_SECONDS = 10

_RESPONSE_SCHEMA = (
    "region string, date date, feed string, status int, body string, error string"
)


class FeedService(Protocol):
    """Interface for fetching feed responses."""

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Return one row per request, including failed ones, with ``status``, ``body`` and ``error``."""


def plan_requests(
    regions_df: DataFrame,
    start: date,
    end: date,
    feeds: Sequence[Feed] = DEFAULT_FEED_CATALOG,
) -> DataFrame:
    """Build one request per region, feed and day from ``start`` to ``end``; empty if ``start`` is after ``end``."""
    region_days_df = date_spine(
        regions_df.select("region").distinct(), lit(start), lit(end)
    )
    return expand_feed_requests(region_days_df, feeds)


@dataclass(frozen=True)
class HttpService:
    """HTTP client for the remote feed service. At most ``tasks`` times ``threads`` requests are in flight."""

    url: str
    timeout: float = TIMEOUT_SECONDS
    tasks: int | None = None
    threads: int = 4
    opener: Callable = urlopen
    recordings: DataFrame | None = None

    def __post_init__(self) -> None:
        if urlsplit(self.url).scheme not in ("http", "https"):
            raise ValueError(f"not an HTTP address: {self.url}")

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Send the requests from the executors, using one task per core by default."""
        num_tasks = (
            self.tasks or requests_df.sparkSession.sparkContext.defaultParallelism
        )
        urls_df = requests_df.select(*REQUEST_KEYS, self._address().alias("url"))
        if self.recordings is not None:
            urls_df = urls_df.join(self.recordings, "url", "left")
        fetch_batches = partial(
            get_all, opener=self.opener, timeout=self.timeout, threads=self.threads
        )
        return urls_df.repartition(num_tasks, *REQUEST_KEYS).mapInArrow(
            fetch_batches, _RESPONSE_SCHEMA
        )

    def offline(self, responses_df: DataFrame, catalog: Sequence[Feed]) -> Self:
        """Return an offline copy that replays each URL's latest response in ``responses_df``, or else times out."""
        latest_df = keep_last(
            responses_df, REQUEST_KEYS, ARRIVAL_ORDER
        ).withColumnRenamed("feed", "answered")
        recorded_df = expand_feed_requests(
            latest_df.filter(col("status").isNotNull()), catalog
        ).filter("feed = answered")
        recording = struct("status", "body").alias("recording")
        return replace(
            self, recordings=recorded_df.select(self._address().alias("url"), recording)
        )

    def _address(self) -> Column:
        # Query parameters expected by the service.
        query_params = {
            "region": col("region"),
            "chartType": col("chart_type"),
            "dateRange": lit("day"),
            "dateFrom": col("day_label"),
            "dateTo": col("day_label"),
            "areas": col("areas"),
        }
        encoded_params = [
            concat(lit(f"{name}="), url_encode(value))
            for name, value in query_params.items()
        ]
        return concat(
            lit(self.url + ("&" if "?" in self.url else "?")),
            concat_ws("&", *encoded_params),
        )


@dataclass(frozen=True)
class ReplayService:
    """Feed service that replays responses saved in a directory, for offline reruns."""

    spark: SparkSession
    folder: str

    def save(self, responses_df: DataFrame) -> None:
        """Overwrite the directory with the latest response to each request, including unusable ones."""
        self._table().rebuild(keep_last(responses_df, REQUEST_KEYS, ARRIVAL_ORDER))

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Look up saved responses in the requested date partitions. Unmatched requests get a ``not_found`` error."""
        table = self._table()
        saved_df = table.read(table.partitions_of(requests_df)).withColumn(
            "found", lit(True)
        )
        error = when(col("found"), col("error")).otherwise("not_found")
        joined_df = requests_df.select(*REQUEST_KEYS).join(
            saved_df, list(REQUEST_KEYS), "left"
        )
        return joined_df.select(*REQUEST_KEYS, "status", "body", error.alias("error"))

    def _table(self) -> StoredTable:
        return StoredTable(
            self.spark, self.folder, _RESPONSE_SCHEMA, order=("region", "feed")
        )


def ingest_responses(
    requests_df: DataFrame,
    service: FeedService,
    data_dir: str,
    now: datetime | None = None,
) -> DataFrame:
    """Fetch ``requests_df`` and append the responses to the ``feed_responses`` table in ``data_dir``.

    Returns this call's responses read back from storage, so using them does not trigger another fetch.
    ``fetched_at`` is ``now`` converted by :func:`gridtide.clock.to_grid_time`. ``response_id`` is a hash of
    the request key and that timestamp, so a retried task produces the same ids.

    Responses are written in the table's existing layout, unpartitioned or partitioned by date. If the table is a
    single file or has any other layout, appending would hide earlier responses, so this raises before fetching.
    """
    spark = requests_df.sparkSession
    path = table_path(data_dir, "feed_responses")
    is_unpartitioned = _is_unpartitioned(spark, path)
    table = StoredTable(
        spark, path, INPUT_TABLES["feed_responses"], order=("region", "feed")
    )
    fetched_at = timestamp_ntz_literal(to_grid_time(spark, now))
    metadata_columns = {
        "fetched_at": fetched_at,
        "response_id": xxhash64(*REQUEST_KEYS, fetched_at),
    }
    requests_df = materialize(requests_df)
    responses_df = service.fetch(requests_df).withColumns(metadata_columns)
    if is_unpartitioned:
        append_files(responses_df.select(*table.columns).write.format("parquet"), path)
        stored_df = read_table(spark, data_dir, "feed_responses")
    else:
        table.append(responses_df)
        stored_df = table.read(table.partitions_of(requests_df))
    return stored_df.filter(
        (col("fetched_at") == fetched_at)
        & (col("response_id") == metadata_columns["response_id"])
    )


def _is_unpartitioned(spark: SparkSession, path: str) -> bool:
    """Return True for an unpartitioned directory and False for a date-partitioned or empty table; otherwise raise."""
    names = [
        name
        for name in files.list_directory(spark, path)
        if not name.startswith(("_", "."))
    ]
    non_date_names = [name for name in names if not name.startswith("date=")]
    if files.is_file(spark, path) or (
        non_date_names and any("=" in name for name in names)
    ):
        raise ValueError(
            f"{path} has to be a folder, of Parquet files or of date= partitions, to take responses"
        )
    return bool(non_date_names)
