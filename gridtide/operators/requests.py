"""Build feed service requests and report on their attempts, retries and outages."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    greatest,
    inline,
    lit,
    max_by,
    size,
    struct,
    when,
)

from gridtide.feeds import Feed
from gridtide.functions.numbers import zero_if_null
from gridtide.functions.times import day_label, to_calendar_date
from gridtide.operators.calendar import get_date_bounds, date_spine
from gridtide.operators.distribution import with_range_blocks
from gridtide.operators.responses import ARRIVAL_ORDER, is_ok, judge_responses
from gridtide.operators.runs import Total, summarise_runs
from gridtide.workspace import materialize

REQUEST_KEYS = ("region", "date", "feed")


def expand_feed_requests(days: DataFrame, catalog: Sequence[Feed]) -> DataFrame:
    """Expand each dated row into one request per feed, with the parameters that the service needs."""
    parameters = [
        struct(lit(feed.name), lit(feed.chart_type), lit(feed.areas))
        for feed in catalog
    ]
    feeds = array(*parameters).cast(
        "array<struct<feed: string, chart_type: string, areas: string>>"
    )
    return days.select("*", inline(feeds), day_label(col("date")).alias("day_label"))


def mark_current(classified: DataFrame) -> DataFrame:
    """Add ``is_current``, true for the latest valid response to each request. ``classified`` is scanned twice."""
    latest = (
        classified.filter(is_ok())
        .groupBy(*REQUEST_KEYS)
        .agg(F.max(struct(*ARRIVAL_ORDER)).alias("newest"))
    )
    current = latest.select("newest.response_id", lit(True).alias("is_current"))
    # Join on the unique response ID rather than the request key to avoid skew from frequently repeated requests.
    return classified.join(current, "response_id", "left").fillna(False, ["is_current"])


def _build_expected_requests(
    days: DataFrame, catalog: Sequence[Feed], responses: DataFrame
) -> DataFrame:
    """Return every expected request for the given region-days, left-joined to a summary of its responses."""
    arrival_order = struct(*ARRIVAL_ORDER)
    by_request = judge_responses(responses).groupBy(*REQUEST_KEYS)
    attempts = by_request.agg(
        count("*").alias("n_attempts"),
        count_if(~is_ok()).alias("n_failed"),
        max_by("n_rows", when(is_ok(), arrival_order)).alias("n_rows"),
        max_by("outcome", arrival_order).alias("last_outcome"),
        F.max(when(is_ok(), col("fetched_at"))).alias("last_ok_at"),
    )
    return expand_feed_requests(days, catalog).join(
        attempts, list(REQUEST_KEYS), "left"
    )


def count_rows_per_feed(responses: DataFrame, catalog: Sequence[Feed]) -> DataFrame:
    """Count attempts, failures and current records per region, feed and day, zero-filled over each region's date range."""
    days = date_spine(get_date_bounds(responses), col("first_date"), col("last_date"))
    expected = _build_expected_requests(days, catalog, responses)
    counts = [
        zero_if_null(name).alias(name) for name in ("n_attempts", "n_failed", "n_rows")
    ]
    return expected.select(*REQUEST_KEYS, *counts)


def find_requests_to_retry(
    responses: DataFrame, catalog: Sequence[Feed], start: date, end: date
) -> DataFrame:
    """Find requests from ``start`` to ``end`` with no valid response fetched after the requested day ended.

    ``reason`` is ``never_requested``, ``failed`` or ``unfinished``. Days before a region's first request
    are excluded. The result can be passed directly to a feed service.
    """
    days = date_spine(
        get_date_bounds(responses), greatest("first_date", lit(start)), lit(end)
    )
    expected = _build_expected_requests(
        days, catalog, responses.filter(col("date").between(start, end))
    )
    reason = (
        when(col("n_attempts").isNull(), "never_requested")
        .when(col("last_ok_at").isNull(), "failed")
        .when(to_calendar_date(col("last_ok_at")) <= col("date"), "unfinished")
    )
    return expected.filter(reason.isNotNull()).select(
        *REQUEST_KEYS,
        reason.alias("reason"),
        "chart_type",
        "areas",
        "day_label",
        zero_if_null("n_attempts").alias("n_attempts"),
        "last_outcome",
    )


def find_outages(classified: DataFrame) -> DataFrame:
    """Return one row per run of consecutive failures for each region and feed, regardless of request date."""
    distinct_dates = Total(
        collect_set("date"), lambda column: array_distinct(flatten(collect_set(column)))
    )
    # Range partitioning samples its input first, so materialize to avoid parsing the response bodies twice.
    outcomes = materialize(
        classified.select(
            *REQUEST_KEYS, *ARRIVAL_ORDER, "outcome", (~is_ok()).alias("failed")
        )
    )
    runs = summarise_runs(
        with_range_blocks(outcomes, ["region", "feed", *ARRIVAL_ORDER]),
        ["region", "feed"],
        order=[*ARRIVAL_ORDER, "outcome"],
        label="failed",
        block=col("block"),
        totals={"n_failures": Total(count("*")), "dates": distinct_dates},
    )
    return runs.filter("failed").select(
        col("first.response_id").alias("first_response_id"),
        "region",
        "feed",
        col("first.outcome").alias("first_outcome"),
        col("first.fetched_at").alias("started_at"),
        col("following.fetched_at").alias("recovered_at"),
        "n_failures",
        size("dates").cast("long").alias("n_dates"),
    )
