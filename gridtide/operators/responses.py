"""Classify and decode JSON responses from the feed service. Malformed bodies never raise an error."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    from_json,
    get,
    inline,
    lit,
    max_by,
    posexplode_outer,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from gridtide.functions.fields import list_matching_feeds
from gridtide.functions.numbers import parse_number
from gridtide.functions.times import parse_feed_time
from gridtide.operators.cleaning import REGION_DAY_KEY
from gridtide.operators.distribution import evaluate_once

OK = "ok"
ARRIVAL_ORDER = ("fetched_at", "response_id")
RECORDS_TYPE = "array<struct<time: timestamp_ntz, field: string, value: double>>"

# The fields of a record in a response's Rows array. They are read as strings, so a bad value does not affect others.
_RAW_RECORD_FIELDS = ("EffectiveTime", "FieldName", "Value")
_RAW_TIME_FIELDS = ("EffectiveTime",)
_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "unparsed"}

# Match a JSON string, or a number long enough that the parser might reject it. The groups capture their text.
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.?)*+)"?'
_LONG_NUMBER_PATTERN = r"(?<![\w.+-])(?=[\d.eE+-]{500})(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"


def is_ok() -> Column:
    """Return whether a classified response is valid."""
    return col("outcome") == OK


def judge_responses(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``n_rows``, parsing only the timestamps. ``body`` is kept only for invalid responses.

    The outcome is the first match among ``no_response``, ``bad_status``, ``bad_json``, ``no_rows``,
    ``empty_rows``, ``no_time``, ``bad_time`` and ``ok``. ``n_rows`` is 0 unless the outcome is ``ok``.
    """
    raw_times = array_distinct("_rows.EffectiveTime")
    return _classify_responses(responses, _RAW_TIME_FIELDS, raw_times).drop(
        "_rows", "_times"
    )


def decode_responses(
    responses: DataFrame, feeds: Sequence[str] | None = None
) -> DataFrame:
    """Classify like :func:`judge_responses` and add typed ``records`` for valid responses, optionally only for ``feeds``."""
    records = arrays_zip(
        col("_times").alias("time"),
        col("_rows.FieldName").alias("field"),
        transform("_rows.Value", parse_number).alias("value"),
    )
    should_decode = is_ok() if feeds is None else is_ok() & col("feed").isin(*feeds)
    classified = _classify_responses(
        responses, _RAW_RECORD_FIELDS, col("_rows.EffectiveTime")
    )
    return classified.withColumn("records", when(should_decode, records)).drop(
        "_rows", "_times"
    )


def _classify_responses(
    responses: DataFrame, keys: Sequence[str], raw_times: Column
) -> DataFrame:
    parsed = _parse_bodies(responses, keys).withColumn("_texts", raw_times)
    with_times = evaluate_once(parsed, "_times", transform("_texts", parse_feed_time))
    n_raw_times = size(array_compact("_texts"))
    n_parsed_times = size(array_compact("_times"))
    outcome = (
        when(col("status").isNull(), "no_response")
        .when(col("status") != 200, "bad_status")
        .when(~col("_is_object"), "bad_json")
        .when(col("_rows").isNull(), "no_rows")
        .when(size("_rows") == 0, "empty_rows")
        .when(n_raw_times == 0, "no_time")
        .when(n_parsed_times < n_raw_times, "bad_time")
        .otherwise(OK)
    )
    n_rows = when(is_ok(), size("_rows")).otherwise(0).cast("long")
    classified = evaluate_once(with_times, "outcome", outcome).drop(
        "_is_object", "_texts"
    )
    return classified.withColumns(
        {"n_rows": n_rows, "body": when(~is_ok(), col("body"))}
    )


def _parse_bodies(responses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_is_object`` and ``_rows``, which is null unless the body's Rows is an array.

    A single non-object element or overlong number makes the typed parser reject the whole body. The few
    rejected bodies fall back to being parsed as strings, one nesting level at a time. Each string is first
    prefixed with an underscore to distinguish it from nested JSON, and each long number is quoted.
    """
    body = when(col("status") == 200, col("body"))
    prefixed = regexp_replace(
        body, f"(?s){_JSON_STRING_PATTERN}|{_LONG_NUMBER_PATTERN}", '"_$1$2"'
    )
    typed, fallback = col("_typed"), col("_loose")
    parsed = evaluate_once(
        responses,
        "_typed",
        _parse_wrapped_json(body, f"Rows: array<{_record_type(keys)}>"),
    )
    parsed = evaluate_once(
        parsed,
        "_loose",
        when(~_is_object(typed), _parse_wrapped_json(prefixed, "_Rows: string")),
    )
    rows = when(_is_object(typed), _extract_payload(typed)["Rows"]).otherwise(
        _parse_marked_rows(_extract_payload(fallback)["_Rows"], keys)
    )
    parsed = evaluate_once(parsed, "_rows", rows)
    return parsed.select(
        *responses.columns,
        (_is_object(typed) | _is_object(fallback)).alias("_is_object"),
        "_rows",
    )


def _record_type(keys: Sequence[str], prefix: str = "") -> str:
    return f"struct<{', '.join(f'{prefix}{key}: string' for key in keys)}>"


def _parse_wrapped_json(text: Column, fields_ddl: str) -> Column:
    # Spark ignores content after the first JSON value. Wrapping the body between two checksum sentinels makes that
    # a parse error. A body that closes the wrapper early loses a sentinel, since it cannot contain its own hash.
    sentinel = concat(lit('{"seal":"'), _body_checksum(), lit('"}'))
    wrapped = concat(
        lit('{"frame":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    return from_json(
        wrapped,
        f"frame array<struct<seal: string, {fields_ddl}>>, unparsed string",
        _JSON_OPTIONS,
    )


def _body_checksum() -> Column:
    return F.hex(xxhash64("body"))


def _is_object(parsed: Column) -> Column:
    checksums = parsed["frame"]["seal"]
    is_intact = (
        (size(checksums) == 3)
        & (get(checksums, 0) == get(checksums, 2))
        & (get(checksums, 0) == _body_checksum())
    )
    return coalesce(
        parsed["unparsed"].isNull() & is_intact & _extract_payload(parsed).isNotNull(),
        lit(False),
    )


def _extract_payload(parsed: Column) -> Column:
    return get(parsed["frame"], 1)


def _parse_marked_rows(text: Column, keys: Sequence[str]) -> Column:
    """Parse records from a JSON array with underscore-prefixed strings. Non-object elements yield null fields."""

    def strip_prefixes(record: Column) -> Column:
        return struct(
            *(regexp_replace(record[f"_{key}"], r"\A_", "").alias(key) for key in keys)
        )

    def parse_element(element: Column) -> Column:
        return from_json(
            when(element.startswith("{"), element), _record_type(keys, "_")
        )

    elements = from_json(when(text.startswith("["), text), "array<string>")
    return transform(transform(elements, parse_element), strip_prefixes)


def explode_records(decoded: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode ``records`` into one reading per row, with ``passthrough_columns`` and the zero-based position ``seq``."""
    # A plain explode makes Catalyst add a filter for empty arrays, which would decode the records again.
    records = decoded.select(
        *passthrough_columns, posexplode_outer("records").alias("seq", "record")
    )
    return records.filter(col("seq").isNotNull()).select(
        *passthrough_columns, "seq", "record.*"
    )


def get_feed_arrivals(classified: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Return ``n_attempts`` per region and date, and a column per feed with the fetch time of its first valid response."""
    arrivals = [
        F.min(when(is_ok() & (col("feed") == feed), col("fetched_at"))).alias(feed)
        for feed in feeds
    ]
    return classified.groupBy(*REGION_DAY_KEY).agg(
        count("*").alias("n_attempts"), *arrivals
    )


def missing_feeds(feeds: Sequence[str]) -> Column:
    """Return a comma-separated list of the feeds whose column is null, as in the output of :func:`get_feed_arrivals`."""
    return list_matching_feeds(feeds, lambda feed: col(feed).isNull())


def find_complete_days(classified: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Return the region-days that have a valid response from every feed in ``feeds``."""
    return (
        get_feed_arrivals(classified, feeds)
        .dropna(subset=feeds)
        .select(*REGION_DAY_KEY)
    )


def current_readings(
    decoded: DataFrame, feeds: Sequence[str], complete: bool = True
) -> DataFrame:
    """Return the readings of each feed's latest valid response; if ``complete``, only for region-days with all ``feeds``.

    Superseded responses are dropped before the shuffle, so a region-day holds one response per feed
    no matter how often it was fetched. The result is partitioned by region and date, so the downstream
    pivot, daily defaults and resampling need no further shuffle.
    """
    latest_records = [
        max_by("records", when(col("feed") == feed, struct(*ARRIVAL_ORDER))).alias(feed)
        for feed in feeds
    ]
    days = (
        decoded.filter(is_ok() & col("feed").isin(*feeds))
        .groupBy(*REGION_DAY_KEY)
        .agg(*latest_records)
    )
    by_feed = array(
        *(struct(lit(feed).alias("feed"), col(feed).alias("records")) for feed in feeds)
    )
    responses = (days.dropna(subset=feeds) if complete else days).select(
        *REGION_DAY_KEY, inline(by_feed)
    )
    return explode_records(responses, *REGION_DAY_KEY, "feed")
