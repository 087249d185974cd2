"""Tests for response validation and decoding. The malformed bodies are synthetic."""

import json
import random
from datetime import date, datetime

from gridtide.feeds import DEFAULT_FEED_CATALOG
from gridtide.operators.requests import (
    mark_current,
    find_outages,
    find_requests_to_retry,
)
from gridtide.operators.responses import (
    decode_responses,
    explode_records,
    judge_responses,
)
from gridtide.plans.loads import get_rejects_table
from gridtide.plans.responses import response_validation
from tests.compare import assert_rows_equal
from tests.samples import DAY, at, body, frame, make_response, write_tables

VALID_BODY = body((at("00:00"), "SYSTEM_DEMAND", 1))
TIME_FIELD_JSON = '"EffectiveTime": "2025-04-09 00:00:00"'
LONG_NUMBER = "9" * 1200

EXPECTED_OUTCOMES = {
    None: "bad_json",
    "": "bad_json",
    "<html>busy</html>": "bad_json",
    VALID_BODY[:-1]: "bad_json",
    f"{VALID_BODY} and more": "bad_json",
    f"{VALID_BODY}{VALID_BODY}": "bad_json",
    f"{VALID_BODY}]}}": "bad_json",
    f"[{VALID_BODY}]": "bad_json",
    f"{VALID_BODY},{VALID_BODY}": "bad_json",
    VALID_BODY + '],"x":[1': "bad_json",
    VALID_BODY + '],"end":true} <html>': "bad_json",
    VALID_BODY + ',{"seal":null}]} <html>': "bad_json",
    f'{VALID_BODY}],"frame":[{{}},{VALID_BODY}': "bad_json",
    f'{{{LONG_NUMBER}: 1, "Rows": [{{{TIME_FIELD_JSON}}}]}}': "bad_json",
    f'{{"Rows": [{{{TIME_FIELD_JSON}, "Value": 0{LONG_NUMBER}}}]}}': "bad_json",
    VALID_BODY.replace('"', "'"): "bad_json",
    "null": "bad_json",
    "[" * 100_000: "bad_json",
    '{"Rows": ' + "[" * 100_000: "bad_json",
    "{}": "no_rows",
    VALID_BODY.replace("Rows", "rows"): "no_rows",
    '{"Rows": null}': "no_rows",
    '{"Rows": "[{}]"}': "no_rows",
    '{"Rows": {"EffectiveTime": "2025-04-09 00:00:00"}}': "no_rows",
    '{"Rows": []}': "empty_rows",
    '{"Rows": [1, null, {"EffectiveTime": null}]}': "no_time",
    VALID_BODY.replace("EffectiveTime", "effectiveTime"): "no_time",
    body((at("00:00"), "A", 1), ("pending", "A", 1)): "bad_time",
    '{"Rows": [{"EffectiveTime": 1744156800}]}': "bad_time",
    json.dumps({"Rows": [f"{{{TIME_FIELD_JSON}}}"]}): "no_time",
    VALID_BODY: "ok",
    f'{{"Rows": [{{{TIME_FIELD_JSON}, "x": 1, "x": 2}}]}}': "ok",
    f'{{"Rows": [7, {{{TIME_FIELD_JSON}, "x": 1, "x": 2}}]}}': "ok",
    f'{{"Rows": [{{{TIME_FIELD_JSON}, "Value": {LONG_NUMBER}}}]}}': "ok",
    f"\n {VALID_BODY} \n": "ok",
    f'{{"unparsed": 1, "seal": [], "frame": 0, "Rows": [{{{TIME_FIELD_JSON}}}]}}': "ok",
}


def test_classifies_bodies_with_expected_outcomes(spark):
    rows = [
        make_response("demand", text, response_id=response_id)
        for response_id, text in enumerate(EXPECTED_OUTCOMES)
    ]
    responses_df = frame(spark, "feed_responses", rows)
    for validate in (judge_responses, decode_responses):
        assert_rows_equal(
            validate(responses_df).select("response_id", "outcome"),
            enumerate(EXPECTED_OUTCOMES.values()),
        )


def is_readable(time) -> bool:
    for time_format in ("%d-%b-%Y %H:%M:%S", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S"):
        try:
            parsed = datetime.strptime(time, time_format)
        except (TypeError, ValueError):
            continue
        formatted = parsed.strftime(time_format.replace("%Y", f"{parsed.year:04}"))
        return formatted == (time.title() if "%b" in time_format else time)
    return False


def reference_outcome(text: str) -> str:
    try:
        rows = {**json.loads(text)}.get("Rows")
    except (TypeError, ValueError):
        return "bad_json"
    if not isinstance(rows, list):
        return "no_rows"
    times = [
        row["EffectiveTime"]
        for row in rows
        if isinstance(row, dict) and row.get("EffectiveTime") is not None
    ]
    if not times:
        return "no_time" if rows else "empty_rows"
    return "ok" if all(map(is_readable, times)) else "bad_time"


def test_fuzzed_body_outcomes_match_reference_json_parser(spark):
    rng = random.Random(4)
    seed_bodies = [
        VALID_BODY,
        body(("29-Feb-2024 23:59:59", None, -1.5)),
        f'{{"Rows": [7, {{{TIME_FIELD_JSON}}}], "x": [{{}}]}}',
    ]

    def mutate(text: str) -> str:
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(text) + 1)
            token = rng.choice([*'{}[],:"\\ \n0139eT-.', "", "", "null", "true"])
            text = text[:start] + token + text[start + rng.choice([0, 1, 1, 1, 40]) :]
        return text

    bodies = [mutate(rng.choice(seed_bodies)) for _ in range(20_000)]
    rows = [
        make_response("demand", text, response_id=response_id)
        for response_id, text in enumerate(bodies)
    ]
    for validate in (judge_responses, decode_responses):
        results = (
            validate(frame(spark, "feed_responses", rows).repartition(8))
            .select("response_id", "outcome")
            .collect()
        )
        assert [
            bodies[response_id]
            for response_id, outcome in results
            if outcome != reference_outcome(bodies[response_id])
        ] == []
        assert len(results) == len(bodies)


def test_http_status_takes_precedence_over_body(spark):
    rows = [
        make_response("demand", VALID_BODY, status=status)
        for status in (None, 206, 200)
    ]
    validated_df = judge_responses(frame(spark, "feed_responses", rows)).select(
        "outcome", "n_rows", "body"
    )
    assert_rows_equal(
        validated_df,
        [
            ("no_response", 0, VALID_BODY),
            ("bad_status", 0, VALID_BODY),
            ("ok", 1, None),
        ],
    )


def test_malformed_element_or_value_does_not_affect_other_records(spark):
    values = ["1.5", '" -2e1 "', "NaN", "1e999", "true", '"12d"', "[1]", "null"]
    elements = [
        f'{{"Value": {value}, "FieldName": "F ", "Extra": {{}}, {TIME_FIELD_JSON}}}'
        for value in values
    ]
    records = [(at("00:00"), "F ", value) for value in (1.5, -20.0, *[None] * 6)]
    for invalid_elements in ([], ["7", '"text"', "[{}]", "null"]):
        text = f'{{"Rows": [{", ".join(invalid_elements + elements)}]}}'
        decoded_df = decode_responses(
            frame(spark, "feed_responses", [make_response("demand", text)])
        )
        expected = [(None, None, None)] * len(invalid_elements) + records
        assert_rows_equal(
            explode_records(decoded_df),
            [(seq, *record) for seq, record in enumerate(expected)],
        )


def test_decodes_very_long_numeric_literals(spark):
    elements = [
        f'{{{TIME_FIELD_JSON}, "FieldName": "_\\"{LONG_NUMBER}", "Value": {value}}}'
        for value in (LONG_NUMBER, f"-1.{LONG_NUMBER}", "3")
    ]
    decoded_df = decode_responses(
        frame(
            spark,
            "feed_responses",
            [make_response("a", f'{{"Rows": [{",".join(elements)}]}}')],
        )
    )
    expected = [
        (seq, at("00:00"), f'_"{LONG_NUMBER}', value)
        for seq, value in enumerate([None, -2.0, 3.0])
    ]
    assert_rows_equal(explode_records(decoded_df), expected)


def test_decodes_large_body_without_truncation(spark):
    text = body(*((at("00:00"), "SYSTEM_DEMAND", value) for value in range(30_000)))
    readings_df = explode_records(
        decode_responses(
            frame(spark, "feed_responses", [make_response("demand", text)])
        )
    )
    assert readings_df.filter("seq = value").count() == 30_000


def test_marks_latest_valid_response_as_current(spark):
    rows = [
        make_response(
            "demand", VALID_BODY, response_id=9, fetched_at=datetime(2025, 4, 10)
        ),
        make_response(
            "demand", VALID_BODY, response_id=1, fetched_at=datetime(2025, 4, 11)
        ),
        make_response(
            "demand", VALID_BODY, response_id=2, fetched_at=datetime(2025, 4, 11)
        ),
        make_response("demand", "", response_id=3, fetched_at=datetime(2025, 4, 12)),
    ]
    marked_df = mark_current(judge_responses(frame(spark, "feed_responses", rows)))
    assert_rows_equal(
        marked_df.select("response_id", "is_current"),
        [(9, False), (1, False), (2, True), (3, False)],
    )


def test_rejects_are_written_idempotently_with_error_and_body(
    spark, tmp_path, warehouse
):
    rows = [
        make_response("co2", VALID_BODY),
        make_response("co2", "<html>"),
        make_response("co2", None, status=None, error="timeout"),
    ]
    data_dir = write_tables(tmp_path, feed_responses=rows)
    for _ in range(2):
        response_validation(spark, data_dir, warehouse.root)
    rejects_df = get_rejects_table(warehouse).read().select("outcome", "error", "body")
    assert_rows_equal(
        rejects_df, [("bad_json", None, "<html>"), ("no_response", "timeout", None)]
    )


def test_outage_spans_hours_and_request_dates(spark):
    attempts = [
        ("01:00", 1, ""),
        ("01:30", 2, "{}"),
        ("05:00", 2, ""),
        ("09:00", 3, VALID_BODY),
        ("09:10", 3, ""),
    ]
    rows = [
        make_response(
            "demand",
            text,
            day=date(2025, 4, day),
            fetched_at=at(time_str),
            response_id=response_id,
        )
        for response_id, (time_str, day, text) in enumerate(attempts)
    ]
    outages_df = find_outages(
        judge_responses(frame(spark, "feed_responses", rows))
    ).drop("region", "feed")
    assert_rows_equal(
        outages_df,
        [
            (0, "bad_json", at("01:00"), at("09:00"), 3, 2),
            (4, "bad_json", at("09:10"), None, 1, 1),
        ],
    )


def test_retries_request_fetched_before_end_of_day(spark):
    rows = [
        make_response("generation", VALID_BODY, fetched_at=datetime(2025, 4, 10)),
        make_response("demand", VALID_BODY, fetched_at=at("23:59:59")),
        make_response("demand", ""),
        make_response("co2", "{}"),
    ]
    retries_df = find_requests_to_retry(
        frame(spark, "feed_responses", rows),
        DEFAULT_FEED_CATALOG,
        date(2025, 4, 1),
        DAY,
    )
    assert_rows_equal(
        retries_df.select("date", "feed", "reason", "n_attempts", "last_outcome"),
        [
            (DAY, "demand", "unfinished", 2, "bad_json"),
            (DAY, "co2", "failed", 1, "no_rows"),
            (DAY, "interconnection", "never_requested", 0, None),
        ],
    )
