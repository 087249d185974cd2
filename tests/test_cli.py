"""End-to-end CLI tests, from fetching feeds to dashboard views."""

from datetime import date, timedelta

import pytest

from gridtide.cli import main
from gridtide.sources.service import ReplayService
from tests.compare import assert_rows_equal
from tests.samples import frame, make_day_responses

YESTERDAY = date.today() - timedelta(days=1)
EARLIER_DAY = YESTERDAY - timedelta(days=2)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Provide a runner that executes a CLI command and returns its result. IN, OUT and SAVED are path placeholders."""
    base_dir = tmp_path_factory.mktemp("home")
    paths = {name: str(base_dir / name) for name in ("IN", "OUT", "SAVED")}

    def run_command(command: str):
        result_path = str(tmp_path_factory.mktemp("result") / "rows")
        main([*(paths.get(arg, arg) for arg in command.split()), "--save", result_path])
        return spark.read.parquet(result_path)

    responses = make_day_responses(day=YESTERDAY, wind=300) + make_day_responses(
        day=EARLIER_DAY
    )
    ReplayService(spark, paths["SAVED"]).save(frame(spark, "feed_responses", responses))
    run_command("fetch --input IN --saved SAVED --regions NORTH --days 3")
    run_command(f"load emissions --input IN --output OUT --dates {EARLIER_DAY}")
    run_command("nightly --input IN --output OUT")
    run_command("backfill --input IN --output OUT --days 5")
    return run_command


@pytest.mark.parametrize(
    ("view", "columns", "expected"),
    [
        (f"scores --day {EARLIER_DAY}", "date sustainability", [(EARLIER_DAY, 0)] * 2),
        (
            "dashboard",
            "date wind",
            [(EARLIER_DAY, [100, 100]), (YESTERDAY, [300, 300])],
        ),
        (f"gauge --day {YESTERDAY}", "colour label", [("green", "100.0%")]),
        (
            "month",
            "n_rows is_missing is_selected",
            [(1, False, False), (0, True, False), (1, False, True)],
        ),
        ("hours", "date renewable_ratio", [(YESTERDAY, 0.8)]),
        (
            f"hours --day {EARLIER_DAY}",
            "import_dependency sustainability_status",
            [(0.1, "High Carbon Risk")],
        ),
        (
            "latest",
            "position energy_status",
            [(1, "High Renewable"), (2, "High Renewable")],
        ),
    ],
    ids=[
        "scores",
        "dashboard",
        "gauge",
        "month",
        "last hours",
        "chosen hours",
        "latest",
    ],
)
def test_views_return_loaded_data(run, view, columns, expected):
    assert_rows_equal(
        run(f"view {view} --output OUT").select(columns.split()), expected
    )


def test_fetch_missing_refetches_only_missing_days(run):
    fetched_df = run(
        "fetch --input IN --saved SAVED --missing --days 30 --feeds demand"
    )
    assert_rows_equal(fetched_df, [("demand", None, 1)])


def test_follow_streams_landed_responses(run):
    ready_df = run("follow readiness --input IN --output OUT").filter(
        "waiting_for = ''"
    )
    assert_rows_equal(ready_df.select("date"), [(EARLIER_DAY,), (YESTERDAY,)])


def test_rejected_backfill_exits_with_error(run):
    with pytest.raises(SystemExit, match="left as it was"):
        run("backfill --input IN --output OUT --run-date 2001-01-01 --days 1")


def test_query_command_prints_named_query_result(spark, awkward_dir, capsys):
    main(
        [
            "query",
            "month_report_day",
            "--input",
            awkward_dir,
            "--day",
            "30-Mar-2025",
            "--rows",
            "1",
        ]
    )
    assert "|2025-03-30|" in capsys.readouterr().out
