from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from dockledger.cli import build_parser, find_jobs, main
from dockledger.functions.times import local_now

JOBS = find_jobs()


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


def test_options_are_derived_from_job_keyword_arguments():
    parse = build_parser(JOBS).parse_args
    assert parse(
        ["vendor_returns", "data", "--first-day", "2025-01-02"]
    ).first_day == date(2025, 1, 2)
    assert parse(["item_master", "data", "--end", "2025-01-02 03:04"]).end == datetime(
        2025, 1, 2, 3, 4
    )
    assert parse(["refresh_all_marts", "data", "--reports", "approvals"]).reports == [
        "approvals"
    ]
    assert (
        parse(["repair_drifted_days", "data", "--loaded", "x", "--no-repair"]).repair
        is False
    )
    assert parse(
        ["export_query", "data", "--statement", "x", "--parameters", '{"n": 1}']
    ).parameters == {"n": 1}


def test_query_result_is_written_and_today_defaults_to_current_date(
    spark, sample_data, out, capsys
):
    assert main(["load_window_plan", sample_data, "--output", str(out)]) == 0
    assert "window_end" in capsys.readouterr().out
    rolling_rows = [
        row
        for row in pq.read_table(out / "load_window_plan").to_pylist()
        if row["load_mode"] == "rolling"
    ]
    assert {row["window_end"] for row in rolling_rows} == {
        local_now("Asia/Jakarta").date() + timedelta(days=1)
    }


def test_failed_table_load_returns_nonzero_exit_code(spark, make_data, out):
    data = make_data(
        etl_registry=[
            {
                "entry_json": '{"is_active": true, "target_table": "t", "source": "unknown"}'
            }
        ]
    )
    assert main(["registry_load_all", data, "--output", str(out), "--show", "0"]) == 1
