from datetime import date

import pyarrow.parquet as pq
import pytest

from footfall import __main__ as command_line
from tests.comparing import collect_sorted_rows
from tests.made_up import app, web, write_inputs


def test_cli_options_match_function_parameters():
    parser = command_line.build_parser()
    args = parser.parse_args(
        ["paged_scan", "data", "--days", "2021-06-12", "2021-06-14"]
    )
    assert args.days == [date(2021, 6, 12), date(2021, 6, 14)] and "feeds" not in args
    assert not parser.parse_args(
        ["day_window", "data", "--no-include-midnight"]
    ).include_midnight
    assert "daily_refresh" in parser.format_help()


@pytest.mark.parametrize(
    "name, flag", [("daily_refresh", "--day"), ("incremental_refresh", "--starts")]
)
def test_run_with_root_requires_explicit_dates(name, flag, root, capsys):
    with pytest.raises(SystemExit):
        command_line.main([name, "data", "--root", root])
    assert f"also needs {flag}" in capsys.readouterr().err


def test_job_runs_and_writes_output(spark, root, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    data_dir = write_inputs(
        tmp_path,
        web_events=[web("w", "2022-01-01", "u")],
        app_events=[app("a", "2022-01-02", "u")],
    )
    options = ["--root", root, "--first-day", "2022-01-01", "--last-day", "2022-01-01"]
    command_line.main(
        ["event_metrics_refresh", data_dir, *options, "--output", f"{tmp_path}/out"]
    )
    assert collect_sorted_rows(pq.read_table(tmp_path / "out")) == [
        (date(2022, 1, 1), 0, 1)
    ]
