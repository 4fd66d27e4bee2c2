"""Tests for the command-line interface."""

from datetime import date

import pytest

from clusterwatch import cli


@pytest.fixture(autouse=True)
def restore_log_level(caplog):
    caplog.set_level("WARNING", logger="clusterwatch")


def test_parses_job_parameters_as_typed_options():
    argv = [
        "daily_score_upsert",
        "tables",
        "--received-dates",
        "2025-03-01",
        "2025-03-02",
    ]
    args = cli.build_parser().parse_args(argv)
    assert args.received_dates == [date(2025, 3, 1), date(2025, 3, 2)]
    assert (args.data_dir, args.output) == ("tables", None)


@pytest.mark.usefixtures("spark")
def test_prints_job_result(stored_tables, capsys):
    cli.main(["top_labels", str(stored_tables / "sf0.001")])
    assert "normal." in capsys.readouterr().out
