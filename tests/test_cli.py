"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from loamflow.cli import build_parser, main
from loamflow.plans.catalog import get_commands, jobs
from tests.support import at, write_tables


def test_every_job_has_subcommand_with_options():
    parser = build_parser()
    for name, job in jobs().items():
        assert parser.parse_args([name, "tables"]).job is job
    args = parser.parse_args(
        ["station_forcing", "tables", "--lat", "-31.5", "--station-input", "elsewhere"]
    )
    assert (args.lat, args.lon, args.station_input) == (-31.5, None, "elsewhere")


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in get_commands() if f"`{name}`" not in jobs_doc] == []


def test_result_is_previewed_or_saved(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "in",
        sensor_readings=[{"sensor": "WS-a", "ts": at("03-01"), "vwc1": 0}],
    )
    main(["observation_audit", data_dir])
    assert "VWC 1 (Calibrated)" in capsys.readouterr().out
    main(
        [
            "observation_audit",
            data_dir,
            "--count-zeros",
            "--save",
            str(tmp_path / "audit"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "audit")).filter("n_obs = 1").count() == 1
