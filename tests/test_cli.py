import json

import pytest

from gaugeline import cli
from gaugeline.plans.listing import discover_queries
from tests.support import assert_rows_equal, at, write_lines


def test_loads_and_queries_files(spark, tmp_path, capsys):
    lines = [
        "time,t,p",
        "2015-01-01T00:00,1,0",
        "2015-01-01T01:00,3,0",
        "2015-01-01T02:00,9,0",
    ]
    write_lines(tmp_path / "in" / "a.csv", lines)
    load_command = f"load-climate --folder {tmp_path}/in --target {tmp_path}/store --station s --strict"
    assert cli.main(load_command.split()) == 0
    assert json.loads(capsys.readouterr().out) == {"sent": 3, "rejected": 0}

    means_command = f"""
        window-means --store {tmp_path}/store --measurement climate --field temperature_c
        --every 1d --stop 2015-01-01T03:00+01:00 --output {tmp_path}/means"""
    assert cli.main(means_command.split()) == 0
    output_df = spark.read.parquet(f"{tmp_path}/means").select(
        "station", "window_time", "mean_value"
    )
    assert_rows_equal(output_df, [("s", at("2015-01-01T02:00"), 2.0)])


@pytest.mark.usefixtures("spark")
def test_prints_named_query_result(odd_tables, capsys):
    assert (
        cli.main(["query", "--name", "traffic_partition_lag", "--data-dir", odd_tables])
        == 0
    )
    assert "active_watermark" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_missing_input_exits_with_error_message(tmp_path, capsys):
    assert cli.main(["audit-climate", "--folder", f"{tmp_path}/absent"]) == 1
    assert "Input not found" in capsys.readouterr().err


def test_lists_all_queries(capsys):
    assert cli.main(["list-queries"]) == 0
    assert json.loads(capsys.readouterr().out).keys() == discover_queries().keys()


def test_invalid_duration_exits_with_error_message(capsys):
    with pytest.raises(SystemExit):
        cli.main(["gaps", "--store", "s", "--measurement", "m", "--cadence", "hourly"])
    assert "not a duration" in capsys.readouterr().err


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_has_help(command):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
