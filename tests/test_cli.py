"""End-to-end CLI tests, from argument parsing to written or printed output."""

import re
from pathlib import Path

import pytest

from dockcast.cli import build_parser, main
from dockcast.cli.options import CONNECTION_ENV_VAR
from dockcast.plans.catalog import PLANS
from tests.builders import (
    parse_timestamp,
    make_observation,
    make_reading,
    response,
    build_station_fields,
    build_station_message,
    build_station_response,
    build_weather_fields,
    weather_message,
    write_tables,
)
from tests.comparison import assert_rows_equal
from tests.streams import list_data_files

STATION_TOPIC_ARGS = "--topic {data}/station_messages.parquet"
WEATHER_TOPIC_ARGS = "--topic {data}/weather_messages.parquet"
BOTH_TOPICS_ARGS = (
    "--station-topic {data}/station_messages.parquet"
    " --weather-topic {data}/weather_messages.parquet"
)
SOURCE_ARGS = (
    "--station-source {data}/station_snapshots.parquet --position 1"
    " --weather-source {data}/weather_snapshots.parquet"
    " --station-topic {tmp}/stations --weather-topic {tmp}/weather"
)
HOURLY_WINDOW_ARGS = "--window 1h --slide 1h"
CHECKPOINT_ARGS = "--progress {tmp}/progress"
FILE_SINK_ARGS = CHECKPOINT_ARGS + " --output {tmp}/out"
DATABASE_SINK_ARGS = CHECKPOINT_ARGS + " --connection {tmp}/out --database city"
TOPIC_SINK_ARGS = CHECKPOINT_ARGS + " --topic {tmp}/out --position 1"

# Command -> expected number of rows written.
WRITE_COMMANDS = {
    f"publish-stations --source {{data}}/station_snapshots.parquet {TOPIC_SINK_ARGS}": 1,
    f"publish-weather --source {{data}}/weather_snapshots.parquet {TOPIC_SINK_ARGS}": 1,
    f"bike-totals-json {STATION_TOPIC_ARGS} --municipality Ivry {HOURLY_WINDOW_ARGS} {FILE_SINK_ARGS}": 1,
    f"bike-totals-documents {STATION_TOPIC_ARGS} {DATABASE_SINK_ARGS} --collection totals": 4,
    f"bike-totals-closed {STATION_TOPIC_ARGS} --lateness 55m {FILE_SINK_ARGS}": 1,
    f"bike-totals-table {STATION_TOPIC_ARGS} {FILE_SINK_ARGS}": 4,
    f"bike-totals-distinct {STATION_TOPIC_ARGS} {HOURLY_WINDOW_ARGS} {FILE_SINK_ARGS}": 2,
    f"weather-averages-json {WEATHER_TOPIC_ARGS} {FILE_SINK_ARGS}": 2,
    f"weather-averages-documents {WEATHER_TOPIC_ARGS} {HOURLY_WINDOW_ARGS} {DATABASE_SINK_ARGS} --collection averages": 1,
    f"weather-hours {WEATHER_TOPIC_ARGS} {FILE_SINK_ARGS}": 1,
    f"bikes-weather-hours {BOTH_TOPICS_ARGS} {FILE_SINK_ARGS}": 1,
    f"running-relation {STATION_TOPIC_ARGS} --data {{data}} {FILE_SINK_ARGS}": 4,
    f"station-states {STATION_TOPIC_ARGS} {FILE_SINK_ARGS}": 2,
    f"station-alerts {STATION_TOPIC_ARGS} {FILE_SINK_ARGS}": 1,
    f"station-sessions {STATION_TOPIC_ARGS} {FILE_SINK_ARGS}": 2,
    f"station-archive {STATION_TOPIC_ARGS} {FILE_SINK_ARGS}": 3,
    f"monitor {BOTH_TOPICS_ARGS} {FILE_SINK_ARGS}": 2,
    f"all-to-json {SOURCE_ARGS} {FILE_SINK_ARGS}": 4,
    f"all-to-documents {SOURCE_ARGS} {HOURLY_WINDOW_ARGS} {DATABASE_SINK_ARGS}": 2,
    "republish --data {data} --topic {tmp}/out": 2,
}

# Command -> expected suffix of its single printed row.
CONSOLE_COMMANDS = {
    f"bike-totals-console {STATION_TOPIC_ARGS} --municipality Ivry {HOURLY_WINDOW_ARGS}": "2024-01-01 | 9",
    f"weather-averages-console {WEATHER_TOPIC_ARGS} {HOURLY_WINDOW_ARGS}": "2024-01-01 | 8.0 | 12.0",
    f"bikes-weather-console {BOTH_TOPICS_ARGS} {HOURLY_WINDOW_ARGS} --close --brief": "2024-01-01 | 5 | 8.0 | 12.0",
    "report join_coverage --data {data} --municipality Ivry": "2024-01-01 | 1 | 0 | 0 | 1",
}


@pytest.fixture
def dockcast(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        station_readings=[
            make_reading(parse_timestamp("10:00")),
            make_reading(
                parse_timestamp("10:30"), "B", nom_arrondissement_communes="Ivry"
            ),
        ],
        weather_readings=[make_observation(parse_timestamp("10:00"))],
        station_messages=[
            build_station_message("10:00", "A", 5),
            build_station_message("11:00", "A", 0),
            build_station_message("10:00", "B", 9, town="Ivry"),
        ],
        weather_messages=[weather_message("10:00", 8, 12)],
        station_snapshots=[build_station_response(build_station_fields("10:00"))],
        weather_snapshots=[
            response({"hour_hour": {"hour1": build_weather_fields("10:00")}})
        ],
    )
    return lambda command: main(
        command.format(data=data_dir, tmp=tmp_path).split(), spark
    )


def name_of(command: str) -> str:
    return command.split()[0]


@pytest.mark.parametrize("command", WRITE_COMMANDS, ids=name_of)
def test_command_writes_expected_row_count(spark, dockcast, tmp_path, command):
    dockcast(command)
    files = [
        str(tmp_path / "out" / name) for name in list_data_files(str(tmp_path / "out"))
    ]
    assert (
        spark.read.format(Path(files[0]).suffix[1:]).load(files).count()
        == WRITE_COMMANDS[command]
    )


@pytest.mark.parametrize("command", CONSOLE_COMMANDS, ids=name_of)
def test_command_prints_expected_row(dockcast, capsys, command):
    dockcast(command)
    _, row = [line for line in capsys.readouterr().out.splitlines() if " | " in line]
    assert row.endswith(CONSOLE_COMMANDS[command])


def test_compact_log_compacts_bike_totals_json_output(spark, dockcast, tmp_path):
    dockcast(
        f"bike-totals-json {STATION_TOPIC_ARGS} {HOURLY_WINDOW_ARGS} {FILE_SINK_ARGS}"
    )
    dockcast("compact-log --log {tmp}/out --output {tmp}/compacted")
    compacted_df = spark.read.parquet(f"{tmp_path}/compacted/current")
    assert_rows_equal(
        compacted_df.select("num_bikes_available", "versions"), [(5, 1), (0, 1)]
    )


def test_report_can_be_saved_as_csv(spark, dockcast, tmp_path):
    dockcast(
        "report newest_readings --data {data} --count 1 --save {tmp}/out --save-as csv"
    )
    saved_df = spark.read.csv(f"{tmp_path}/out/current", header=True)
    assert_rows_equal(saved_df.select("place", "stationcode"), [("1", "A")])


def test_report_help_lists_every_plan(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["report", "--help"])
    assert set(PLANS) <= set(capsys.readouterr().out.split())


def test_every_plan_is_documented():
    plan_docs = (Path(__file__).parents[1] / "docs" / "plans.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", plan_docs, re.MULTILINE) == list(PLANS)


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("bike-totals-json --topic t --output o", "--progress"),
        ("bike-totals-documents --topic t --progress p --database d", "--connection"),
        ("bike-totals-console --topic t --window soon", "not a duration"),
    ],
)
def test_parser_rejects_missing_or_invalid_arguments(
    capsys, monkeypatch, command, complaint
):
    monkeypatch.delenv(CONNECTION_ENV_VAR, raising=False)
    with pytest.raises(SystemExit):
        build_parser().parse_args(command.split())
    assert complaint in capsys.readouterr().err.splitlines()[-1]


def test_connection_defaults_to_env_var(monkeypatch):
    monkeypatch.setenv(CONNECTION_ENV_VAR, "somewhere")
    command = (
        "weather-averages-documents --topic t --progress p --database d --collection c"
    )
    assert build_parser().parse_args(command.split()).connection == "somewhere"
