"""Test the physical plan properties that determine scalability on a large cluster."""

import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.operators.ordered import with_next_time
from dockcast.plans.catalog import PLANS
from dockcast.plans.inputs import load_updates
from dockcast.plans.sql import list_sql_plans, load_plan_sql
from dockcast.session import configured
from dockcast.sources.parquet import PARTITIONS_SETTING
from tests.comparison import assert_matches_sql
from tests.plan_checks import only_scalable_plans


def get_normalized_plan(df: DataFrame, capsys) -> str:
    """Return the physical plan with expression IDs stripped from column names."""
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        df.explain()
    return re.sub(r"#\d+L?", "", capsys.readouterr().out)


@pytest.mark.parametrize("name", sorted(PLANS.keys() - list_sql_plans()))
def test_plans_without_reference_sql_are_scalable(spark, sample_data, name):
    with only_scalable_plans():
        PLANS[name](spark, sample_data).toArrow()


def test_updates_are_partially_deduplicated_before_shuffle(spark, sample_data, capsys):
    plan = get_normalized_plan(load_updates(spark, sample_data), capsys)
    _, before_shuffle = plan.split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_data, capsys):
    plan = get_normalized_plan(
        PLANS["installed_paris_readings"](spark, sample_data), capsys
    )
    assert "EqualTo(nom_arrondissement_communes,Paris)" in plan
    assert "EqualTo(is_installed,OUI)" in plan
    assert "name:string" not in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "station_messages_decode",
        "station_snapshots_flatten",
        "newest_records_per_snapshot",
    ],
)
@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_decoding_shuffles_only_when_partitions_are_configured(
    spark, sample_data, name, size, capsys
):
    data_dir = str(Path(sample_data).with_name(size))
    assert "Exchange" not in get_normalized_plan(PLANS[name](spark, data_dir), capsys)
    with configured(spark, {PARTITIONS_SETTING: "3"}):
        assert "Exchange" in get_normalized_plan(PLANS[name](spark, data_dir), capsys)


def test_filters_do_not_reparse_messages(spark, sample_data, capsys):
    messages_df = PLANS["station_messages_decode"](spark, sample_data)
    filtered_df = messages_df.filter(
        "duedate IS NOT NULL AND capacity > 0 AND stationcode <> ''"
    )
    parse_counts = [
        get_normalized_plan(df, capsys).count("from_json")
        for df in (messages_df, filtered_df)
    ]
    assert parse_counts[0] == parse_counts[1]


def test_weighted_sample_scans_readings_once(spark, sample_data, capsys):
    sample_df = PLANS["dashboard_weather_sample"](spark, sample_data)
    sample_df.collect()
    final_plan = get_normalized_plan(sample_df, capsys).partition("== Initial Plan ==")[
        0
    ]
    assert final_plan.count("station_readings.parquet") == 1


def test_skewed_station_key_is_distributed_across_partitions(spark):
    updates_df = spark.range(100_000).selectExpr(
        "'A' AS code", "timestamp_seconds(id * 60) AS time"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        next_time_df = with_next_time(updates_df, ["code"], "time", timedelta(hours=2))
        partition_counts = (
            next_time_df.groupBy(F.spark_partition_id())
            .agg(F.count("next_at"))
            .collect()
        )
    sizes = [size for _, size in partition_counts]
    assert sum(sizes) == 99_999 and max(sizes) < 0.4 * sum(sizes)


@pytest.mark.parametrize(
    "name", ["bikes_weather_asof_join", "join_coverage", "weather_relation"]
)
def test_joins_do_not_force_broadcast(spark, awkward_data, name, capsys):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = PLANS[name](spark, awkward_data)
        assert "Broadcast" not in get_normalized_plan(result_df, capsys)
        assert_matches_sql(result_df, load_plan_sql(name), awkward_data)
