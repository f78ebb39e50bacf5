"""Test target stock against a brute-force search and unmet demand against hand-computed values."""

from collections import defaultdict
from datetime import timedelta
from itertools import pairwise
from random import Random
from zoneinfo import ZoneInfo

from dockcast.operators.demand import compute_target_stock, estimate_unmet_demand
from tests.builders import (
    parse_timestamp,
    create_hourly_weather_df,
    make_observation,
    make_reading,
    create_station_updates_df,
    as_utc,
)
from tests.comparison import assert_rows_equal


def find_optimum_brute_force(history: list[tuple]) -> tuple:
    changes_by_day = defaultdict(list)
    valid_updates = [update for update in history if 0 <= update[1] <= update[2]]
    for (prev_time, prev_bikes, _), (time, bikes, current_capacity) in pairwise(
        valid_updates
    ):
        if time - prev_time <= timedelta(hours=2):
            changes_by_day[
                as_utc(time).astimezone(ZoneInfo("Europe/Paris")).date()
            ].append(bikes - prev_bikes)
            capacity = current_capacity

    def simulate(initial_stock: int) -> tuple:
        missed_departures = missed_returns = 0
        for changes in changes_by_day.values():
            stock = initial_stock
            for change in changes:
                missed_departures += max(-stock - change, 0)
                missed_returns += max(stock + change - capacity, 0)
                stock = min(max(stock + change, 0), capacity)
        return (
            missed_departures + missed_returns,
            initial_stock,
            missed_departures,
            missed_returns,
        )

    return capacity, len(changes_by_day), *min(map(simulate, range(capacity + 1)))[1:]


def test_target_stock_matches_brute_force_optimum(spark):
    rng, histories = Random(1), defaultdict(list)
    for station_index in range(80):
        time = parse_timestamp("2024-03-29")
        for _ in range(rng.randint(20, 70)):
            time += timedelta(minutes=rng.choice([10, 60, 120, 121, 300]))
            capacity = rng.choice([station_index % 25] * 4 + [station_index % 7])
            histories[f"S{station_index}"].append(
                (time, rng.randint(-1, min(capacity, 12)), capacity)
            )
        histories[f"S{station_index}"] += [
            (time + timedelta(minutes=n), 0, capacity) for n in (1, 2)
        ]
    readings = [
        make_reading(time, station, bikes, capacity=capacity)
        for station, history in histories.items()
        for time, bikes, capacity in history
    ]
    targets_df = compute_target_stock(
        create_station_updates_df(
            spark, [*readings, make_reading(parse_timestamp("10:00"), "alone")]
        )
    )
    assert_rows_equal(
        targets_df,
        [(code, *find_optimum_brute_force(rows)) for code, rows in histories.items()],
    )


def test_target_stock_scales_to_max_int_capacity(spark):
    max_int = 2**31 - 1
    bikes_by_time = {"10:00": max_int, "11:00": 0, "14:00": max_int, "15:00": 0}
    readings = [
        make_reading(parse_timestamp(time), bikes=bikes, capacity=max_int)
        for time, bikes in bikes_by_time.items()
    ]
    assert_rows_equal(
        compute_target_stock(create_station_updates_df(spark, readings)),
        [("A", max_int, 1, max_int, max_int, 0)],
    )


def test_unmet_demand_uses_departure_rate_of_same_hour(spark):
    bikes_by_time = {"10:00": 3, "10:15": 0, "10:45": 0, "11:15": 4}
    readings = [
        make_reading(parse_timestamp(time), bikes=bikes, is_renting="OUI")
        for time, bikes in bikes_by_time.items()
    ]
    readings += [
        make_reading(parse_timestamp("13:20"), bikes=0, is_renting="NON"),
        make_reading(parse_timestamp("13:40"), bikes=0),
    ]
    hourly_weather_df = create_hourly_weather_df(
        spark,
        [
            make_observation(parse_timestamp(time))
            for time in ("10:00", "11:00", "13:00")
        ],
    )
    # 3 departures in 15 minutes in stock extrapolate to 6 missed in the following 30-minute stockout.
    assert_rows_equal(
        estimate_unmet_demand(
            create_station_updates_df(spark, readings), hourly_weather_df
        ),
        [("A", False, 3, 1.0, 0.5, 6.0)],
    )
