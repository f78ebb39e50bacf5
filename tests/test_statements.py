"""Compare each plan's output with its reference SQL query."""

import pytest

from dockcast.plans.catalog import PLANS
from dockcast.plans.sql import list_sql_plans, load_plan_sql
from tests.comparison import assert_matches_sql
from tests.plan_checks import only_scalable_plans

# Plans that return a row per factor or term even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "weather_relation": 3,
    "weather_rank_correlation": 3,
    "weather_lag_correlation": 75,
    "weather_slope_bootstrap": 3,
    "weather_effect_adjusted": 3,
    "weather_robust_fit": 4,
}


@pytest.mark.parametrize("name", list_sql_plans())
def test_plan_matches_reference_sql_on_edge_cases(spark, awkward_data, name):
    assert_matches_sql(
        PLANS[name](spark, awkward_data), load_plan_sql(name), awkward_data
    )


@pytest.mark.parametrize("name", list_sql_plans())
def test_plan_matches_reference_sql_on_sample_data_and_is_scalable(
    spark, sample_data, name
):
    with only_scalable_plans():
        assert_matches_sql(
            PLANS[name](spark, sample_data), load_plan_sql(name), sample_data
        )


@pytest.mark.parametrize("name", PLANS)
def test_plan_handles_empty_tables(spark, empty_data, name):
    assert len(PLANS[name](spark, empty_data).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
