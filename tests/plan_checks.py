"""Checks on every physical plan a job executes, including intermediate ones."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

_PYTHON_UDF_OR_CROSS_JOIN_PATTERN = (
    "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin"
)
_FULL_STATION_WINDOW_PATTERN = (
    r"windowspecdefinition\(stationcode#\d+, (duedate|first_at)#"
)


def _get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Record the physical plan of each DataFrame written, checkpointed, persisted or collected."""
    plans = []

    def with_plan_recording(action):
        def wrapper(df: DataFrame, *args, **kwargs):
            plans.append(_get_physical_plan(df.alias("checked")))
            return action(df, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            ClassicDataFrame,
            "write",
            property(with_plan_recording(ClassicDataFrame.write.fget)),
        )
        for name in ("checkpoint", "persist", "collect", "toArrow"):
            patch.setattr(
                ClassicDataFrame,
                name,
                with_plan_recording(getattr(ClassicDataFrame, name)),
            )
        yield plans
    assert plans


@contextmanager
def only_scalable_plans() -> Iterator[None]:
    """Fail if any physical plan recorded in the block contains an operator that does not scale.

    Rejects Python UDFs, cross or nested loop joins, and windows over a station's full history.
    """
    with recorded_plans() as plans:
        yield
    assert not re.findall(
        f"{_PYTHON_UDF_OR_CROSS_JOIN_PATTERN}|{_FULL_STATION_WINDOW_PATTERN}",
        "".join(plans),
    )
