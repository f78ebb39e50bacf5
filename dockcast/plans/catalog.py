"""Registry of plans by name, used by the CLI and by tests that apply to every plan."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from dockcast.plans import (
    application,
    dashboard,
    feed_requests,
    forecasts,
    ingest,
    matching,
    monitoring,
    relation,
    stations,
    totals,
    weather,
)

_MODULES = (
    ingest,
    feed_requests,
    totals,
    weather,
    matching,
    application,
    stations,
    monitoring,
    dashboard,
    relation,
    forecasts,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in _MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
