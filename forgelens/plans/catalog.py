"""Registry of plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from forgelens.plans import (
    collaboration,
    drilldowns,
    extraction,
    files,
    loading,
    people,
    projects,
    questions,
    replays,
    scoring,
    sketches,
    upkeep,
)

_PLAN_MODULES = (
    questions,
    drilldowns,
    people,
    projects,
    collaboration,
    sketches,
    scoring,
    files,
    extraction,
    loading,
    upkeep,
    replays,
)

# Every public function defined in these modules is registered as a plan.
PLANS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _PLAN_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}
