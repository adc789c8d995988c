"""Reference implementations of the plans in DuckDB SQL, one file per plan.

The queries read the tables through views of the same names, in a session set to UTC. They favour
obvious correctness over performance, and the tests compare each plan with its reference query.

``shared`` contains fragments used by several queries. ``loose`` contains exact results for plans
whose output may differ from them, such as approximations, or that SQL can only partly express.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{([\w/]+)\}\}")


def list_sql_plans() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Load the SQL in ``name``.sql, recursively expanding ``{{other}}`` includes."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: statement(match[1]), template)
