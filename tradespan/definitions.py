"""Reference implementations of the jobs in plain DuckDB SQL.

A job's reference query is stored in ``<job name>.sql`` next to its module. The queries evaluate the rules by brute
force over every day and pair, with no attempt to scale. This keeps them readable and gives an independent check on the
jobs.
"""

import inspect
from collections.abc import Callable
from importlib import resources


def has_reference_sql(job: Callable) -> bool:
    """Return whether ``job`` has a reference query. Models, sketches and samples cannot be reproduced in SQL."""
    return _get_sql_file(job).is_file()


def get_reference_sql(job: Callable) -> str:
    """Return a DuckDB query that computes the expected output of ``job`` from the input tables."""
    shared_ctes = (
        resources.files(__package__)
        .joinpath("shared_terms.sql")
        .read_text(encoding="utf-8")
    )
    return f"{shared_ctes}SELECT * FROM (\n{_get_sql_file(job).read_text(encoding='utf-8')})"


def _get_sql_file(job: Callable):
    return resources.files(inspect.getmodule(job).__package__).joinpath(
        f"{job.__name__}.sql"
    )
