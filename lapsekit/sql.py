"""Access to the DuckDB statements kept beside the operators.

Each ``.sql`` file states, in plain SQL over the input tables registered as
views, the result its query must return. They serve as independent checks of
the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def statement(package: str, name: str) -> str:
    """The text of ``{name}.sql`` inside ``lapsekit.{package}``."""
    return resources.files(f"lapsekit.{package}").joinpath(f"{name}.sql").read_text(encoding="utf-8")
