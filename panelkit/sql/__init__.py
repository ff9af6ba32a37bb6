"""Reference SQL for queries whose result plain SQL can state.

Each ``<query>.sql`` file computes the same rows as the Spark job of that
name, over the tables registered as views under their own names. The test
suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
