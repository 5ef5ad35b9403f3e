"""Reference SQL, for DuckDB, stating what queries return where SQL can state it."""

from __future__ import annotations

from importlib import resources


def all_reference_sql() -> dict[str, str]:
    """Query name to SQL text: the layoff chain and the ``.sql`` files of the employee queries."""
    from scrubline.plans.layoffs.reference import reference_sql

    out: dict[str, str] = dict(reference_sql())
    for package in ("scrubline.plans.employees",):
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
