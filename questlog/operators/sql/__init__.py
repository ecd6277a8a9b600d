"""Reference SQL (DuckDB dialect) for the reports, used to test the Spark jobs.

Each ``<report>.sql`` file is one SELECT over the input tables registered as views under their
own names (``game_events``, ``country_rates``, ...). It may use shared layers defined in the
``_<layer>.sql`` files (clean events, sessions, ...); ``reference_sql`` prepends the layers a
report names, with their own prerequisites, as common table expressions.
"""

from __future__ import annotations

import re
from importlib import resources

# Shared layers in dependency order: each may use the ones before it.
LAYERS = (
    "raw_checked", "clean_events", "session_metrics", "daily_active_users",
    "experiment_assignments", "cohort_retention", "ab_test_results", "user_profiles",
)
_LAYER_NEEDS = {
    "clean_events": ("raw_checked",),
    "session_metrics": ("clean_events",),
    "daily_active_users": ("session_metrics",),
    "experiment_assignments": ("clean_events",),
    "cohort_retention": ("session_metrics",),
    "ab_test_results": ("experiment_assignments", "clean_events"),
    "user_profiles": ("session_metrics", "clean_events"),
}


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Reports that have reference SQL."""
    names = [p.name[:-4] for p in resources.files(__package__).iterdir()
             if p.name.endswith(".sql") and not p.name.startswith("_")]
    return sorted(names)


def _needed(body: str) -> list[str]:
    wanted: set[str] = set()

    def add(layer: str) -> None:
        if layer not in wanted:
            wanted.add(layer)
            for dep in _LAYER_NEEDS.get(layer, ()):
                add(dep)

    for layer in LAYERS:
        if re.search(rf"\b{layer}\b", body):
            add(layer)
    return [layer for layer in LAYERS if layer in wanted]


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for report ``name``."""
    return compose(_read(name))


def compose(body: str) -> str:
    """A statement from a report body and the shared layers it names."""
    body = body.strip().rstrip(";")
    layers = [_read(f"_{layer}").strip() for layer in _needed(body)]
    if not layers:
        return body
    if re.match(r"(?is)^with\s", body):
        return "WITH " + ",\n".join(layers) + ",\n" + re.sub(r"(?is)^with\s", "", body, count=1)
    return "WITH " + ",\n".join(layers) + "\n" + body
