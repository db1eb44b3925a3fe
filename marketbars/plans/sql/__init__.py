"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``NAME.sql`` computes the job of the same name over the landed tables
registered as views under their own names.  Lines ``-- use: FRAGMENT`` pull
in the common table expressions of ``_FRAGMENT.sql`` so shared definitions
(current configs, their thresholds) are written once.  Tests compare each job
with its SQL.
"""

from __future__ import annotations

import re
from importlib import resources

_USE = re.compile(r"^--\s*use:\s*(\w+)\s*$", re.MULTILINE)


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load(name: str) -> str:
    """SQL text of ``name`` with its fragments expanded in place."""
    return _USE.sub(lambda m: load("_" + m.group(1)).rstrip().rstrip(",") + ",", _text(name))


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    names = []
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            names.append(entry.name[:-4])
    return sorted(names)
