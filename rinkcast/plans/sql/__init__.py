"""Reference SQL (DuckDB dialect) stating the results of the jobs with fixed output.

Each ``<job>.sql`` file beside this module computes what the job of the same
name returns, over the raw tables registered as views under their own names.
Shared steps live in ``_*.sql`` fragments and are spliced in where a statement
names them as ``{{fragment}}``. The test suite compares every job with its
statement.
"""

from __future__ import annotations

import re
from importlib import resources

_FRAGMENT = re.compile(r"\{\{(\w+)\}\}")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def statement(name: str) -> str:
    """The SQL of one job with its shared fragments spliced in."""
    text = _read(name)
    while True:
        expanded = _FRAGMENT.sub(lambda m: _read("_" + m.group(1)), text)
        if expanded == text:
            return text
        text = expanded


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
