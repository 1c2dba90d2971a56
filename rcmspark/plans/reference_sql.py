"""Reference SQL of the jobs, for checking them on another SQL engine.

Each ``sql/NAME.sql`` file states in plain SQL what job ``NAME`` returns, over
the raw tables under their own names. A statement may read the result of
another statement as a relation of that name (``stage_claims``, for
instance); :func:`reference_sql` prepends such relations as common table
expressions, in dependency order, to give one self-contained statement.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_SQL_PACKAGE = "rcmspark.plans.sql"


@cache
def _names() -> tuple[str, ...]:
    files = resources.files(_SQL_PACKAGE).iterdir()
    return tuple(sorted(f.name[:-4] for f in files if f.name.endswith(".sql")))


@cache
def _body(name: str) -> str:
    text = resources.files(_SQL_PACKAGE).joinpath(f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def _deps(name: str) -> list[str]:
    body = _body(name)
    return [n for n in _names() if n != name and re.search(rf"\b{n}\b", body)]


def available() -> tuple[str, ...]:
    """Names of the jobs that have reference SQL."""
    return _names()


def reference_sql(name: str) -> str:
    """Self-contained reference statement of job ``name``."""
    order: list[str] = []

    def visit(n: str, path: tuple[str, ...]) -> None:
        if n in path:
            raise ValueError(f"cyclic reference SQL: {' -> '.join(path + (n,))}")
        for d in _deps(n):
            visit(d, path + (n,))
        if n not in order:
            order.append(n)

    visit(name, ())
    ctes = [f"{n} AS (\n{_body(n)}\n)" for n in order[:-1]]
    main = _body(name)
    if not ctes:
        return main
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{main}\n)"
