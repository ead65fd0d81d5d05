"""DuckDB SQL stating what the jobs of ``monthcast.plans.runs`` return.

Each ``<job>.sql`` file is the body of one query over views named after the
input tables (``products``, ``homologations``, ``cross_sales``,
``profile_requests``), written for the example parameters of
``monthcast.plans.runs.EXAMPLE``. ``_parsing.sql`` holds the shared parse
rules as common table expressions, which ``statement`` puts in front.
Tests run these statements in DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def shared_rules() -> str:
    """The common table expressions of the parse rules, without a trailing comma."""
    return _read("_parsing.sql").strip().rstrip(",")


def statement(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    body = _read(f"{name}.sql").strip()
    code = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--")).lstrip()
    joiner = "\n" if re.match(r"(?i)select\b", code) else ",\n"
    return "WITH " + shared_rules() + joiner + body
