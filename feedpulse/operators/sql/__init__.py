"""DuckDB statements of what each query returns.

Each file is written in the plain relational shape of the definition (left
joins, unions, window frames) rather than the Spark plan, so that tests compare
two independent formulations. ``$as_of`` and similar placeholders are filled by
:func:`render`; times in the tables are UTC instants.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources
from string import Template


def text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _literal(value) -> str:
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value)


def render(name: str, **params) -> str:
    """The SQL of ``name`` with its placeholders filled; timestamps are written as UTC wall time.

    A placeholder ``$sql_<other>`` is replaced by the rendered SQL of ``<other>``,
    so a definition built on another one states it once.
    """
    template = Template(text(name))
    values = {k: _literal(v) for k, v in params.items()}
    for ident in template.get_identifiers():
        if ident.startswith("sql_"):
            values[ident] = render(ident[4:], **params).rstrip().rstrip(";")
    return template.substitute(values)


def names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
