"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<query>.sql`` file is the reference for the job of that name,
written over the landed tables as views.  Shared definitions (canonical
bars and the temporal split) live in ``sql/_<name>.sql`` fragments and are
substituted for ``{name}`` placeholders, so every returned statement is
self-contained.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _fragments() -> dict[str, str]:
    return {p.stem[1:]: p.read_text().strip() for p in SQL_DIR.glob("_*.sql")}


def query_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    fragments = _fragments()
    for _ in range(3):
        for key, body in fragments.items():
            text = text.replace("{" + key + "}", body)
    return text


def all_sql() -> dict[str, str]:
    return {p.stem: query_sql(p.stem) for p in sorted(SQL_DIR.glob("[!_]*.sql"))}
