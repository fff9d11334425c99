"""Independent SQL statements of what the jobs return, used to check them.

Each ``<name>.sql`` file beside the job modules is one SELECT in DuckDB's
dialect over the raw tables registered as views under their own names.  A
file may begin with ``-- uses: a, b`` to read other statements as common
table expressions; :func:`statement` expands those in dependency order.
Clock columns (``_processed_at``, ``_dbt_updated_at``, ``duracao_s``) are
null in the statements: their values are not determined by the data.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
SQL_DIRS = (_HERE, _HERE.parent / "streaming")
# Statements that only serve as building blocks of others.
HELPERS = ("gps_tagged", "taps_tagged", "bikes_tagged", "trips_tagged", "trip_delays")


def _path(name: str) -> Path:
    for d in SQL_DIRS:
        p = d / f"{name}.sql"
        if p.exists():
            return p
    raise KeyError(name)


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.startswith("-- uses:")]
    return "\n".join(lines).strip().rstrip(";")


def statement(name: str) -> str:
    """The full SQL of ``name`` with every statement it uses inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_path(n).read_text()):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _body(_path(name).read_text())
    if not order:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(_path(d).read_text())}\n)" for d in order)
    own = body.lstrip()
    if own[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{own[5:]}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of the queries that have a statement (helpers excluded)."""
    names = {p.stem for d in SQL_DIRS for p in d.glob("*.sql")}
    return sorted(names - set(HELPERS))
