"""Expected-result SQL of the jobs, for DuckDB over the input tables registered as views.

Each ``<job>.sql`` file states what one job returns, written independently of the Spark code (by
a different method where possible: correlated subqueries, recursive CTEs, self-joins). Shared
building blocks live in ``_<name>.sql`` files; a job file lists the blocks it needs on a first
line ``-- uses: a, b`` and they are prepended as CTEs in that order.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def _read(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _body(text: str) -> str:
    lines = text.splitlines()
    if lines and lines[0].startswith("-- uses:"):
        lines = lines[1:]
    return "\n".join(lines).strip().rstrip(";")


def _blocks(name: str, seen: list[str]) -> None:
    for dep in _uses(_read(f"_{name}")):
        if dep not in seen:
            _blocks(dep, seen)
    if name not in seen:
        seen.append(name)


def expected_sql(job: str) -> str:
    """The complete DuckDB statement of one job."""
    text = _read(job)
    order: list[str] = []
    for dep in _uses(text):
        _blocks(dep, order)
    body = _body(text)
    if not order:
        return body
    ctes = ",\n".join(f"{n} AS (\n{_body(_read('_' + n))}\n)" for n in order)
    if body.startswith("WITH"):
        body = f"SELECT * FROM (\n{body}\n)"
    return f"WITH RECURSIVE {ctes}\n{body}"


def oracle_queries() -> dict[str, str]:
    """Expected-result SQL of every job that has one."""
    return {p.stem: expected_sql(p.stem) for p in sorted(HERE.glob("[!_]*.sql"))}
