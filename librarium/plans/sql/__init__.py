"""Reference SQL (DuckDB dialect) that states what several jobs return.

Each ``NAME.sql`` computes the result of the job of the same name directly from
the raw tables, written independently of the Spark plans so that tests can
compare the two.  A first line ``-- uses: a, b`` names other files whose
results it reads as tables; ``reference_sql`` inlines them as a WITH chain.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent


@cache
def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _uses(name: str) -> list[str]:
    first = _text(name).splitlines()[0]
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _order(name: str, seen: list[str]) -> None:
    for dep in _uses(name):
        _order(dep, seen)
    if name not in seen:
        seen.append(name)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The complete DuckDB query for ``name``, dependencies inlined."""
    chain: list[str] = []
    _order(name, chain)
    deps = chain[:-1]
    body = _text(name).strip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d).strip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes}\n{body}"
