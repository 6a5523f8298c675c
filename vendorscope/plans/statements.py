"""Independent SQL statements (DuckDB dialect) stating what the jobs return.

Each ``<name>.sql`` beside the jobs is a self-contained statement over the
tables registered as views under their own names.  A first line
``-- uses: a, b`` names other statements it reads as views; :func:`statement`
inlines them as common table expressions.  They serve as independent checks
of the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _uses(name: str) -> list[str]:
    for raw in _text(name).splitlines():
        if raw.startswith("-- uses:"):
            return [n.strip() for n in raw[len("-- uses:"):].split(",") if n.strip()]
    return []


def _ordered_dependencies(name: str, seen: list[str]) -> list[str]:
    for dep in _uses(name):
        if dep not in seen:
            _ordered_dependencies(dep, seen)
            seen.append(dep)
    return seen


def available() -> list[str]:
    """Statements of jobs; names starting with ``_`` are shared building blocks."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def statement(name: str) -> str:
    """The statement ``name`` with every statement it uses inlined."""
    deps = _ordered_dependencies(name, [])
    body = _text(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_text(dep)}\n)" for dep in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"
