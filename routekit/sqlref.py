"""Reference SQL: each query restated as plain SQL over the input tables.

Every operator module keeps the SQL of what it computes beside its code, as a
body that names upstream results as views.  ``compose`` inlines the chain of
upstream views as common table expressions, giving one statement that any
engine with standard SQL (DuckDB in the tests) can run over the seven tables.
"""

from __future__ import annotations

# name -> (body, names of upstream views)
VIEWS: dict[str, tuple[str, tuple[str, ...]]] = {}


def view(name: str, body: str, *deps: str) -> str:
    VIEWS[name] = (body, deps)
    return body


def _order(names: list[str]) -> list[str]:
    seen: list[str] = []

    def visit(n: str) -> None:
        if n in seen or n not in VIEWS:
            return
        for d in VIEWS[n][1]:
            visit(d)
        seen.append(n)

    for n in names:
        visit(n)
    return seen


def compose(final: str, *deps: str) -> str:
    """One statement: the upstream views of ``deps`` as CTEs, then ``final``."""
    names = _order(list(deps))
    if not names:
        return final
    ctes = ",\n".join(f"{n} AS (\n{VIEWS[n][0].strip()}\n)" for n in names)
    return f"WITH {ctes}\n{final.strip()}"


def query(name: str) -> str:
    """The statement returning view ``name`` itself."""
    return compose(f"SELECT * FROM {name}", name)


def load_all() -> None:
    """Import every module that declares reference views."""
    import importlib

    for mod in ("orders", "manifests", "tickets", "routes", "timeline", "metrics", "audits", "ingest",
                "analytics", "graph", "approx", "late_reads", "hubs"):
        try:
            importlib.import_module(f"routekit.operators.{mod}")
        except ModuleNotFoundError:
            pass
