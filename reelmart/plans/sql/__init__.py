"""What each query returns, stated in plain DuckDB SQL over views named after the export's tables.

The statements are written for clarity, by brute force where that is simplest. They serve as
documentation and as an independent check; the queries themselves never run them. They rely on
DuckDB sorting nulls last in both directions.
"""

import re
from pathlib import Path

_FOLDER = Path(__file__).parent


def _read_sql_files(folder: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8").strip()
        for path in sorted(folder.glob("*.sql"))
    }


def _resolve_dependencies(statement: str, shared: dict[str, str]) -> dict[str, str]:
    """The shared definitions that a statement needs, each after those that it needs itself."""
    used = {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
        if name in shared:
            used |= _resolve_dependencies(shared[name], shared) | {name: shared[name]}
    return used


def build_standalone_sql(statement: str) -> str:
    """Put the definitions that a statement uses from the ``shared`` folder in front of it."""
    used = _resolve_dependencies(statement, _read_sql_files(_FOLDER / "shared"))
    definitions = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in used.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{statement}\n)" if used else statement


def load_statements(folder: Path = _FOLDER) -> dict[str, str]:
    """The runnable statements of a folder, by the name of their query."""
    return {
        name: build_standalone_sql(statement)
        for name, statement in _read_sql_files(folder).items()
    }
