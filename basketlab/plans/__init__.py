"""Query plans over the basket tables of a folder.

Each plan is a function ``(spark, folder)`` that reads the folder's tables,
composes operators and returns a DataFrame; jobs also write their outputs.

Most plans have a reference result written in DuckDB SQL (``<name>.sql``
beside the code), over the same tables registered as views under their
names.  The tests compare each plan with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
_FOLDERS = (_HERE, _HERE.parent / "streaming")


def reference_sql(name: str) -> str:
    """The DuckDB SQL stating what the plan ``name`` returns."""
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))
