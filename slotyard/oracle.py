"""DuckDB SQL that states what a report returns, used to test it.

Each statement lives in a ``<report>.sql`` file beside the module that
implements the report, and reads the input tables as views named after them
(``feeds``, ``slot_files``, ``file_lines``, ``stream_records``,
``batch_requests``). Times are UTC.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent
_SQL_FOLDERS = ("operators", "sources", "plans", "streaming")


def _load() -> dict[str, str]:
    found: dict[str, str] = {}
    for folder in _SQL_FOLDERS:
        for path in sorted((_PACKAGE / folder).glob("*.sql")):
            found[path.stem] = path.read_text(encoding="utf-8")
    return found


ORACLE_SQL: dict[str, str] = _load()
