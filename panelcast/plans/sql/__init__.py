"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file is named for the job it describes and reads the raw tables as views under
their own names (``train_panel``, ``test_panel``, ``target_feed``). The test suite
runs each one beside the Spark job and compares the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
