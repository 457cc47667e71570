"""Models, checks and reports composed from the operators.

Next to several modules lies a ``.sql`` file in DuckDB's dialect that states
what a job returns over the same input tables; the tests compare the Spark
job with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """Text of the reference statement ``<name>.sql`` kept beside the job's modules."""
    for folder in (_HERE, *(_HERE.parent / sub for sub in ("operators", "sources", "streaming"))):
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise FileNotFoundError(f"no reference statement named {name}")
