"""Reference SQL (DuckDB dialect) stating what a job returns, one file per job.

Each file reads the tables by name (``detections``, ``manifest_log`` ...)
and is used by the tests to check the Spark job's result.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """All reference SQL texts keyed by job name."""
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
