"""Reference SQL queries for job outputs, in DuckDB's dialect.

Each query is named after its job and stored in the `sql` folder of the job's package. Queries read
the source tables by name and favour readability over scalability. Tests compare job outputs with
their results. For models and sketches, the queries compute the exact values being estimated.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files

# DuckDB divides decimals in floating point, so `ratio(a, b)` is expanded to integer arithmetic.
_RATIO_CALL = re.compile(r"\bratio\(([^(),]+), ([^(),]+)\)")
_EXACT_RATIO = (
    r"((sign(\1) * sign(\2) * ((abs((\1) * 100)::HUGEINT * 200 + abs((\2) * 100)::HUGEINT)"
    r" // nullif(abs((\2) * 100)::HUGEINT * 2, 0)))::DECIMAL(16, 0) * 0.01)::DECIMAL(18, 2)"
)


def get_job_sql(job: Callable) -> str | None:
    """Return the query for a job's default parameters, or None if it has no SQL equivalent."""
    package = job.__module__.rpartition(".")[0]
    return load_sql(package, job.__name__) if package else None


def load_sql(package: str, name: str) -> str | None:
    """Load a query from a package's `sql` folder and prepend `business_terms.sql`."""
    path = files(package) / "sql" / f"{name}.sql"
    if not path.is_file():
        return None
    shared_sql = (files(__package__) / "business_terms.sql").read_text("utf-8")
    return _RATIO_CALL.sub(
        _EXACT_RATIO, f"{shared_sql}SELECT * FROM (\n{path.read_text('utf-8')})"
    )
