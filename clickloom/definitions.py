"""Reference definitions of each job's output in plain DuckDB SQL.

A job's definition is the file `<job name>.sql` next to its module. Jobs never run it: it documents the
expected result without regard to scale, and the tests compare it with the job's output. A header line
`-- uses: a, b as c` includes the shared definitions `a.sql` and `b.sql` from the operators
directory as CTEs, with the second aliased as `c`. Each CTE may reference earlier ones.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

# Name of the SQL function that hashes a key string. Callers must register it before running the SQL.
KEY_FUNCTION = "surrogate_key"

_SHARED_SQL_DIR = Path(__file__).parent / "operators"
_USES_PREFIX = "-- uses: "


def get_sql_definition(job: Callable) -> str | None:
    """Return a self-contained query over the input tables, or None if the job has no SQL equivalent."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not path.exists():
        return None
    sql = path.read_text(encoding="utf-8")
    header, _, body = sql.partition("\n")
    if not header.startswith(_USES_PREFIX):
        return sql
    shared_ctes = ",\n".join(
        map(_shared_table, header.removeprefix(_USES_PREFIX).split(", "))
    )
    return f"WITH {shared_ctes}\nSELECT * FROM (\n{body})\n"


def _shared_table(use: str) -> str:
    file_stem, _, alias = use.partition(" as ")
    sql = (_SHARED_SQL_DIR / f"{file_stem}.sql").read_text(encoding="utf-8")
    return f"{alias or file_stem} AS (\n{sql})"
