"""Reference implementations of the queries in plain DuckDB SQL, used to validate the Spark plans.

Each statement is named after its query and stored in an ``sql`` directory next to the query's code.
It reads the input tables by name and may use the definitions in ``shared_views.sql``.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_equivalent_sql() -> dict[str, str]:
    """Load the available reference queries as self-contained SQL statements, keyed by name."""
    shared_sql = (_PACKAGE / "shared_views.sql").read_text(encoding="utf-8")
    return {
        path.stem: f"{shared_sql}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for path in sorted(_PACKAGE.glob("*/sql/*.sql"))
    }
