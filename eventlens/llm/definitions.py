"""Reference implementations of the deduplication queries in DuckDB SQL, used by the tests to verify results."""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

EXACT_DUPLICATES_SQL = (_SQL_DIR / "exact_duplicates.sql").read_text(encoding="utf-8")
NEAR_DUPLICATES_SQL = (_SQL_DIR / "near_duplicates.sql").read_text(encoding="utf-8")
DEDUPLICATED_LINES_SQL = (_SQL_DIR / "deduplicated_lines.sql").read_text(
    encoding="utf-8"
)
