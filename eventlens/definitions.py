"""Reference SQL definitions of the report and job results, in the DuckDB dialect.

The queries live in the ``sql`` directory next to the code they describe and favour clarity over speed.
Tests compare Spark's results against them. A ``$name`` placeholder expands to the contents of ``name.sql``.
"""

from importlib.resources import files
from string import Template

_PACKAGES = (
    "eventlens.sources",
    "eventlens.plans",
    "eventlens.jobs",
    "eventlens.models",
)


def load_sql_definition(name: str) -> str:
    """Load ``<name>.sql`` and expand its placeholders. The query reads views named after the event tables."""
    for package in _PACKAGES:
        sql_file = files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            template = Template(sql_file.read_text(encoding="utf-8"))
            return template.substitute(
                {
                    placeholder: load_sql_definition(placeholder)
                    for placeholder in template.get_identifiers()
                }
            )
    raise KeyError(f"No SQL definition is named {name!r}")
