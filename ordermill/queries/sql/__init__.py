"""DuckDB SQL reference implementations of the queries, used to cross-check results in tests.

Each ``<query>.sql`` reads views named after the archive's tables, and may use the CTEs that
``shared/relations.sql`` derives from them.
"""

from importlib.resources import files
from string import Template

_NORMALIZED_RELATIONS = ("raw_orders", "reissued_orders", "messages", "records")


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to ``query`` to form a self-contained SQL statement."""
    normalize_template = Template(_read_sql_file("shared/normalize"))
    ctes = Template(_read_sql_file("shared/relations")).substitute(
        {
            f"normalized_{source}": normalize_template.substitute(source=source)
            for source in _NORMALIZED_RELATIONS
        }
    )
    return f"WITH\n{ctes}\nSELECT * FROM (\n{query}\n)"


def build_statement(name: str) -> str:
    """Build the complete SQL statement for the named query."""
    return with_shared_ctes(_read_sql_file(name))
