"""Reference DuckDB SQL queries over the bank's tables, used to cross-check the batch jobs' results."""

from importlib import resources

_COMMON_TABLES = "common_tables"


def load_sql_statements() -> dict[str, str]:
    """Load the queries in the ``sql`` directory, keyed by job name, with the shared CTEs prepended to each."""
    files = (resources.files(__package__) / "sql").iterdir()
    queries = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
    shared_ctes = queries.pop(_COMMON_TABLES)
    return {
        job: f"{shared_ctes}SELECT * FROM (\n{queries[job]})" for job in sorted(queries)
    }
