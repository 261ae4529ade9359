"""Jobs and reports of the recommender, composed from operators.

Each module offers DataFrame-level functions (inputs in, lazy result out) and
``*_from_tables(spark, tables_dir)`` entry points that read the raw tables
from one folder and, where the job's duty is to publish a table, write it
under the session's checkpoint folder before returning it.
"""

from importlib import resources


def result_sql(name: str) -> str:
    """DuckDB SQL stating what query ``name`` returns, over views named like
    the raw tables.  Used by the tests as an independent statement of each
    result; the jobs themselves never run it."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def result_sql_names() -> list[str]:
    """Names of the queries whose result has a SQL statement."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
