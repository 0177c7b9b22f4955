"""Reference implementations of the queries in DuckDB SQL, used by the tests to compute expected results.

`<query>.sql` may use the tables of a data folder and the shared CTEs defined in `_terms.sql`. The
statements favor obvious correctness over performance. Queries that sample randomly, fit a model or
return approximate results have no reference SQL.
"""

from importlib.resources import files
from string import Template

from tierlens.schema import PLAYER_STATS, PLAYER_TABLE, REAL, leaves


def _column_lists() -> dict[str, str]:
    statistics = {
        "_".join(path): (path, data_type)
        for path, data_type in leaves(PLAYER_STATS, "stats")
    }
    select_exprs = [
        (
            f"nullif(p.{'.'.join(path)}, 'NaN'::DOUBLE) AS {name}"
            if data_type == REAL
            else f"p.{'.'.join(path)} AS {name}"
        )
        for name, (path, data_type) in statistics.items()
    ]
    return {
        "flat_statistics": ", ".join(select_exprs),
        "statistic_names": ", ".join(f"'{name}'" for name in statistics),
        "statistic_values": ", ".join(
            f"nullif({name}::DOUBLE, 'NaN')" for name in statistics
        ),
        "statistic_paths": ", ".join(
            f"'$.{'.'.join(path)}'" for path, _ in statistics.values()
        ),
        "column_types": ", ".join(
            f"('{f.name}', '{f.dataType.simpleString()}')" for f in PLAYER_TABLE
        ),
    }


def names() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in filenames
        if name.endswith(".sql") and name[0] != "_"
    )


def _read_sql(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text()


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query and substitute the column list placeholders."""
    return Template(f"{_read_sql('_terms')}SELECT * FROM (\n{query})").safe_substitute(
        _column_lists()
    )


def build_statement(name: str) -> str:
    """Build the complete SQL statement for the named query."""
    return with_shared_ctes(_read_sql(name))
