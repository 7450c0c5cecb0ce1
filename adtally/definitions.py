"""Reference SQL definitions of the marts and reports.

Each package stores its definitions in its ``sql`` directory, as DuckDB queries over the seven raw tables. They
use row-level logic and favour clarity over performance, which makes them an independent check of the Spark code.
A ``-- uses: a, b`` directive on the first line declares the other definitions that a query depends on.
"""

from pathlib import Path

_ROOT = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions, including intermediate steps."""
    return sorted(path.stem for path in _ROOT.glob("*/sql/*.sql"))


def sql_definition(name: str) -> str:
    """Build a self-contained query for the named definition, with its dependencies as CTEs."""
    definitions: dict[str, str] = {}
    _collect_dependencies(name, definitions)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in definitions.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, definitions: dict[str, str]) -> None:
    if name in definitions:
        return
    path = next(_ROOT.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise LookupError(f"there is no SQL definition of {name}")
    sql = path.read_text(encoding="utf-8")
    header = sql.partition("\n")[0]
    if header.startswith(_USES_DIRECTIVE):
        for dependency in header.removeprefix(_USES_DIRECTIVE).split(","):
            _collect_dependencies(dependency.strip(), definitions)
    definitions[name] = sql
