"""Order-insensitive result comparison, with a tolerance on floating-point columns only."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from adtally.definitions import sql_definition


def run_sql(data_dir: str, sql: str, only: Mapping[str, str] | None = None) -> pa.Table:
    """Query the raw Parquet tables in ``data_dir`` with in-process DuckDB.

    ``only`` maps table names to predicates used to filter those tables.
    """
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in (path.stem for path in Path(data_dir).glob("*.parquet")):
            condition = (only or {}).get(table, "true")
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet' WHERE {condition}"
            )
        return connection.sql(sql).to_arrow_table()


def sql_rows(
    data_dir: str, sql: str, only: Mapping[str, str] | None = None
) -> list[tuple]:
    return _arrow_to_tuples(run_sql(data_dir, sql, only))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, column types and rows as the SQL result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(_arrow_to_tuples(actual), _arrow_to_tuples(expected))


def assert_matches_definition(df: DataFrame, data_dir: str, name: str) -> None:
    assert_matches_sql(df, data_dir, sql_definition(name))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows with the same duplicate counts, ignoring order."""
    unmatched = defaultdict(list)
    for row in _collect_rows(expected):
        unmatched[_exact_match_key(row)].append(row)
    unexpected = []
    for row in _collect_rows(actual):
        candidates = unmatched[_exact_match_key(row)]
        position = next(
            (
                i
                for i, candidate in enumerate(candidates)
                if _floats_close(row, candidate)
            ),
            None,
        )
        if position is None:
            unexpected.append(row)
        else:
            del candidates[position]
    missing = [row for rows in unmatched.values() for row in rows]
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=repr)[:3]}\n"
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:3]}"
    )


def _collect_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    return (
        _arrow_to_tuples(rows.toArrow())
        if isinstance(rows, DataFrame)
        else [tuple(row) for row in rows]
    )


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _exact_match_key(row: tuple) -> tuple:
    return tuple(float if isinstance(value, float) else value for value in row)


def _floats_close(left: tuple, right: tuple) -> bool:
    return all(
        math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        for a, b in zip(left, right)
        if isinstance(a, float)
    )
