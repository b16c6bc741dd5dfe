"""Helpers for comparing results with expected rows and with reference SQL."""

import contextlib
import importlib.util
import io
import math
from collections import defaultdict
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from gatebook.plans.catalog import Plan
from tests.builders import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def get_reference_sql(plan: Plan) -> str | None:
    """Look up a plan's SQL by its upper-case name in the sibling ``_sql`` module, if any."""
    module_name = f"{plan.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), plan.__name__.upper(), None)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text. After execution, this is the final adaptive plan."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue().partition("+- == Initial Plan ==")[0]


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def grouped(pairs: Iterable[tuple]) -> dict[object, list]:
    """Group the values of ``(key, value)`` pairs by key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    components = {}
    for a, b in edges:
        smaller, larger = sorted(
            (components.setdefault(a, {a}), components.setdefault(b, {b})), key=len
        )
        if smaller is not larger:
            larger.update(smaller)
            components.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(members)
        for members in {id(c): c for c in components.values()}.values()
    }


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates. Floats must agree to nine digits."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    def values_equal(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-13)
        return a == b

    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=sort_key
    )
    expected = sorted(expected, key=sort_key)
    for got, want in zip(actual, expected, strict=False):
        assert len(got) == len(want) and all(
            map(values_equal, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    dtypes: list[tuple[str, str]], rows: list[tuple], sql: str, data_dir: str | Path
) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` in DuckDB."""
    expected = connect_duckdb(data_dir).sql(sql)
    spark_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
    assert dtypes == expected_dtypes, f"{dtypes} != {expected_dtypes}"
    assert_same_rows(rows, expected.fetchall())
