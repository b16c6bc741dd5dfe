"""Expressions for parsing, normalizing and hashing string columns."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    nullif,
    regexp_replace,
    sha2,
    to_json,
    trim,
    unhex,
    upper,
    when,
)
from pyspark.sql.types import DataType, IntegralType, NumericType

# Strings that spreadsheets and dataframe libraries use to represent missing values.
NA_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"


def null_if_missing(column: str, na_values: Collection[str] = NA_VALUES) -> Column:
    """Replace any of ``na_values`` in the column with null.

    Built as a single SQL expression because ``isin`` would make one JVM call per value.
    """
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in na_values)
    values_sql = ", ".join(f"'{value}'" for value in escaped)
    return (
        expr(f"if(`{column}` IN ({values_sql}), NULL, `{column}`)")
        if na_values
        else col(column)
    )


def parse_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 32-bit integer; null for other text, such as ``3.0``."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Parse a decimal number as a double; null for other text, such as ``Infinity`` or ``12d``."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_as_type(text: Column, type_ddl: str) -> Column:
    """Cast a string to the given Spark type, returning null on failure.

    Numbers are validated as strictly as in ``parse_integer`` and ``parse_double``.
    """
    target_type = DataType.fromDDL(type_ddl)
    if not isinstance(target_type, NumericType):
        return text.try_cast(target_type)
    pattern = (
        _INTEGER_PATTERN if isinstance(target_type, IntegralType) else _DECIMAL_PATTERN
    )
    return when(text.rlike(pattern), text.try_cast(target_type))


def fingerprint(columns: Iterable[str]) -> Column:
    """Hash the columns into a 32-byte key that can be shuffled instead of a wide row.

    Keys match only when all the columns do: JSON encoding preserves nulls and field boundaries,
    and SHA-256 has no known collisions.
    """
    string_values = expr(f"array({', '.join(f'string(`{name}`)' for name in columns)})")
    return unhex(sha2(to_json(string_values), 256))


def normalize_name(name: Column | str) -> Column:
    """Trim and uppercase a name and collapse repeated spaces; null if the result is empty."""
    return nullif(upper(regexp_replace(trim(name), "  +", " ")), lit(""))
