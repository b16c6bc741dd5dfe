"""Convert CSV string fields to raw records, and either of those to typed records.

Whole-stage codegen compiles all these steps into one method, and the JVM does not JIT-compile
methods over 8,000 bytes. Timestamp columns therefore skip steps that cannot affect their values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, raise_error, when

from gatebook.conventions import STANDARD, Convention
from gatebook.functions.csv_text import requote
from gatebook.functions.text import (
    parse_double,
    null_if_missing,
    parse_as_type,
    parse_integer,
)
from gatebook.functions.times import parse_time
from gatebook.schema import RECORD_COLUMNS, SLASH_TIME_COLUMNS, TIME_COLUMNS

_RAW_STRING_COLUMNS = tuple(name for name in RECORD_COLUMNS if name != "total_people")
_TYPED_STRING_COLUMNS = tuple(
    name for name in _RAW_STRING_COLUMNS if name not in TIME_COLUMNS
)


def to_raw_records(fields: DataFrame, convention: Convention = STANDARD) -> DataFrame:
    """Parse the 27 unquoted string fields using ``convention``, leaving timestamps as strings."""
    return _parse_values(
        _normalize_fields(fields, convention, _RAW_STRING_COLUMNS),
        convention,
        _RAW_STRING_COLUMNS,
    )


def to_typed_records(
    fields: DataFrame, convention: Convention = STANDARD, strict: bool = False
) -> DataFrame:
    """Parse the 27 unquoted string fields as typed records. See ``parse_records`` for ``strict``."""
    return parse_records(
        _normalize_fields(fields, convention, _TYPED_STRING_COLUMNS), convention, strict
    )


def parse_records(
    raw_records: DataFrame, convention: Convention = STANDARD, strict: bool = False
) -> DataFrame:
    """Convert the stored log's raw records to typed records. Extra columns pass through.

    Malformed timestamps become null. With ``strict``, reading a malformed appointment time or a
    missing party size fails the job instead. A malformed arrival time never fails the job,
    because the gates write free-text notes into that field.
    """
    columns = build_timestamp_parsers(convention)
    if strict:
        for name in SLASH_TIME_COLUMNS:
            is_present = null_if_missing(name, convention.missing_words).isNotNull()
            columns[name] = when(is_present, _raise_if_null(columns[name], name))
        columns["total_people"] = _raise_if_null(col("total_people"), "total_people")
    return _parse_values(raw_records, convention, _TYPED_STRING_COLUMNS).withColumns(
        columns
    )


def build_timestamp_parsers(convention: Convention = STANDARD) -> dict[str, Column]:
    """Return the parsing expression for each of the six timestamp columns."""
    default_formats = {"toa": ["loose" if convention.ignore_meridiem else "gate"]}
    default_formats |= dict.fromkeys(SLASH_TIME_COLUMNS, ["slash"])
    return {
        name: parse_time(name, convention.time_forms.get(name, default_formats[name]))
        for name in default_formats
    }


def _normalize_fields(
    fields: DataFrame, convention: Convention, string_columns: Sequence[str]
) -> DataFrame:
    columns = (
        {}
        if convention.unescape_quotes
        else {name: requote(name) for name in string_columns}
    )
    if "total_people" not in convention.types:
        columns["total_people"] = parse_integer(col("total_people"))
    return fields.withColumns(columns) if columns else fields


def _parse_values(
    df: DataFrame, convention: Convention, string_columns: Sequence[str]
) -> DataFrame:
    columns = {}
    if convention.missing_words:
        columns = {
            name: null_if_missing(name, convention.missing_words)
            for name in string_columns
        }
    typed_columns = {
        name: parse_as_type(columns.get(name, col(name).cast("string")), data_type)
        for name, data_type in convention.types.items()
    }
    if convention.numeric_badges:
        columns["badge_number"] = parse_double(
            columns.get("badge_number", col("badge_number"))
        )
    return df.withColumns(columns | typed_columns) if columns or typed_columns else df


def _raise_if_null(value: Column, column_name: str) -> Column:
    message = concat_ws(
        ": ", lit(f"unreadable {column_name}"), col(column_name).cast("string")
    )
    return coalesce(value, raise_error(message))
