"""Expressions for parsing raw CSV lines, for validation that a CSV reader does not support."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

# Matches a delimiter and the next field. Possessive quantifiers avoid backtracking on long fields.
_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'


def is_blank(line: Column | str) -> Column:
    return trim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes, preserving the quotes."""
    quote_aware_split = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN))
    return when(line.contains('"'), quote_aware_split).otherwise(split(line, ","))


def parse_fields(line: Column, unescape: bool = True) -> Column:
    """Parse a line into field values, stripping enclosing quotes and mapping empty fields to null.

    Doubled quotes are unescaped. If ``unescape`` is false, fields containing them are left as is.
    """

    def unquote(field: Column) -> Column:
        if not unescape:
            return regexp_replace(field, r'\A"([^"]*)"\z', "$1")
        return replace(
            regexp_replace(field, r'(?s)\A"(.*)"\z', "$1"), lit('""'), lit('"')
        )

    def parse_field(field: Column) -> Column:
        return nullif(
            when(field.startswith('"'), unquote(field)).otherwise(field), lit("")
        )

    return transform(split_fields(line), parse_field)


def requote(column: str) -> Column:
    """Quote and CSV-escape values that contain a double quote, leaving other values unchanged."""
    # Substituting into a template generates less code than concat, which adds up across columns.
    quoted_sql = f"""replace('"_"', '_', replace(`{column}`, '"', '""'))"""
    return expr(f"""if(contains(`{column}`, '"'), {quoted_sql}, `{column}`)""")


def header_fields(line: Column | str) -> Column:
    """Parse the column names from a header line, stripping any leading byte-order mark."""
    return parse_fields(regexp_replace(line, "\\A\ufeff", ""))
