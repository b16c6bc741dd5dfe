"""A strict CSV load that quarantines malformed lines instead of coercing their fields to null."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, isnotnull, isnull, lit, size, when

from gatebook.conventions import STANDARD, Convention
from gatebook.functions.csv_text import parse_fields
from gatebook.functions.text import NA_VALUES, parse_integer
from gatebook.operators.rows import check_row_count
from gatebook.schema import RECORD_COLUMNS, SLASH_TIME_COLUMNS
from gatebook.sources.archive import count_data_lines, record_lines
from gatebook.sources.records import parse_records


@dataclass(frozen=True)
class StrictLoadResult:
    """The two output tables of a strict load. Both include each row's source file and line number."""

    accepted: DataFrame
    quarantine: DataFrame


def load_strict(
    lines_df: DataFrame, path: str, convention: Convention = STANDARD
) -> StrictLoadResult:
    """Validate the archived record lines, write them to a new directory and reconcile row counts.

    A single pass writes typed records to ``status=accepted``, and rejected lines, unmodified and
    with their rejection reason, to ``status=quarantine``.
    """
    is_rejected = isnotnull("reason")
    validated_df = validate_lines(record_lines(lines_df), convention).withColumns(
        {
            "line_text": when(is_rejected, col("line_text")),
            "status": when(is_rejected, "quarantine").otherwise("accepted"),
        }
    )
    validated_df.write.partitionBy("status").parquet(path)

    stored_df = lines_df.sparkSession.read.schema(validated_df.schema).parquet(path)
    lineage_cols = ("file_name", "line_no")
    accepted_df = stored_df.filter("status = 'accepted'").select(
        *lineage_cols, *RECORD_COLUMNS
    )
    quarantine_df = stored_df.filter("status = 'quarantine'").select(
        *lineage_cols, "reason", "line_text"
    )
    written_count = accepted_df.count() + quarantine_df.count()
    check_row_count(
        "accepted plus refused lines", written_count, count_data_lines(lines_df)
    )
    return StrictLoadResult(accepted_df, quarantine_df)


def validate_lines(lines_df: DataFrame, convention: Convention = STANDARD) -> DataFrame:
    """Parse each line into a typed record and add a rejection ``reason``, null for valid lines.

    The reason is ``field_count``, or else the name of the first invalid column: an appointment time
    that is neither parseable nor a null token, or a party size that is not an integer.
    """
    fields = parse_fields(col("line_text"), convention.unescape_quotes)
    raw_df = (
        lines_df.select("file_name", "line_no", "line_text", fields.alias("fields"))
        .selectExpr(
            "*",
            *(f"get(fields, {i}) AS {name}" for i, name in enumerate(RECORD_COLUMNS)),
        )
        .withColumn("total_people", parse_integer(col("total_people")))
    )
    return (
        parse_records(raw_df, convention)
        .withColumn("reason", _first_failure_reason())
        .drop("fields")
    )


def _first_failure_reason() -> Column:
    null_tokens = [lit(token) for token in NA_VALUES]
    reason = when(size("fields") != len(RECORD_COLUMNS), "field_count")
    for position, name in enumerate(RECORD_COLUMNS):
        if name == "total_people":
            reason = reason.when(isnull(name), name)
        elif name in SLASH_TIME_COLUMNS:
            has_value = ~get("fields", position).isin(null_tokens)
            reason = reason.when(isnull(name) & has_value, name)
    return reason
