"""Data quality checks for validating a load. Inputs are raw records with unparsed timestamps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    sequence,
    struct,
    try_element_at,
    when,
)

from gatebook.functions.csv_text import header_fields, is_blank, split_fields
from gatebook.functions.measures import has_visitee, has_visitor
from gatebook.functions.text import NA_VALUES, fingerprint
from gatebook.functions.times import (
    gate_time,
    loose_time,
    minutes_between,
    truncate_to_month,
    slash_time,
)
from gatebook.operators.joins import HotKeys, skew_join
from gatebook.operators.rows import values_df, union_by_name, filter_without_pushdown
from gatebook.schema import (
    RECORD_COLUMNS,
    SLASH_TIME_COLUMNS,
    TIME_COLUMNS,
    TITLE_HEADERS,
    UPPER_HEADERS,
    VISITEE,
    VISITOR,
)
from gatebook.sources.records import build_timestamp_parsers
from gatebook.workspace import materialize


def audit_headers(lines: DataFrame) -> DataFrame:
    """Validate each archived file's header and count lines with the wrong number of fields.

    ``layout`` is ``upper`` or ``title`` for the two known header formats, otherwise ``other``.
    ``first_mismatch`` is the 1-based position of the first field that matches neither format.
    """
    non_blank_text = when(~is_blank("line_text"), col("line_text"))
    expected_width = len(RECORD_COLUMNS)
    file_stats = lines.groupBy("file_name").agg(
        F.min(when(non_blank_text.isNotNull(), col("line_no"))).alias("line_no"),
        F.count(non_blank_text).alias("lines"),
        count_if(array_size(split_fields(non_blank_text)) != expected_width).alias(
            "ragged"
        ),
    )
    file_stats = materialize(file_stats, "files")
    join_keys = ["file_name", "line_no"]
    # Filter to the few leading lines that could be headers before joining.
    leading_lines = lines.filter(
        col("line_no") <= (file_stats.agg(F.max("line_no")).first()[0] or 0)
    )
    header_candidates = leading_lines.select(*join_keys, "line_text")
    files = file_stats.join(header_candidates, join_keys, "left").withColumn(
        "header", header_fields("line_text")
    )
    header = col("header")
    header_width = coalesce(array_size(header), lit(0))
    upper_header = lit(list(UPPER_HEADERS.values()))
    title_header = lit(list(TITLE_HEADERS.values()))

    def is_mismatch(position: Column) -> Column:
        actual, *expected = (
            try_element_at(names, position)
            for names in (header, upper_header, title_header)
        )
        return ~coalesce(actual.isin(expected), lit(False))

    positions = sequence(lit(1), greatest(header_width, lit(expected_width)))
    return files.select(
        "file_name",
        when(header == upper_header, "upper")
        .when(header == title_header, "title")
        .otherwise("other")
        .alias("layout"),
        header_width.alias("header_fields"),
        array_min(F.filter(positions, is_mismatch)).alias("first_mismatch"),
        (col("lines") - header.isNotNull().cast("int")).alias("record_lines"),
        (col("ragged") - (~header_width.isin(0, expected_width)).cast("int")).alias(
            "ragged_lines"
        ),
    )


def appointment_time_readings(raw: DataFrame) -> DataFrame:
    """Parse each row's five appointment timestamps and count parse failures in ``bad_values``."""

    def count_non_null_times() -> Column:
        return F.expr(
            " + ".join(f"int({name} IS NOT NULL)" for name in SLASH_TIME_COLUMNS)
        )

    timestamps = (slash_time(name).alias(name) for name in SLASH_TIME_COLUMNS)
    parsed_rows = raw.select(
        "uin", "last_name", *timestamps, count_non_null_times().alias("texts")
    )
    return parsed_rows.withColumn(
        "bad_values", col("texts") - count_non_null_times()
    ).drop("texts")


def compare_arrival_time_parsing(raw: DataFrame) -> DataFrame:
    """Return each raw arrival time string with its strict and lenient parse results."""
    return raw.filter(isnotnull("toa")).select(
        "uin",
        col("toa").alias("toa_text"),
        gate_time("toa").alias("toa"),
        loose_time("toa").alias("toa_loose"),
    )


def audit_time_parsing(raw: DataFrame) -> DataFrame:
    """Count ``missing``, ``parsed`` and ``unparsed`` values per release and timestamp column."""
    parsed_rows = raw.withColumns(
        {f"{name}_time": expr for name, expr in build_timestamp_parsers().items()}
    )
    metrics_sql = ", ".join(f"""struct(
            '{name}' AS time_column,
            count(*) - count({name}) AS missing,
            count({name}_time) AS parsed,
            count({name}) - count({name}_time) AS unparsed,
            min({name}_time) AS earliest,
            max({name}_time) AS latest
        )""" for name in TIME_COLUMNS)
    release_metrics = parsed_rows.groupBy("release_id").agg(
        F.expr(f"array({metrics_sql})").alias("figures")
    )
    return release_metrics.select("release_id", inline("figures"))


def classify_convention_mismatches(raw: DataFrame) -> DataFrame:
    """Group arrivals by the first ``cause`` that makes the conventions disagree on lateness."""
    parsed_times = raw.filter(isnotnull("toa")).select(
        slash_time("appt_start").alias("start"),
        gate_time("toa").alias("strict"),
        loose_time("toa").alias("loose"),
    )
    start = col("start")
    strict_toa = col("strict")
    loose_toa = col("loose")
    signed_lateness = minutes_between(start, strict_toa)
    wrapped_lateness = minutes_between(start, loose_toa, wrap_day=True)
    cause = (
        when(strict_toa.isNull() & loose_toa.isNull(), "unreadable")
        .when(strict_toa.isNull(), "loose_only")
        .when(strict_toa != loose_toa, "meridiem")
        .when(signed_lateness != wrapped_lateness, "day_wrap")
        .otherwise("same")
    )
    return (
        filter_without_pushdown(parsed_times, start.isNotNull())
        .groupBy(cause.alias("cause"))
        .agg(
            F.count("*").alias("row_count"),
            avg(signed_lateness).alias("avg_signed"),
            avg(wrapped_lateness).alias("avg_wrapped"),
        )
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Profile each record column: null, NA placeholder and distinct counts, max length and mode.

    All metrics are derived from one count per column and value, so the log is scanned and shuffled
    only once.
    """
    string_rows = raw.selectExpr(
        *(f"string({name}) AS {name}" for name in RECORD_COLUMNS)
    )
    column_values = string_rows.unpivot(
        [], list(RECORD_COLUMNS), "column_name", "value"
    )
    all_columns = values_df(raw.sparkSession, "column_name", RECORD_COLUMNS)
    counts = union_by_name(
        [column_values.groupBy("column_name", "value").count(), all_columns]
    ).fillna(0)
    value, count = col("value"), col("count")

    def count_or_zero(condition: Column) -> Column:
        return when(condition, count).otherwise(0)

    return counts.groupBy("column_name").agg(
        F.sum(count_or_zero(value.isNull())).alias("null_count"),
        F.sum(count_or_zero(value.isin(*NA_VALUES))).alias("missing_words"),
        F.count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
        F.min(when(value.isNotNull(), struct(-count, value)))["value"].alias(
            "top_value"
        ),
        F.max(count_or_zero(value.isNotNull())).alias("top_count"),
    )


def count_distinct_entities(raw: DataFrame) -> DataFrame:
    """Return the row count and exact distinct record, person and appointment counts as one row."""
    records = raw.groupBy(fingerprint(RECORD_COLUMNS).alias("record")).count()
    visitors = (
        raw.filter(has_visitor())
        .groupBy(*VISITOR)
        .agg(F.count(gate_time("toa")).alias("arrivals"))
    )
    visitees = raw.filter(has_visitee()).select(*VISITEE).distinct()
    metrics = union_by_name(
        [
            records.selectExpr(
                "sum(count) AS row_count", "count(*) AS distinct_records"
            ),
            visitors.selectExpr(
                "count(*) AS visitors", "count_if(arrivals > 0) AS arrived_visitors"
            ),
            visitees.selectExpr("count(*) AS visitees"),
            raw.selectExpr("count(DISTINCT uin) AS appointments"),
        ]
    )
    return metrics.selectExpr(
        *(f"coalesce(max({name}), 0) AS {name}" for name in metrics.columns)
    )


def release_coverage(raw: DataFrame, releases: DataFrame) -> DataFrame:
    """Count each listed release's in-month, earlier, later, undated and new records.

    A record is new if no release covering an earlier month contains an identical one. Duplicates
    within a release are aggregated first, so the comparison sees at most one row per release.
    """
    release_months = releases.select("release_id", "covers_month")
    record_counts = raw.groupBy(
        "release_id",
        fingerprint(RECORD_COLUMNS).alias("record"),
        truncate_to_month(slash_time("appt_start")).alias("month"),
    ).count()
    covers_month = col("covers_month")
    record_month = col("month")
    release_records = skew_join(
        record_counts, release_months, ["release_id"], hot=HotKeys(raw, ["release_id"])
    ).withColumn(
        "first_covered", F.min(covers_month).over(Window.partitionBy("record"))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    coverage = release_records.groupBy("release_id").agg(
        F.sum("count").alias("records"),
        count_rows_where(record_month == truncate_to_month(covers_month)).alias(
            "in_month"
        ),
        count_rows_where(record_month < truncate_to_month(covers_month)).alias(
            "earlier"
        ),
        count_rows_where(record_month > truncate_to_month(covers_month)).alias("later"),
        count_rows_where(record_month.isNull()).alias("undated"),
        count_if(covers_month == col("first_covered")).alias("new_records"),
    )
    return release_months.join(coverage, "release_id", "left").fillna(0)
