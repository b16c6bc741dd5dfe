"""Text spans: zero-based, half-open ranges with both word and UTF-8 byte offsets."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    expr,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from gatebook.llm.frames import broadcast_if_small, unpack_row_struct
from gatebook.llm.words import TokenizedTexts

SPAN_FIELDS = ("start_word", "end_word", "start_byte", "end_byte")
SPAN_DDL = f"struct<{', '.join(f'{name}: int' for name in SPAN_FIELDS)}>"


def build_span_array(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.StructArray:
    """Convert batch-level word ranges to spans with offsets relative to their own text."""
    text_idx = words.text_of(starts)
    word_offset = words.firsts[text_idx]
    byte_offset = words.text_starts[text_idx]
    fields = (
        starts - word_offset,
        ends - word_offset,
        words.starts[starts] - byte_offset,
        words.ends[ends - 1] - byte_offset,
    )
    return pa.StructArray.from_arrays(
        [field.astype(np.int32) for field in fields], SPAN_FIELDS
    )


def merge_spans(spans: Column) -> Column:
    """Sort the spans and merge those that overlap or have no word between them.

    Starts and ends are sorted independently. There is a gap wherever the n-th end comes before
    the next start.
    """

    def sort_boundaries(side: str) -> Column:
        def get_boundary(span: Column) -> Column:
            return struct(
                span[f"{side}_word"].alias("word"), span[f"{side}_byte"].alias("byte")
            )

        return sort_array(transform(spans, get_boundary)).alias(side)

    def has_gap(end: Column, start: Column) -> Column:
        return coalesce(end.word < start.word, lit(True))

    def build_span(start: Column, end: Column) -> Column:
        fields = zip((start.word, end.word, start.byte, end.byte), SPAN_FIELDS)
        return struct(*(field.alias(name) for field, name in fields))

    def merge_boundaries(bounds: Column) -> Column:
        starts = F.filter(
            bounds.start, lambda start, i: has_gap(get(bounds.end, i - 1), start)
        )
        ends = F.filter(
            bounds.end, lambda end, i: has_gap(end, get(bounds.start, i + 1))
        )
        return zip_with(starts, ends, build_span)

    # Pass the boundaries as a lambda argument so they are sorted once; Catalyst may inline columns.
    return transform(
        array(struct(sort_boundaries("start"), sort_boundaries("end"))),
        merge_boundaries,
    )[0]


def count_span_words(spans: Column | str) -> Column:
    """Count the words covered by an array of merged spans."""
    zero = lit(0).cast("long")
    return aggregate(
        spans, zero, lambda total, span: total + span.end_word - span.start_word
    )


def remove_spans(docs: DataFrame, doc_spans: DataFrame) -> DataFrame:
    """Remove the spans in ``doc_spans (doc_id, spans)`` from each document's ``text``.

    ``doc_spans`` must be materialized and its spans already merged. Adds or replaces
    ``removed_spans`` and ``removed_words``. Text outside the spans is preserved byte for byte,
    including the whitespace on both sides, so the remaining words are never concatenated.
    """
    span_count = doc_spans.agg(F.sum(size("spans"))).first()[0] or 0
    row_structs = docs.select(
        "doc_id", struct("*").alias("row"), col("text").cast("binary")
    )
    joined = row_structs.join(
        broadcast_if_small(doc_spans, span_count), "doc_id", "left"
    )
    retained_segments = expr("""zip_with(
            array_prepend(spans.end_byte, 0), array_append(spans.start_byte, length(text)),
            (head, tail) -> cast(substring(text, head + 1, tail - head) AS string))""")
    spans = coalesce("spans", array().cast(f"array<{SPAN_DDL}>"))
    new_columns = {
        "text": coalesce(array_join(retained_segments, ""), col("row.text")),
        "removed_spans": spans,
        "removed_words": count_span_words(spans),
    }
    return unpack_row_struct(joined, docs.columns, new_columns)
