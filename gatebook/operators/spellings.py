"""Fuzzy matching of words at edit distance one, without pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    first,
    lag,
    length,
    lit,
    overlay,
    sequence,
    sha2,
    sign,
    when,
    xxhash64,
)

_DIGEST_LENGTH = 64


def find_one_edit_edges(
    words_df: DataFrame, id_col: str, word_col: str, block: Sequence[str]
) -> DataFrame:
    """Return edges ``(a, b)`` that connect all words at edit distance one within a block.

    An edit inserts, deletes or substitutes one code point. ``id_col`` identifies a word, and words
    must be unique within each value of the blocking key ``block``.

    Each word is expanded into itself and its single-deletion variants. Two words are one edit apart
    if and only if they share a variant, and either one is unmodified or both deleted the same
    position. The number of words sharing a variant is bounded by the alphabet size and word length,
    not the block size. They are linked as a star or a chain, which takes one edge per word.
    """
    deletion_pos = col("gap")
    variant = when(deletion_pos == 0, col(word_col)).otherwise(
        overlay(word_col, lit(""), deletion_pos, 1)
    )
    # Hash long variants, or the shuffle size would be quadratic in the word length.
    is_long = length(word_col) - sign(deletion_pos) >= _DIGEST_LENGTH
    variant_key = when(is_long, sha2(variant, 256)).otherwise(variant)
    variants_df = (
        words_df.withColumn("gap", explode(sequence(lit(0), length(word_col))))
        .select(id_col, deletion_pos, variant_key.alias("key"), *block)
        .withColumn("sort_prefix", xxhash64("key", *block))
    )
    variant_window = Window.partitionBy("sort_prefix", "key", *block).orderBy(
        deletion_pos, id_col
    )
    running_window = variant_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    neighbor_id = when(
        first(deletion_pos).over(running_window) == 0,
        first(id_col).over(running_window),
    ).when(
        lag(deletion_pos).over(variant_window) == deletion_pos,
        lag(id_col).over(variant_window),
    )
    return variants_df.select(col(id_col).alias("a"), neighbor_id.alias("b")).filter(
        "a != b"
    )
