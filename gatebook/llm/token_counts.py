"""Exact token statistics from a single histogram of encoded lengths.

The corpus is tokenized once. Totals, quantiles and truncation statistics for any context limit are
then derived from the histogram's suffix sums. It has at most ``sqrt(2 * tokens) + 1`` rows.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    inline,
    lit,
    struct,
    when,
)

from gatebook.llm.arrays import Batches
from gatebook.llm.frames import store
from gatebook.llm.tokens import Encoder, broadcast_tokenizer

# Distinct lengths per block. A text has under 2**31 tokens, so there are at most 2**17 blocks.
BLOCK_LENGTHS = 2**14


def compute_length_histogram(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return one row per distinct encoded length ``n_tokens`` of the ``text`` column of ``docs``.

    - ``n_docs``: the number of documents of that length.
    - ``docs_at_least``, ``tokens_at_least``: totals over documents of that length or longer.
    - ``truncated_tokens``: the corpus token count if every document were truncated to that length.
    - ``quantile``: the fraction of documents of that length or shorter.
    - ``total_docs``, ``total_tokens``: corpus-wide totals.

    Every row counts as a document, including duplicates. Null and empty texts have length 0. No
    special tokens are added. Other columns are ignored, and empty input returns no rows.
    """
    count_fn = partial(
        _count_lengths, tokenizer=broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    )
    texts = docs.select(col("text").cast("string"))
    partial_counts = texts.mapInArrow(count_fn, "n_tokens long, n_docs long")
    counts = partial_counts.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))
    return with_suffix_sums(store(counts, "lengths"))


def with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Build the full histogram from ``(n_tokens, n_docs)``, e.g. the merged counts of two corpora.

    Cumulative sums run within blocks of lengths and then across blocks, so no single task
    receives all rows.
    """
    block_expr = f"n_tokens div {BLOCK_LENGTHS} AS block"
    counts = counts.selectExpr(
        "n_tokens", "n_docs", "n_tokens * n_docs AS tokens", block_expr
    )
    cross_block_window = Window.orderBy(desc("block"))
    global_window = Window.partitionBy()
    block_totals = counts.groupBy("block").agg(
        F.sum("n_docs").alias("d"), F.sum("tokens").alias("t")
    )
    block_totals = block_totals.select(
        "block",
        (F.sum("d").over(cross_block_window) - col("d")).alias("later_docs"),
        (F.sum("t").over(cross_block_window) - col("t")).alias("later_tokens"),
        F.sum("d").over(global_window).alias("total_docs"),
        F.sum("t").over(global_window).alias("total_tokens"),
    )
    in_block_window = Window.partitionBy("block").orderBy(desc("n_tokens"))
    suffix_sums = counts.join(broadcast(block_totals), "block").withColumns(
        {
            "docs_at_least": col("later_docs") + F.sum("n_docs").over(in_block_window),
            "tokens_at_least": col("later_tokens")
            + F.sum("tokens").over(in_block_window),
        }
    )
    return suffix_sums.selectExpr(
        "n_tokens",
        "n_docs",
        "docs_at_least",
        "tokens_at_least",
        "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
        "(total_docs - docs_at_least + n_docs) / total_docs AS quantile",
        "total_docs",
        "total_tokens",
    )


def compute_length_quantiles(
    histogram: DataFrame, shares: Sequence[float]
) -> DataFrame:
    """Return ``(share, n_tokens)``: the exact length at each quantile, or null if there is none."""
    if not all(0 <= share <= 1 for share in shares):
        raise ValueError(f"shares must lie between 0 and 1, got {shares}")
    total_docs = histogram.agg(F.max("total_docs")).first()[0] or 0

    def build_quantile_struct(share: float) -> Column:
        longer_docs = col("docs_at_least") - col("n_docs")
        reaches_quantile = longer_docs <= total_docs - ceil(
            Fraction(str(share)) * total_docs
        )
        length = F.min(when(reaches_quantile, col("n_tokens")))
        return struct(lit(float(share)).alias("share"), length.alias("n_tokens"))

    return _aggregate_to_rows(
        histogram, [build_quantile_struct(share) for share in shares]
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``(context_limit, truncated_docs, kept_tokens, lost_tokens)`` for each limit."""

    def build_totals_struct(limit: int) -> Column:
        def get_total_above_limit(suffix_sum_col: str) -> Column:
            return coalesce(
                F.max(when(col("n_tokens") > limit, col(suffix_sum_col))), lit(0)
            )

        lost_tokens = get_total_above_limit(
            "tokens_at_least"
        ) - limit * get_total_above_limit("docs_at_least")
        return struct(
            lit(limit).cast("long").alias("context_limit"),
            get_total_above_limit("docs_at_least").alias("truncated_docs"),
            (coalesce(F.max("total_tokens"), lit(0)) - lost_tokens).alias(
                "kept_tokens"
            ),
            lost_tokens.alias("lost_tokens"),
        )

    return _aggregate_to_rows(
        histogram, [build_totals_struct(limit) for limit in limits]
    )


def _aggregate_to_rows(histogram: DataFrame, agg_structs: list[Column]) -> DataFrame:
    return histogram.agg(array(*agg_structs).alias("answers")).select(inline("answers"))


def _count_lengths(batches: Batches, tokenizer: Broadcast) -> Batches:
    for _, encoded in Encoder(tokenizer).batches(batches):
        lengths, counts = np.unique(encoded.lengths(), return_counts=True)
        yield pa.record_batch({"n_tokens": lengths, "n_docs": counts})
