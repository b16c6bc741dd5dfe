"""Bloom filtering to remove rows that cannot match before a join shuffles them."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from gatebook.workspace import materialize

# These settings give a false positive rate of about 0.5%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5
# Caps the broadcast bit array at 16 MB. Above eight million keys, the false positive rate rises.
MAX_WORDS = 2**21


class BloomKeyFilter:
    """A Bloom filter over the ``keys`` of ``keys_df``, stored as a broadcast table of 64-bit words.

    It has no false negatives but some false positives, so an exact join must follow. Key comparison
    is null-safe, and the key columns must have the same types in all tables.
    """

    def __init__(self, keys_df: DataFrame, keys: Sequence[str]) -> None:
        key_hash = xxhash64(*keys)
        word_index = pmod(
            key_hash, lit(min(keys_df.count() // _KEYS_PER_WORD + 1, MAX_WORDS))
        )
        mask = reduce(
            Column.bitwiseOR, (_bit_mask(key_hash, n) for n in range(_BITS_PER_KEY))
        )
        words_df = keys_df.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        self._words = broadcast(materialize(words_df, "key-filter"))
        self._passes = (word_index == col("_word")) & (
            col("_bits").bitwiseAND(mask) == mask
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return df.join(self._words, self._passes, "left_semi")

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return df.join(self._words, self._passes, "left_anti")


def _bit_mask(key_hash: Column, n: int) -> Column:
    """Return a single-bit mask, indexed by the hash's ``n``-th six-bit group from the high end."""
    bit_index = shiftright(key_hash, 58 - 6 * n).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)
