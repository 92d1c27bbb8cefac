"""Pre-filter a large table before a shuffle that needs only a subset of its keys.

The Bloom filter is stored as a table: each key sets a few bits in one of at most ``MAX_WORDS`` words, so it can be
broadcast regardless of the key count. There are no false negatives, and rows with the same key either all match or
all miss. Beyond a few million keys the false positive rate rises, which affects performance but not correctness.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 1 << 18

_WORD_BITS = 64
# The low bits of a key's hash select the word; the bits at these higher offsets select positions within it.
_HASH_BIT_OFFSETS = (40, 46, 52)


class BloomFilter:
    """Separates rows whose ``key`` may be in ``keys_df`` from rows whose key definitely is not."""

    def __init__(self, keys_df: DataFrame, key: str) -> None:
        key_hash = F.xxhash64(F.col(key).try_cast(keys_df.schema[key].dataType))
        word_index = F.pmod(key_hash, F.lit(MAX_WORDS))
        mask = _bit_mask(key_hash)
        self._words = F.broadcast(
            keys_df.groupBy(word_index.alias("sieve_word")).agg(
                F.bit_or(mask).alias("sieve_bits")
            )
        )
        self._catches = (word_index == F.col("sieve_word")) & (
            mask.bitwiseAND(F.col("sieve_bits")) == mask
        )

    def caught(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._words, self._catches, "left_semi")

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key is definitely not in the filter: the exact complement of ``caught``."""
        return rows.join(self._words, self._catches, "left_anti")


def _bit_mask(key_hash: Column) -> Column:
    mask = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    for offset in _HASH_BIT_OFFSETS:
        bit_position = (
            F.shiftright(key_hash, offset).bitwiseAND(_WORD_BITS - 1).cast("int")
        )
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit_position))
    return mask
