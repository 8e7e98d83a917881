"""A Bloom filter built from DataFrame operations, used to avoid shuffling most rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

_SLOT_BITS = 20
# With this many values, the false positive rate is about 1 in 6.
SIEVE_CAPACITY = 16 << _SLOT_BITS


class BloomFilter:
    """Approximate set membership test with no false negatives and few false positives.

    Each value sets three bits in one of 2^20 words, so the broadcast table has at most that many
    rows of two longs, regardless of set size. Overfilling only raises the false positive rate.
    """

    def __init__(self, df: DataFrame, name: str):
        slots = df.groupBy(_slot(name).alias("_slot")).agg(
            bit_or(_bit_mask(name)).alias("_bits")
        )
        self._slots = broadcast(slots)
        self._name = name

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add the boolean column `flag_col`, which is false only for values not in the set."""
        mask = _bit_mask(self._name)
        joined = df.join(self._slots, _slot(self._name) == col("_slot"), "left")
        might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        return joined.withColumn(flag_col, might_contain).drop("_slot", "_bits")

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose value may be in the set."""
        return self.mark(df, "_passes").filter("_passes").drop("_passes")


def _slot(name: str) -> Column:
    return shiftrightunsigned(xxhash64(name), 64 - _SLOT_BITS)


def _bit_mask(name: str) -> Column:
    def hash_to_bit(shift: int) -> Column:
        bit_index = shiftright(xxhash64(name), shift).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_index)

    return hash_to_bit(0).bitwiseOR(hash_to_bit(6)).bitwiseOR(hash_to_bit(12))
