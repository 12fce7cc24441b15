"""Bloom filter joins that avoid shuffling most documents when only a few match the lookup table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscore.operators.joins import get_broadcast_threshold, fits_broadcast

# The filter is a table of 64-bit slots. Each key sets a few bits in one slot. _SLOT_BYTES is the broadcast row size.
_SLOTS_PER_KEY = 2
_BITS_PER_KEY = 4
_SLOT_BYTES = 32


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter in Spark SQL. ``slots`` stores the bits and ``may_hold`` is the membership predicate.

    Its size is capped by the session's broadcast threshold. Beyond that, more keys raise the false positive rate.
    """

    slots: DataFrame
    may_hold: Column

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_cols: Sequence[str],
        slots_per_key: float = _SLOTS_PER_KEY,
    ) -> "BloomFilter":
        """Build a filter from the key columns of a materialised DataFrame."""
        max_slots = get_broadcast_threshold(df.sparkSession) // _SLOT_BYTES
        num_slots = max(min(int(slots_per_key * df.count()), max_slots), 1)
        key_hash = F.xxhash64(
            *(F.col(key).cast(df.schema[key].dataType) for key in key_cols)
        )
        slot = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(num_slots))
        mask = F.lit(0)
        for i in range(_BITS_PER_KEY):
            bit_index = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(
                F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
            )
        slots_df = F.broadcast(
            df.groupBy(slot.alias("slot")).agg(F.bit_or(mask).alias("bits"))
        )
        return cls(
            slots_df,
            (slot == slots_df["slot"]) & (slots_df["bits"].bitwiseAND(mask) == mask),
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return df.join(self.slots, self.may_hold, "semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return df.join(self.slots, self.may_hold, "anti")


def bloom_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner, left, semi or anti join to a materialised table, shuffling only the rows that pass its Bloom filter."""
    # A false positive only costs one extra shuffled row, so 16 bits per key are enough.
    bloom = BloomFilter.of(lookup_df, join_keys, slots_per_key=0.25)
    joined_df = bloom.passing(df).join(lookup_df.hint("merge"), list(join_keys), how)
    return (
        joined_df.unionByName(bloom.failing(df), allowMissingColumns=True)
        if how in ("left", "anti")
        else joined_df
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi or anti join to a materialised key table, using a broadcast join if it fits and ``bloom_join`` otherwise."""
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df), keys_df.columns, how)
    return bloom_join(df, keys_df, keys_df.columns, how)
