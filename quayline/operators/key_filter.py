"""A blocked Bloom filter stored as a table, so it does not have to fit on a single machine.

Each key hashes to one block of four 64-bit words and sets two bits in each word. At 16 keys per
block, this uses under 3 bytes per key with a false positive rate of about 1 in 700.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.columns import any_of, named, zero_if_null

KEYS_PER_BLOCK = 16

_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter with one row per non-empty block: ``block``, ``block_count`` and the words."""

    blocks: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "KeyFilter":
        """Build a Bloom filter from a key column."""
        block_count = df.count() // KEYS_PER_BLOCK + 1
        word_aggregates = (
            F.bit_or(mask).alias(word) for word, mask in _bit_masks(named(key)).items()
        )
        blocks_df = df.groupBy(_block(named(key), block_count)).agg(*word_aggregates)
        return cls(
            blocks_df.withColumn("block_count", F.lit(block_count).cast("bigint"))
        )

    def absent(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is definitely not in the filter.

        False positives cause a few absent keys to be missed. The key must have the same data
        type as when the filter was built.
        """
        first_block = self.blocks.select("block_count").first()
        if first_block is None:
            return df
        has_unset_bit = any_of(
            zero_if_null(word).bitwiseAND(mask) != mask
            for word, mask in _bit_masks(named(key)).items()
        )
        return (
            df.select("*", _block(named(key), first_block.block_count))
            .join(self.blocks, "block", "left")
            .filter(has_unset_bit)
            .select(*map(named, df.columns))
        )


def _block(key: Column, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(block_count)).alias("block")


def _bit_masks(key: Column) -> dict[str, Column]:
    digest = F.xxhash64(F.lit("bits"), key)

    def build_mask(hash_index: int) -> Column:
        position = F.shiftright(digest, 6 * hash_index).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)

    return {
        word: build_mask(2 * i).bitwiseOR(build_mask(2 * i + 1))
        for i, word in enumerate(_WORD_COLUMNS)
    }
