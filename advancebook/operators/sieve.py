"""A Bloom filter stored as a broadcast table, so rows with no join match can skip a shuffle.

Each key sets one bit in every word of a single block, so a membership test takes one hash-join
probe. See Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters" (2007). Only Spark's
built-in functions are used.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType

from advancebook.sources.scratch import materialize

# Four bytes per key, which gives a false positive rate of about 1 in 50,000.
WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 16
# Caps the broadcast bitset at 128 MiB. The false positive rate rises beyond 33 million keys.
MAX_BLOCKS = 2**21


@dataclass(frozen=True)
class KeySieve:
    """A size-bounded Bloom filter with rare false positives and no false negatives."""

    key_type: DataType
    block_count: int
    blocks: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "KeySieve":
        """Build a filter on column ``key``. ``df`` is read twice, so it should be materialized."""
        block_count = min(df.count() // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        key_hash = xxhash64(key)
        masks = [
            call_function("shiftleft", lit(1).cast("long"), p)
            for p in _bit_positions(key_hash)
        ]
        blocks = df.groupBy(_block_index(key_hash, block_count).alias("block")).agg(
            array(*map(bit_or, masks)).alias("words")
        )
        return cls(df.schema[key].dataType, block_count, materialize(blocks))

    def mark(self, rows: DataFrame, key: str, output: str) -> DataFrame:
        """Add the Boolean column ``output``, false only where ``key`` is definitely absent."""
        key_hash = xxhash64(col(key).try_cast(self.key_type))
        entry = col(output)
        bit_checks = [
            getbit(entry["words"][i], p) == 1
            for i, p in enumerate(_bit_positions(key_hash))
        ]
        entries = broadcast(self.blocks.select(struct("*").alias(output)))
        joined = rows.join(
            entries, _block_index(key_hash, self.block_count) == entry["block"], "left"
        )
        return joined.withColumn(
            output, coalesce(reduce(operator.and_, bit_checks), lit(False))
        )


def _block_index(key_hash: Column, block_count: int) -> Column:
    return pmod(xxhash64(key_hash), lit(block_count))


def _bit_positions(key_hash: Column) -> list[Column]:
    """Return the key's bit position in each word of its block, using six hash bits per word."""
    shifted = (
        shiftright(key_hash, 6 * word_index) for word_index in range(WORDS_PER_BLOCK)
    )
    return [bits.bitwiseAND(63).cast("int") for bits in shifted]
