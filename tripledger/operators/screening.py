"""Use a Bloom filter to drop non-matching rows before they are shuffled for a join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.operators.locating import plan_broadcast_chunks, union_sequentially

# One byte per key gives a false positive rate of about 1 in 30.
KEYS_PER_WORD = 8
BITS_PER_KEY = 4
# Each row of the filter holds a block of 2 ** BLOCK_BITS words.
BLOCK_BITS = 3


def bloom_prefilter(
    rows: DataFrame,
    keys: DataFrame,
    key_cols: Sequence[str],
    or_else: Column | bool = False,
) -> DataFrame:
    """Keep rows whose key is in `keys` or that satisfy `or_else`, plus some false positives.

    Uses a blocked Bloom filter, stored as a table of 64-bit words and broadcast in bounded chunks.
    An exact join must follow. `keys` is read several times, so it should be materialized.
    """
    block_count = keys.count() // (KEYS_PER_WORD << BLOCK_BITS) + 1
    chunk_filters = plan_broadcast_chunks(
        rows.sparkSession, block_count, F.col("_block_no")
    )
    if not chunk_filters:
        return rows

    # From low bits to high, the key hash selects the bit positions, the word and the block.
    def with_hash_and_block(df: DataFrame) -> DataFrame:
        block_no = (
            F.shiftrightunsigned("_hash", 6 * BITS_PER_KEY + BLOCK_BITS) % block_count
        )
        return df.withColumn("_hash", F.xxhash64(*key_cols)).withColumn(
            "_block_no", block_no
        )

    bit_exprs = (
        f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
        for n in range(BITS_PER_KEY)
    )
    bitmask = F.expr(" | ".join(bit_exprs))
    word_no = (
        F.shiftright("_hash", 6 * BITS_PER_KEY)
        .bitwiseAND(2**BLOCK_BITS - 1)
        .cast("int")
    )
    words = F.array(
        *(F.bit_or(F.when(word_no == n, bitmask)) for n in range(2**BLOCK_BITS))
    )
    blocks = with_hash_and_block(keys).groupBy("_block_no").agg(words.alias("_words"))
    is_candidate = (
        F.get("_words", word_no).bitwiseAND(bitmask).eqNullSafe(bitmask) | or_else
    )
    probed = (
        with_hash_and_block(rows)
        .filter(in_chunk)
        .join(F.broadcast(blocks.filter(in_chunk)), "_block_no", "left")
        for in_chunk in chunk_filters
    )
    return union_sequentially(
        [
            chunk.filter(is_candidate).drop("_hash", "_block_no", "_words")
            for chunk in probed
        ]
    )
