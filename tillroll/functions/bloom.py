"""A Bloom filter stored as a table of 64-bit words, for testing rows against many keys without shuffling the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, shiftrightunsigned

# Caps the broadcast at about 100 MB. Beyond this, more keys only raise the false positive rate.
MAX_WORDS = 2_000_000

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def flag_candidates(
    rows: DataFrame, digest: Column, members: DataFrame, size: int
) -> DataFrame:
    """Add ``is_candidate``, which is true where ``digest`` is in ``members`` and for occasional false positives.

    ``members`` has a single column of about ``size`` 64-bit hashes. Each hash sets a few bits in one word.
    """
    num_words = min(size // _KEYS_PER_WORD + 1, MAX_WORDS)
    word_index = (shiftrightunsigned("_digest", 6 * _BITS_PER_KEY) % num_words).alias(
        "_word"
    )
    bit_positions = [
        f"int(shiftright(_digest, {6 * index}) & 63)" for index in range(_BITS_PER_KEY)
    ]
    bitmask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_df = (
        members.toDF("_digest").groupBy(word_index).agg(bit_or(bitmask).alias("_bits"))
    )
    return (
        rows.withColumn("_digest", digest)
        .select("*", word_index)
        .join(broadcast(bloom_df), "_word", "left")
        .select(
            *rows.columns,
            col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask).alias("is_candidate"),
        )
    )
