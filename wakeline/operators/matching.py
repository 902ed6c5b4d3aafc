"""Select a small subset of a large table by key without shuffling the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.sources.scratch import materialize

# Maximum number of 64-bit words (one per row) in the Bloom filter, regardless of the key count.
_SIEVE_WORDS = 1 << 19


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join ``df`` on all columns of ``keys``, which is read twice and so should be materialized.

    When the keys are too large to broadcast, a plain join shuffles and sorts every row. This prefilters ``df``
    with a broadcast single-hash Bloom filter, so only candidate rows reach the exact join.
    """
    key_exprs = ", ".join(
        f"cast({name} AS {df.schema[name].dataType.simpleString()})"
        for name in keys.columns
    )
    word_index = f"shiftright(xxhash64({key_exprs}), 6) & {_SIEVE_WORDS - 1}"
    bit_mask = f"shiftleft(1L, int(xxhash64({key_exprs}) & 63))"
    bloom_filter = materialize(
        keys.groupBy(F.expr(word_index).alias("_word")).agg(
            F.expr(f"bit_or({bit_mask}) AS _bits")
        ),
        "sieve",
    )
    candidates = df.join(
        F.broadcast(bloom_filter),
        F.expr(f"({word_index}) = _word AND (_bits & {bit_mask}) != 0"),
        "semi",
    )
    return candidates.join(keys, keys.columns, "semi")
