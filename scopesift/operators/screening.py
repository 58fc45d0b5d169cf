"""Bloom filter joins that avoid shuffling wide rows whose join key can't match.

The keys are hashed into a fixed-size bitmap (a blocked Bloom filter), which is broadcast regardless of the
number of keys. The filter has no false negatives but some false positives, so an exact join must follow.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scopesift.operators.relational import fits_broadcast

# Config key for the number of 64-bit words in the bitmap. At 8 keys per word, the false positive rate is 3%.
BITMAP_WORDS = "spark.scopesift.bitmapWords"
_DEFAULT_WORDS = 1 << 19
_BITS_PER_KEY = 4


def _probe_bloom_filter(
    rows: DataFrame,
    keys: DataFrame,
    key: Sequence[str],
    how: str,
    extra_condition: Column | bool = True,
) -> DataFrame:
    key_hash = F.xxhash64(
        *(F.col(name).cast(keys.schema[name].dataType) for name in key)
    )
    bit_positions = [
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    bit_masks = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
    key_mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    n_words = int(rows.sparkSession.conf.get(BITMAP_WORDS, str(_DEFAULT_WORDS)))
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(n_words))
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    might_contain = (bitmap["_word"] == word_index) & (
        bitmap["_bits"].bitwiseAND(key_mask) == key_mask
    )
    return rows.join(F.broadcast(bitmap), might_contain & extra_condition, how)


def bloom_semi_join(rows: DataFrame, keys: DataFrame, *key: str) -> DataFrame:
    """Return the rows whose key may be in ``keys``, without shuffling ``rows``."""
    return _probe_bloom_filter(rows, keys, key, "left_semi")


def bloom_anti_join(rows: DataFrame, keys: DataFrame, *key: str) -> DataFrame:
    """Return the rows that ``bloom_semi_join`` excludes. Rows with equal keys are kept or dropped together."""
    return _probe_bloom_filter(rows, keys, key, "left_anti")


def _matched(rows: DataFrame, keys: DataFrame, join_hint: str, how: str) -> DataFrame:
    renamed_keys = keys.toDF(*(f"_key{n}" for n in range(len(keys.columns))))
    conditions = (
        F.col(left).eqNullSafe(F.col(right))
        for left, right in zip(keys.columns, renamed_keys.columns)
    )
    return rows.join(
        renamed_keys.hint(join_hint), reduce(operator.and_, conditions), how
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with a null-safe match on all columns of ``keys``. Reads ``keys`` more than once."""
    if fits_broadcast(keys):
        return _matched(rows, keys, "broadcast", "left_semi")
    return _matched(
        bloom_semi_join(rows, keys, *keys.columns), keys, "merge", "left_semi"
    )


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that ``semi_join`` excludes. Most of them avoid a shuffle even when ``keys`` is large."""
    if fits_broadcast(keys):
        return _matched(rows, keys, "broadcast", "left_anti")
    false_positives = _matched(
        bloom_semi_join(rows, keys, *keys.columns), keys, "merge", "left_anti"
    )
    return false_positives.union(
        _probe_bloom_filter(rows, keys, keys.columns, "left_anti")
    )


def attach(
    rows: DataFrame, extras: DataFrame, key: str, keys: DataFrame | None = None
) -> DataFrame:
    """Left-join ``extras`` that match a minority of ``rows``, shuffling only the candidate matches.

    Both inputs are read twice. If ``extras`` is expensive, pass a cheaper table with all its join keys as ``keys``.
    """
    keys = extras if keys is None else keys
    has_key = F.col(key).isNotNull()
    joined = bloom_semi_join(rows.filter(has_key), keys, key).join(
        extras.hint("merge"), key, "left"
    )
    unmatched = _probe_bloom_filter(rows, keys, [key], "left_anti", has_key)
    return joined.unionByName(unmatched, allowMissingColumns=True)
