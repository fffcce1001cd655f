"""Bloom filter prefiltering, to avoid shuffling a whole corpus for a selective join.

A key set too large to broadcast still fits in a Bloom filter, at two bytes per key. The filter size is
capped, so very large key sets only raise the false positive rate. There are no false negatives.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    conv,
    explode,
    getbit,
    least,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from tallyhouse.frames import fits_broadcast
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize

# Spark bitmaps have a fixed number of bits. Capping the bitmap count keeps the broadcast within 64 MB.
_BITMAP_BITS, _MAX_BITMAPS = 32_768, 16_384
_BITS_PER_KEY = 16


def split_by_keys(
    rows: DataFrame, keys: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches, without shuffling either part."""
    n_bitmaps = min(
        max(math.ceil(keys.count() * _BITS_PER_KEY / _BITMAP_BITS), 1), _MAX_BITMAPS
    )
    bitmap_index = pmod(xxhash64(on), lit(n_bitmaps)).alias("_bitmap_number")
    bit_positions = [
        pmod(xxhash64(on, lit(salt)), lit(_BITMAP_BITS)) for salt in range(2)
    ]
    key_bits = keys.select(bitmap_index, explode(array(*bit_positions)).alias("bit"))
    bitmaps = materialize(
        key_bits.groupBy("_bitmap_number").agg(
            bitmap_construct_agg("bit").alias("_bitmap")
        )
    )

    with_bitmaps = rows.select("*", bitmap_index).join(
        broadcast(bitmaps), "_bitmap_number", "left"
    )
    may_match = coalesce(least(*map(_is_bit_set, bit_positions)), lit(False))
    return with_bitmaps.where(may_match).select(*rows.columns), with_bitmaps.where(
        ~may_match
    ).select(*rows.columns)


def prefiltered_inner_join(rows: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Inner join to a materialized table with few keys, dropping most unmatched rows before the shuffle."""
    return lookup(
        materialize(split_by_keys(rows, lookup_df, on)[0]), lookup_df, on, "inner"
    )


def prefiltered_left_join(
    rows: DataFrame, lookup_df: DataFrame, on: str, keys_like: DataFrame
) -> DataFrame:
    """Left join to a materialized table, skipping the shuffle for most unmatched rows."""
    if fits_broadcast(lookup_df):
        return lookup(rows, lookup_df, on)
    candidates, unmatched = split_by_keys(rows, lookup_df, on)
    return lookup(candidates, lookup_df, on, keys_like=keys_like).unionByName(
        unmatched, allowMissingColumns=True
    )


def _is_bit_set(bit: Column) -> Column:
    byte = substring("_bitmap", shiftright(bit, 3).cast("int") + 1, 1)
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
