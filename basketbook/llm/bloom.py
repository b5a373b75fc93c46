"""A fixed-size Bloom filter for pruning non-matching rows before a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketbook.functions.columns import coalesce_false, unique_column_name

# Maximum number of 64-bit words in the filter table, regardless of the number of keys.
_FILTER_WORDS = 1 << 19


def add_bloom_flag(
    df: DataFrame, keys_df: DataFrame, key_col: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is false only if the row's key is definitely not in `keys_df`."""
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    word_index, mask = _word_index_and_mask(F.xxhash64(key_col))
    bloom_df = keys_df.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    return (
        df.join(F.broadcast(bloom_df), word_index == F.col(word_col), "left")
        .withColumn(flag_col, coalesce_false(F.col(bits_col).bitwiseAND(mask) == mask))
        .drop(word_col, bits_col)
    )


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key_col: str) -> DataFrame:
    """Return all rows whose key is in `keys_df`, plus possible false positives."""
    flag_col = unique_column_name(df, "possible")
    return (
        add_bloom_flag(df, keys_df, key_col, flag_col)
        .filter(F.col(flag_col))
        .drop(flag_col)
    )


def _word_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
    one = F.lit(1).cast("long")
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", one, F.shiftrightunsigned(key_hash, shift).cast("int") % 64
        )
        for shift in (52, 58)
    )
    return F.pmod(key_hash, _FILTER_WORDS), first_bit.bitwiseOR(second_bit)
