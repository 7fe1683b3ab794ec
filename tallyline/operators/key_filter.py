"""Bloom filtering of a large table to the rows that may match a batch, before any shuffle."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallyline.functions.values import all_of, quote_name
from tallyline.session import materialize

# A key sets one bit in each 64-bit word of its block. The false positive rate is about 1%.
_WORD_COLUMNS = tuple(f"_word_{index}" for index in range(8))
_KEYS_PER_BLOCK = 48
# Caps the filter at 32 MiB, enough for 25 million keys. More only raise the false positive rate.
_MAX_BLOCKS = 2**19
_BLOCK_COLUMN = "_block"


class KeyFilterResult(NamedTuple):
    """Rows that may match a key (``candidates``) and rows that definitely do not (``others``)."""

    candidates: DataFrame
    others: DataFrame


class KeyBloomFilter:
    """A bounded-size Bloom filter for a set of about ``count`` keys that is too large to broadcast.

    ``types`` maps the key columns to their SQL types, since equal keys only have equal hashes if
    their types match. Null is treated as a regular key value.
    """

    def __init__(self, rows: DataFrame, types: Mapping[str, str], count: int):
        keys = [
            col(quote_name(name)).try_cast(data_type)
            for name, data_type in types.items()
        ]
        self._hash = xxhash64(*keys)
        self._block_count = min(count // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
        key_hash = col("hash")
        one = lit(1).cast("bigint")
        block = self._block_of(key_hash)
        words = [
            bit_or(call_function("shiftleft", one, position)).alias(word)
            for word, position in _bit_positions(key_hash).items()
        ]
        # Repartition first: with map-side aggregation, every task would shuffle a full filter.
        hashes = rows.select(self._hash.alias("hash")).repartition(block)
        self._blocks = materialize(
            hashes.groupBy(block.alias(_BLOCK_COLUMN)).agg(*words)
        )

    def sift(self, rows: DataFrame) -> KeyFilterResult:
        """Split ``rows`` without a shuffle. The candidates still need an exact key comparison."""
        positions = _bit_positions(self._hash).items()
        all_bits_set = all_of(
            bit_get(word, position) == 1 for word, position in positions
        )
        might_contain = (
            self._block_of(self._hash) == col(_BLOCK_COLUMN)
        ) & all_bits_set
        blocks = broadcast(self._blocks)
        return KeyFilterResult(
            *[
                rows.join(blocks, might_contain, how)
                for how in ("left_semi", "left_anti")
            ]
        )

    def _block_of(self, key_hash: Column) -> Column:
        return pmod(xxhash64(key_hash), self._block_count)


def _bit_positions(key_hash: Column) -> dict[str, Column]:
    return {
        word: shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index, word in enumerate(_WORD_COLUMNS)
    }
