"""Bloom filtering that lets rows unaffected by a join or deduplication skip the shuffle."""

from __future__ import annotations

from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import checkpoint, small_splits

MAX_WORDS = 1 << 20
_KEYS_PER_WORD = 6


class KeyBloomFilter:
    """A Bloom filter over the values of ``key``, stored as a broadcast table of 64-bit words.

    It splits rows into :meth:`candidates` and :meth:`others`, keeping all rows of a key on the
    same side. Its size is capped: extra keys only add false positives, which callers resolve with
    an exact check. ``keys`` is read twice.
    """

    def __init__(self, keys: DataFrame, key: str) -> None:
        self.keys = keys
        # Cast before hashing, because equal numbers of different types hash differently.
        hash_expr = f"xxhash64(try_cast({key} AS {dict(keys.dtypes)[key]}))"
        num_words = min(MAX_WORDS, 1 + keys.count() // _KEYS_PER_WORD)
        bit_exprs = (
            f"shiftleft(1L, int(shiftright({hash_expr}, {offset}) & 63))"
            for offset in (0, 6, 12)
        )
        self._word = F.expr(f"pmod(shiftright({hash_expr}, 18), {num_words})")
        self._mask = F.expr(" | ".join(bit_exprs))
        bitmap = keys.groupBy(self._word.alias("_word")).agg(
            F.bit_or(self._mask).alias("_bits")
        )
        self._words = checkpoint(bitmap)

    @classmethod
    def of_repeats(cls, key: str, *tables: DataFrame) -> Self:
        """Build a filter of the keys duplicated within or across tables. Only keys are shuffled.

        The filter's ``keys`` includes each key's row ``count`` over all the tables.
        """
        keys = reduce(DataFrame.union, (table.select(key) for table in tables))
        with small_splits(keys.sparkSession):
            duplicate_keys = checkpoint(keys.groupBy(key).count().filter("count > 1"))
        return cls(duplicate_keys, key)

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return every row that has one of the keys, plus any false positives."""
        return self._sifted(rows, True)

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the non-candidate rows, which are guaranteed to have none of the keys."""
        return self._sifted(rows, False)

    def _sifted(self, rows: DataFrame, keep_candidates: bool) -> DataFrame:
        joined = rows.join(
            F.broadcast(self._words), self._word == F.col("_word"), "left"
        )
        is_candidate = F.zeroifnull("_bits").bitwiseAND(self._mask) == self._mask
        return joined.filter(is_candidate == keep_candidates).drop("_word", "_bits")
