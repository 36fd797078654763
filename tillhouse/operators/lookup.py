"""Skew-aware joins between a large DataFrame and a lookup table with few rows per key."""

from __future__ import annotations

import operator
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.operators.key_sieve import KeyBloomFilter
from tillhouse.session import checkpoint

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# A key is hot if it has more rows than this and is among the HOT_KEYS most frequent.
HOT_KEY_ROWS = 100_000
HOT_KEYS = 10_000
# Expected number of sampled rows for a key at the hot threshold. Sampling only affects the
# join strategy used for a key, never the join result.
_HOT_KEY_SAMPLE_HITS = 100
# A stream's keys can't be counted in advance, so every key is salted across this many tasks.
STREAM_SALTS = 16

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8


class Lookup:
    """A lookup table with one or a few rows per value of ``keys``, to join to a larger table.

    The table is measured once and broadcast if it is small. Otherwise both sides are shuffled,
    except for rows with hot keys, whose lookup entries are broadcast to avoid skew.
    A stream is salted instead, with a large lookup table replicated once per salt.
    The table is read more than once, so checkpoint it first if it is expensive to compute.
    """

    def __init__(self, table: DataFrame, *keys: str) -> None:
        self.table = table
        self.keys = list(keys)

    @cached_property
    def size_bytes(self) -> int:
        """The table's in-memory size, estimated from its rows."""
        return self.table.agg(self._total_bytes()).collect()[0][0] or 0

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self.size_bytes == 0

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= BROADCAST_LIMIT_BYTES

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows``, as the left side, to the table: inner, left, semi or anti."""
        if rows.isStreaming and not self.is_small:
            return self._join_salted(rows, how)
        is_hot = None if self.is_small else self._hot_keys_of(rows)
        if is_hot is None:
            return self._join_at_once(rows, how)
        hot_joined = Lookup(self.table.filter(is_hot), *self.keys)._join_at_once(
            rows.filter(is_hot), how
        )
        return hot_joined.unionByName(self._join_at_once(rows.filter(~is_hot), how))

    def _join_at_once(self, rows: DataFrame, how: str) -> DataFrame:
        # Without a hint, Spark would broadcast a large table whose files compress well.
        return rows.join(
            self.table.hint("broadcast" if self.is_small else "merge"), self.keys, how
        )

    def _join_salted(self, rows: DataFrame, how: str) -> DataFrame:
        replicated = self.table.selectExpr(
            "*", f"explode(sequence(0, {STREAM_SALTS - 1})) AS _salt"
        )
        salted = rows.withColumn("_salt", F.spark_partition_id() % STREAM_SALTS)
        return salted.join(replicated.hint("merge"), [*self.keys, "_salt"], how).drop(
            "_salt"
        )

    def _hot_keys_of(self, rows: DataFrame) -> Column | None:
        # Use key hashes: they have a fixed size and need no special handling for null keys.
        key_hash = f"xxhash64({', '.join(self.keys)})"
        sampled = rows.select(*self.keys).sample(
            min(1.0, _HOT_KEY_SAMPLE_HITS / HOT_KEY_ROWS), seed=0
        )
        hot_keys = (
            sampled.groupBy(F.expr(key_hash))
            .count()
            .filter(F.col("count") > _HOT_KEY_SAMPLE_HITS)
        )
        hashes = [
            f"{row[0]}L" for row in hot_keys.orderBy(F.desc("count")).take(HOT_KEYS)
        ]
        return F.expr(f"{key_hash} IN ({', '.join(hashes)})") if hashes else None

    def _total_bytes(self) -> Column:
        columns = self.table.dtypes
        size_exprs = [str(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(columns))]
        for name, data_type in columns:
            if data_type.startswith(("string", "binary", "array", "struct", "map")):
                size_exprs.append(f"zeroifnull(octet_length(string({name})))")
        return F.expr(f"sum({' + '.join(size_exprs)})")


class BloomFilteredLookup(Lookup):
    """A lookup of distinct values of one ``key``, for joins in which few rows match.

    If it is too large to broadcast, only the rows that pass its Bloom filter are shuffled.
    """

    def __init__(self, table: DataFrame, key: str) -> None:
        super().__init__(table.select(key), key)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the lookup (semi join)."""
        return self.join(
            rows if self.is_small else self._sieve.candidates(rows), "semi"
        )

    def without(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the lookup (anti join)."""
        if self.is_small:
            return self.join(rows, "anti")
        return self.join(self._sieve.candidates(rows), "anti").unionByName(
            self._sieve.others(rows)
        )

    @cached_property
    def _sieve(self) -> KeyBloomFilter:
        return KeyBloomFilter(self.table, *self.keys)


class KeySet(Lookup):
    """The values of ``key`` in a batch, used to find matching rows in a large stored table.

    Order ids increase over time, so a batch covers a narrow range, which lets a Parquet scan skip
    files from other periods. One range is computed per digit count, so that a placeholder such
    as 0 doesn't widen the range to the whole table.

    The same pass counts the batch's rows, weighted by the ``weight`` SQL expression.
    """

    def __init__(self, batch: DataFrame, key: str, weight: str = "1") -> None:
        super().__init__(batch.select(key), key)
        self._weighted = batch.selectExpr(key, f"{weight} AS _weight")

    @property
    def rows(self) -> int:
        """The weighted count of batch rows with a non-null key."""
        return sum(
            key_range.rows for key_range in self._spans if key_range.low is not None
        )

    @property
    def null_rows(self) -> int:
        """The weighted count of batch rows with a null key."""
        return sum(key_range.rows for key_range in self._spans if key_range.low is None)

    @cached_property
    def size_bytes(self) -> int:
        return sum(key_range.size for key_range in self._spans)

    def may_hold(self) -> Column:
        """Build a range predicate that covers every key value in the batch."""
        key = F.col(self.keys[0])
        predicates = (
            key.between(key_range.low, key_range.high) for key_range in self._spans
        )
        return reduce(operator.or_, predicates, F.lit(False))

    def pick(self, target: DataFrame) -> DataFrame:
        """Return the rows of ``target`` whose key is in the batch."""
        candidates = target.filter(self.may_hold())
        if self.is_small:
            return self.join(candidates, "semi")
        return BloomFilteredLookup(
            checkpoint(self.table.distinct()), *self.keys
        ).matching(candidates)

    @cached_property
    def _spans(self) -> list[Row]:
        key = self.keys[0]
        bounds = F.min(key).alias("low"), F.max(key).alias("high")
        sizes = self._total_bytes().alias("size"), F.sum("_weight").alias("rows")
        return self._weighted.groupBy(F.length(key)).agg(*bounds, *sizes).collect()
