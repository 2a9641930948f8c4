"""Tables partitioned by a shard key, so that a small batch reads and rewrites only the affected partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangeledger.functions.times import day_of
from rangeledger.operators.lookups import lookup_join
from rangeledger.sources.store import Append, Replace
from rangeledger.sources.tables import SHARD_COLUMN, Tables

SERIALS_PER_SHARD = 1 << 22

_ID_SHARDS = 4096
_IDS_PER_STRIPE = {"return_id": 1 << 8, "card_id": 1 << 14}
_HASH_SHARDS = 32
_SHARD_COUNT_THRESHOLD = 4


def id_shard(column: str) -> Column:
    """Map an id to one of 4,096 shards, in stripes of consecutive ids so that recent ids span only a few shards."""
    return F.expr(f"pmod({column} div {_IDS_PER_STRIPE[column]}, {_ID_SHARDS})")


def serial_shard() -> Column:
    """Return the shard expression for the ``serial`` column."""
    return F.expr(f"serial div {SERIALS_PER_SHARD}")


def rebalance_by_shard(rows: DataFrame) -> DataFrame:
    """Repartition by ``shard`` to limit the file count while still splitting skewed shards across tasks.

    The rebalance hint requires adaptive query execution, which Spark disables in stateful streaming micro-batches.
    """
    if rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return rows.hint("rebalance", SHARD_COLUMN)
    scalar_columns = [name for name, data_type in rows.dtypes if "<" not in data_type]
    return rows.repartitionByRange(SHARD_COLUMN, F.xxhash64(*scalar_columns))


class Shards:
    """Reads and writes the shards that a set of rows maps to. A table is sharded the first time it is modified.

    Files are sorted by ``order`` to enable data skipping on those columns. Set ``together`` to skip the shuffle
    on write when each shard's rows are already colocated in a few tasks.
    """

    def __init__(
        self,
        store: Tables,
        shard: Column,
        rows: DataFrame,
        order: Sequence[str] = (),
        together: bool = False,
    ):
        self._store = store
        self._shard = shard
        self._rows = rows
        self._order = order
        self._together = together
        self._touched: list | None = None

    @classmethod
    def by_id(
        cls, store: Tables, column: str, rows: DataFrame, together: bool = False
    ) -> Shards:
        """Shard by an id column using :func:`id_shard`."""
        return cls(store, id_shard(column), rows, together=together)

    @classmethod
    def by_serial(
        cls, store: Tables, rows: DataFrame, together: bool = False
    ) -> Shards:
        """Shard by serial range, giving 2,385 shards of about four million serials each."""
        return cls(store, serial_shard(), rows, ["serial"], together)

    @classmethod
    def by_hash(cls, store: Tables, column: str, rows: DataFrame) -> Shards:
        """Hash a column into 32 shards. Suitable for a small number of unordered keys."""
        return cls(store, F.expr(f"pmod(hash({column}), {_HASH_SHARDS})"), rows)

    @classmethod
    def by_day(cls, store: Tables, column: str, rows: DataFrame) -> Shards:
        """Shard by the date of a timestamp column."""
        return cls(store, day_of(column), rows)

    @property
    def touched(self) -> list:
        """The distinct shard values of the rows, collected lazily when a sharded table first needs them."""
        if self._touched is None:
            self._touched = [
                row[0] for row in self._rows.select(self._shard).distinct().collect()
            ]
        return self._touched

    def search(self, name: str) -> DataFrame:
        """Read a table's affected shards for a lookup. The table may come from an upstream store."""
        return self._store.shards(name, self.touched)

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table's affected shards, or the full table if this store has not sharded it yet.

        If the table does not exist, return an empty DataFrame with the schema of ``like``.
        """
        if like is not None and name not in self._store:
            return like.limit(0)
        return self.search(name) if self._is_sharded(name) else self._store[name]

    def replace(self, name: str, rows: DataFrame) -> Replace:
        """Build a write that replaces the data returned by :meth:`read` with ``rows``."""
        if not self._is_sharded(name):
            return self.replace_all(rows)
        affected_shards = self.touched
        return Replace(self._with_shard(rows), [SHARD_COLUMN], only=affected_shards)

    def replace_all(self, rows: DataFrame, buckets: int | None = None) -> Replace:
        """Build a write that replaces an entire table with ``rows``, regardless of its existing shards."""
        return Replace(
            self._with_shard(rows, whole_table=True), [SHARD_COLUMN], buckets=buckets
        )

    def upsert(self, name: str, rows: DataFrame, keys: DataFrame) -> Replace:
        """Build a write that deletes the stored rows matching ``keys`` on all its columns and inserts ``rows``."""
        unchanged_df = lookup_join(
            self.read(name, like=rows), keys, keys.columns, "left_anti"
        )
        return self.replace(name, rows.unionByName(unchanged_df))

    def append(self, rows: DataFrame) -> Append:
        """Build a write that appends ``rows`` to a sharded table."""
        return Append(self._with_shard(rows), [SHARD_COLUMN])

    def extend(self, name: str, rows: DataFrame) -> Append:
        """Build a write that appends ``rows`` in the table's current layout, sharded or not."""
        return self.append(rows) if self._is_sharded(name) else Append(rows)

    def _is_sharded(self, name: str) -> bool:
        return self._store.partition_columns(name) == [SHARD_COLUMN]

    def _with_shard(self, rows: DataFrame, whole_table: bool = False) -> DataFrame:
        rows = rows.withColumn(SHARD_COLUMN, self._shard)
        if not self._together and (
            whole_table
            or self._touched is None
            or len(self._touched) > _SHARD_COUNT_THRESHOLD
        ):
            rows = rebalance_by_shard(rows)
        return (
            rows.sortWithinPartitions(SHARD_COLUMN, *self._order)
            if self._order
            else rows
        )
