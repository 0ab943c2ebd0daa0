"""Filter a large table by a set of keys."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hardwood.operators.skew import lookup_join

# Session config: the maximum number of IDs to inline in an IN filter instead of joining.
MAX_LISTED_KEYS = "spark.hardwood.maxListedKeys"
_DEFAULT_LISTED_KEYS = 2_000

# Session config: the maximum number of join keys to broadcast to avoid shuffling the table.
MAX_BROADCAST_KEYS = "spark.hardwood.maxBroadcastKeys"
_DEFAULT_BROADCAST_KEYS = 250_000


class KeySet:
    """A null-safe membership filter built from the distinct rows of ``keys``.

    A join scans the whole table before discarding any rows. If the first key column has low
    cardinality, as for one day's games or a micro-batch, its values are also pushed down as an
    IN filter so Parquet can skip non-matching row groups. The join supports any number of keys.
    """

    def __init__(self, keys: DataFrame):
        self.columns = keys.columns
        self._keys = keys.distinct()
        hex_keys = _collect_keys_within_limit(keys.select(self.columns[0]).distinct())
        # True only if the set is known to be empty without running another Spark job.
        self.is_empty = hex_keys == []
        self._filter = (
            None if hex_keys is None else _build_in_filter(self.columns[0], hex_keys)
        )
        self._filter_decides = self._filter is not None and len(self.columns) == 1

    def narrow(self, df: DataFrame) -> DataFrame:
        """Pre-filter ``df`` ahead of the caller's own join. Non-matching rows may remain."""
        return df if self._filter is None else df.filter(self._filter)

    def select(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        df = self.narrow(df)
        return df if self._filter_decides else self._join(df, "left_semi")

    def exclude(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        if self._filter_decides:
            return df.filter(~self._filter.eqNullSafe(True))
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return lookup_join(df, self._join_side, self.columns, how)

    @cached_property
    def _join_side(self) -> DataFrame:
        """The keys with a broadcast or sort-merge join hint, chosen by row count.

        Without a hint, Spark detects a small key set only after shuffling the table. It then reads
        the shuffle output in the uneven partitions it was written from, regardless of their size.
        """
        max_keys = self._keys.sparkSession.conf.get(
            MAX_BROADCAST_KEYS, str(_DEFAULT_BROADCAST_KEYS)
        )
        return self._keys.hint(
            "broadcast" if self._keys.count() <= int(max_keys) else "merge"
        )


def _collect_keys_within_limit(ids: DataFrame) -> list[str] | None:
    ((name, dtype),) = ids.dtypes
    if dtype != "string":
        return None
    max_keys = int(
        ids.sparkSession.conf.get(MAX_LISTED_KEYS, str(_DEFAULT_LISTED_KEYS))
    )
    # Hex-encode the IDs so they never need escaping in SQL.
    hex_keys = [row[0] for row in ids.select(F.hex(name)).limit(max_keys + 1).collect()]
    return None if len(hex_keys) > max_keys or None in hex_keys else hex_keys


def _build_in_filter(name: str, hex_keys: list[str]) -> Column:
    literals = ", ".join(f"string(X'{hex_key}')" for hex_key in hex_keys)
    return expr(f"`{name}` IN ({literals})" if hex_keys else "false")
