"""Upsert batches of new, duplicate, corrected and late-arriving rows, keeping one row per key.

The maximum row per key is kept, compared column by column with nulls lowest, so the first non-key
column is usually a timestamp. A maximum is unaffected by ordering and duplicates, which makes
every merge idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, struct

from classmill.operators.joins import Lookup
from classmill.sources.store import Store

# Compact pending batches once they reach this count or exceed this fraction of the table's rows.
MOST_PENDING_DELIVERIES = 32
MAX_PENDING_FRACTION = 0.1


def max_row_per_key(rows: DataFrame, key: str) -> DataFrame:
    """Return the maximum row per key. Map-side aggregation avoids skew from hot keys."""
    max_row = F.max(struct(*(name for name in rows.columns if name != key)))
    return rows.groupBy(key).agg(max_row.alias("greatest")).select(key, "greatest.*")


class KeyedTable:
    """A merge-on-read table made up of the base table ``name`` and its uncompacted batches.

    Small batches are written separately, so their cost does not grow with the base table. An
    interrupted merge leaves the previous state readable. Keys must not be null.
    """

    def __init__(self, store: Store, name: str, key: str):
        self._store = store
        self._name = name
        self._key = key

    def merge(self, rows: DataFrame) -> None:
        """Upsert rows: insert new keys and update existing keys if the incoming row is greater."""
        store = self._store
        batch_df = max_row_per_key(rows, self._key)
        metrics = {"rows": count("*")}
        if not store.has(self._name):
            store.write(self._name, batch_df, measure=metrics)
            return
        store.write(self._pending, batch_df, measure=metrics)
        pending_counts = [
            version.notes["figures"]["rows"]
            for version in store.versions(self._pending)
        ]
        exceeds_row_limit = (
            sum(pending_counts)
            > MAX_PENDING_FRACTION * store.figures(self._name)["rows"]
        )
        if exceeds_row_limit or len(pending_counts) >= MOST_PENDING_DELIVERIES:
            store.write(self._name, self.read(), measure=metrics)

    def read(self) -> DataFrame:
        """Return the current row for each key. Only keys in pending batches are re-aggregated."""
        base_df = self._store.read(self._name)
        if not self._store.has(self._pending):
            return base_df
        pending_df = self._store.read_all(self._pending)
        pending_keys_df = pending_df.select(
            self._key, lit(True).alias("_is_pending")
        ).distinct()
        flagged_df = Lookup(pending_keys_df, [self._key]).join(base_df)
        unmatched_df = flagged_df.filter(isnull("_is_pending")).drop("_is_pending")
        matched_df = flagged_df.filter("_is_pending").drop("_is_pending")
        return unmatched_df.union(
            max_row_per_key(matched_df.union(pending_df), self._key)
        )

    @property
    def _pending(self) -> str:
        """The pending table's name, scoped by base version so a new version has no batches."""
        return f"{self._name}_deliveries/{self._store.current(self._name).name}"
