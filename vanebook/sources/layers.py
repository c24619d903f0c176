"""Keyed merge-on-read tables for frequent small upserts, whose cost scales with the change rather than the table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from vanebook.operators.joins import MAX_BROADCAST_KEYS, prefilter_by_keys
from vanebook.operators.latest import latest_per_key
from vanebook.sources.store import StoredTable

MAX_LAYERS = 12

_LAYER = "layer"


@dataclass(frozen=True)
class LayeredTable:
    """A table that appends changes to ``stored`` as layers and merges them on read.

    ``resolve(rows, keys)`` merges the versions of each key into its current state. It must be associative and
    commutative, because layers are compacted a few at a time when there are too many.
    """

    stored: StoredTable
    keys: Sequence[str]
    resolve: Callable[[DataFrame, Sequence[str]], DataFrame]

    def add(self, changes: DataFrame, batch: int | None = None) -> None:
        """Append ``changes`` as a new layer and compact if needed. A row's key must determine its partition."""
        self.stored.append(
            self._resolved(changes.select(self.stored.read([]).columns)), batch
        )
        self.stored.compact(self._resolved, MAX_LAYERS)

    def read(self) -> DataFrame:
        """Return the merged rows. If the changed keys are few enough to broadcast, unchanged rows avoid a shuffle."""
        base, changes = self.stored.read_layers()
        n_changes = changes.count()
        if not n_changes:
            return base
        if n_changes > MAX_BROADCAST_KEYS:
            return self._resolved(base.union(changes))
        changed_keys = broadcast(changes.select(*self.keys))
        join_keys = list(self.keys)
        merged = self._resolved(
            changes.unionByName(base.join(changed_keys, join_keys, "left_semi"))
        )
        return merged.unionByName(base.join(changed_keys, join_keys, "left_anti"))

    def read_keys(
        self, lookup_keys: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the merged rows that match ``lookup_keys`` on the key, or on other immutable ``columns``."""
        columns = list(columns or self.keys)
        return self._resolved(
            prefilter_by_keys(self.stored.read(), lookup_keys, columns).join(
                lookup_keys, columns, "left_semi"
            )
        )

    def _resolved(self, rows: DataFrame) -> DataFrame:
        return self.resolve(rows, self.keys).select(rows.columns)


def append_revisions(table: StoredTable, key: str, rows: DataFrame) -> None:
    """Upsert ``rows``, one per key, into a plain table as a layer that takes precedence over all earlier ones."""
    if not rows.isEmpty():
        table.append(rows.withColumn(_LAYER, lit(table.version())))
        table.compact(partial(latest_per_key, keys=[key], order=[_LAYER]), MAX_LAYERS)


def read_revised(table: StoredTable, key: str) -> DataFrame:
    """Read a table, applying any revisions written by :func:`append_revisions`."""
    df = table.read()
    if _LAYER not in df.columns:
        return df
    return (
        LayeredTable(table, [key], partial(latest_per_key, order=[_LAYER]))
        .read()
        .drop(_LAYER)
    )
