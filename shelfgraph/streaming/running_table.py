"""A keyed aggregate table that a stream updates incrementally."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from shelfgraph.sinks.change_log import ChangeLog
from shelfgraph.streaming.job import Batch


class IncrementalAggregateTable:
    """A merge-on-read table: batches append changes exactly once, and reads aggregate them by key.

    ``merge`` must be a commutative and associative aggregate, such as sum or max. The cost of an
    update is therefore proportional to the batch size, and it never reads the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_cols: Sequence[str],
        schema: str,
        merge: Callable[[str], Column],
    ):
        self.log = ChangeLog(spark, path, schema)
        self.keys = list(key_cols)
        self.values = [name for name in self.log.schema.names if name not in key_cols]
        self._merge = merge

    def upsert(self, batch: Batch, changes: DataFrame) -> None:
        """Merge ``changes`` into the table by key, unless this batch was already applied."""
        self.log.write(changes, batch.part)
        self.log.tidy(self._merged)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._merged(self.log.read())

    def lookup(self, lookup_keys: DataFrame, since_nanos: int) -> DataFrame:
        """Return the current rows for ``lookup_keys``, which has one row per key.

        Writes before ``since_nanos`` (epoch nanoseconds) are skipped, so the requested keys must
        not have been written before then.
        """
        changes = self.log.read(
            [write_id for write_id in self.log.writes() if write_id >= since_nanos]
        )
        return self._merged(changes.join(lookup_keys, self.keys, "left_semi"))

    def _merged(self, changes: DataFrame) -> DataFrame:
        agg_exprs = (self._merge(name).alias(name) for name in self.values)
        return changes.groupBy(*self.keys).agg(*agg_exprs)
