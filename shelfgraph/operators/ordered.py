"""Row numbers and running aggregates for groups that are too large for one task.

A window function sorts each group in a single task. This module first splits each group into blocks
of consecutive rows. Windows run within each block, and the carry-over from preceding blocks comes
from a window over one summary row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfgraph.functions.values import null_to_zero
from shelfgraph.operators.skew import HotKeys
from shelfgraph.workspace import materialize

# A block of `OrderedGroups.by_number` spans 2 ** BLOCK_BITS consecutive integers.
BLOCK_BITS = 16

_BLOCK = "_block"
_CARRY = "_carry"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results over two row ranges can be combined."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> RunningAggregate:
    """Return a running sum, which is 0 if there are no values."""
    return RunningAggregate(
        value, F.sum, lambda a, b: null_to_zero(a) + null_to_zero(b)
    )


def count() -> RunningAggregate:
    """Return a running row count."""
    return total(F.lit(1))


def running_max(value: Column | str) -> RunningAggregate:
    """Return a running maximum, which is null if there are no non-null values."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Return a running minimum, which is null if there are no non-null values."""
    return RunningAggregate(value, F.min, F.least)


def assign_range_partitions(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition the rows and use the partition id as the block id.

    Materialize the result, because Spark resamples the range boundaries for each job.
    """
    return rows.repartitionByRange(*order).withColumn(_BLOCK, F.spark_partition_id())


@dataclass(frozen=True)
class OrderedGroups:
    """Rows that are grouped by non-null ``keys`` and ordered, without ties, by ``order``."""

    blocked: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    # The keys of all groups that may span multiple blocks. Set only when known to be few.
    split_groups: DataFrame | None = None

    @classmethod
    def by_number(
        cls, rows: DataFrame, keys: Sequence[str], order_col: str
    ) -> OrderedGroups:
        """Order by a fairly dense integer, such as an offset, whose high bits form the block id."""
        return cls(
            rows.withColumn(_BLOCK, F.shiftright(order_col, BLOCK_BITS)),
            (*keys,),
            (order_col,),
        )

    @classmethod
    def by_range(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Order by any columns, range-partitioning the rows into blocks of roughly equal size."""
        return cls.from_blocks(
            materialize(assign_range_partitions(rows, [*keys, *order])), keys, order
        )

    @classmethod
    def mostly_small(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str], hot: HotKeys
    ) -> OrderedGroups:
        """Order by any columns, using plain windows unless there are ``hot`` keys."""
        return (
            cls.by_range(rows, keys, order) if hot else cls(rows, (*keys,), (*order,))
        )

    @classmethod
    def from_blocks(
        cls, blocked: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Build from any subset of the materialized output of `assign_range_partitions`.

        Only the first and last groups of a block can extend into another block. That is at most
        two per shuffle partition, few enough to broadcast.
        """
        if not keys:
            return cls(blocked, (), (*order,))
        group_key = F.struct(*keys)
        boundary_groups = blocked.groupBy(_BLOCK).agg(
            F.array(F.min(group_key), F.max(group_key)).alias("groups")
        )
        return cls(
            blocked, (*keys,), (*order,), boundary_groups.select(F.inline("groups"))
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far, excluding the internal block id."""
        return self.blocked.drop(_BLOCK)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply ``func`` to filter rows or add columns, without reassigning blocks."""
        return replace(self, blocked=func(self.blocked))

    def pinned(self) -> OrderedGroups:
        """Materialize the rows if split into blocks, as each further aggregate reads them twice."""
        return self.transform(materialize) if _BLOCK in self.blocked.columns else self

    def before(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add a column for each aggregate, computed over the preceding rows in the group."""
        return self._accumulate(aggregates, F.asc)

    def after(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add a column for each aggregate, computed over the following rows in the group."""
        return self._accumulate(aggregates, F.desc)

    def numbered(self, name: str, start: int = 1) -> OrderedGroups:
        """Add a row number within each group, counting from ``start``."""
        counted = self.before(**{name: count()})
        return counted.transform(
            lambda rows: rows.withColumn(name, F.col(name) + start)
        )

    def _accumulate(
        self,
        aggregates: dict[str, RunningAggregate],
        direction: Callable[[str], Column],
    ) -> OrderedGroups:
        has_blocks = _BLOCK in self.blocked.columns
        partition_cols = [*self.keys, _BLOCK] if has_blocks else list(self.keys)
        window = _preceding_rows_window(partition_cols, map(direction, self.order))
        rows = self.blocked.withColumns(
            {
                name: agg.aggregate(agg.value).over(window)
                for name, agg in aggregates.items()
            }
        )
        if has_blocks:
            rows = rows.join(
                self._carries(aggregates, direction), partition_cols, "left"
            )
        combined = {
            name: agg.combine(
                F.col(_CARRY)[name] if has_blocks else F.lit(None), F.col(name)
            )
            for name, agg in aggregates.items()
        }
        return replace(self, blocked=rows.withColumns(combined).drop(_CARRY))

    def _carries(
        self,
        aggregates: dict[str, RunningAggregate],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        """Aggregate the preceding blocks for each block of a group that spans several."""
        split_rows = self.blocked
        if self.split_groups is not None:
            split_rows = split_rows.join(
                F.broadcast(self.split_groups), list(self.keys), "left_semi"
            )
        summaries = split_rows.groupBy(*self.keys, _BLOCK).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        window = _preceding_rows_window(self.keys, [direction(_BLOCK)])
        carry = F.struct(
            *(
                agg.aggregate(name).over(window).alias(name)
                for name, agg in aggregates.items()
            )
        )
        return summaries.select(*self.keys, _BLOCK, carry.alias(_CARRY))


def _preceding_rows_window(keys: Iterable[str], order: Iterable[Column]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def top_n_per_group(
    rows: DataFrame, key: str, order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in ``place``.

    Spark applies a limit on ``row_number`` inside each task before the shuffle, so even the
    largest group shuffles only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= limit)
