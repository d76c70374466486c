"""Joins in which one key, such as a hub vertex, may hold a large share of all rows.

The rows of a hot key are spread over *lanes*, and the other side's rows for that key are copied
into each lane. A key gets lanes in proportion to its rows, so the copies never amount to more than
a small fraction of the rows that the join pairs up.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph.session import shuffle_partitions

# A key with more rows than this is hot.
HOT_ROWS = 200_000

# A key on that threshold gets this many lanes.
MIN_LANES = 8

# Keys beyond the hottest ones are joined in the ordinary way, and each has under 0.1% of the rows.
MAX_HOT_KEYS = 1_000

# The rows that a key on the threshold is expected to have in the sample that finds the hot keys.
_SAMPLED_ROWS = 1_000

_LANE = "_lane"


def _key_hash_sql(columns: Sequence[str]) -> str:
    """SQL for a hash of a key. It goes by the text, so an int and a bigint side agree on it."""
    return f"xxhash64({', '.join(f'string(`{name}`)' for name in columns)})"


@dataclass(frozen=True)
class HotKeys:
    """The lanes of the hottest keys, by the hash of the first ``width`` columns of a join.

    They only steer which task gets a row. A join gives the same rows whichever keys are listed.
    """

    lanes: Mapping[int, int] = field(default_factory=dict)
    width: int = 1

    def __bool__(self) -> bool:
        return bool(self.lanes)

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        *key: str,
        row_count: int | None = None,
        hot_rows: int | None = None,
    ) -> HotKeys:
        """Find the keys with over ``hot_rows`` rows. A known, small ``row_count`` saves the job."""
        hot_rows = hot_rows or HOT_ROWS
        if row_count is not None and row_count <= hot_rows:
            return cls()
        fraction = min(1.0, _SAMPLED_ROWS / hot_rows)
        threshold = hot_rows * fraction
        hottest = (
            rows.select(*key)
            .sample(fraction, seed=0)
            .groupBy(F.expr(_key_hash_sql(key)))
            .count()
            .filter(F.col("count") > threshold)
            .orderBy(F.desc("count"))
            .take(MAX_HOT_KEYS)
        )
        most = 4 * shuffle_partitions(rows.sparkSession)
        lanes = {
            hash_: min(math.ceil(MIN_LANES * n / threshold), most)
            for hash_, n in hottest
        }
        return cls(lanes, len(key))

    @classmethod
    def hubs(cls, edges: DataFrame, edge_count: int | None = None) -> HotKeys:
        """The vertices with very many edges.

        One look serves all joins on either end whose other side has few rows for each vertex.
        """
        ends = edges.selectExpr("explode(array(src, dst)) AS vertex")
        return cls.of(ends, "vertex", row_count=edge_count)

    def is_hot(self, *on: str) -> Column:
        """Whether a row has one of these keys. It is never null."""
        return F.expr(f"{self._lanes_of(on)} > 1") if self else F.lit(False)

    def join_columns(self, *on: str) -> list[str]:
        """The columns on which the results of `spread` and `replicate` are joined."""
        return [*on, _LANE] if self else list(on)

    def spread(self, rows: DataFrame, *on: str) -> DataFrame:
        """Send each row of a hot key down one lane, chosen by its content so that retries agree."""
        if not self:
            return rows
        lane = F.pmod(F.xxhash64(*rows.columns), F.expr(self._lanes_of(on)))
        return rows.withColumn(_LANE, lane.cast("int"))

    def replicate(self, rows: DataFrame, *on: str) -> DataFrame:
        """Copy each row of a hot key into all its lanes."""
        if not self:
            return rows
        return rows.withColumn(
            _LANE, F.expr(f"explode(sequence(0, {self._lanes_of(on)} - 1))")
        )

    def join(
        self, spread: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join rows that are already `spread`."""
        return spread.join(
            self.replicate(other, *on), self.join_columns(*on), how
        ).drop(_LANE)

    def _lanes_of(self, on: Sequence[str]) -> str:
        # A map is searched entry by entry, so a set first lets the ordinary keys pass.
        key = _key_hash_sql(on[: self.width])
        hashes = ", ".join(f"{hash_}L" for hash_ in self.lanes)
        entries = ", ".join(f"{hash_}L, {lanes}" for hash_, lanes in self.lanes.items())
        return f"if({key} IN ({hashes}), map({entries})[{key}], 1)"


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """An inner, left, semi or anti join that spreads the hot keys of its left side over tasks.

    Pass ``hot`` where the keys can be found more cheaply than by computing ``skewed`` once more.
    """
    on = [on] if isinstance(on, str) else list(on)
    hot = HotKeys.of(skewed, *on) if hot is None else hot
    return hot.join(hot.spread(skewed, *on), other, on, how)
