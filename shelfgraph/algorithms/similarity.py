"""Exact set-similarity joins using prefix filtering.

Two sets with enough overlap must share one of their rarer members, so candidate pairs are generated
only from each set's *prefix*: its least frequent members. The most frequent members, which would
produce close to a cross join, are used only to verify candidates. There are no false negatives.
See Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning" (2006), and Xiao
et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).

Joins on (set, member) are not salted: the composite key already distributes a large set across all
tasks, whereas salting would replicate it to every salt bucket.

Input sets are given as distinct (set id, member) rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph.operators.ordered import OrderedGroups
from shelfgraph.operators.skew import HotKeys, salted_join
from shelfgraph.session import shuffle_partitions
from shelfgraph.workspace import materialize, materialize_with_count

# Row count at which a member is salted, since its join cost is quadratic in its number of rows.
BUSY_MEMBER_ROWS = 500


def _join_on_member(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two prefix tables using all shuffle partitions, as input size understates the cost."""
    hot_keys = HotKeys.of(left, "member", hot_rows=BUSY_MEMBER_ROWS)
    num_partitions = shuffle_partitions(left.sparkSession)
    salted = hot_keys.spread(left, "member").repartition(
        num_partitions, *hot_keys.join_columns("member")
    )
    return hot_keys.join(salted, right, ["member"])


def _score_pairs(matches: DataFrame) -> DataFrame:
    overlap = F.col("shared")
    return matches.select(
        F.least("a", "b").alias("id_a"),
        F.greatest("a", "b").alias("id_b"),
        overlap,
        (overlap / (F.col("a_size") + F.col("b_size") - overlap)).alias("jaccard"),
    )


def _materialize_sets(sets: DataFrame) -> tuple[DataFrame, HotKeys]:
    rows, row_count = materialize_with_count(sets.toDF("id", "member"))
    return rows, HotKeys.hubs(rows.toDF("src", "dst"), row_count)


def _with_frequency(rows: DataFrame, hot_keys: HotKeys) -> DataFrame:
    frequencies = rows.groupBy("member").agg(F.count("*").alias("frequency"))
    return salted_join(rows, frequencies, "member", hot=hot_keys)


def find_overlapping_pairs(sets: DataFrame) -> DataFrame:
    """Return ``shared`` and ``jaccard`` for all pairs of sets with at least two members in common.

    Each prefix excludes only the set's most frequent member, so the globally most frequent member
    never generates a candidate. Of a pair's two excluded members, only the rarer can be in both
    sets, so one lookup completes the overlap count.
    """
    rows, hot_keys = _materialize_sets(sets)
    set_stats = (
        _with_frequency(rows, hot_keys)
        .groupBy("id")
        .agg(
            F.count("*").alias("size"),
            F.max(F.struct("frequency", "member")).alias("last"),
        )
    )
    prefixes = materialize(
        salted_join(rows, set_stats, "id", hot=hot_keys)
        .filter(F.col("member") != F.col("last.member"))
        .select("member", "id", "size", "last")
    )
    candidates = (
        _join_on_member(
            prefixes.toDF("member", "a", "a_size", "a_last"),
            prefixes.toDF("member", "b", "b_size", "b_last"),
        )
        .filter(F.struct("a_last", "a") < F.struct("b_last", "b"))
        .groupBy("a", "b", "a_size", "b_size", F.col("a_last.member").alias("member"))
        .count()
    )
    b_members = rows.toDF("b", "member").withColumn("found", F.lit(1))
    overlaps = candidates.join(b_members, ["b", "member"], "left").withColumn(
        "shared", F.col("count") + F.coalesce("found", F.lit(0))
    )
    return _score_pairs(overlaps.filter(F.col("shared") >= 2))


def _ceil_with_tolerance(value: Column) -> Column:
    """Round up with a small tolerance so that floating-point error cannot shorten a prefix."""
    return F.ceil(value * (1 - 1e-12))


def find_similar_pairs(
    sets: DataFrame, min_jaccard: float, min_size: int = 1
) -> DataFrame:
    """Return all pairs with ``jaccard`` >= ``min_jaccard`` among sets of size >= ``min_size``.

    Candidates are pruned with length and positional filters. Exact overlaps for the rest are
    computed with joins, so no set has to be collected in a single task.
    """
    rows, hot_keys = _materialize_sets(sets)
    sizes = (
        rows.groupBy("id")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_size)
    )
    eligible_rows = salted_join(rows, sizes, "id", hot=hot_keys)
    hot_set_ids = HotKeys.of(rows, "id") if hot_keys else HotKeys()
    ranked_members = OrderedGroups.mostly_small(
        _with_frequency(eligible_rows, hot_keys),
        ["id"],
        ["frequency", "member"],
        hot_set_ids,
    ).numbered("place")
    suffix_length = (F.col("size") - F.col("place")).alias("rest")

    def is_in_prefix(min_overlap_ratio: float) -> Column:
        return F.col("rest") + 1 >= _ceil_with_tolerance(
            min_overlap_ratio * F.col("size")
        )

    prefixes = materialize(
        ranked_members.rows.filter(F.col("frequency") > 1)
        .select("member", "id", "size", suffix_length)
        .filter(is_in_prefix(min_jaccard))
    )
    # The smaller set in a pair needs a higher overlap ratio, so a shorter prefix is sufficient.
    short_prefixes = prefixes.filter(is_in_prefix(2 * min_jaccard / (1 + min_jaccard)))
    a_size, b_size = F.col("a_size"), F.col("b_size")
    min_overlap = _ceil_with_tolerance(
        min_jaccard / (1 + min_jaccard) * (a_size + b_size)
    )
    pair_cols = ["a", "b", "a_size", "b_size"]
    candidates = (
        _join_on_member(
            prefixes.toDF("member", "b", "b_size", "b_rest"),
            short_prefixes.toDF("member", "a", "a_size", "a_rest"),
        )
        .filter(
            (F.struct("a_size", "a") < F.struct("b_size", "b"))
            & (a_size >= min_overlap)
        )
        .groupBy(*pair_cols)
        .agg((F.count("*") + F.min(F.least("a_rest", "b_rest"))).alias("possible"))
        .filter(F.col("possible") >= min_overlap)
        .select(*pair_cols)
    )
    a_members = salted_join(rows.toDF("a", "member"), candidates, "a", hot=hot_keys)
    shared_members = a_members.join(
        rows.toDF("b", "member"), ["b", "member"], "left_semi"
    )
    overlaps = shared_members.groupBy(*pair_cols).agg(F.count("*").alias("shared"))
    return _score_pairs(overlaps).filter(F.col("jaccard") >= min_jaccard)
