"""Test that skew handling distributes a hot key across tasks without changing the results."""

import gzip

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfgraph.operators import ordered
from shelfgraph.operators.ordered import OrderedGroups
from shelfgraph.operators.skew import HotKeys, salted_join
from shelfgraph.sources.dumps import read_dump_in_parallel
from tests.support.compare import assert_same_rows


@pytest.fixture
def skewed(spark, strained):
    """Build a DataFrame with key 0 on a third of the rows, a few null keys and the rest unique."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 10 THEN id END AS key"
    return spark.range(3_000).selectExpr("id", key_expr)


def _get_largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, how):
    right_df = spark.range(2_000).selectExpr("int(id % 1500) AS key", "id AS detail")
    assert_same_rows(
        salted_join(skewed, right_df, "key", how), skewed.join(right_df, "key", how)
    )


def test_salted_join_reduces_skew_and_replicates_only_hot_key(spark, skewed):
    right_df = spark.range(3_000).selectExpr("id AS key")
    assert _get_largest_task_share(skewed.join(right_df, "key")) > 1 / 3
    assert _get_largest_task_share(salted_join(skewed, right_df, "key")) < 1 / 4
    replica_counts_df = (
        HotKeys.of(skewed, "key").replicate(right_df, "key").groupBy("key").count()
    )
    assert_same_rows(replica_counts_df.filter("count > 1").select("key"), [(0,)])


@pytest.mark.parametrize("cut", ["by_number", "by_range"])
def test_blockwise_running_totals_match_window_functions(skewed, cut):
    df = skewed.dropna()
    groups = getattr(OrderedGroups, cut)(
        df, ["key"], "id" if cut == "by_number" else ["id"]
    )
    result_df = groups.numbered("place").after(rest=ordered.total("id")).rows
    window = Window.partitionBy("key").orderBy("id")
    following_sum = F.sum("id").over(
        window.rowsBetween(0, Window.unboundedFollowing)
    ) - F.col("id")
    assert_same_rows(
        result_df.select("id", "place", "rest"),
        df.select("id", F.row_number().over(window), following_sum),
    )
    assert _get_largest_task_share(result_df.filter("place + rest > 0")) < 1 / 3


def test_single_gzip_file_is_parsed_in_parallel(spark, strained, tmp_path):
    lines = [f"line {i}" for i in range(3_000)]
    (tmp_path / "dump.json.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    records_df = read_dump_in_parallel(spark, str(tmp_path))
    assert _get_largest_task_share(records_df) < 1 / 3
    assert [
        row.payload for row in records_df.orderBy("record_offset").collect()
    ] == lines
