"""Test that approximate aggregations stay within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from shelfgraph.plans import insights
from tests.support import model
from tests.support.compare import to_sorted_tuples


def _get_categories(data):
    categories = defaultdict(set)
    for edge in model.stored_edges(data, "belongs_in_category"):
        categories[edge["src"]].add(edge["dst"])
    return categories


def _assert_close_counts(estimates_df, exact):
    estimated = {row[:-1]: row[-1] for row in to_sorted_tuples(estimates_df)}
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - count) <= max(2, 0.05 * count)
        for key, count in exact.items()
    )


def test_approx_graph_size(spark, data):
    exact = Counter(key[:2] for key in model.loaded_keys(data))
    _assert_close_counts(insights.approx_graph_size(spark, data.dir), exact)


def test_approx_category_reach(spark, data):
    categories = _get_categories(data)
    customers = defaultdict(set)
    for edge in model.stored_edges(data, "reviewed"):
        for category in categories[edge["dst"]]:
            customers[category, "all"].add(edge["src"])
            if edge["reviewed_at"] is not None:
                reviewed_at = datetime(1970, 1, 1) + timedelta(
                    microseconds=edge["reviewed_at"]
                )
                customers[category, str(reviewed_at.year)].add(edge["src"])
    exact = {key: len(ids) for key, ids in customers.items()}
    _assert_close_counts(insights.approx_category_reach(spark, data.dir), exact)


def test_approx_price_quantiles(spark, data):
    categories = _get_categories(data)
    prices = defaultdict(list)
    for vertex in data.rows("graph_vertices"):
        price = vertex["price"]
        if vertex["label"] == "Item" and price is not None and math.isfinite(price):
            for category in categories[vertex["vertex_id"]]:
                prices[category].append(price)
    rows = to_sorted_tuples(insights.approx_price_quantiles(spark, data.dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (c, len(p)) for c, p in prices.items()
    )
    for category, count, *estimates in rows:
        sorted_prices = sorted(prices[category])
        tolerance = 0.01 * count + 1
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.95), estimates):
            min_rank = bisect_left(sorted_prices, estimate) + 1
            max_rank = bisect_right(sorted_prices, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_approx_hub_vertices(spark, data):
    exact = Counter(edge["dst"] for edge in data.rows("graph_edges"))
    tolerance = 0.001 * exact.total()
    estimated = dict(to_sorted_tuples(insights.approx_hub_vertices(spark, data.dir)))
    assert {
        hub for hub, count in exact.items() if count >= 2 * tolerance
    } <= estimated.keys()
    assert all(
        exact[hub] >= tolerance >= abs(count - exact[hub])
        for hub, count in estimated.items()
    )
