"""End-to-end CLI tests, from loading dump files to reporting on the graph."""

import gzip

import pytest

from shelfgraph.cli import build_parser, main
from shelfgraph.loading import backfill
from shelfgraph.sinks.graph import Graph
from shelfgraph.sources.topics import FileTopic
from tests.support.compare import assert_same_rows, to_sorted_tuples

# Synthetic test data; some lines are intentionally malformed.
DUMPS = {
    "metadata/a.json.gz": [
        "{'asin': 'tea', 'title': 'Old', 'price': 2, 'categories': [['Food', 'Drinks']]}",
        "{'asin': 'tea', 'price': 3, 'salesRank': {'Food': 7}}",
        "{'asin': 'cut",
    ],
    "metadata/b.json": [
        "",
        "{'asin': 'tea', 'title': 'New', 'related': {'also_bought': ['pot']}}",
    ],
    "reviews/a.json": ['{"reviewerID": "ann", "asin": "cup", "overall": 4}'] * 2,
}

ELEMENTS = [
    ("vertex", "Item", "Item:tea", ""),
    ("vertex", "Item", "Item:pot", ""),
    ("vertex", "Category", "Category:Food", ""),
    ("vertex", "Category", "Category:Drinks", ""),
    ("vertex", "Customer", "Customer:ann", ""),
    ("edge", "belongs_in_category", "Item:tea", "Category:Food"),
    ("edge", "belongs_in_category", "Item:tea", "Category:Drinks"),
    ("edge", "also_bought", "Item:tea", "Item:pot"),
    ("edge", "reviewed", "Customer:ann", "Item:cup"),
]


@pytest.fixture
def shell(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@name`` to a temp path and returns the stdout lines."""
    for name, lines in DUMPS.items():
        path = tmp_path / "dumps" / name
        content = "".join(f"{line}\n" for line in lines).encode()
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)

    def run_cli(command: str) -> list[str]:
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out.splitlines()

    return run_cli


def _get_tea_title_and_price(graph: Graph) -> list[tuple]:
    return to_sorted_tuples(
        graph.vertices("Item").filter("vertex_id = 'Item:tea'").select("title", "price")
    )


def _sizes(metrics_line: str) -> tuple[str, int, int]:
    phase, _, vertex_count, _, edge_count, _, _ = metrics_line.split("\t")
    return phase, int(vertex_count), int(edge_count)


def test_publishes_streams_and_reports_on_dumps(spark, shell, tmp_path):
    shell("create @graph")
    shell("publish @dumps/metadata/a.json.gz @topics/metadata")
    shell("publish @dumps/metadata/b.json @topics/metadata")
    shell("publish @dumps/reviews @topics/reviews")
    published_df = FileTopic(f"{tmp_path}/topics/metadata").read(spark)
    lines = DUMPS["metadata/a.json.gz"] + DUMPS["metadata/b.json"]
    assert_same_rows(published_df.select("record_offset", "payload"), enumerate(lines))

    start, *_, final = shell("stream @graph @topics/metadata @topics/reviews")
    assert (_sizes(start), _sizes(final)) == (("Start", 0, 0), ("Final", 5, 4))
    rerun_output = shell("stream @graph @topics/metadata @topics/reviews 500 1")
    assert list(map(_sizes, rerun_output)) == [("Start", 5, 4), ("Final", 5, 4)]

    assert len(shell("compact @graph")) == 3
    graph = Graph.open(spark, f"{tmp_path}/graph")
    assert_same_rows(graph.elements(), ELEMENTS)
    assert _get_tea_title_and_price(graph) == [("New", 3.0)]
    assert any(
        "|Category" in line and "|2 " in line for line in shell("describe @graph")
    )

    shell("snapshot @graph @tables")
    shell("run dangling_edges @tables --result @dangling")
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/dangling").select("dst")
    ) == [("Item:cup",)]
    assert "Item:cup" in "".join(
        shell("run repair_missing_ends @tables --output-dir @repaired")
    )
    assert (
        spark.read.parquet(f"{tmp_path}/repaired/graph_vertices.parquet").count() == 6
    )


def test_backfill_follows_file_order_and_is_idempotent(spark, shell, tmp_path):
    for _ in ("load", "load again"):
        shell(
            "backfill @graph --metadata @dumps/metadata --reviews @dumps/reviews --all-labels"
        )
        graph = Graph.open(spark, f"{tmp_path}/graph")
        sales_rank_edge = ("edge", "has_salesRank", "Item:tea", "Category:Food")
        assert_same_rows(graph.elements(), [*ELEMENTS, sales_rank_edge])
        assert _get_tea_title_and_price(graph) == [("New", 3.0)]
        file_name_expr = "substring_index(file_name, '/', -1)"
        assert_same_rows(
            graph.quarantine().selectExpr(file_name_expr, "reason", "payload"),
            [("a.json.gz", "malformed", "{'asin': 'cut"), ("b.json", "empty", "")],
        )


def test_backfill_applies_latest_dump_and_skips_unchanged_dumps(spark, tmp_path):
    def run_backfill(dump_dir: str, *lines: str) -> tuple:
        (tmp_path / dump_dir).mkdir(exist_ok=True)
        if lines:
            (tmp_path / dump_dir / "items.json").write_text("\n".join(lines))
        graph = backfill(
            spark, f"{tmp_path}/graph", {"metadata": f"{tmp_path}/{dump_dir}"}
        )
        return _get_tea_title_and_price(graph)[0][1], len(graph.logs["vertex"].writes())

    assert run_backfill("v9", "{'asin': 'tea', 'price': 1}") == (1, 1)
    assert run_backfill("v10", "{'asin': 'pot'}", "{'asin': 'tea', 'price': 2}") == (
        2,
        2,
    )
    assert run_backfill("v10", "{'asin': 'tea', 'price': 3}") == (3, 3)
    assert run_backfill("v9") == run_backfill("v10") == (3, 3)


def test_missing_graph_exits_with_error_message(shell):
    with pytest.raises(SystemExit, match="there is no graph at"):
        shell("describe @nothing")


def test_stream_command_has_default_rate_and_idle_limit():
    args = build_parser().parse_args(["stream", "graph", "metadata", "reviews"])
    assert (args.max_rate, args.idle_windows) == (10_000, 1)


def test_job_parameters_are_exposed_as_cli_options():
    args = build_parser().parse_args(
        ["run", "items_by_price", "tables", "--high", "99.5"]
    )
    assert (args.low, args.high, args.output_dir) == (10, 99.5, None)


@pytest.mark.parametrize(
    "line",
    ["", "stream g m r 0", "stream g m r --kafka-setting x", "run no_such_job tables"],
)
def test_rejects_invalid_arguments_before_spark_starts(line):
    with pytest.raises(SystemExit):
        build_parser().parse_args(line.split())
