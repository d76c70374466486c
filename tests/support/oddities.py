"""Generate small input tables consisting mostly of edge cases.

All data is synthetic, and much of the text is intentionally malformed.
"""

from __future__ import annotations

import json
import math
from itertools import combinations, pairwise
from random import Random

from shelfgraph.catalog import PRODUCT_CATALOG
from tests.support.model import RELATED_LISTS, MICROS_PER_SECOND

NOON = 1_717_416_000 * MICROS_PER_SECOND
NEW_YEAR = 1_672_531_200 * MICROS_PER_SECOND
DAY = 86_400 * MICROS_PER_SECOND

# Keys that differ only in case, whitespace or Unicode normalization, or sort differently in UTF-16.
ASINS = [
    "hub",
    "A",
    "a",
    "a ",
    " a",
    "x:y",
    "\u00e9",
    "e\u0301",
    "\uff21",
    "\U0001f375",
    "\t",
    "7",
]
REVIEWER_IDS = ["busy", "ann", "Ann", "bo b", "c:d", "\u00f8"]
CATEGORY_NAMES = ["Food", "Tea", "tea", "Tea ", "Green", "A:B"]
BLANK_VALUES = [None, "", "  "]
TEXTS = [None, "", " ", "Fine", "fine", 'it\'s "so"\n\\x41 None', "\u00e9\U0001f375"]
PRICES = [
    None,
    0.0,
    -0.0,
    -3.0,
    9.99,
    10.0,
    10.0,
    17.5,
    25.0,
    1e12,
    math.inf,
    -math.inf,
    math.nan,
]
RATINGS = [None, 0.0, 1.0, 2.0, 3.3, 4.0, 4.0, 4.5, 5.0, 5.0, 5.0, 6.0]
EPOCH_SECONDS = [
    None,
    0,
    -1,
    1_600_000_000,
    1_600_000_000,
    1_700_000_000,
    2**62,
    -(2**62),
]
BOUNDARY_EPOCH_SECONDS = [
    -62_135_596_801,
    -62_135_596_800,
    253_402_300_799,
    253_402_300_800,
]
REVIEW_TIMES = [
    None,
    NEW_YEAR - 1,
    NEW_YEAR,
    NEW_YEAR,
    NEW_YEAR + 9 * DAY,
    NEW_YEAR + 300 * DAY,
]

INVALID_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "\f",
    "null",
    "[]",
    "12",
    "no json",
    '{"asin": "cut',
    "{}",
]

PRODUCT_PAYLOADS = [
    *INVALID_PAYLOADS,
    '[{"asin": "A"}]',
    '{"asin": "A",}',
    '{"ASIN": "A"}',
    '{"asin": " ", "title": "keyless"}',
    '{"asin": "A", "title": "raw\nbreak"}',
    '{"asin": "A", "price": "9.5"}',
    '{"asin": "A", "price": "NaN"}',
    '{"asin": "A", "price": NaN}',
    '{"asin": "A", "categories": ["Food"]}',
    '{"asin": "A", "related": []}',
    '{"asin": "A", "related": "{\\"also_bought\\": []}"}',
    '{"asin": "A", "salesRank": {"Food": 1.0}}',
    '{"asin": "A", "salesRank": {"Food": 99999999999999999999}}',
    '{"asin": "A", "price": 2, "price": "two"}',
    ' \n{"asin": "tail", "price": 3} and then \' {',
    '{"asin": "first", "asin": "last", "title": "T", "title": null}',
    '{"asin": "twice", "salesRank": {"Food": 1, "Tea": 2, "Food": 3, "Green": 4, "Green": null}}',
    '{"asin": 7, "title": true, "brand": {"a": [1, null]}, "categories": [[1, ["x"]]]}',
    '{"asin": "new", "weight": 1e3, "big": 123456789012345678901234567890, "": "12", "ok": false}',
    '{"asin": "new", "related": {"also_loved": ["A"], "also_viewed": null}, "_unparsed": "x"}',
    "{'asin': 'quote', 'title': 'it\\'s \"x\"', 'categories': [['Food', 'Food'], null, []]}",
    "{'asin': u'py1', 'title': u'menu', 'brand': None, 'categories': [[u'Food']]}",
    "{u'asin': 'py2', 'title': 'None of it \\x96 u\\'x', 'description': \"a \\\\x41 u'\\xe9\"}",
    "{'asin': 'py3', 'salesRank': {'Tea': 1, 'Tea': None}, 'related': {'also_bought': [None]}}",
    "{'asin': None, 'title': u'still keyless'}",
    "{'asin': u'py4', 'price': u'free'}",
    "{'asin': 'py5', 'title': Nonesuch}",
    "{'asin': 'py6', 'title': '\\xZZ'}",
    "{'asin': u'long', 'description': '" + "a\\'b\\x96 None " * 4_000 + "'}",
]

REVIEW_PAYLOADS = [
    *INVALID_PAYLOADS,
    '{"reviewerID": "ann"}',
    '{"reviewerID": "", "asin": "A"}',
    '{"reviewerID": "ann", "asin": "A", "overall": "5"}',
    '{"reviewerID": "ann", "asin": "A", "helpful": [1, 2.5]}',
    '{"reviewerID": "ann", "asin": "A", "unixReviewTime": 1.6e9}',
    '{"reviewerID": "ann", "asin": "never described", "related": {"also_viewed": ["A"]}}',
    '{"reviewerID": "ann", "asin": "new", "categories": [["Food"]], "price": "ignored"}',
]


def _sample_values(rng: Random, values: list, max_count: int = 4) -> list:
    return rng.choices(values, k=rng.randint(0, max_count))


def _drop_random_fields(rng: Random, **fields) -> dict:
    return {name: value for name, value in fields.items() if rng.random() < 0.7}


def _generate_product_payload(rng: Random) -> str:
    related_asins = ASINS + BLANK_VALUES + ["stub", "stub 2"]
    ranks = [None, 1, 5, -2, 2**31 - 1, 2**31]
    fields = _drop_random_fields(
        rng,
        **{
            name: rng.choice(TEXTS)
            for name in ("title", "description", "imUrl", "brand")
        },
        price=rng.choice([None, 0, 10, 10.0, 17.5, -1.25]),
        salesRank={
            name: rng.choice(ranks)
            for name in _sample_values(rng, CATEGORY_NAMES + ["", "Rank"])
        },
        categories=[
            _sample_values(rng, CATEGORY_NAMES + BLANK_VALUES) or None
            for _ in range(rng.randint(0, 3))
        ],
        related=_drop_random_fields(
            rng,
            **{
                name: _sample_values(rng, related_asins)
                for name in RELATED_LISTS.values()
            },
        ),
    )
    return json.dumps({"asin": rng.choice(ASINS + ["hub"] * 5), **fields})


def _generate_review_payload(rng: Random) -> str:
    text_fields = ("reviewerName", "reviewText", "summary", "reviewTime")
    fields = _drop_random_fields(
        rng,
        **{name: rng.choice(TEXTS) for name in text_fields},
        overall=rng.choice(RATINGS),
        helpful=_sample_values(rng, [None, 0, 1, 4, -2], 3),
        unixReviewTime=rng.choice(EPOCH_SECONDS + BOUNDARY_EPOCH_SECONDS),
    )
    asin = rng.choice(ASINS + ["hub"] * 5 + ["new", "last", "tail"])
    return json.dumps(
        {"reviewerID": rng.choice(REVIEWER_IDS + ["busy"] * 3), "asin": asin, **fields}
    )


def _generate_topic_records(rng: Random, payloads: list, start_time: int) -> list[dict]:
    """Generate records with offset gaps, tied and late timestamps, idle periods and redeliveries."""
    rows = []
    offsets = {0: -3, 1: 5_000_000_000, 7: 0}
    current_time = start_time
    for payload in rng.sample(payloads, len(payloads)):
        partition = rng.choice([0, 0, 1, 7])
        offsets[partition] += rng.choice([1, 1, 1, 2, 9])
        current_time += rng.choice(
            [
                0,
                0,
                1,
                400_000,
                MICROS_PER_SECOND,
                2 * MICROS_PER_SECOND,
                11 * MICROS_PER_SECOND,
                61 * MICROS_PER_SECOND,
            ]
        )
        row = {
            "partition_id": partition,
            "record_offset": offsets[partition],
            "record_time": current_time
            - rng.choice([0] * 9 + [900 * MICROS_PER_SECOND]),
            "payload": payload,
        }
        rows += [row] * rng.choice([1, 1, 1, 3])
    return rng.sample(rows, len(rows))


def _generate_question_fields(rng: Random) -> dict:
    text_fields = ("question_type", "question", "answer", "time_text")
    answer_type = rng.choice([None, "", "Y", "Y", "y", "Y ", "?", "a/b=c"])
    return {name: rng.choice(TEXTS) for name in text_fields} | {
        "answer_type": answer_type
    }


def _generate_questions(rng: Random) -> list[dict]:
    rows = [
        {
            "delivery_id": delivery_id,
            "question_key": rng.choice(["q0", "q1", "q2", "Q1", "new", *BLANK_VALUES]),
            "unix_time": rng.choice(EPOCH_SECONDS + BOUNDARY_EPOCH_SECONDS),
            **_generate_question_fields(rng),
        }
        for delivery_id in range(40)
    ]
    return rows + rows[::7]


def _items(asins) -> list[str]:
    return [f"Item:{asin}" for asin in asins]


CLUSTER_ITEM_IDS = _items([*ASINS, *(f"c{n}" for n in range(24))])


def _generate_vertices(rng: Random) -> list[dict]:
    def make_vertex(vertex_id: str, **properties) -> dict:
        return {"vertex_id": vertex_id, "label": vertex_id.split(":")[0], **properties}

    def make_question_vertex(index: int) -> dict:
        posted_at = rng.choice(REVIEW_TIMES)
        return make_vertex(
            f"Question:q{index}", posted_at=posted_at, **_generate_question_fields(rng)
        )

    return [
        *(
            make_vertex(
                item_id,
                price=rng.choice(PRICES),
                title=rng.choice(TEXTS),
                brand=item_id[-1],
            )
            for item_id in CLUSTER_ITEM_IDS[:7] + CLUSTER_ITEM_IDS[12:]
        ),
        *(make_vertex(f"Category:{name}") for name in ["Food", "Tea", "Unused"]),
        *(
            make_vertex(f"Customer:{key}", customer_name=rng.choice(TEXTS))
            for key in REVIEWER_IDS[:4]
        ),
        *map(make_question_vertex, range(16)),
        make_vertex(
            "Item:alone", price=25.0, customer_name="not an Item's", posted_at=NOON
        ),
        make_vertex("Item:last", title="stored", posted_at=NOON),
        make_vertex("Seller:1", price=12.0, answer_type="Y"),
        make_vertex("Item:stub 2", label="Seller"),
        make_vertex("no prefix", label="Item", price=12.0),
        make_vertex("nameless", label=""),
    ]


def _generate_edges(rng: Random) -> list[dict]:
    def make_edge(label: str, src: str, dst: str, **properties) -> dict:
        return {"label": label, "src": src, "dst": dst, **properties}

    def sample_item_id() -> str:
        return rng.choice(CLUSTER_ITEM_IDS + ["Item:hub"] * 8)

    def sample_category_id() -> str:
        return f"Category:{rng.choice(CATEGORY_NAMES + ['Food'] * 9)}"

    def make_sales_rank_edge() -> dict:
        ranks = [None, 0, -1, 1, 2, 2, 7]
        return make_edge(
            "has_salesRank",
            sample_item_id(),
            sample_category_id(),
            sales_rank=rng.choice(ranks),
        )

    def make_review_edge() -> dict:
        text_properties = {
            name: rng.choice(TEXTS) for name in ("summary", "review_text", "time_text")
        }
        return make_edge(
            "reviewed",
            f"Customer:{rng.choice(REVIEWER_IDS + ['busy'] * 5 + list('pqrstu'))}",
            sample_item_id(),
            rating=rng.choice(RATINGS + [math.nan, math.inf]),
            helpful=rng.choice([None, 0.0, 0.5]),
            reviewed_at=rng.choice(REVIEW_TIMES),
            **text_properties,
        )

    chain = _items(f"chain{n:02}" for n in range(19))
    ring = _items(f"ring{n}" for n in range(9))
    clique = _items(f"k{n}" for n in range(7))
    tail = _items(f"t{n}" for n in range(4))
    rows = [
        *(
            make_edge(
                rng.choice(list(RELATED_LISTS)), sample_item_id(), sample_item_id()
            )
            for _ in range(330)
        ),
        *(
            make_edge("belongs_in_category", sample_item_id(), sample_category_id())
            for _ in range(60)
        ),
        *(make_sales_rank_edge() for _ in range(90)),
        *(make_review_edge() for _ in range(170)),
        *(make_edge("also_bought", *endpoints) for endpoints in pairwise(chain)),
        *(
            make_edge("also_bought", *endpoints)
            for endpoints in pairwise([*ring, ring[0], "Item:hub"])
        ),
        *(
            make_edge("purchased_with", *endpoints)
            for endpoints in combinations(clique, 2)
        ),
        # Cascading k-core removal: each tail node has degree 5 only while the next one remains.
        *(
            make_edge("purchased_with", *endpoints)
            for endpoints in pairwise([clique[6], *tail])
        ),
        *(
            make_edge("purchased_with", node, clique_node)
            for node in tail
            for clique_node in clique[:3]
        ),
        *(
            make_edge("viewed_with", f"Item:twin{n}", dst)
            for n in range(5)
            for dst in CLUSTER_ITEM_IDS[n : 6 + n]
        ),
        make_edge("also_bought", "Item:loop", "Item:loop"),
        make_edge("also_bought", "Item:A", "Item:a", rating=3.0, reviewed_at=NOON),
        make_edge("also_bought", "Item:A", "Item:a", rating=4.0),
        make_edge("also_bought", "Item:A", "Category:Missing"),
        make_edge("belongs_in_category", "Customer:nobody", "Item:A"),
        make_edge(
            "has_salesRank",
            "Item:ranked",
            "Category:Tea",
            sales_rank=3,
            reviewed_at=NOON,
        ),
        make_edge("compared_with", "Item:A", "Item:unknown", sales_rank=1),
        make_edge("", "Item:A", "Item:a"),
    ]
    rows += rows[::9]
    return [{"edge_id": 7 * n - 20, **row} for n, row in enumerate(rows)]


def _generate_metrics(rng: Random) -> list[dict]:
    phases = [
        "Start",
        "Final",
        "start",
        "parse",
        "parse",
        "parse",
        "parse ",
        "Item vertex loading",
    ]
    durations = [0.0, 0.25, 0.25, 0.7, 3.0, -1.0, math.nan, math.inf]
    rows = [
        {
            "run_id": run_id,
            "row_no": row_no,
            "phase": rng.choice(phases),
            "ingestion_rate": 100 * (run_id % 2),
            "vertices_loaded": rng.randint(-2, 50),
            "edges_loaded": rng.randint(0, 2**40),
            **{
                f"{name}_seconds": rng.choice(durations)
                for name in ("vertex", "edge", "total")
            },
        }
        for run_id, row_count in enumerate([1, 1, 2, 3, 5, 9, 70])
        for row_no in rng.sample(range(2 * row_count), row_count)
    ]
    return (
        rows
        + rows[::5]
        + [rows[0] | {"run_id": 99, "phase": "idle", "total_seconds": 0.0}]
    )


def _generate_requests(rng: Random) -> list[dict]:
    kinds = ["neighbors", "price", "period", "text"] * 40 + [
        "origin",
        "origin",
        "Price",
        "",
    ]
    rows = [
        {
            "kind": kind,
            "vertex_id": rng.choice(
                [None, "Category:Food", *["Item:hub"] * 4, *CLUSTER_ITEM_IDS[:9]]
            ),
            "edge_label": rng.choice([None, None, "", "reviewed", "also_bought"]),
            "direction": rng.choice([None, "OUT", "out", "in", "both", "both"]),
            "min_price": rng.choice(PRICES),
            "max_price": rng.choice(PRICES),
            "from_time": rng.choice(REVIEW_TIMES),
            "to_time": rng.choice(REVIEW_TIMES),
            "match_text": rng.choice(TEXTS),
        }
        for kind in kinds
    ]
    origins = [None, "Item:chain00", "Item:chain00", "Item:ring3", "Item:nowhere"]
    rows += [{"kind": "origin", "vertex_id": origin} for origin in origins]
    return [{"request_id": n, **row} for n, row in enumerate(rows + rows[:8])]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    products = PRODUCT_PAYLOADS + [_generate_product_payload(rng) for _ in range(70)]
    reviews = REVIEW_PAYLOADS + [_generate_review_payload(rng) for _ in range(150)]
    feeds = {"metadata": products, "reviews": reviews, "Reviews": reviews[-3:]}
    lines = [
        {
            "feed": feed,
            "file_name": f"{feed}-{n // 40}.json{'.gz' * (n < 40)}",
            "line_text": payload,
        }
        for feed, payloads in feeds.items()
        for n, payload in enumerate(payloads)
        if payload is not None
    ]
    return {
        "metadata_topic": _generate_topic_records(
            rng, products, NOON + 90 * MICROS_PER_SECOND
        ),
        "review_topic": _generate_topic_records(rng, reviews, NOON),
        "dump_lines": [{"line_id": 3 * n - 10, **line} for n, line in enumerate(lines)][
            ::-1
        ],
        "question_docs": _generate_questions(rng),
        "graph_vertices": _generate_vertices(rng),
        "graph_edges": _generate_edges(rng),
        "graph_catalog": list(
            map(json.loads, PRODUCT_CATALOG.to_json_lines().splitlines())
        ),
        "load_metrics": _generate_metrics(rng),
        "read_requests": _generate_requests(rng),
    }
