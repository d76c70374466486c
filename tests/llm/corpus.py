"""Small test corpora of synthetic text generated from random syllables."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = ["ka", "lo", "Mi", "ne", "ru", "sé", "ta", "vö", "zu", "語"]


def generate_text(
    rng: random.Random, n_words: int, syllables: list[str] = _SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_edge_case_documents(seed: int = 0) -> list[tuple]:
    """Generate regular documents, exact and near duplicates, shared passages and edge-case rows."""
    rng = random.Random(seed)
    texts = [generate_text(rng, rng.randint(1, 150)) for _ in range(40)]
    passage = generate_text(rng, 55)
    original = generate_text(rng, 200)
    texts += [
        f"{generate_text(rng, n)} {passage} {generate_text(rng, 30 - n)}"
        for n in range(0, 30, 2)
    ]
    texts += [original] * 20 + [
        apply_random_edits(rng, original, n % 9) for n in range(30)
    ]
    texts += [
        None,
        None,
        "",
        " \t\r\n",
        "one",
        "ONE",
        "one two",
        "a " * 400,
        "a " * 70,
        "\0" * 90,
    ]
    texts += ["12 34 ?!", "É é\xa0e\x0bf\x0cg 😀", "x" * 3000, generate_text(rng, 9000)]
    ids = rng.sample(range(-50, 10_000), len(texts))
    rows = list(zip(ids, texts))
    return [
        *rows,
        rows[0],
        (ids[1], generate_text(rng, 20)),
        (None, texts[2]),
        (2**63 - 2, texts[3]),
    ]


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: F.lit("clash") for name in (*names, "odd.name")})
