"""Exact Jaccard similarity self-join over documents' word n-grams, using prefix trees.

1. Convert each text to a globally ordered shingle set, and deduplicate the sets, keeping a count.
2. Apply prefix filtering: similar sets must share several of their leading shingles (*prefixes*).
   A set's *home* bucket is its prefix shingle that occurs in the most prefixes. A set that overlaps
   enough with any bucket's sets is assigned to the greater of that bucket and its own (the *host*),
   so every similar pair shares a bucket.
3. Hash-partition each bucket into parts of bounded size. Each pair of parts forms a *tile*, in
   which one part is indexed in a `PrefixTree` and the other probes it.
4. Emit one row per set in each tile rather than per link, with its link count and the first set in
   its local component. Spark merges these into global connected components.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfgraph.algorithms.components import connected_components
from shelfgraph.llm.arrays import lengths_to_offsets, concat_ranges
from shelfgraph.llm.prefix_tree import PrefixTree
from shelfgraph.llm.scratch import ScratchTable, ScratchWriter, scratch_tables
from shelfgraph.llm.shingles import Shingler
from shelfgraph.llm.tasks import map_groups, replace_text
from shelfgraph.llm.words import to_binary_array
from shelfgraph.operators.skew import HotKeys, salted_join

# Target maximum number of sets and shingles in each part of a bucket.
PART_SETS = 1024
PART_SHINGLES = 1 << 19

# A prefix holds as many shingles as a similar set may lack, extended by 2 plus a quarter of that.
# Prefixes of similar sets overlap by at least the extension, which boilerplate alone rarely does.
_MIN_EXTENSION = 2
_EXTENSION_SHARE = 4

# Maximum number of 64-bit words in the candidate Bloom filter, so that it can be broadcast.
_FILTER_WORDS = 1 << 20

_NODE = "struct<doc_id: bigint, set_id: bigint>"


def cluster_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Words are split on ASCII whitespace, with A-Z lowercased. Two rows are linked if the sets of
    ``shingle_words``-word shingles of their full ``text`` have a Jaccard similarity of at least
    ``threshold``; a shorter text is a single shingle. Shingles are compared by 56-bit hashes.
    ``component_id`` is the smallest id in the row's connected component.

    A row with no words (including null text) or a null id has no links and forms its own component.
    Rows with the same id are evaluated independently, and duplicate rows link like any other copies.
    Empty input produces empty output. Other columns are ignored.
    """
    clusters = _compute_clusters(documents, shingle_words, threshold)
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each `cluster_near_duplicates` cluster.

    Rows with identical ``doc_id`` and ``text`` are deduplicated even if they have no words.
    """
    canonical_keys = (
        _compute_clusters(documents, shingle_words, threshold)
        .filter("is_first")
        .select("row_key")
    )
    keyed = documents.select(_row_key().alias("row_key"), F.struct("*").alias("row"))
    return (
        keyed.join(canonical_keys, "row_key", "left_semi")
        .dropDuplicates(["row_key"])
        .select("row.*")
    )


def _row_key() -> Column:
    parts = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("doc_id", "text")
    )
    return F.unhex(F.sha2(F.concat_ws(" ", *parts), 256)).substr(1, 16)


def _compute_clusters(
    documents: DataFrame, shingle_words: int, min_similarity: float
) -> DataFrame:
    if shingle_words < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "shingles need a word, and the threshold lies above 0 and up to 1"
        )
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    texts = documents.select(
        F.col("doc_id").cast("bigint"), _row_key().alias("row_key"), "text"
    )
    shingler = Shingler.fit(documents, shingle_words)
    with scratch_tables() as write:
        return ScratchTable(_similarity_join(texts, shingler, threshold, write)).rows


def _similarity_join(
    texts: DataFrame, shingler: Shingler, threshold: Fraction, write: ScratchWriter
) -> DataFrame:
    signatures = replace_text(
        texts,
        partial(_compute_signatures, shingler, threshold),
        "n_shingles bigint, fingerprint binary, prefix array<bigint>",
    )
    rows = write(signatures.withColumn("set_id", F.monotonically_increasing_id())).rows
    can_link = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    sets = _deduplicate_sets(rows.filter(can_link), write)
    tiles = _replicate_to_tiles(
        _with_texts(_assign_candidate_buckets(sets, threshold, write), texts), shingler
    )
    tile_edges = map_groups(
        tiles,
        ["host", "low", "high"],
        partial(_join_tile, threshold),
        f"src {_NODE}, dst {_NODE}, links bigint",
    )
    edges = write(tile_edges).rows
    components = connected_components(edges).withColumnRenamed("id", "node")
    link_counts = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("links").alias("links")
    )
    set_clusters = sets.rows.join(
        components.join(link_counts, "node"), "node", "left"
    ).select(
        "fingerprint",
        F.coalesce("component", "node").alias("first"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    hot_keys = HotKeys.of(rows, "fingerprint", row_count=sets.totals["most_copies"])
    singleton_columns = {"first": F.struct("doc_id", "set_id"), "n_links": F.lit(0)}
    return (
        salted_join(
            rows.filter(can_link).drop("prefix"),
            set_clusters,
            "fingerprint",
            hot=hot_keys,
        )
        .unionByName(
            rows.filter(~can_link).drop("prefix").withColumns(singleton_columns)
        )
        .withColumn("component_id", F.col("first.doc_id"))
        .withColumn("is_first", F.col("first.set_id") == F.col("set_id"))
        .drop("fingerprint", "set_id", "first")
    )


def _compute_signatures(
    shingler: Shingler, threshold: Fraction, texts: pa.Array
) -> dict:
    shingles, offsets = shingler.sets(texts)
    sizes = np.diff(offsets)
    max_missing = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )
    prefix_lengths = np.minimum(
        max_missing + _MIN_EXTENSION + max_missing // _EXTENSION_SHARE, sizes
    )
    prefixes = shingles[concat_ranges(offsets[:-1], prefix_lengths)]
    return {
        "n_shingles": sizes,
        "fingerprint": [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(shingles, offsets[1:-1])
        ],
        "prefix": pa.ListArray.from_arrays(
            lengths_to_offsets(prefix_lengths), prefixes
        ),
    }


def _deduplicate_sets(rows: DataFrame, write: ScratchWriter) -> ScratchTable:
    """Deduplicate sets by fingerprint, keeping the first row's ``node`` and a ``copies`` count."""
    node = F.struct("doc_id", "set_id").alias("node")
    first_row = F.min(
        F.struct(node, "set_id", "row_key", "n_shingles", "prefix")
    ).alias("first")
    sets = rows.groupBy("fingerprint").agg(first_row, F.count("*").alias("copies"))
    sets = sets.select("fingerprint", "copies", "first.*")
    return write(sets, sets=F.count("*"), most_copies=F.max("copies"))


def _assign_candidate_buckets(
    sets: ScratchTable, threshold: Fraction, write: ScratchWriter
) -> DataFrame:
    """Return a row per set and candidate bucket (``host``), with the bucket's ``parts`` count."""
    postings = sets.rows.select(
        "set_id", "n_shingles", F.explode("prefix").alias("shingle")
    )
    shingle_counts = postings.groupBy("shingle").agg(F.count("*").alias("holders"))
    shared_shingles = write(shingle_counts.filter("holders > 1"), most=F.max("holders"))
    hot_shingles = HotKeys.of(
        postings, "shingle", row_count=shared_shingles.totals["most"]
    )
    home_bucket = F.max(F.struct("holders", "shingle")).over(
        Window.partitionBy("set_id")
    )
    bucketed = salted_join(
        postings, shared_shingles.rows, "shingle", hot=hot_shingles
    ).withColumn("home", home_bucket)
    shared_postings = write(bucketed.drop("holders")).rows
    bucket_stats = shared_postings.groupBy("shingle", F.col("home").alias("host")).agg(
        F.min("n_shingles").alias("smallest"),
        F.max("n_shingles").alias("largest"),
        F.count("*").alias("residents"),
    )
    size, (numer, denom) = F.col("n_shingles"), threshold.as_integer_ratio()
    length_filter = (size * denom >= F.col("smallest") * numer) & (
        size * numer <= F.col("largest") * denom
    )
    assignments = write(
        salted_join(shared_postings, bucket_stats, "shingle", hot=hot_shingles)
        .filter(length_filter & F.expr("host <> home OR residents > 1"))
        .groupBy("set_id", "n_shingles", "home", "host")
        .count()
        .filter(F.col("count") >= _min_prefix_overlap(size, threshold))
        .withColumn("host", F.greatest("host", "home"))
        .select(
            "set_id",
            F.col("host.shingle").alias("host"),
            F.expr("host = home AS is_home"),
        )
        .distinct()
        .join(sets.rows.drop("prefix", "fingerprint"), "set_id")
    ).rows
    load_factor = F.greatest(
        F.count("*") / PART_SETS, F.sum("n_shingles") / PART_SHINGLES
    )
    part_counts = assignments.groupBy("host").agg(
        F.count("*").alias("guests"),
        F.least(F.ceil(load_factor), F.count("*")).alias("parts"),
    )
    hot_buckets = HotKeys.of(assignments, "host", row_count=sets.totals["sets"])
    return salted_join(
        assignments,
        part_counts.filter("guests > 1").drop("guests"),
        "host",
        hot=hot_buckets,
    )


def _min_prefix_overlap(size: Column, threshold: Fraction) -> Column:
    """Return a lower bound on the prefix overlap between a set of this size and any similar set."""
    numer, denom = threshold.as_integer_ratio()
    min_size = F.floor(size * numer / denom)
    extension = _MIN_EXTENSION + F.floor(
        min_size * (denom - numer) / (denom * _EXTENSION_SHARE)
    )
    return F.least(extension, min_size)


def _with_texts(assignments: DataFrame, texts: DataFrame) -> DataFrame:
    """Join texts to assignments. A Bloom filter drops most unmatched texts before the shuffle."""
    key_hash = F.xxhash64("row_key")
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_FILTER_WORDS)).alias("word")
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bloom_filter = assignments.groupBy(word_index).agg(F.bit_or(mask).alias("bits"))
    with_bits = texts.select("row_key", "text", word_index).join(
        F.broadcast(bloom_filter), "word"
    )
    candidate_texts = with_bits.filter(mask.bitwiseAND(F.col("bits")) != 0).select(
        "row_key", "text"
    )
    # Force a sort-merge join: both sides grow with the corpus, so neither is safe to broadcast.
    return assignments.join(candidate_texts.hint("merge"), "row_key")


def _replicate_to_tiles(assignments: DataFrame, shingler: Shingler) -> DataFrame:
    """Replicate each full shingle set to every tile (``low``, ``high``) containing its ``part``."""
    with_shingles = replace_text(
        assignments,
        lambda texts: {"shingles": to_binary_array(*shingler.sets(texts))},
        "shingles binary",
    )
    return (
        with_shingles.withColumn("part", F.pmod(F.xxhash64("set_id"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
        .select(
            "host",
            "low",
            "high",
            "part",
            "set_id",
            "node",
            "copies",
            "is_home",
            "shingles",
        )
    )


def _join_tile(threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Find similar pairs with at least one set in its home bucket; return a row per linked set."""
    tile = tile.take(np.unique(tile["set_id"].to_numpy(), return_index=True)[1])
    sets = [
        np.frombuffer(shingles, np.int64) for shingles in tile["shingles"].to_pylist()
    ]
    part, copies, is_home = (
        tile[name].to_numpy() for name in ("part", "copies", "is_home")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    build_rows = np.flatnonzero(part == low)
    probe_rows = np.flatnonzero(part == high)
    roots = np.arange(len(sets))
    link_counts = np.zeros(len(sets), np.int64)
    tree = PrefixTree([sets[i] for i in build_rows])
    probe_sets = [sets[i] for i in probe_rows]
    for build_idx, probe_indices in (
        tree.similar(probe_sets, threshold) if probe_sets else ()
    ):
        row = build_rows[build_idx]
        neighbors = probe_rows[probe_indices]
        neighbors = neighbors[
            (is_home[row] | is_home[neighbors]) & ((neighbors > row) | (low != high))
        ]
        link_counts[row] += copies[neighbors].sum()
        link_counts[neighbors] += copies[row]
        roots_to_merge = np.append(roots[neighbors], roots[row])
        if roots_to_merge.min() < roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    linked = np.flatnonzero(link_counts)
    nodes = tile["node"]
    return pa.table(
        {
            "src": nodes.take(linked),
            "dst": nodes.take(roots[linked]),
            "links": link_counts[linked],
        }
    )
