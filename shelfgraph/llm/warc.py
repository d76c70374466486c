"""Web archives stored as seekable Zstandard bundles, so fetching a record takes one small read.

An archive is a directory with ``bundles/*.warc.zst`` and an ``index`` table that maps each record
id to its bundle, frame and offset within that frame. Tasks write the bundles before Spark commits
the index; bundles that the index does not reference are not part of the archive.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfgraph.llm import shared_files
from shelfgraph.llm.scratch import ScratchTable, write_table
from shelfgraph.llm.seekable import SeekableReader, SeekableWriter
from shelfgraph.llm.tasks import Batches, map_partitions
from shelfgraph.llm.warc_records import format_record, parse_records
from shelfgraph.operators.skew import HotKeys, salted_join
from shelfgraph.session import shuffle_partitions

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)

# Number of consecutive frames assigned to a task together, so large bundles are read in parallel.
_FRAMES_PER_READ = 16


@dataclass(frozen=True)
class ArchiveLayout:
    """Frames roll over at ``frame_bytes`` uncompressed, and bundles at ``bundle_bytes`` on disk."""

    frame_bytes: int = 256 << 10
    bundle_bytes: int = 1 << 30
    compression_level: int = 3


@dataclass(frozen=True)
class Archive:
    """An indexed WARC archive stored in ``folder``."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        min_revisit_bytes: int = 0,
        layout: ArchiveLayout = ArchiveLayout(),
        captured_at: datetime | None = None,
    ) -> Archive:
        """Write one record for each row (``page_id``, ``url``, ``html``) into a new archive.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` gets a
        response record and the rest get revisits. Null ids sort last; ``record_id`` breaks ties.

        Null ``html`` becomes an empty payload, and a large payload produces an oversized frame. A
        missing ``url`` becomes ``about:blank``, and spaces and control characters in URLs are
        percent-encoded. Duplicate rows produce identical records. Empty input produces an empty
        archive. Other columns are ignored.
        """
        spark = pages.sparkSession
        archive = cls(spark, str(folder).rstrip("/"))
        captures = _build_captures(pages)
        canonical = _find_canonical_records(
            captures.where(F.length("payload") >= min_revisit_bytes)
        )
        hot_keys = HotKeys.of(
            captures, "content", row_count=canonical.totals["most_copies"]
        )
        is_revisit = F.col("original.record_id") != F.col("record_id")
        records = salted_join(
            captures, canonical.rows, "content", "left", hot_keys
        ).select(
            "record_id",
            "page_id",
            "url",
            "payload",
            F.when(is_revisit, F.col("original.page_id")).alias("refers_to"),
            F.when(is_revisit, F.col("original.record_id")).alias("refers_to_record"),
        )
        date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        write_partition = partial(_write_bundles, archive._bundles, layout, date)
        index = map_partitions(
            records, write_partition, from_arrow_schema(_INDEX_SCHEMA)
        )
        write_table(index.sortWithinPartitions("record_id"), f"{archive.folder}/index")
        canonical.release()
        return archive

    @property
    def _bundles(self) -> str:
        return shared_files.qualify_path(self.spark, f"{self.folder}/bundles")

    def index(self) -> DataFrame:
        """Return each ``record_id``'s ``bundle``, ``frame``, in-frame ``offset`` and ``length``."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def records(self) -> DataFrame:
        """Read all records. Revisits have a null ``payload`` but still report its length."""
        frames = (
            self.index().groupBy("bundle", "frame").agg(F.sum("length").alias("length"))
        )
        return self._read(frames.withColumn("offset", F.lit(0)))

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Look up `records` by ``record_id``, reading only the frames that contain them."""
        return self._read(
            self.index().join(record_ids.select("record_id").distinct(), "record_id")
        )

    def _read(self, places: DataFrame) -> DataFrame:
        frame_group = F.floor(F.col("frame") / _FRAMES_PER_READ)
        partitioned_df = places.repartition(
            shuffle_partitions(self.spark), "bundle", frame_group
        )
        return map_partitions(
            partitioned_df.sortWithinPartitions("bundle", "frame"),
            partial(_read_indexed_records, self._bundles),
            from_arrow_schema(_RECORDS_SCHEMA),
        )


def _build_captures(pages: DataFrame) -> DataFrame:
    """Return pages with their payload, content hash and a record id derived only from the row."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_df = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "content", F.unhex(F.sha2("payload", 256))
    )
    row_hash = F.sha2(F.to_json(F.struct("page_id", "url", "content")), 256)
    uuid_pattern = "(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    record_id = F.regexp_replace(row_hash, uuid_pattern, "urn:uuid:$1-$2-8$3-a$4-$5")
    return hashed_df.withColumn("record_id", record_id)


def _find_canonical_records(captures: DataFrame) -> ScratchTable:
    """Select the canonical record (``original``) for each duplicated ``content`` hash."""
    canonical = F.min(
        F.struct(F.col("page_id").isNull().alias("is_last"), "page_id", "record_id")
    )
    copy_count = F.count("*").alias("copies")
    content_groups = captures.groupBy("content").agg(
        canonical.alias("original"), copy_count
    )
    return ScratchTable(content_groups.where("copies > 1"), most_copies=F.max("copies"))


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _iter_frames(
    pages: Iterable[dict], frame_bytes: int, date: str
) -> Iterator[tuple[bytes, list]]:
    """Yield each frame's uncompressed content and the index entries for its records."""
    content, entries = bytearray(), []
    for page in pages:
        record = format_record(page, date)
        entries.append(page | {"offset": len(content), "length": len(record)})
        content += record
        if len(content) >= frame_bytes:
            yield content, entries
            content, entries = bytearray(), []
    if entries:
        yield content, entries


def _write_bundles(
    folder: str, layout: ArchiveLayout, date: str, pages: Batches
) -> Batches:
    frames = _iter_frames(_iter_rows(pages), layout.frame_bytes, date)
    for first_frame in frames:
        file_name = shared_files.unique_file_name(".warc.zst")
        with shared_files.create(f"{folder}/{file_name}") as sink:
            writer = SeekableWriter(sink, layout.compression_level)
            for content, entries in chain([first_frame], frames):
                location = {"bundle": file_name, "frame": writer.add_frame(content)}
                yield pa.RecordBatch.from_pylist(
                    [entry | location for entry in entries], _INDEX_SCHEMA
                )
                if sink.tell() >= layout.bundle_bytes:
                    break
            writer.finish()


def _read_indexed_records(folder: str, places: Batches) -> Batches:
    for file_name, bundle_entries in groupby(_iter_rows(places), itemgetter("bundle")):
        with shared_files.open_file(f"{folder}/{file_name}") as source:
            reader = SeekableReader(source)
            for frame_index, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                content = reader.frame(frame_index)
                slices = (
                    content[e["offset"] : e["offset"] + e["length"]]
                    for e in frame_entries
                )
                records = chain.from_iterable(map(parse_records, slices))
                yield pa.RecordBatch.from_pylist(list(records), _RECORDS_SCHEMA)
