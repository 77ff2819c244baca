"""Archive web pages as WARC 1.1 records in seekable Zstandard bundles, and read them back.

An archive is a folder with ``bundles`` and a Parquet ``index`` that maps each record id to its bundle,
its frame and its offset within that frame. Reading one record decompresses one frame.

Every task attempt writes bundles under new names, and only those in the committed index belong to the
archive. A lost executor can therefore leave orphan files, but never a missing or duplicate record.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.arrays import split_batches_by_size, sizes_to_offsets
from gaugeline.llm.seekable import FrameReader, FrameWriter
from gaugeline.operators.joins import join_lookup
from gaugeline.operators.stationary import PrepartitionedTable
from gaugeline.sources.folders import as_uri
from gaugeline.storage import Folder, materialize, task_count

# The WARC 1.1 profile URI for a revisit record with an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX_SCHEMA = (
    "record_id string, bundle string, frame bigint, offset bigint, length bigint"
)
_HEADER_TERMINATOR = b"\r\n\r\n"


def _record_id_sql(page_id: str, url_hash: str) -> str:
    """Build SQL for a name-based UUID, so that a revisit can derive its response's id without a lookup."""
    digest = f"md5(concat_ws(':', coalesce(CAST({page_id} AS STRING), ''), {url_hash}, payload_digest))"
    return f"regexp_replace({digest}, '(.{{8}})(.{{4}}).(...).(...)(.{{12}})', '<urn:uuid:$1-$2-3$3-8$4-$5>')"


def _header_sql(first_line: str, fields: dict[str, str]) -> str:
    """Build SQL for a header that ends in a blank line. Null fields are omitted."""
    lines = ", ".join(f"'{name}: ' || {value}" for name, value in fields.items())
    return rf"concat_ws('\r\n', '{first_line}', {lines}, '\r\n')"


def _header_field_sql(name: str) -> str:
    return rf"nullif(regexp_extract(header, '\r\n{name}: ([^\r]*)'), '')"


def warc_records(
    pages: DataFrame, min_revisit_bytes: int = 1000, captured_at: datetime | None = None
) -> DataFrame:
    """Convert each row of ``page_id``, ``url`` and ``html`` into a ``record_id`` and a binary ``record``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
    ``page_id`` becomes a response and the others become revisits of it. Null ids sort lowest, and rows tied
    for the largest id are all responses. Duplicate rows produce identical records. Null html becomes an
    empty payload and a null url becomes ``about:blank``. Spaces and line breaks in a url are
    percent-encoded. A very long page is still one record, whose frame grows to hold it, and an empty table
    produces no records. Other columns are ignored.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    url_sql = r"replace(replace(replace(coalesce(url, 'about:blank'), ' ', '%20'), '\r', '%0D'), '\n', '%0A')"
    captures = pages.selectExpr(
        "CAST(page_id AS BIGINT)", f"{url_sql} AS url", "coalesce(html, '') AS payload"
    )
    captures = captures.selectExpr(
        "*", "xxhash64(url) AS url_hash", "sha1(payload) AS payload_digest"
    )
    originals = (
        captures.filter(f"octet_length(payload) >= {min_revisit_bytes:d}")
        .groupBy("payload_digest")
        .agg(
            F.expr("max(struct(page_id, url_hash)) AS original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1 AND original.page_id IS NOT NULL")
    )
    http_fields = {
        "Content-Type": "'text/html; charset=utf-8'",
        "Content-Length": "octet_length(payload)",
    }
    warc_fields = {
        "WARC-Type": "IF(is_revisit, 'revisit', 'response')",
        "WARC-Record-ID": "record_id",
        "WARC-Date": f"'{warc_date}'",
        "WARC-Target-URI": "url",
        "WARC-Payload-Digest": "'sha1:' || payload_digest",
        "WARC-Profile": f"IF(is_revisit, '{REVISIT_PROFILE}', NULL)",
        "WARC-Refers-To": f"IF(is_revisit, {_record_id_sql('original.page_id', 'original.url_hash')}, NULL)",
        "Page-ID": "page_id",
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": "octet_length(block)",
    }
    return (
        PrepartitionedTable(captures, ["payload_digest"])
        .join(originals)
        .withColumn(
            "is_revisit",
            F.expr("original IS NOT NULL AND NOT page_id <=> original.page_id"),
        )
        .withColumn("record_id", F.expr(_record_id_sql("page_id", "url_hash")))
        .withColumn(
            "block",
            F.expr(
                f"{_header_sql('HTTP/1.1 200 OK', http_fields)} || IF(is_revisit, '', payload)"
            ),
        )
        .selectExpr(
            "record_id",
            rf"binary({_header_sql('WARC/1.1', warc_fields)} || block || '\r\n\r\n') AS record",
        )
    )


def _write_bundles(
    uri: str,
    frame_bytes: int,
    bundle_frames: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write records to bundles one frame at a time, and yield their index entries."""
    filesystem, folder = fs.FileSystem.from_uri(uri)
    frames = split_batches_by_size(batches, "record", frame_bytes)
    for first_frame in frames:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(
            f"{folder}/{bundle}", compression=None
        ) as stream:
            writer = FrameWriter(stream, level)
            for frame in chain([first_frame], islice(frames, bundle_frames - 1)):
                records = frame["record"].to_pylist()
                frame_index, lengths = writer.append(b"".join(records)), list(
                    map(len, records)
                )
                yield pa.record_batch(
                    {
                        "record_id": frame["record_id"],
                        "bundle": [bundle] * len(frame),
                        "frame": [frame_index] * len(frame),
                        "offset": sizes_to_offsets(lengths)[:-1],
                        "length": lengths,
                    }
                )
            writer.finish()


def _read_frames(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the requested records from their frames, and split each into its WARC header and payload."""
    filesystem, folder = fs.FileSystem.from_uri(uri)
    index_entries = (entry for batch in batches for entry in batch.to_pylist())
    for bundle, bundle_entries in groupby(index_entries, itemgetter("bundle")):
        with filesystem.open_input_file(f"{folder}/{bundle}") as stream:
            reader = FrameReader(stream)
            for frame_index, entries in groupby(bundle_entries, itemgetter("frame")):
                frame = reader[frame_index]
                records = (
                    frame[
                        e["offset"] : e["offset"]
                        + e["length"]
                        - len(_HEADER_TERMINATOR)
                    ]
                    for e in entries
                )
                headers, _, payloads = zip(
                    *(record.split(_HEADER_TERMINATOR, 2) for record in records)
                )
                yield pa.record_batch(
                    {"header": pa.array(headers), "payload": pa.array(payloads)}
                )


class WarcArchive:
    """A WARC archive in a folder that all executors can access through ``pyarrow.fs``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._bundles = as_uri(Folder(spark, f"{path}/bundles").qualified_path())

    def write(
        self,
        records: DataFrame,
        frame_bytes: int = 2**19,
        bundle_frames: int = 4096,
        level: int = 3,
    ) -> None:
        """Write the output of ``warc_records`` to a new archive. Records are never split across frames."""
        writer = partial(
            _write_bundles, self._bundles, frame_bytes, bundle_frames, level
        )
        records.select("record_id", "record").mapInArrow(
            writer, _INDEX_SCHEMA
        ).write.parquet(f"{self.path}/index")

    def index(self) -> DataFrame:
        """Return each record's ``record_id``, ``bundle``, ``frame``, ``offset`` in the frame and ``length``."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.path}/index")

    def read(self, record_ids: DataFrame | None = None) -> DataFrame:
        """Return the header fields and payload of all records, or only of those in ``record_ids``.

        A revisit has an empty payload, and ``refers_to`` is the record id of its response.
        """
        entries = self.index()
        if record_ids is not None:
            entries = join_lookup(
                entries, record_ids.select("record_id"), ["record_id"], "left_semi"
            )
        return (
            entries.drop("record_id")
            .repartition(task_count(self.spark), "bundle", "frame")
            .sortWithinPartitions("bundle", "frame", "offset")
            .mapInArrow(
                partial(_read_frames, self._bundles), "header binary, payload binary"
            )
            .withColumn("header", F.col("header").cast("string"))
            .selectExpr(
                f"{_header_field_sql('WARC-Record-ID')} AS record_id",
                f"{_header_field_sql('WARC-Type')} AS record_type",
                f"CAST({_header_field_sql('Page-ID')} AS BIGINT) AS page_id",
                f"{_header_field_sql('WARC-Target-URI')} AS url",
                f"CAST({_header_field_sql('WARC-Date')} AS TIMESTAMP) AS captured_at",
                f"{_header_field_sql('WARC-Refers-To')} AS refers_to",
                f"substring_index({_header_field_sql('WARC-Payload-Digest')}, ':', -1) AS stated_digest",
                "payload",
            )
        )

    def audit(self) -> DataFrame:
        """Compute the size and digest of every record's payload, resolving revisits to their responses.

        Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, the page that a revisit
        ``refers_to``, and ``is_intact``, which is true if the computed digest matches the one in the header.
        """
        records = materialize(
            self.read()
            .selectExpr(
                "*",
                "bigint(length(payload)) AS payload_bytes",
                "sha1(payload) AS payload_digest",
            )
            .drop("payload", "url", "captured_at")
        )
        responses = records.filter("record_type = 'response'")
        response_lookup = responses.selectExpr(
            "record_id AS refers_to",
            "page_id AS response_page",
            "payload_bytes",
            "payload_digest",
        )
        revisits = records.filter("record_type = 'revisit'").drop(
            "payload_bytes", "payload_digest"
        )
        return (
            join_lookup(revisits, response_lookup.distinct(), ["refers_to"])
            .unionByName(responses, allowMissingColumns=True)
            .selectExpr(
                "page_id",
                "payload_bytes",
                "payload_digest",
                "record_type",
                "response_page AS refers_to",
                "payload_digest <=> stated_digest AS is_intact",
            )
        )
