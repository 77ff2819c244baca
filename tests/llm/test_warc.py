"""Round trips through archives. The odd pages are made up for the tests."""

import hashlib
import io
import re
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException

from gaugeline.llm import queries, queries_sql
from gaugeline.llm.seekable import FrameReader
from gaugeline.llm.warc import WarcArchive, warc_records
from tests.llm.samples import make_documents_df, generate_text
from tests.support import assert_same_rows, run_sql

PAGES_SCHEMA = "page_id bigint, url string, html string"
EDGE_CASE_PAGES = [
    (9001, None, None),
    (9002, "http://example.com/a b\r\nWARC-Type: revisit", ""),
    (9003, "http://example.com/é", "WARC/1.1\r\n\r\n😀\0\r\n\r\n"),
    *(
        (page_id, "http://example.com/under", "é" * 499 + "x")
        for page_id in (9004, 9005)
    ),
    *(
        (page_id, "http://example.com/at", "é" * 500)
        for page_id in (None, 9006, 9006, 9007, 9007)
    ),
    *[(None, "", generate_text(1, 400))] * 2,
    (9008, "http://example.com/long", generate_text(2, 200_000)),
]


def test_every_page_round_trips_with_full_payload(spark, tables, stored):
    pages = [*stored("pages", "page_id", "url", "html"), *EDGE_CASE_PAGES]
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            (
                other_id
                for other_id, _, other_html in pages
                if other_html == html and other_id is not None
            ),
            default=None,
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and page_id != canonical_id
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_ref,
                True,
            )
        )
    assert [row[4] for row in expected if row[3] == "revisit"] == [9007] * 3
    input_dir = tables(pages=pages)
    sql_columns, sql_rows = run_sql(input_dir, queries_sql.ARCHIVED_PAGES)
    result_df = queries.archived_pages(spark, input_dir)
    assert result_df.columns == sql_columns
    assert_same_rows(result_df, expected)
    assert_same_rows(sql_rows, expected)


@pytest.fixture
def archive(spark, tmp_path) -> WarcArchive:
    pages_df = make_documents_df(
        spark,
        [(n, f"http://example.com/{n}", generate_text(n % 50, 200)) for n in range(60)],
        PAGES_SCHEMA,
    )
    warc_archive = WarcArchive(spark, str(tmp_path))
    warc_archive.write(
        warc_records(pages_df, captured_at=datetime(2026, 6, 1, tzinfo=UTC)),
        frame_bytes=4000,
        bundle_frames=4,
    )
    return warc_archive


def test_bundles_are_standard_zstd_and_index_locates_records_in_frames(
    archive, tmp_path
):
    entries = archive.index().collect()
    assert (
        len({entry.record_id for entry in entries}) == 60
        and max(entry.frame for entry in entries) == 3
    )
    for entry in entries:
        compressed = (tmp_path / "bundles" / entry.bundle).read_bytes()
        frames = FrameReader(pa.BufferReader(compressed))
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(io.BytesIO(compressed), read_across_frames=True)
            .read()
        )
        assert decompressed == b"".join(frames[i] for i in range(len(frames)))
        header, _, body = frames[entry.frame][
            entry.offset : entry.offset + entry.length
        ].partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, fields["WARC-Record-ID"], fields["WARC-Date"]) == (
            "WARC/1.1",
            entry.record_id,
            "2026-06-01T00:00:00Z",
        )
        assert re.fullmatch(r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", entry.record_id)
        assert body[int(fields["Content-Length"]) :] == b"\r\n\r\n"


def test_read_fetches_only_requested_frame_and_ignores_orphaned_bundles(
    archive, tmp_path
):
    (tmp_path / "bundles" / "lost.warc.zst").write_bytes(b"cut off")
    assert archive.read().count() == 60

    entry_df = (
        archive.index()
        .filter("frame = 1 AND length > 1000")
        .orderBy("record_id")
        .limit(1)
    )
    path = tmp_path / "bundles" / entry_df.first().bundle
    path.write_bytes(bytes(40) + path.read_bytes()[40:])
    (record,) = archive.read(entry_df).collect()
    assert (record.url, record.payload.decode()) == (
        f"http://example.com/{record.page_id}",
        generate_text(record.page_id % 50, 200),
    )
    with pytest.raises(PythonException, match="Zstd"):
        archive.read().collect()
