"""Round-trip tests for WARC archives, using the library's reader and a plain Zstandard decoder."""

import base64
import hashlib
import io
import struct
from collections import Counter

import pyarrow.parquet as pq
import pytest
import zstandard

from defect_curves.llm.corpus import SCHEMAS
from defect_curves.llm.queries import archived_pages
from defect_curves.llm.seekable import FrameReader, FrameWriter
from defect_curves.llm.warc import (
    fetch_records,
    find_records,
    read_archive,
    restore_pages,
    write_archive,
)
from defect_curves.llm.warc_records import format_record, parse_records
from tests.llm.texts import prose, table

# Synthetic page body and URL that mimic WARC record and header syntax.
TRICKY_HTML = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
TRICKY_URL = "http://x/é\r\nPage-ID: 0"
PAGES = [
    (1, "http://x/1", "same"),
    (2, "http://x/2", "same"),
    (9, "http://x/9", "same"),
    (9, "http://x/9", "same"),
    (None, "http://x/", "same"),
    (3, None, None),
    (4, "http://x/4", ""),
    (5, TRICKY_URL, TRICKY_HTML),
    (None, None, "alone"),
]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("min_bytes, empty_refers_to", [(0, 4), (1, None)])
def test_writes_revisit_records_and_handles_edge_case_rows(
    spark, tmp_path, min_bytes, empty_refers_to
):
    archive_dir = str(tmp_path / "an archive é")
    write_archive(table(spark, PAGES, SCHEMAS["pages"]), archive_dir, min_bytes)
    expected = Counter()
    for (page_id, _, html), refers_to in zip(
        PAGES, [9, 9, None, None, 9, empty_refers_to, *[None] * 3]
    ):
        payload = (html or "").encode()
        record_type = "revisit" if refers_to else "response"
        expected[
            page_id,
            record_type,
            refers_to,
            digest(html),
            len(payload),
            None if refers_to else payload,
        ] += 1
    records = read_archive(spark, archive_dir).collect()
    assert Counter((row.page_id, *row[3:]) for row in records) == expected
    assert {"about:blank", "http://x/%C3%A9%0D%0APage-ID:%200"} < {
        row.url for row in records
    }


def test_splits_into_bundles_and_frames_with_random_access(spark, tmp_path):
    pages = [(i, f"http://x/{i}", prose(i, 4000 if i == 7 else 50)) for i in range(300)]
    pages_df = table(spark, pages, SCHEMAS["pages"])
    index_df = write_archive(
        pages_df, str(tmp_path), frame_bytes=3000, bundle_bytes=12_000
    )
    entries = index_df.collect()
    assert (
        8
        < len({entry.bundle for entry in entries})
        < len({entry[2:4] for entry in entries})
        < 300
    )

    streamed_page_ids = []
    for bundle in (tmp_path / "bundles").iterdir():
        reader = zstandard.ZstdDecompressor().stream_reader(bundle.read_bytes())
        streamed_page_ids += (
            record.page_id for record in parse_records(reader.readall())
        )
    assert sorted(streamed_page_ids) == list(range(300))

    fetched_rows = fetch_records(
        index_df.filter("page_id IN (7, 8, 250)"), str(tmp_path)
    ).collect()
    assert {row.page_id: row.payload.decode() for row in fetched_rows} == {
        i: pages[i][2] for i in (7, 8, 250)
    }
    (tmp_path / "bundles" / "left-by-a-lost-task.warc.zst").write_bytes(b"half a frame")
    assert read_archive(spark, str(tmp_path)).count() == 300


@pytest.mark.parametrize(
    "pages", [[*PAGES, (9, None, "other"), (8, None, "other")], []]
)
def test_restores_every_page(spark, tmp_path, pages):
    write_archive(table(spark, pages, SCHEMAS["pages"]), str(tmp_path))
    restored = restore_pages(spark, str(tmp_path)).collect()
    assert Counter((row.page_id, row.html) for row in restored) == Counter(
        (page_id, html or "") for page_id, _, html in pages
    )


def test_finds_record_by_id(spark, tmp_path):
    index_df = write_archive(table(spark, PAGES, SCHEMAS["pages"]), str(tmp_path))
    record_id = index_df.filter("page_id = 5").first().record_id
    lookup_df = table(
        spark, [(record_id,), (record_id,), ("unknown",), (None,)], "record_id string"
    )
    (record,) = find_records(lookup_df, str(tmp_path)).collect()
    assert (record.record_id, record.payload.decode()) == (record_id, TRICKY_HTML)


def test_seek_table_allows_skipping_corrupt_frame():
    sink = io.BytesIO()
    writer = FrameWriter(sink, frame_bytes=8, level=3)
    assert [writer.add(part) for part in (b"abc", b"defg", b"hij")] == [
        (0, 0),
        (0, 3),
        (1, 0),
    ]
    writer.finish()
    data = sink.getvalue()
    assert struct.unpack("<IBI", data[-9:]) == (2, 0, 0x8F92EAB1)
    assert struct.unpack("<II", data[-33:-25]) == (0x184D2A5E, 25)
    assert list(FrameReader(io.BytesIO(data))) == [b"abcdefg", b"hij"]
    assert FrameReader(io.BytesIO(bytes(10) + data[10:]))[1] == b"hij"
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(io.BytesIO(data[:-1]))


def test_detects_corrupt_payload():
    *_, record = format_record(1, None, b"payload", None, "2020-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="damaged"):
        list(parse_records(record.replace(b"payload", b"PAYLOAD")))


def test_sample_archive_matches_source_sizes_and_digests(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    assert sorted(
        row[:3] for row in archived_pages(spark, sample_dir).collect()
    ) == sorted(
        (page["page_id"], len((page["html"] or "").encode()), digest(page["html"]))
        for page in pages
    )
