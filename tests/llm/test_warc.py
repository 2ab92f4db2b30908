"""Tests for WARC archive round trips and byte-level format compliance. All pages are synthetic."""

import base64
import hashlib
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard

from tests.llm.corpus import LONG_TEXT, TextGenerator, table, with_conflicting_columns
from tests.support.tables import assert_rows_equal
from tripledger.llm.warc import read_archive, write_archive

PAGES_SCHEMA = "page_id long, url string, html string"


def build_expected_records(pages, min_revisit_bytes=0):
    """Yield (page_id, payload_bytes, payload_digest, record_type, refers_to) for each page."""
    first_id_by_payload = {}
    for page_id, _, html in sorted(pages, key=lambda page: page[0]):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        is_revisit = first_id != page_id and len(payload) >= min_revisit_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = ("revisit", first_id) if is_revisit else ("response", None)
        yield page_id, len(payload), digest, *type_and_reference


def read_zstd_frames(path):
    """Yield (dictionary, compressed bytes, decompressed bytes) for each zstd frame in a file."""
    content = path.read_bytes()
    magic, size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + size])
    remaining = content[8 + size :]
    while remaining:
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        record = decompressor.decompress(remaining)
        yield dictionary, remaining[
            : len(remaining) - len(decompressor.unused_data)
        ], record
        remaining = decompressor.unused_data


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_edge_case_pages_round_trip(spark, output, min_revisit_bytes):
    pages = [
        (5, "http://x.test/a b\r\nWARC-Type: x", "<p>é\N{TAXI}</p>"),
        (-3, None, "<p>é\N{TAXI}</p>"),
        (7, "", None),
        (8, "http://x.test/ü?q=%20", ""),
        (9, "http://x.test/", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"),
        (10, "http://x.test/", LONG_TEXT),
        (10, "http://x.test/", LONG_TEXT),
        *((n, "http://x.test/gone", "Gone") for n in range(100, 400)),
    ]
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [*pages, (None, None, "no id")])
    )
    write_archive(pages_df, output, min_revisit_bytes=min_revisit_bytes)
    records_df = read_archive(spark, output)

    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert_rows_equal(
        records_df.select(*columns), build_expected_records(pages, min_revisit_bytes)
    )
    by_id = {row.page_id: row for row in records_df.collect()}
    for page_id, _, html in pages:
        assert (
            by_id[by_id[page_id].refers_to or page_id].payload == (html or "").encode()
        )
    assert [by_id[page_id].url for page_id in (5, 7, 8)] == [
        "http://x.test/a%20b%0D%0AWARC-Type:%20x",
        "urn:page:7",
        "http://x.test/%C3%BC?q=%20",
    ]


def test_each_record_is_an_independent_frame_using_the_file_dictionary(spark, output):
    generator = TextGenerator(1)
    template = f"<html><nav>{TextGenerator(2).text(150, 150)}</nav>%s</html>"
    pages = [
        (n, f"http://x.test/{n}", template % generator.text(5, 20)) for n in range(300)
    ]
    pages_df = table(
        spark, PAGES_SCHEMA, [*pages, (300, "http://x.test/again", pages[0][2])]
    )
    size_options = {"dictionary_bytes": 8_000, "file_bytes": 12_000}
    manifest = write_archive(
        pages_df, output, datetime(2024, 5, 1, tzinfo=UTC), **size_options
    ).collect()
    frames = [
        frame for row in manifest for frame in read_zstd_frames(Path(output, row.file))
    ]

    assert len(frames) == 301 and 8 < len(manifest) < 100
    for dictionary, frame, record in frames:
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        header, block = record.split(b"\r\n\r\n", 1)
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"Date: 2024-05-01T00:00:00Z" in header
        )
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    size_without_dictionary = sum(
        len(zstandard.compress(record)) for *_, record in frames
    )
    assert sum(len(frame) for _, frame, _ in frames) < 0.5 * size_without_dictionary

    (revisit,) = (record for *_, record in frames if b"WARC-Type: revisit" in record)
    target_id = revisit.split(b"WARC-Refers-To: ")[1].split()[0]
    (response,) = (
        record for *_, record in frames if b"WARC-Record-ID: " + target_id in record
    )
    assert b"WARC-Target-URI: http://x.test/0\r\n" in response


def test_read_ignores_orphan_file_and_raises_on_truncated_file(spark, output):
    (manifest_row,) = write_archive(
        table(spark, PAGES_SCHEMA, [(1, None, "<p>")]), output
    ).collect()
    path = Path(output, manifest_row.file)
    path.with_name("of-a-lost-task.warc.zst").write_bytes(path.read_bytes())
    assert read_archive(spark, output).count() == 1
    # Truncate the file to simulate corruption.
    path.write_bytes(path.read_bytes()[:-20])
    with pytest.raises(Exception, match="lacks 1 of its records"):
        read_archive(spark, output).collect()


def test_empty_input_produces_empty_archive(spark, output):
    assert write_archive(table(spark, PAGES_SCHEMA, []), output).collect() == []
    assert read_archive(spark, output).collect() == []
