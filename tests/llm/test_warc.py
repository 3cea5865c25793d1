"""Test WARC round trips and file layout. All pages and records are synthetic."""

import gzip
import hashlib
import json
import random
import zlib
from pathlib import Path

import pytest

from ratingflow.llm import warc
from ratingflow.llm.warc_format import locate
from tests.llm.corpus import documents, sort_rows, random_text, with_edge_case_rows
from tests.support import collect_sorted

PAGES_SCHEMA = "page_id bigint, url string, html string"
RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def record(number: int) -> bytes:
    block = random.Random(number).randbytes(20_000)
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: a:{number}\r\nNote: one\r\n two\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def read_gzip_members(path: str) -> list[tuple[int, int, bytes]]:
    """Return the offset, compressed length and decompressed content of each gzip member in a file."""
    data = Path(locate(path)[1]).read_bytes()
    offset = 0
    members = []
    while offset < len(data):
        decompressor = zlib.decompressobj(wbits=31)
        content = decompressor.decompress(data[offset:])
        members.append(
            (offset, len(data) - len(decompressor.unused_data) - offset, content)
        )
        offset += members[-1][1]
    return members


def test_pages_round_trip_and_duplicates_become_revisits_of_the_smallest_id(
    spark, tmp_path
):
    rng = random.Random(17)
    texts = [random_text(rng, 40) for _ in range(10)]
    boundary_cases = ["é" * 50, "x" * 99, RECORD_LIKE_PAYLOAD * 3] * 2
    urls = [
        None,
        "",
        "http://a.example/b c\r\nWARC-Type: x",
        "http://a.example/é?q=%20",
    ]
    pages = [
        (page_id, rng.choice(urls), html)
        for page_id, html in with_edge_case_rows(
            [*texts, *boundary_cases, *[texts[5]] * 20]
        )
    ]
    output_dir = tmp_path / "web 100%"
    written = warc.write_archives(
        documents(spark, pages, PAGES_SCHEMA),
        str(output_dir / "whole"),
        archive_bytes=4_000,
    )
    normalised = warc.normalise_archives(written, str(output_dir / "seekable"))
    records = warc.read_records(warc.read_index(normalised)).collect()

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        min_id = min(
            (
                other_id
                for other_id, _, other_html in pages
                if other_html == html and other_id is not None
            ),
            default=None,
        )
        record_fields = (
            ("revisit", min_id, None)
            if len(payload) >= 100 and page_id != min_id
            else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert sort_rows([row[name] for name in columns] for row in records) == sort_rows(
        expected
    )
    escaped_urls = {
        "about:blank",
        "http://a.example/b%20c%0D%0AWARC-Type:%20x",
        "http://a.example/%C3%A9?q=%20",
    }
    assert {row.url for row in records} == escaped_urls

    archives = warc.read_manifest(spark, str(output_dir / "seekable")).collect()
    assert len(archives) > 3
    for archive in archives:
        (source_member,), members = read_gzip_members(
            archive.source
        ), read_gzip_members(archive.path)
        assert (
            b"".join(content for _, _, content in members) == source_member[2]
            and len(members) == archive.records
        )
        index = map(
            json.loads,
            Path(locate(archive.path + warc.INDEX_SUFFIX)[1]).read_text().splitlines(),
        )
        assert [(entry["offset"], entry["length"]) for entry in index] == [
            member[:2] for member in members
        ]
    with pytest.raises(FileExistsError):
        warc.normalise_archives(written, str(output_dir / "whole"))


def test_normalise_accepts_any_gzip_layout_and_recovers_records_before_corruption(
    spark, tmp_path
):
    warc_bytes = b"".join(map(record, range(5)))
    # The last three files are intentionally corrupt.
    sources = {
        "one.warc.gz": (gzip.compress(warc_bytes), 5),
        "two.warc.gz": (
            gzip.compress(warc_bytes[:30_000]) + gzip.compress(warc_bytes[30_000:]),
            5,
        ),
        "not compressed.warc": (warc_bytes, 5),
        "cut.warc.gz": (gzip.compress(warc_bytes)[:50_000], 2),
        "short.warc": (warc_bytes[:70_000], 3),
        "other.warc": (b"no archive\n", 0),
    }
    (tmp_path / "in").mkdir()
    for name, (content, _) in sources.items():
        (tmp_path / "in" / name).write_bytes(content)
    normalised = warc.normalise_archives(
        warc.find_archives(spark, str(tmp_path / "in")), str(tmp_path / "out")
    )
    archives = {
        archive.source.rpartition("/")[2]: archive for archive in normalised.collect()
    }
    for name, (content, valid_count) in sources.items():
        assert [member[2] for member in read_gzip_members(archives[name].path)] == [
            record(number) for number in range(valid_count)
        ]
        assert (archives[name].error is None) == (valid_count == 5)
        assert (tmp_path / "in" / name).read_bytes() == content
    filtered_df = warc.read_records(warc.read_index(normalised).filter("url = 'a:3'"))
    assert (
        collect_sorted(filtered_df, "record_type", "payload")
        == [("resource", random.Random(3).randbytes(20_000))] * 3
    )


def test_task_retry_is_idempotent(tmp_path):
    def run_task() -> dict[str, bytes]:
        written = warc._write_archive(
            map(record, range(3)), str(tmp_path), "part", 1 << 30, 1
        )
        warc._normalise_archive(written["path"], str(tmp_path), 1)
        return {path.name: path.read_bytes() for path in tmp_path.iterdir()}

    first_output = run_task()
    assert len(first_output) == 3 and run_task() == first_output
