"""Tests for lossless WARC round trips and deterministic output files. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from namelink.llm import queries, warc_records
from namelink.llm.warc import read_archive, read_manifest, with_responses, write_archive
from namelink.sources import storage
from tests.llm.corpora import prose
from tests.support import assert_same_rows, create_df, rows

SCHEMA = "page_id long, url string, html string"
PAGES = [
    (n, f"https://host{n % 7}.example/{n}", prose(60, n if n % 3 else 0))
    for n in range(600)
]
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "", ""),
    (None, "https://a.example/é x\r\nWARC-Type: revisit", ""),
    (
        -(2**63),
        "https://a.example/" + "x" * 70_000,
        "WARC/1.1\r\nContent-Length: 3\r\n\r\n\x00𠮷\r\n\r\n",
    ),
    (3, "https://a.example/long", prose(400_000, 3)),
    *[(4, "https://a.example/again", "<p>same</p>")] * 3,
    (4, "https://a.example/other", "<p>same</p>"),
    *[(None, None, "<p>nameless</p>")] * 2,
]


def read_archive_files(archive_dir: Path) -> dict[str, bytes]:
    return {
        file.name: file.read_bytes() for file in sorted(archive_dir.glob("*.warc.gz"))
    }


def parse_warc_records(content: bytes) -> list[tuple[dict[str, str], bytes]]:
    """Return (header fields, content block) for each gzip member, asserting it contains exactly one record."""
    records = []
    while content:
        decompressor = zlib.decompressobj(31)
        header, _, body = decompressor.decompress(content).partition(b"\r\n\r\n")
        version, *lines = header.decode("ascii").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        records.append((fields, body[:-4]))
        content = decompressor.unused_data
    return records


def sha1(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("warc") / "my archive"
    write_archive(
        create_df(spark, SCHEMA, PAGES), str(archive_dir), file_bytes=20_000, n_shards=4
    )
    return archive_dir


def test_files_are_valid_sorted_and_filled_to_size_limit(spark, archive):
    files = read_archive_files(archive)
    urls = []
    record_ids = set()
    manifest = sorted(read_manifest(spark, str(archive)).collect())
    assert [row.file for row in manifest] == list(files) and not list(
        archive.glob(".*.open")
    )
    for row, next_row in zip(manifest, [*manifest[1:], None]):
        content = files[row.file]
        (warcinfo, _), *records = parse_warc_records(content)
        uris = [fields["WARC-Target-URI"] for fields, _ in records]
        assert row[1:] == (
            len(records),
            len(content),
            hashlib.sha256(content).hexdigest(),
            uris[0],
            uris[-1],
        )
        assert warcinfo["WARC-Type"] == "warcinfo" and len(content) <= 20_000
        assert len(content) > 19_000 or not next_row or "-000000-" in next_row.file
        assert all(
            fields["WARC-Block-Digest"] == f"sha1:{sha1(block)}"
            for fields, block in records
        )
        urls += uris
        record_ids |= {
            warcinfo["WARC-Record-ID"],
            *(fields["WARC-Record-ID"] for fields, _ in records),
        }
    assert urls == sorted(url for _, url, _ in PAGES) and len(record_ids) == len(
        PAGES
    ) + len(files)
    assert 3 <= len({name[:11] for name in files}) <= 4 < len(files)


def test_payloads_round_trip_via_response_records(spark, archive):
    records_df = with_responses(read_archive(spark, str(archive)), "page_id", "payload")
    expected = [(n, url, html.encode(), n if n % 3 else 597) for n, url, html in PAGES]
    assert_same_rows(
        records_df.select("page_id", "url", "response.payload", "response.page_id"),
        expected,
    )
    assert (
        records_df.filter("payload IS NULL AND record_type = 'revisit'").count() == 199
    )


def test_failed_write_is_not_visible_and_retry_on_shuffled_rows_is_byte_identical(
    spark, archive, tmp_path, monkeypatch, as_if_large
):
    def fail_publish(*_):
        raise RuntimeError("power cut")

    pages_df = create_df(spark, SCHEMA, PAGES[::-1]).repartition(5)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(storage, "publish", fail_publish)
        write_archive(pages_df, str(tmp_path), file_bytes=20_000, n_shards=4)
    with pytest.raises(FileNotFoundError, match="no finished archive"):
        read_archive(spark, str(tmp_path))
    write_archive(pages_df, str(tmp_path), file_bytes=20_000, n_shards=4)
    assert read_archive_files(tmp_path) == read_archive_files(archive) and not list(
        tmp_path.glob(".*.open")
    )
    with pytest.raises(FileExistsError):
        write_archive(pages_df, str(tmp_path))


def test_report_handles_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    colliding_cols = dict.fromkeys(
        ["payload", "date", "content", "capture", "place", "count", "a.b"],
        F.lit("extra"),
    )
    create_df(spark, SCHEMA, EDGE_CASE_PAGES).withColumns(colliding_cols).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    targets = [
        2,
        "response",
        2,
        "response",
        "response",
        4,
        4,
        4,
        "response",
        "response",
        None,
    ]
    expected = [
        (
            page_id,
            len(payload),
            sha1(payload),
            *(("response", None) if target == "response" else ("revisit", target)),
        )
        for (page_id, _, html), target in zip(EDGE_CASE_PAGES, targets, strict=True)
        for payload in [(html or "").encode()]
    ]
    assert_same_rows(
        queries.archived_pages(spark, str(tmp_path)).drop("file"), expected
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    create_df(spark, SCHEMA, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert rows(queries.archived_pages(spark, str(tmp_path))) == []


def test_small_payloads_are_not_deduplicated_and_fetch_dates_are_preserved(
    spark, tmp_path
):
    pages_df = create_df(
        spark,
        SCHEMA,
        [(1, "a", "abc"), (2, "b", "abc"), (3, "c", "abcd"), (4, "d", "abcd")],
    )
    # This local time falls in a DST gap, so it does not exist in the session time zone.
    fetched_at = F.when(
        F.col("page_id") > 1, F.expr("TIMESTAMP_NTZ '2024-03-10 02:30:00.5'")
    )
    write_archive(pages_df, str(tmp_path), min_revisit_bytes=4, fetched_at=fetched_at)
    dates = ["1970-01-01T00:00:00Z", *["2024-03-10T02:30:00Z"] * 3]
    expected = zip(range(1, 5), ["response", "response", "revisit", "response"], dates)
    assert_same_rows(
        read_archive(spark, str(tmp_path)).select("page_id", "record_type", "date"),
        expected,
    )


def test_hot_key_is_distributed_across_shards(spark, tmp_path):
    pages_df = create_df(
        spark, SCHEMA, [(1, "https://a.example/", "<p>hot</p>")] * 9000
    )
    record_counts = [
        row.n_records
        for row in write_archive(pages_df, str(tmp_path), n_shards=8).collect()
    ]
    assert sum(record_counts) == 9000 and max(record_counts) < 2500


def test_corrupt_archive_raises_error(spark, tmp_path):
    # The records are corrupted on purpose.
    record = gzip.decompress(
        warc_records.response(warc_records.Capture(1, "a", "1970", "id"), b"payload")
    )
    for corrupted, message in [
        (record.replace(b"payload", b"PAYLOAD"), "digest"),
        (record[:-9], "stated length"),
    ]:
        with pytest.raises(ValueError, match=message):
            list(warc_records.read_records(io.BytesIO(corrupted)))
    write_archive(create_df(spark, SCHEMA, PAGES[:2]), str(tmp_path))
    next(tmp_path.glob("*.warc.gz")).write_bytes(gzip.compress(record))
    with pytest.raises(
        PythonException, match=re.escape("holds 1 records, but the manifest lists 2")
    ):
        read_archive(spark, str(tmp_path)).collect()
