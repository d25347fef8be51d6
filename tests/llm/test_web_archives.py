"""Tests that pages round-trip through WARC archives and that normalisation writes one gzip member per record."""

import gzip
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from roadworthy.llm.queries import archived_pages
from roadworthy.llm.web_archives import (
    find_revisits,
    normalise_archives,
    read_index,
    read_pages,
    read_records,
    write_archives,
)
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, prose
from tests.support.tables import assert_same_rows, read_rows, collect_rows

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64()}
    | dict.fromkeys(["url", "html", "archive", "size", "sha256"], pa.string())
)
COMPARED_COLUMNS = (
    "page_id",
    "payload",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(PAGES_SCHEMA.names, row)) for row in rows], PAGES_SCHEMA
        )
    )


def members(path):
    """Yield the offset, compressed length and decompressed content of each gzip member in a file."""
    compressed = Path(path.removeprefix("file:")).read_bytes()
    offset = 0
    while offset < len(compressed):
        decompressor = zlib.decompressobj(31)
        content = decompressor.decompress(compressed[offset:])
        length = len(compressed) - offset - len(decompressor.unused_data)
        yield offset, length, content
        offset += length


def make_third_party_record(record_type, block, extra_headers=b""):
    """Build a synthetic WARC record with header formatting that a third-party tool might use."""
    return b"WARC/1.0\r\nwarc-type: %s\r\n%scontent-length:%d\r\n\r\n%s\r\n\r\n" % (
        record_type,
        extra_headers,
        len(block),
        block,
    )


def normalise_files(spark, tmp_path, files):
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    archives = spark.createDataFrame(
        [(str(tmp_path / name),) for name in files], "archive string"
    )
    results = normalise_archives(archives, str(tmp_path / "seekable")).collect()
    return {str(Path(row.source).relative_to(tmp_path)): row for row in results}


def test_sample_pages_round_trip(spark, sample_dir):
    assert_same_rows(
        archived_pages(spark, sample_dir),
        plain.build_archive_records(read_rows(f"{sample_dir}/pages.parquet")),
    )


@pytest.mark.parametrize("fewest_bytes", [0, 4])
def test_edge_case_payloads_are_preserved_and_deduplicated(
    spark, tmp_path, fewest_bytes
):
    texts = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n"] * 2 + [
        "much copied"
    ] * 50
    urls = [
        None,
        "",
        "http://example.com/é ü\r\nWARC-Type: revisit",
        "http://example.com/?a=%20&b=[1]",
    ]
    rows = [(100 - i, urls[i % 4], text) for i, text in enumerate(texts)]
    pages = make_pages_df(
        spark,
        [
            *rows,
            rows[-1],
            (None, None, "one"),
            (None, None, "no id"),
            (-(2**63), None, "least"),
        ],
    )
    archives = write_archives(
        pages.repartition(3), f"{tmp_path}/[a] 100%", archive_bytes=5000
    )
    revisits = find_revisits(archives, fewest_bytes=fewest_bytes)
    normalised = normalise_archives(
        archives, f"{tmp_path}/[b] 100%", revisits=revisits
    ).collect()
    index = read_index(spark, f"{tmp_path}/[b] 100%")
    records = read_records(index).cache()
    assert_same_rows(
        records.select(*COMPARED_COLUMNS),
        plain.build_archive_records(collect_rows(pages), fewest_bytes),
    )

    records_by_id = {row["record_id"]: row for row in collect_rows(records)}
    assert len(records_by_id) == len(rows) + 4 and urls[3] in {
        row["url"] for row in records_by_id.values()
    }
    for revisit in (
        row for row in records_by_id.values() if row["record_type"] == "revisit"
    ):
        original = records_by_id[revisit["refers_to_record"]]
        assert (original["record_type"], original["payload_digest"]) == (
            "response",
            revisit["payload_digest"],
        )
    assert len(normalised) > 6 and all(
        len(list(members(row.source))) == 1 for row in normalised
    )
    member_ranges = [
        (row.archive, offset, length)
        for row in normalised
        for offset, length, _ in members(row.archive)
    ]
    assert sorted(index.select("archive", "offset", "length").collect()) == sorted(
        member_ranges
    )


def test_read_pages_restores_deduplicated_payloads(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *["much copied"] * 200]
    rows = [
        (page_id, f"http://example.com/{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    archives = write_archives(
        make_pages_df(spark, rows).repartition(3),
        f"{tmp_path}/streams",
        archive_bytes=20_000,
    )
    normalise_archives(
        archives, f"{tmp_path}/seekable", revisits=find_revisits(archives)
    )
    index = read_index(spark, f"{tmp_path}/seekable")
    expected = [
        {"page_id": page_id, "url": url, "payload": (text or "").encode()}
        for page_id, url, text in rows
    ]
    assert_same_rows(read_pages(index, index), expected)

    last_revisit = index.filter(
        f"page_id = {len(rows) - 1} AND record_type = 'revisit'"
    )
    assert_same_rows(read_pages(last_revisit, index), expected[-1:])
    assert_same_rows(
        read_pages(last_revisit, last_revisit), [expected[-1] | {"payload": None}]
    )


@pytest.mark.parametrize("length", [b"1" + b"0" * 15, b"9" * 30, b"-1", b"many"])
def test_invalid_content_length_is_reported_as_corruption(spark, tmp_path, length):
    # The archive is deliberately corrupted for this test.
    valid_record = make_third_party_record(
        b"resource", b"kept", b"WARC-Page-ID: seven\r\n"
    )
    content = gzip.compress(
        valid_record + b"WARC/1.0\r\nContent-Length: %s\r\n\r\nlost" % length
    )
    [result] = normalise_files(spark, tmp_path, {"x.warc.gz": content}).values()
    assert (result.records, result.problem) == (
        1,
        "A record is cut off or has no length",
    )
    recovered_df = read_records(read_index(spark, str(tmp_path / "seekable")))
    assert recovered_df.select("page_id", "payload").collect() == [(None, b"kept")]


def test_third_party_records_are_byte_identical_and_support_random_access(
    spark, tmp_path
):
    records = [
        make_third_party_record(b"warcinfo", b"software: other\r\n"),
        make_third_party_record(
            b"resource",
            bytes(range(256)),
            b"WARC-Target-URI:\r\n http://example.com/bytes\r\n",
        ),
        make_third_party_record(b"metadata", b""),
    ]
    warc_bytes = b"".join(records)
    files = {
        "a/x.warc.gz": gzip.compress(warc_bytes),
        "b/x.warc.gz": gzip.compress(warc_bytes[:99]) + gzip.compress(warc_bytes[99:]),
    }
    for result in normalise_files(spark, tmp_path, files).values():
        assert [
            content for _, _, content in members(result.archive)
        ] == records and result.problem is None
    filtered_index = read_index(spark, str(tmp_path / "seekable")).filter(
        "url = 'http://example.com/bytes'"
    )
    assert [row.payload for row in read_records(filtered_index).collect()] == [
        bytes(range(256))
    ] * 2


def test_corruption_is_reported_and_preceding_records_are_recovered(spark, tmp_path):
    # The archives are deliberately corrupted for this test.
    warc_bytes = b"".join(
        make_third_party_record(b"resource", prose(seed, 3000).encode())
        for seed in range(20)
    )
    files = {
        "cut stream": gzip.compress(warc_bytes)[:50_000],
        "cut record": gzip.compress(warc_bytes[:-10]),
        "not gzip": warc_bytes,
        "not warc": gzip.compress(b"<html>"),
    }
    results = normalise_files(spark, tmp_path, files)
    assert (
        all(result.problem for result in results.values())
        and 0 < results["cut stream"].records < 20
    )
    assert [
        results[name].records for name in ("cut record", "not gzip", "not warc")
    ] == [19, 0, 0]
    recovered_df = read_records(read_index(spark, str(tmp_path / "seekable")))
    assert recovered_df.count() == sum(result.records for result in results.values())


def test_read_records_raises_on_digest_mismatch(spark, tmp_path):
    tampered_record = make_third_party_record(
        b"resource", b"altered", b"WARC-Payload-Digest: sha1:" + b"A" * 32 + b"\r\n"
    )
    normalise_files(spark, tmp_path, {"x.warc.gz": gzip.compress(tampered_record)})
    with pytest.raises(PythonException, match="digest"):
        read_records(read_index(spark, str(tmp_path / "seekable"))).collect()


def test_empty_input_writes_no_archives(spark, tmp_path):
    make_pages_df(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert (
        archived_pages(spark, str(tmp_path), folder=f"{tmp_path}/out").collect() == []
    )
    assert not list(tmp_path.rglob("*.gz"))
