"""Tests for WARC reading and writing, using synthetic pages and records and some deliberately corrupted archives."""

import gzip
import hashlib
import random
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from gasalloc.llm import jobs, warc
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows
from tests.tables import collect_sorted_tuples

FAKE_RECORD_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
PAGES = [
    *((i, html, f"http://example.org/{i}") for i, html in enumerate(EDGE_CASE_TEXTS)),
    *((20 + i, "é" * 500, "http://example.org/at-the-limit") for i in range(30)),
    *((60 + i, "e" * 999, None) for i in range(2)),
    *[(70, "tied " * 300, "http://example.org/a b\r\nWARC-Type: forged")] * 2,
    (None, "tied " * 300, ""),
    (80, FAKE_RECORD_HEADER * 60_000, "http://example.org/ü"),
]


def pages(spark, rows):
    return documents(spark, rows, "url string").withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )


def make_warc_record(record_id, block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:n:{record_id}>\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


VALID_RECORD = make_warc_record(1, b"x" * 500)


def test_pages_round_trip_as_response_and_revisit_records(session, tmp_path):
    pages(session, PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, html, _ in PAGES:
        payload = (html or "").encode()
        response_id = max(
            other_id
            for other_id, other_html, _ in PAGES
            if other_html == html and other_id is not None
        )
        type_and_ref = (
            ("revisit", response_id)
            if len(payload) >= 1000 and page_id != response_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    assert collect_sorted_tuples(
        jobs.archive_pages(session, str(tmp_path))
    ) == sort_rows(expected)


def test_written_archives_are_single_gzip_streams_and_revisits_reference_responses(
    spark, tmp_path
):
    archives_df = warc.write_archives(
        pages(spark, PAGES).coalesce(1), str(tmp_path / "a"), archive_bytes=5000
    )
    assert archives_df.count() > 2
    for path in (tmp_path / "a").glob("*.warc.gz"):
        decompressor = zlib.decompressobj(31)
        assert (
            decompressor.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
            and not decompressor.unused_data
        )
    records = warc.read_records(
        warc.normalise_archives(archives_df, str(tmp_path / "b"))
    ).collect()
    payloads = {row.fields["warc-record-id"]: row.payload for row in records}
    revisits = [row for row in records if row.fields["warc-type"] == "revisit"]
    assert len(records) == len(PAGES) and len(revisits) == 30
    for row in revisits:
        digest = hashlib.sha1(payloads[row.fields["warc-refers-to"]]).hexdigest()
        assert (row.payload, row.fields["warc-payload-digest"]) == (
            b"",
            f"sha1:{digest}",
        )


def test_normalised_external_archives_preserve_content_and_are_seekable(
    spark, tmp_path
):
    records = [
        make_warc_record(i, bytes(range(256)) * size)
        for i, size in enumerate([0, 1, 9000, 2])
    ]
    warc_bytes = b"".join(records)
    inputs = {
        "one/same name.warc.gz": gzip.compress(warc_bytes),
        "two/same name.warc.gz": gzip.compress(warc_bytes[:100])
        + gzip.compress(warc_bytes[100:]),
        "two/plain.warc": warc_bytes,
    }
    for name, content in inputs.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    archives_df = warc.find_archives(spark, str(tmp_path / "in"))
    index_df = warc.normalise_archives(
        archives_df.union(archives_df).union(spark.sql("SELECT NULL")),
        str(tmp_path / "out"),
    )

    entries = index_df.collect()
    assert len(entries) == len(inputs) * len(records)
    for entry in entries:
        content = Path(entry.archive.removeprefix("file:")).read_bytes()
        assert gzip.decompress(content) == warc_bytes
        assert (
            gzip.decompress(content[entry.offset :][: entry.length])
            == records[int(entry.record_id[7:-1])]
        )
    selected_df = warc.read_records(
        warc.read_index(spark, str(tmp_path / "out")).where("record_id = '<urn:n:1>'")
    )
    assert collect_sorted_tuples(selected_df, "http_head", "payload") == [
        (None, bytes(range(256)))
    ] * len(inputs)


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(VALID_RECORD)[:-20],
        VALID_RECORD[:-20],
        VALID_RECORD + b"junk",
        b"WARC/1.0\r\n\r\n",
    ],
    ids=["cut stream", "cut record", "junk", "no length"],
)
def test_corrupt_archive_raises_with_filename_and_writes_no_index(
    spark, tmp_path, content
):
    (tmp_path / "damaged.warc.gz").write_bytes(content)
    with pytest.raises(PythonException, match="DamagedArchive.*damaged.warc.gz"):
        warc.normalise_archives(
            warc.find_archives(spark, str(tmp_path)), str(tmp_path / "out")
        )
    with pytest.raises(FileNotFoundError):
        warc.read_index(spark, str(tmp_path / "out"))


def test_salvage_recovers_leading_records_and_reports_corruption(spark, tmp_path):
    warc_bytes = b"".join(
        make_warc_record(i, random.Random(i).randbytes(50_000)) for i in range(3)
    )
    compressed = gzip.compress(warc_bytes)
    inputs = {
        "sound": (compressed, 3),
        "cut_stream": (compressed[:-20_000], 2),
        "cut_record": (warc_bytes[:70_000], 1),
        "junk": (warc_bytes + b"junk", 3),
        "altered": (
            compressed[:9000] + bytes([compressed[9000] ^ 1]) + compressed[9001:],
            0,
        ),
    }
    (tmp_path / "in").mkdir()
    for name, (content, _) in inputs.items():
        (tmp_path / "in" / f"{name}.warc.gz").write_bytes(content)
    archives_df = warc.find_archives(spark, str(tmp_path / "in"))
    output_dir = tmp_path / "out"
    assert (
        warc.normalise_archives(archives_df, str(output_dir), salvage=True).count() == 9
    )

    for name, (_, expected_count) in inputs.items():
        [archive] = output_dir.glob(f"{name}-*.warc.gz")
        assert (
            gzip.decompress(archive.read_bytes())
            == warc_bytes[: expected_count * len(warc_bytes) // 3]
        )
    damage_reports = warc.read_damage_reports(spark, str(output_dir)).collect()
    salvaged_counts = {
        Path(row.source).name: row.salvaged_records
        for row in damage_reports
        if row.problem
    }
    assert salvaged_counts == {
        f"{name}.warc.gz": expected_count
        for name, (_, expected_count) in inputs.items()
        if name != "sound"
    }
    assert not list(output_dir.glob(".draft-*"))


def test_rejects_non_empty_output_directory(spark, tmp_path):
    (tmp_path / "theirs.txt").write_text("precious")
    with pytest.raises(FileExistsError):
        warc.write_archives(pages(spark, PAGES[:1]), str(tmp_path))


def test_empty_input_returns_no_rows(spark, tmp_path):
    pages(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert jobs.archive_pages(spark, str(tmp_path)).collect() == []
