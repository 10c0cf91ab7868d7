"""Write WARC archives, make them seekable, and read records through an index.

An archive compressed as a single gzip stream is not splittable: one task must read it from the start.
:func:`normalise_archives` decompresses each such file once, rewrites every record as a separate gzip
member and indexes the members in a sidecar file. Any task then has random access to any record.
"""

from __future__ import annotations

import gzip
import io
import json
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, sha2, zeroifnull

from gasalloc import filesystem
from gasalloc.execution import pin, materialize_to_parquet
from gasalloc.llm import storage
from gasalloc.llm.documents import clean_text
from gasalloc.llm.tasks import SLICE_BYTES, map_batches, slice_bounds
from gasalloc.llm.warc_records import (
    GZIP_FORMAT,
    RECORD_END,
    DamagedArchive,
    format_record,
    read_block,
    read_header,
    write_gzip_member,
)
from gasalloc.operators.skew import skew_join

ARCHIVE_BYTES = 1024**3
INDEX_SUFFIX = ".index.jsonl"
DAMAGE_SUFFIX = ".damage.jsonl"

# Maps index columns to the WARC header fields they are read from.
_INDEXED_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "stated_digest": "warc-payload-digest",
}
_INDEX_SCHEMA = f"name string, offset long, length long, {', '.join(f'{name} string' for name in _INDEXED_FIELDS)}"
_DAMAGE_SCHEMA = "source string, salvaged_records long, problem string"
_RECORD_SCHEMA = "archive string, offset long, fields map<string, string>, http_head string, payload binary"
_RECORD_TYPES = (
    pa.string(),
    pa.int64(),
    pa.map_(pa.string(), pa.string()),
    pa.string(),
    pa.binary(),
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_GZIP_MAGIC = b"\x1f\x8b"
_BYTES_PER_READER = 64 * 1024 * 1024


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    fetched_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
    gzip_level: int = 1,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the ``archive`` paths.

    Each archive is a single gzip stream holding about ``archive_bytes`` of uncompressed records. Payloads of
    at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response record
    and the others as revisit records. Use only the returned paths, since a failed task may leave orphaned
    files in ``folder``.

    Null html becomes an empty payload, long html is never truncated, and a null url becomes ``about:blank``.
    Null ids rank lowest, and rows that tie on the largest id are all written as responses. Other columns are
    ignored, and empty input produces no archives.
    """
    folder = storage.require_empty_folder(pages.sparkSession, folder)
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    # Deduplicate on SHA-256, because the SHA-1 digest used in the record headers has known collisions.
    hashed_df = pages.select(
        "page_id",
        col("url").cast("string"),
        clean_text("html").cast("binary").alias("payload"),
    )
    hashed_df = hashed_df.withColumn("content", sha2("payload", 256))
    groups = hashed_df.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates_df = groups.agg(
        F.max("page_id").alias("response"), count("*").alias("pages")
    ).where("pages > 1")
    records_df = skew_join(
        hashed_df, pin(duplicates_df.drop("pages")), ["content"], "left"
    ).selectExpr(
        "page_id",
        "url",
        "content",
        "payload",
        "sha1(payload) AS digest",
        "nullif(response, page_id) AS refers_to",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[bounds]
            for batch in batches
            for bounds in slice_bounds(batch["payload"])
        )
        records = (
            _build_page_record(page, date)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for first_record in records:
            archive = filesystem.join_path(folder, f"pages-{uuid.uuid4().hex}.warc.gz")
            with storage.create_file(archive) as file:
                write_gzip_member(
                    file,
                    _take_bytes(chain([first_record], records), archive_bytes),
                    gzip_level,
                )
            yield pa.record_batch({"archive": [archive]})

    return materialize_to_parquet(
        map_batches(records_df, write_partition, "archive string"), "archives"
    )


def _take_bytes(records: Iterator[bytes], limit: int) -> Iterator[bytes]:
    for record in records:
        yield record
        if (limit := limit - len(record)) <= 0:
            return


def _make_record_id(page_id: object, content_hash: str, date: str) -> str:
    """Build a deterministic record id, so a revisit record can derive the id of the response it refers to."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{content_hash}').urn}>"


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    refers_to = page["refers_to"]
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["content"], date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if refers_to is None:
        return format_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(refers_to, page["content"], date),
        "Refers-To-Page-ID": refers_to,
    }
    return format_record(fields | revisit_fields, http_header)


def find_archives(
    spark: SparkSession, folder: str, pattern: str = "*.{warc,warc.gz}"
) -> DataFrame:
    """Recursively list the ``archive`` paths under ``folder``."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.selectExpr("path AS archive")


def normalise_archives(
    archives: DataFrame, folder: str, gzip_level: int = 6, salvage: bool = False
) -> DataFrame:
    """Rewrite each ``archive`` into the empty ``folder`` with one gzip member per record, and return the index.

    Inputs may be single-stream gzip, multi-member gzip or uncompressed. Each is read once by a single task
    in constant memory, and headers and blocks are preserved byte for byte. Null paths are skipped and paths
    are deduplicated. A damaged archive fails the job with an error naming the file rather than dropping records.

    With ``salvage``, the job continues and :func:`read_damage_reports` lists the damaged archives. A truncated
    or malformed archive is read a second time to recover the complete records before the error. An archive
    with corrupt compressed data yields no records, since any of them may have been altered.
    """
    spark = archives.sparkSession
    folder = storage.require_empty_folder(spark, folder)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch["archive"].to_pylist():
                yield pa.record_batch(
                    {"records": [_normalise_file(source, folder, gzip_level, salvage)]}
                )

    paths = pin(archives.select("archive").dropna().distinct())
    map_batches(
        paths.rows.repartition(max(paths.count, 1)), normalise_partition, "records long"
    ).agg(F.sum("records")).collect()
    filesystem.write_text(spark, filesystem.join_path(folder, "_SUCCESS"), "")
    return read_index(spark, folder)


def _normalise_file(source: str, folder: str, gzip_level: int, salvage: bool) -> int:
    stem = (
        source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc").lstrip("._")
    )
    target = filesystem.join_path(
        folder, f"{stem}-{uuid.uuid5(uuid.NAMESPACE_URL, source).hex[:16]}.warc.gz"
    )
    try:
        return _rewrite_archive(source, target, gzip_level)
    except DamagedArchive as error:
        if not salvage:
            raise
        report = {
            "source": source,
            "salvaged_records": error.sound_records,
            "problem": str(error.__cause__),
        }
        with storage.create_file(target + DAMAGE_SUFFIX) as file:
            file.write(_to_json_line(report))
        return _rewrite_archive(source, target, gzip_level, error.sound_records)


def _rewrite_archive(
    source: str, target: str, gzip_level: int, max_records: float = math.inf
) -> int:
    """Copy each record into its own gzip member, write the sidecar index, and return the record count."""
    name = target.rpartition("/")[2]
    offset = n_records = 0
    with (
        storage.open_file(source) as file,
        storage.create_file(target + INDEX_SUFFIX) as index,
        storage.create_file(target) as archive,
    ):
        buffered = io.BufferedReader(file, SLICE_BYTES)
        stream = (
            gzip.GzipFile(fileobj=buffered)
            if buffered.peek().startswith(_GZIP_MAGIC)
            else buffered
        )
        try:
            while n_records < max_records and (header := read_header(stream)):
                length = write_gzip_member(
                    archive,
                    chain([header.raw], read_block(stream, header), [RECORD_END]),
                    gzip_level,
                )
                entry = {
                    column: header.fields.get(field)
                    for column, field in _INDEXED_FIELDS.items()
                }
                index.write(
                    _to_json_line(
                        {"name": name, "offset": offset, "length": length} | entry
                    )
                )
                offset, n_records = offset + length, n_records + 1
        except (DamagedArchive, EOFError, gzip.BadGzipFile, zlib.error) as error:
            n_recoverable = (
                n_records if isinstance(error, (DamagedArchive, EOFError)) else 0
            )
            raise DamagedArchive(
                f"{source}, after {n_records} records: {error}", n_recoverable
            ) from error
    return n_records


def _to_json_line(entry: dict) -> bytes:
    return json.dumps(entry).encode() + b"\n"


def _read_sidecars(
    spark: SparkSession, folder: str, suffix: str, schema: str
) -> DataFrame:
    if not filesystem.exists(spark, filesystem.join_path(folder, "_SUCCESS")):
        raise FileNotFoundError(f"{folder} holds no completely normalised archives")
    return spark.read.json(folder, schema, pathGlobFilter=f"*{suffix}", mode="FAILFAST")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's index: each record's ``archive``, ``offset``, ``length`` and main header fields."""
    entries = _read_sidecars(spark, folder, INDEX_SUFFIX, _INDEX_SCHEMA)
    archive = concat_ws("/", lit(filesystem.qualify_path(spark, folder)), "name")
    return entries.select(archive.alias("archive"), "*").drop("name")


def read_damage_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``source``, ``salvaged_records`` and ``problem`` of each damaged input to a normalised folder."""
    return _read_sidecars(spark, folder, DAMAGE_SUFFIX, _DAMAGE_SCHEMA)


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by ``index``. Filter the index first to read less data.

    Returns ``archive``, ``offset``, the header ``fields`` keyed by lowercase name, ``http_head`` (null unless
    the block is an HTTP message) and ``payload``. Reads are range-partitioned evenly by archive and offset.
    """
    locations_df = index.select("archive", "offset", "length").dropna()
    [(total_bytes,)] = locations_df.agg(zeroifnull(F.sum("length"))).collect()
    n_partitions = max(
        total_bytes // _BYTES_PER_READER,
        index.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned_df = locations_df.repartitionByRange(
        n_partitions, "archive", "offset"
    ).sortWithinPartitions("archive", "offset")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locations = (location for batch in batches for location in batch.to_pylist())
        for archive, members in groupby(locations, itemgetter("archive")):
            records, buffered_bytes = [], 0
            with storage.open_file(archive) as file:
                for member in members:
                    record = zlib.decompress(
                        file.read_at(member["length"], member["offset"]), GZIP_FORMAT
                    )
                    records.append((archive, member["offset"], *_parse_record(record)))
                    if (buffered_bytes := buffered_bytes + len(record)) >= SLICE_BYTES:
                        yield _to_record_batch(records)
                        records, buffered_bytes = [], 0
            if records:
                yield _to_record_batch(records)

    return map_batches(partitioned_df, read_partition, _RECORD_SCHEMA)


def _parse_record(record: bytes) -> tuple[dict[str, str], str | None, bytes]:
    stream = io.BytesIO(record)
    header = read_header(stream)
    block = b"".join(read_block(stream, header))
    if not header.fields.get("content-type", "").startswith("application/http"):
        return header.fields, None, block
    http_header, *payload = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    return header.fields, http_header.decode("latin-1"), b"".join(payload)


def _to_record_batch(records: list[tuple]) -> pa.RecordBatch:
    columns = [
        pa.array(values, dtype) for values, dtype in zip(zip(*records), _RECORD_TYPES)
    ]
    return pa.record_batch(
        columns, ["archive", "offset", "fields", "http_head", "payload"]
    )
