"""Write web pages to WARC archives and read them back, tolerating corrupt files.

Tasks stream files through Arrow file systems, so archives can be stored on a shared disk, HDFS,
S3 or Google Cloud Storage, and no task loads a whole file into memory.
"""

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.expressions import utf8_bytes
from tallyhouse.llm.salvage import BLANK_LINE, CorruptRange, Record, TolerantWarcReader
from tallyhouse.llm.workers import batch_by_size, prepare_workers
from tallyhouse.operators.joins import sparse_join
from tallyhouse.runtime.filesystem import Location
from tallyhouse.runtime.scratch import stage

MANIFEST = "manifest"
CORRUPT_RECORD_TYPE = "gap"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
BUFFER_BYTES = 1 << 20
ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "reason": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) to a new WARC directory and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id becomes a response record and the rest become revisit records. Null ids sort last, and
    duplicates of the original row are also written as responses. A null ``html`` is treated as
    empty and a null ``url`` as about:blank.

    Each file is renamed to its final path only once complete, and a retried task overwrites its
    own files. The manifest (``file``, ``records``, ``bytes``) is committed last, under the same
    directory.
    """
    spark = pages.sparkSession
    target = Location(spark, output_dir)
    if target.names():
        raise FileExistsError(f"{target.path} is not empty.")
    target.make_folder()
    prepare_workers(spark)
    path = target.path
    warc_date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        members = (
            gzip.compress(_serialise_record(row, warc_date), compresslevel=4, mtime=0)
            for row in rows
        )
        for file_index, first_member in enumerate(members):
            file = f"{path}/pages-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc.gz"
            record_count, size = _write_file(
                file, chain([first_member], members), file_bytes
            )
            yield pa.record_batch(
                {"file": [file], "records": [record_count], "bytes": [size]}
            )

    records = _with_originals(pages, min_revisit_bytes)
    manifest = records.mapInArrow(
        write_partition, "file string, records bigint, bytes bigint"
    )
    manifest.write.parquet((target / MANIFEST).path)
    return spark.read.schema(manifest.schema).parquet((target / MANIFEST).path)


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list ``.warc`` and ``.warc.gz`` paths as ``file``, without reading the files."""
    files = spark.read.load(
        input_dir,
        format="binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select(F.col("path").alias("file"))


def read_archives(files: DataFrame, max_record_bytes: int = 512 << 20) -> DataFrame:
    """Read the archives listed in ``file``, returning valid records and corrupt byte ranges.

    Every row has ``file``, ``offset`` and ``length``. Valid records also have ``record_type``,
    header ``fields``, ``http_head`` and ``payload``. Corrupt ranges, records larger than
    ``max_record_bytes`` and zip bombs are reported with type ``gap`` and a ``reason``. Records in
    a gzip member use that member's offset and length, or those of the corrupt range if they were
    recovered from a corrupt member.
    """
    prepare_workers(files.sparkSession)

    def read_file(file: str) -> Iterator[dict[str, Any]]:
        fs, path = _resolve_file_system(file)
        with fs.open_input_file(path) as raw:
            for item in TolerantWarcReader(
                io.BufferedReader(raw, BUFFER_BYTES), max_record_bytes
            ):
                yield _entry(file, item)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["file"].to_pylist())
        entries = chain.from_iterable(map(read_file, paths))
        for rows in batch_by_size(
            entries, lambda entry: len(entry.get("payload", b""))
        ):
            yield pa.RecordBatch.from_pylist(rows, ENTRY_SCHEMA)

    paths_df = files.select("file").dropna()
    return paths_df.repartition(max(1, paths_df.count())).mapInArrow(
        read_partition, from_arrow_schema(ENTRY_SCHEMA)
    )


def get_corrupt_ranges(entries: DataFrame) -> DataFrame:
    """Return the corrupt byte ranges from the output of ``read_archives``."""
    return entries.where(F.col("record_type") == CORRUPT_RECORD_TYPE).select(
        "file", "offset", "length", "reason"
    )


def extract_pages(entries: DataFrame) -> DataFrame:
    """Extract pages from the response and revisit records returned by ``read_archives``.

    ``payload_bytes`` and ``payload_digest`` (SHA-256) describe the full payload. They are computed
    for responses and parsed from the headers for revisits, whose ``payload`` is null.
    """
    fields = F.col("fields")
    payload = F.when(F.col("record_type") == "response", F.col("payload"))
    declared_bytes = F.regexp_extract("http_head", r"(?im)^content-length:\s*(\d+)", 1)
    declared_digest = F.regexp_substr(
        fields["warc-payload-digest"], F.lit("(?<=^sha256:).{64}$")
    )
    return entries.where(F.col("record_type").isin("response", "revisit")).select(
        fields["page-id"].try_cast("bigint").alias("page_id"),
        F.coalesce(F.length(payload), declared_bytes.try_cast("bigint")).alias(
            "payload_bytes"
        ),
        F.coalesce(F.sha2(payload, 256), declared_digest).alias("payload_digest"),
        "record_type",
        fields["refers-to-page-id"].try_cast("bigint").alias("refers_to"),
        fields["warc-target-uri"].alias("url"),
        payload.alias("payload"),
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column identifying the page that each revisit duplicates.

    Groups by digest rather than payload, and joins back only the duplicated digests.
    """
    hashed_df = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        utf8_bytes("html").alias("payload"),
        F.sha2(utf8_bytes("html"), 256).alias("digest"),
    )
    page = F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
    originals = (
        hashed_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(page).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    is_revisit = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    joined_df = sparse_join(hashed_df, stage(originals), on="digest")
    return joined_df.withColumn("original", F.when(is_revisit, F.col("original")))


def _serialise_record(page: dict[str, Any], warc_date: str) -> bytes:
    def build_record_id(record: dict[str, Any]) -> str:
        name = f"{record['page_id']} {record['url']} {page['digest']} {warc_date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    original = page["original"]
    block = (
        HTTP_HEAD % len(page["payload"])
        + BLANK_LINE
        + (b"" if original else page["payload"])
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original["page_id"],
        }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE


def _target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters, which would otherwise break the header."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _write_file(
    file: str, members: Iterable[bytes], file_bytes: int
) -> tuple[int, int]:
    """Write gzip members until ``file_bytes`` is reached. Return the record count and file size."""
    fs, path = _resolve_file_system(file)
    temp_path = f"{path}.{TaskContext.get().taskAttemptId()}.open"
    record_count = size = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as out:
        for member in members:
            record_count, size = record_count + 1, size + out.write(member)
            if size >= file_bytes:
                break
    fs.move(temp_path, path)
    return record_count, size


def _entry(file: str, item: Record | CorruptRange) -> dict[str, Any]:
    if isinstance(item, CorruptRange):
        return vars(item) | {"file": file, "record_type": CORRUPT_RECORD_TYPE}
    http_head = item.http_head.decode("latin-1")
    return vars(item) | {
        "file": file,
        "record_type": item.fields["warc-type"],
        "http_head": http_head,
    }


def _resolve_file_system(file: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow file system and path."""
    uri = f"file:{file}" if file.startswith("/") else re.sub("^s3[an]:", "s3:", file)
    return FileSystem.from_uri(quote(uri, safe=":/@"))
