"""Tests for WARC round trips and recovery of all valid records from corrupt archives.

The pages and the deliberately corrupted archives are synthetic test data.
"""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc
from collections import Counter
from datetime import UTC, datetime
from itertools import pairwise

import pytest

from tallyhouse.llm import members, warc
from tallyhouse.llm.salvage import CorruptRange, Record, TolerantWarcReader
from tests.helpers import bag_of, make_df, rows_of, collect_column
from tests.llm.corpus import generate_text, with_conflicting_columns

CAPTURED_AT = datetime(2025, 1, 1, tzinfo=UTC)
BODIES = [generate_text(seed, 60).encode() for seed in range(8)]


def plain_record(body, length=None):
    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
    header = (
        "WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test>\r\n"
        f"WARC-Date: 2025-01-01T00:00:00Z\r\nWARC-Block-Digest: sha1:{digest}\r\n"
        f"Note: folded\r\n  line\r\nContent-Length: {length or len(body)}\r\n\r\n"
    )
    return header.encode() + body + b"\r\n\r\n"


def zipped_record(body):
    return gzip.compress(plain_record(body))


def recover_payloads_and_gaps(data, max_record_bytes=1 << 20):
    """Return recovered payloads and corrupt ranges, asserting that each byte is accounted for once."""
    entries = list(TolerantWarcReader(io.BytesIO(data), max_record_bytes))
    byte_ranges = sorted(
        {(entry.offset, entry.offset + entry.length) for entry in entries}
    )
    ranges_with_sentinels = [(0, 0), *byte_ranges, (len(data), None)]
    assert all(
        previous[1] == current[0]
        for previous, current in pairwise(ranges_with_sentinels)
    )
    payloads = [entry.payload for entry in entries if isinstance(entry, Record)]
    return payloads, [entry for entry in entries if isinstance(entry, CorruptRange)]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "page_id bigint, url string, html string")
    )


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"noise " * 5000, "no record starts here"),
        (plain_record(b"body").replace(b"body", b"b0dy"), "digest mismatch"),
        (plain_record(b"body", length=9), "wrong length"),
        (plain_record(b"body", length=10**9), "truncated record"),
        (plain_record(b"body", length="-4"), "malformed length"),
        (plain_record(b"body")[:60], "malformed header"),
        (
            plain_record(b"body").replace(b"WARC-Date", b"WARC-Dote"),
            "missing header field",
        ),
        (zipped_record(b"body")[:-8] + bytes(8), "corrupt gzip member"),
        (zipped_record(bytes(2 << 20)), "oversized gzip member"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_range_covers_exactly_the_damaged_bytes(damaged, reason):
    before = zipped_record(BODIES[0])
    after = plain_record(BODIES[1])
    expected_range = CorruptRange(len(before), len(damaged), reason)
    assert recover_payloads_and_gaps(before + damaged + after) == (
        BODIES[:2],
        [expected_range],
    )


@pytest.mark.parametrize("encode", [plain_record, zipped_record])
def test_truncated_record_does_not_affect_other_records(encode):
    first, second, third = map(encode, BODIES[:3])
    for truncated_length in range(1, len(second)):
        payloads, gaps = recover_payloads_and_gaps(
            first + second[:truncated_length] + third
        )
        assert payloads == [BODIES[0], BODIES[2]]
        assert [(gap.offset, gap.length) for gap in gaps] == [
            (len(first), truncated_length)
        ]
        assert (
            recover_payloads_and_gaps(first + second[:truncated_length])[0]
            == BODIES[:1]
        )


@pytest.mark.parametrize("encode", [plain_record, zipped_record])
def test_random_corruption_never_yields_incorrect_payloads(encode):
    rng = random.Random(1)
    for _ in range(300):
        records = [bytearray(encode(body)) for body in BODIES]
        corrupt_indices = rng.sample(range(len(records)), 3)
        for index in corrupt_indices:
            offset = rng.randrange(len(records[index]))
            records[index][offset : offset + rng.randint(0, 9)] = rng.randbytes(
                rng.randint(1, 9)
            )
        payloads, _ = recover_payloads_and_gaps(b"".join(records))
        assert (
            {body for i, body in enumerate(BODIES) if i not in corrupt_indices}
            <= set(payloads)
            <= set(BODIES)
        )


def test_record_nested_in_valid_payload_is_not_parsed():
    nested_records = plain_record(b"inner") + zipped_record(b"inner")
    assert recover_payloads_and_gaps(plain_record(nested_records)) == (
        [nested_records],
        [],
    )


def test_reads_single_member_gzip_archive():
    assert recover_payloads_and_gaps(
        gzip.compress(b"".join(map(plain_record, BODIES)))
    ) == (BODIES, [])


def test_reads_gzip_member_exceeding_record_limit_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(members, "BLOCK_BYTES", 1 << 19)
    rng = random.Random(1)
    bodies = [rng.randbytes(rng.randint(1, 40_000)).hex().encode() for _ in range(400)]
    content = b"".join(map(plain_record, bodies))
    stream = io.BytesIO(gzip.compress(content, 1) + zipped_record(b"last"))
    tracemalloc.start()
    try:
        for record, body in zip(
            TolerantWarcReader(stream, 100_000), [*bodies, b"last"], strict=True
        ):
            assert record.payload == body
        assert tracemalloc.get_traced_memory()[1] < len(content) / 3
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("block_bytes", [1000, 1 << 20])
def test_recovers_complete_records_from_truncated_gzip_member(block_bytes, monkeypatch):
    monkeypatch.setattr(members, "BLOCK_BYTES", block_bytes)
    bodies = [generate_text(seed, 400).encode() for seed in range(20)]
    buffer, end_offsets = io.BytesIO(), []
    with gzip.GzipFile(fileobj=buffer, mode="wb") as member:
        for body in bodies:
            member.write(plain_record(body))
            member.flush()
            end_offsets.append(buffer.tell())
    for num_complete, end_offset in enumerate(end_offsets):
        truncated = buffer.getvalue()[: end_offset - 100]
        assert recover_payloads_and_gaps(truncated) == (
            bodies[:num_complete],
            [CorruptRange(0, len(truncated), "truncated gzip member")],
        )
        payloads, [gap] = recover_payloads_and_gaps(truncated + zipped_record(b"next"))
        assert (payloads, gap.length) == (
            [*bodies[:num_complete], b"next"],
            len(truncated),
        )


@pytest.mark.parametrize("level", [0, 6])
def test_corrupt_gzip_member_yields_no_incorrect_or_duplicate_payloads(level):
    rng = random.Random(1)
    valid_member = gzip.compress(b"".join(map(plain_record, BODIES)), level)
    for _ in range(300):
        data = bytearray(valid_member)
        data[rng.randrange(len(data))] ^= rng.randint(1, 255)
        payloads, gaps = recover_payloads_and_gaps(bytes(data))
        assert payloads == [body for body in BODIES if body in payloads]
        assert gaps or payloads == BODIES


def test_records_without_digest_are_not_recovered_from_truncated_member():
    records_without_digest = b"".join(map(plain_record, BODIES)).replace(
        b"WARC-Block-Digest", b"Remark"
    )
    assert recover_payloads_and_gaps(gzip.compress(records_without_digest))[0] == BODIES
    assert (
        recover_payloads_and_gaps(gzip.compress(records_without_digest)[:-20])[0] == []
    )


@pytest.mark.parametrize("session", ["spark", "spread_spark"])
def test_round_trip_with_revisits(session, request, tmp_path):
    duplicate_html = "é" * 50
    short_html = "x" * 99
    long_html = generate_text(1, 30_000) + "\r\n\r\nWARC/1.1\r\n"
    expected = [
        *(
            (page_id, duplicate_html, "revisit", 3)
            for page_id in (None, 9, 9, *range(20, 40))
        ),
        *((3, duplicate_html, "response", None),) * 2,
        *((page_id, short_html, "response", None) for page_id in (4, 5)),
        (6, None, "response", None),
        (7, "", "response", None),
        (None, long_html, "response", None),
    ]
    urls = [None, "http://a/ b\r\nWARC-Type: x", "http://é/"]
    rows = [
        (page_id, urls[i % 3], html) for i, (page_id, html, *_) in enumerate(expected)
    ]
    pages_df = make_pages_df(request.getfixturevalue(session), rows)
    manifest_df = warc.write_archives(
        pages_df, str(tmp_path / "a b+c%"), CAPTURED_AT, file_bytes=2000
    )
    assert sum(collect_column(manifest_df, "records")) == len(rows)
    assert manifest_df.count() > 1

    def make_expected_row(page_id, html, record_type, original_page_id):
        payload = (html or "").encode()
        digest = hashlib.sha256(payload).hexdigest()
        return (
            page_id,
            len(payload),
            digest,
            record_type,
            original_page_id,
            None if original_page_id else payload,
        )

    entries_df = warc.read_archives(manifest_df)
    assert bag_of(warc.extract_pages(entries_df).drop("url")) == Counter(
        make_expected_row(*page) for page in expected
    )
    assert rows_of(warc.get_corrupt_ranges(entries_df)) == []


def test_recovers_valid_records_from_file_and_reports_corrupt_range(spark, tmp_path):
    archive_dir = tmp_path / "a b+c%"
    rows = [
        (page_id, f"http://a/{page_id}", generate_text(page_id, 500))
        for page_id in range(9)
    ]
    warc.write_archives(
        make_pages_df(spark, rows).coalesce(1), str(archive_dir), CAPTURED_AT
    )
    [archive_path] = archive_dir.glob("*.warc.gz")
    data = bytearray(archive_path.read_bytes())
    assert gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    data[len(data) // 2] ^= 0xFF
    archive_path.write_bytes(data)

    entries_df = warc.read_archives(warc.list_archives(spark, str(archive_dir)))
    assert sorted(collect_column(warc.extract_pages(entries_df), "page_id")) == [
        0,
        1,
        2,
        3,
        5,
        6,
        7,
        8,
    ]
    [(reported_path, offset, length, _)] = rows_of(warc.get_corrupt_ranges(entries_df))
    assert reported_path.endswith(archive_path.name)
    assert offset < len(data) // 2 < offset + length
    with pytest.raises(FileExistsError):
        warc.write_archives(make_pages_df(spark, rows), str(archive_dir), CAPTURED_AT)
