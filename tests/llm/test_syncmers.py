"""Test closed syncmers against a reference implementation and check shared-passage guarantees."""

import random
import zlib
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tallyhouse.llm import syncmers
from tests.helpers import make_df, rows_of
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text


def reference_syncmers(text, k=syncmers.KMER_BYTES, s=syncmers.SMER_BYTES):
    data = (text or "").encode()
    smer_hashes = [zlib.crc32(data[pos : pos + s]) for pos in range(len(data) - s + 1)]
    windows = enumerate(
        smer_hashes[pos : pos + k - s + 1] for pos in range(len(data) - k + 1)
    )
    starts = [pos for pos, window in windows if min(window) in (window[0], window[-1])]
    starts, width = (starts, k) if starts else ([0], len(data))
    hashes = [
        int.from_bytes(xxh64_digest(data[pos : pos + width], 42), signed=True)
        for pos in starts
    ]
    return {"starts": starts, "hashes": hashes, "width": width}


def brute_force_shared_spans(left, right):
    fingerprints = [reference_syncmers(text) for text in (left, right)]
    pairs = product(*(zip(side["hashes"], side["starts"]) for side in fingerprints))
    matches = sorted(
        (other_pos - pos, pos)
        for (kmer_hash, pos), (other_hash, other_pos) in pairs
        if kmer_hash == other_hash
    )
    spans = []
    for shift, pos in matches:
        extends_span = spans and spans[-1][0] == shift and pos <= spans[-1][2]
        spans.append(
            (
                shift,
                spans.pop()[1] if extends_span else pos,
                pos + fingerprints[0]["width"],
            )
        )
    return sorted((start, start + shift, end - start) for shift, start, end in spans)


def as_tuples(spans):
    return [(span["start"], span["other_start"], span["length"]) for span in spans]


def compare_text_pairs(spark, pairs):
    fingerprints_df = make_df(spark, pairs, "a string, b string").select(
        *(syncmers.fingerprint(F.col(name)).alias(name) for name in "ab")
    )
    a, b = fingerprints_df["a"], fingerprints_df["b"]
    digests_match = syncmers.digest(a) == syncmers.digest(b)
    return rows_of(
        fingerprints_df.select(
            digests_match, syncmers.dice_similarity(a, b), syncmers.shared_spans(a, b)
        )
    )


@pytest.mark.parametrize(("k", "s"), [(32, 5), (24, 5), (24, 4), (7, 6)])
def test_anchors_match_reference_across_blocks(spark, k, s):
    docs_df = make_df(spark, EDGE_CASE_ROWS, "doc_id bigint, text string")
    actual = rows_of(docs_df.select("text", syncmers.fingerprint(F.col("text"), k, s)))
    assert actual == [
        (text, reference_syncmers(text, k, s)) for _, text in EDGE_CASE_ROWS
    ]
    for _, anchors in actual:
        assert all(
            next_start - start <= k - s
            for start, next_start in pairwise(anchors["starts"])
        )


def test_dice_similarity_reflects_text_overlap(spark):
    first, second, third = (generate_text(seed, 400) for seed in range(3))
    half_shared = (first + second, first + third)
    pairs = [(first, first), (None, ""), half_shared, (first, second), ("a", "b")]
    digests_match, similarities, _ = zip(*compare_text_pairs(spark, pairs))
    assert digests_match == (True, True, False, False, False)
    assert similarities == pytest.approx((1, 1, 0.5, 0, 0), abs=0.05)


def test_shared_42_byte_passage_is_always_detected(spark):
    passages = [
        generate_text(seed, 30).encode("ascii", "ignore")[:42].decode()
        for seed in range(100)
    ]
    pairs = [
        (f"{'<' * 20}{text}{'>' * 20}", f"{'(' * 30}{text}{')' * 10}")
        for text in passages
    ]
    assert all(
        similarity > 0 and spans
        for _, similarity, spans in compare_text_pairs(spark, pairs)
    )


def test_reordered_passages_are_located_in_both_texts(spark):
    first = generate_text(1, 100)
    second = generate_text(2, 60)
    left, right = (
        f"{first} {generate_text(3, 50)} {second}",
        f"{generate_text(4, 20)}{second}#{first}",
    )
    [(_, _, spans)] = compare_text_pairs(spark, [(left, right)])
    assert len(spans) == 2
    for span, passage in zip(spans, (first.encode(), second.encode())):
        shared = left.encode()[span["start"] :][: span["length"]]
        assert shared == right.encode()[span["other_start"] :][: span["length"]]
        assert shared in passage
        assert len(shared) > len(passage) - 2 * syncmers.KMER_BYTES


def test_shared_spans_for_repeated_lines_match_brute_force(spark):
    lines = [generate_text(seed, 12) + "\n" for seed in range(4)] + [
        "ab" * 25,
        "a" * 45,
        "no\n",
    ]
    line, second, third, fourth = lines[:4]
    pairs = [
        (line * 20, line * 10 + second),
        (line, second + line + third + line),
        (line * 2 + second + line * 5, line + third + line * 3 + fourth + line * 5),
        *product([None, "", "One", line], repeat=2),
    ]
    rng = random.Random(0)
    pairs += pairwise(
        "".join(rng.choices(lines, k=rng.randint(1, 15))) for _ in range(80)
    )
    actual = [as_tuples(spans) for _, _, spans in compare_text_pairs(spark, pairs)]
    assert actual == [brute_force_shared_spans(*pair) for pair in pairs]


def test_long_repeat_matches_at_every_shift_without_enumerating_all_pairs(spark):
    size = 40_000
    [(_, _, spans)] = compare_text_pairs(spark, [("a" * size, "a" * size)])
    shifts = range(syncmers.KMER_BYTES - size, size - syncmers.KMER_BYTES + 1)
    assert as_tuples(spans) == sorted(
        (max(-shift, 0), max(shift, 0), size - abs(shift)) for shift in shifts
    )


def test_smer_must_be_shorter_than_kmer():
    with pytest.raises(ValueError, match="inner length"):
        syncmers.fingerprint(None, 5, 5)
