"""Test SimHash clustering against an all-pairs comparison, including when buckets are split."""

import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm import pigeonring
from tallyhouse.llm.simhash import drop_near_duplicates, find_near_duplicates, simhash
from tallyhouse.runtime.scratch import stage
from tests.helpers import bag_of, make_df, rows_of
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text

BASE_TEXT = generate_text(50, 600)
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (doc_id, f"{BASE_TEXT} {generate_text(doc_id, doc_id % 9)}")
        for doc_id in range(40)
    ),
    *((doc_id, BASE_TEXT.replace(" ", "\t")) for doc_id in (None, *range(40, 60))),
    *((doc_id, generate_text(doc_id, 50)) for doc_id in range(60, 90)),
]


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [xxh64_intdigest(b" ".join(words[pos : pos + 4]), 42) for pos in starts]
    majority_bits = (
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    )
    return to_signed_int64(
        sum(is_set << bit for bit, is_set in enumerate(majority_bits))
    )


def groups(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def cluster_by_hamming_distance(fingerprints, max_distance):
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return groups(fingerprints, edges)


def flip_random_bits(rng, value, num_bits):
    return to_signed_int64(
        value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))
    )


@pytest.fixture(scope="module")
def expected():
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in ROWS]
    components = cluster_by_hamming_distance({value for _, value in fingerprints}, 4)

    def get_min_doc_id(component):
        return min(
            (n for n, value in fingerprints if value in component and n is not None),
            default=None,
        )

    return [
        (doc_id, value, get_min_doc_id(components[value]))
        for doc_id, value in fingerprints
    ]


def test_bit_counts_accumulate_across_shingle_blocks():
    text = "a b c d e " * 15_000 + generate_text(1, 300)
    assert simhash(text.encode()) == reference_simhash(text)


def test_pigeonring_chains_accept_exactly_the_pairs_within_distance():
    rng = random.Random(2)
    distances = np.array([rng.randint(0, 8) for _ in range(20_000)])
    xor_masks = np.array(
        [flip_random_bits(rng, 0, num_bits) for num_bits in distances.tolist()]
    )
    segments = pigeonring.ring(0, 4)
    accepted = Counter()
    num_candidates = 0
    for start, first_segment in enumerate(segments):
        bucket = np.flatnonzero(xor_masks & first_segment == 0)
        chain = segments[start:] + segments[:start]
        accepted.update(bucket[pigeonring.within_distance(xor_masks[bucket], chain, 4)])
        num_candidates += (distances[bucket] <= 4).sum()
    assert sorted(accepted) == np.flatnonzero(distances <= 4).tolist()
    assert accepted.total() < num_candidates


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(4, 2048), (4, 60), (1, 100), (0, 5)]
)
def test_spanning_edges_match_all_pairs_connectivity(spark, distance, bucket_rows):
    rng = random.Random(3)
    fingerprints = {flip_random_bits(rng, 0, rng.randint(0, 7)) for _ in range(400)}
    for _ in range(60):
        value = to_signed_int64(rng.getrandbits(64))
        fingerprints.update(
            value := flip_random_bits(rng, value, rng.randint(1, 5)) for _ in range(6)
        )
    staged = stage(
        make_df(spark, [(value,) for value in fingerprints], "fingerprint bigint")
    )
    edges = rows_of(pigeonring.find_spanning_edges(staged, distance, bucket_rows))
    assert groups(fingerprints, edges) == cluster_by_hamming_distance(
        fingerprints, distance
    )


@pytest.mark.parametrize("session", ["spark", "spread_spark"])
def test_components_match_brute_force(session, request, expected):
    result_df = find_near_duplicates(
        make_documents(request.getfixturevalue(session), ROWS)
    )
    assert bag_of(result_df) == Counter(expected)
    assert len({value for _, value, component in expected if component == 0}) > 5


def test_deduplication_keeps_one_row_per_component(spread_spark, expected):
    input_df = make_documents(spread_spark, ROWS)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    representatives = {
        (doc_id, value) for doc_id, value, component in expected if doc_id == component
    }
    assert Counter(
        (row[0], reference_simhash(row[1])) for row in rows_of(deduplicated_df)
    ) == Counter(representatives)
