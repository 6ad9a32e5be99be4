"""Test that packing keeps each token exactly once and uses no more sequences than best fit."""

import random
import struct
from collections import Counter
from itertools import combinations

import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.layouts import (
    SubsetSumIndex,
    plan_best_fit_layouts,
    plan_layouts,
    sequence_count,
)
from tallyhouse.llm.packing import assemble, pack
from tallyhouse.llm.pieces import LETTERS, Encoder, tokenize_into_pieces
from tests.helpers import bag_of, make_df, rows_of
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text


def count_best_fit_bins(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (free for free in remaining_capacities if free >= length), default=capacity
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return len(remaining_capacities)


def encode_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_subset_sum_index_finds_shortest_complement_if_one_exists():
    rng = random.Random(1)
    for _ in range(40):
        available = rng.choices(range(1, 25), k=14)
        index = SubsetSumIndex(Counter(available), 40)
        while len(available) > 2:
            for length in (available.pop(), available.pop(), available.pop()):
                index.add(length, -1)
            min_size_by_sum = {
                sum(c): size
                for size in (3, 2, 1, 0)
                for c in combinations(available, size)
            }
            complements = {gap: index.complement(gap) for gap in range(41)}
            for gap, lengths in complements.items():
                assert (lengths is None) == (gap not in min_size_by_sum)
                if lengths:
                    assert (sum(lengths), len(lengths)) == (gap, min_size_by_sum[gap])
                    assert Counter(lengths) <= Counter(available)


@pytest.mark.parametrize("seed", range(12))
def test_layouts_include_every_piece_and_are_no_worse_than_best_fit(seed):
    rng = random.Random(seed)
    lengths = rng.choices(
        range(rng.choice([1, 30]), rng.choice([45, 129])), k=30 * seed
    )
    layouts = plan_layouts(Counter(lengths), 128)
    packed_counts = Counter()
    for contents, repeats in layouts:
        assert sum(length * count for length, count in contents) <= 128
        for length, count in contents:
            packed_counts[length] += count * repeats
    assert packed_counts == Counter(lengths)
    baseline = count_best_fit_bins(lengths, 128)
    assert (
        sequence_count(layouts)
        <= baseline
        == sequence_count(plan_best_fit_layouts(packed_counts, 128))
    )


def test_exact_complements_outperform_best_fit_at_scale():
    counts = {44: 6 * 10**9, 30: 6 * 10**9, 26: 6 * 10**9}
    assert sequence_count(plan_layouts(counts, 100)) == 6 * 10**9
    assert sequence_count(plan_best_fit_layouts(counts, 100)) == 7 * 10**9


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(tokenizer_dir, name):
    tokenizer_json = (tokenizer_dir / name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(2)
    parts = [
        *" \t\n\x0b\x1c\x85\xa0\u2003aeΣİ1.,!)'\u0301\x00",
        "'s",
        "<|endoftext|>",
        "Word",
        "한",
    ]
    for _ in range(1500):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        expected = reference.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text.encode()) == encode_token_ids(expected)


def test_token_ids_for_random_words_match_reference_tokenizer(tokenizer_dir):
    tokenizer_json = (tokenizer_dir / "word_bpe_49k.json").read_text(encoding="utf-8")
    rng = random.Random(3)
    text = " ".join(
        "".join(rng.choices(LETTERS, k=rng.randint(1, 5))) for _ in range(20_000)
    )
    expected = (
        Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
    assert Encoder(tokenizer_json).encode(text.encode()) == encode_token_ids(expected)


def test_packed_sequences_preserve_every_document(spread_spark, tokenizer_dir):
    tokenizer_path = str(tokenizer_dir / "word_bpe_49k.json")
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a " * 255),
        (2, "a " * 256),
        *((n, generate_text(n, n)) for n in range(3, 90)),
    ]
    reference = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 9]
        for piece_index, start in enumerate(range(0, len(ids), 256)):
            piece = ids[start : start + 256]
            expected[
                doc_id, piece_index, start, len(piece), encode_token_ids(piece)
            ] += 1

    packed_df = pack(
        tokenize_into_pieces(
            make_documents(spread_spark, rows), tokenizer_path, 256, end_id=9
        ),
        256,
    )
    assert bag_of(packed_df.drop("sequence_id", "offset")) == expected
    sequences = dict(rows_of(assemble(packed_df).select("sequence_id", "ids")))
    for *_, ids, sequence_id, offset in rows_of(packed_df):
        assert sequences[sequence_id][4 * offset :].startswith(ids)
    lengths = [piece[3] for piece in expected.elements()]
    assert sum(map(len, sequences.values())) == 4 * sum(lengths)
    assert max(map(len, sequences.values())) == 4 * 256
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= count_best_fit_bins(lengths, 256)


@pytest.mark.parametrize("length", [0, 9, None])
def test_pack_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack(
            make_df(spark, [(1, 0, length)], "doc_id bigint, piece int, length bigint"),
            8,
        )
