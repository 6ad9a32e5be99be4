"""Test the positional index and benchmark decontamination against a brute-force scan."""

import random
from collections import Counter
from itertools import chain, combinations, product

import pytest

from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tallyhouse.llm.postings import PositionalIndex
from tests.helpers import bag_of, make_df, rows_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    with_conflicting_columns,
    words,
)

PASSAGE = generate_text(100, 30)
OTHER = generate_text(101, 14)
BENCHMARK_ITEMS = [
    (2, PASSAGE),
    (10, f"{generate_text(102, 5)} {PASSAGE}"),
    (3, OTHER),
    (3, OTHER),
    (4, "Solo"),
    (5, "two words"),
    (6, "echo " * 12),
    (None, "nameless item here"),
    (7, None),
    (8, "?!"),
]
DOCUMENT_ROWS = [
    *EDGE_CASE_ROWS,
    (1, f"{generate_text(1, 20)} {PASSAGE} {generate_text(2, 20)} {OTHER}"),
    (2, "--".join(words(PASSAGE)[5:15]).replace("a", "A")),
    (3, " ".join(words(PASSAGE)[5:14])),
    (4, " ".join(reversed(words(PASSAGE)))),
    (5, "solo two words, SOLO solos two more words"),
    (6, "echo " * 9),
    (6, "echo " * 25),
    *((None, f"A nameless item here. {OTHER}"),) * 2,
    *((doc_id, OTHER) for doc_id in range(20, 30)),
]


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        make_df(spark, items, "item_id bigint, text string")
    )


def brute_force_overlap(text):
    doc_words = words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = words(item_text)
        width = min(len(item_words), 10)
        ngrams = [
            item_words[pos : pos + width]
            for pos in range(len(item_words) - width + 1)
            if item_words
        ]
        for pos in range(len(doc_words)):
            if doc_words[pos : pos + width] in ngrams:
                hit_positions.update(range(pos, pos + width))
                item_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        tuple(sorted(hit_positions)),
        tuple(sorted(item_ids - {None})),
    )


@pytest.mark.parametrize("session", ["spark", "spread_spark"])
def test_find_contamination_matches_brute_force(session, request):
    spark = request.getfixturevalue(session)
    result_df = find_contamination(
        make_documents(spark, DOCUMENT_ROWS), make_benchmark(spark)
    )
    actual = Counter()
    for *counts, spans, item_ids in rows_of(result_df):
        hit_positions = [
            pos
            for span in spans
            for pos in range(span["first_word"], span["last_word"] + 1)
        ]
        assert not any(span["first_word"] - 1 in hit_positions for span in spans)
        actual[*counts, tuple(hit_positions), tuple(item_ids)] += 1
    assert actual == Counter(
        (doc_id, *brute_force_overlap(text)) for doc_id, text in DOCUMENT_ROWS
    )


def test_only_contaminated_rows_are_dropped(spark):
    clean_rows = [row for row in DOCUMENT_ROWS if not brute_force_overlap(row[1])[1]]
    decontaminated_df = drop_contaminated(
        make_documents(spark, DOCUMENT_ROWS), make_benchmark(spark)
    )
    assert bag_of(decontaminated_df) == bag_of(make_documents(spark, clean_rows))


def test_persisted_index_supports_phrase_search(spark, tmp_path):
    rng = random.Random(1)
    texts = [rng.choices("aaabbc", k=60) for _ in range(12)]
    phrases = [
        ["z", "a"],
        *(rng.choices("abc", k=rng.randint(1, 6)) for _ in range(25)),
    ]
    index_path = str(tmp_path / "index")
    PositionalIndex.build(
        make_documents(spark, list(enumerate(map(" ".join, texts)))), index_path
    )
    phrases_df = make_df(
        spark, list(enumerate(phrases)), "phrase_id int, terms array<string>"
    )
    matches_df = (
        PositionalIndex(spark.read.parquet(index_path))
        .search(phrases_df)
        .drop("row_hash")
    )
    assert bag_of(matches_df) == Counter(
        (doc_id, phrase_id, pos, pos + len(phrase) - 1)
        for doc_id, text in enumerate(texts)
        for phrase_id, phrase in enumerate(phrases)
        for pos in range(len(text))
        if text[pos : pos + len(phrase)] == phrase
    )


def test_slop_tolerates_small_position_shifts(spark):
    texts = ["x p q r s x", "p q x r s", "p r q s", "p q x x x r s", "q q r r s s"]
    docs_df = make_documents(spark, list(enumerate(texts)))
    benchmark_df = make_benchmark(spark, [(1, "p q r s")])
    result_df = find_contamination(docs_df, benchmark_df, slop=1)
    assert dict(rows_of(result_df.select("doc_id", "n_hit"))) == {
        0: 4,
        1: 5,
        2: 4,
        3: 0,
        4: 0,
    }


@pytest.mark.parametrize("slop", [1, 2])
def test_proximity_search_matches_brute_force(spark, slop):
    rng = random.Random(slop)
    texts = [["c"], *(rng.choices("aaabbcx", k=30) for _ in range(8))]
    phrases = [
        ["c", "c"],
        *(rng.choices("abc", k=rng.randint(1, 5)) for _ in range(20)),
    ]
    term_counts = Counter(chain(*texts))

    def matches_at_anchor(phrase, text, anchor):
        rarest_offset = min(
            range(len(phrase)), key=lambda offset: term_counts[phrase[offset]]
        )

        def find_candidate_positions(offset):
            expected_pos = anchor - rarest_offset + offset
            tolerance = 0 if offset == rarest_offset else slop
            window = (
                pos for pos in range(len(text)) if abs(pos - expected_pos) <= tolerance
            )
            return [pos for pos in window if text[pos] == phrase[offset]]

        return any(
            all(
                left < right
                for left, right in combinations(positions, 2)
                if text[left] == text[right]
            )
            for positions in product(*map(find_candidate_positions, range(len(phrase))))
        )

    index = PositionalIndex.build(
        make_documents(spark, list(enumerate(map(" ".join, texts))))
    )
    phrases_df = make_df(
        spark, list(enumerate(phrases)), "phrase_id int, terms array<string>"
    )
    assert bag_of(
        index.search(phrases_df, slop).select("doc_id", "phrase_id")
    ) == Counter(
        (doc_id, phrase_id)
        for doc_id, text in enumerate(texts)
        for phrase_id, phrase in enumerate(phrases)
        for anchor in range(len(text))
        if matches_at_anchor(phrase, text, anchor)
    )
