"""Test that diagonal voting finds exact phrases at any position and lightly edited notices."""

import random
from collections import Counter

import pytest

from tallyhouse.llm.license_templates import NOTICES, standard_templates
from tallyhouse.llm.licenses import scan_licenses
from tests.helpers import make_df, rows_of
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text, words

TEMPLATE_SCHEMA = "template string, label string, text string, min_coverage double"


@pytest.mark.parametrize("session", ["spark", "spread_spark"])
def test_exact_phrase_search_matches_brute_force(session, request):
    spark = request.getfixturevalue(session)
    rng = random.Random(1)
    phrases = ["q", "p p", "p q", "p q p", "q p p r", "p p p p p"]
    texts = ["-".join(rng.choices("ppPqr", k=rng.randint(0, 50))) for _ in range(20)]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts),
        *((None, "P q"),) * 2,
        (0, "q"),
        (30, "p x q p"),
    ]
    templates = [(phrase, "some", phrase, 1.0) for phrase in (*phrases, "", "?!", None)]
    result_df = scan_licenses(
        make_documents(spark, rows), make_df(spark, templates, TEMPLATE_SCHEMA)
    )

    def find_expected_matches(doc_words):
        return tuple(
            (pos, pos + len(words(phrase)) - 1, phrase, "some", 1.0)
            for pos in range(len(doc_words))
            for phrase in phrases
            if doc_words[pos : pos + len(words(phrase))] == words(phrase)
        )

    actual = Counter(
        (*counts, tuple(tuple(match.values()) for match in matches))
        for *counts, matches in rows_of(result_df)
    )
    assert actual == Counter(
        (doc_id, len(words(text)), find_expected_matches(words(text)))
        for doc_id, text in rows
    )


def test_notice_matching_tolerates_only_small_edits(spark):
    notice = words(NOTICES["mit"])
    filler = words(generate_text(1, 30))
    size = len(notice)
    cases = [
        (filler + notice + filler, [(30, 30 + size - 1, 1.0)]),
        (notice[:10] + ["two", "more"] + notice[10:], [(0, size + 1, 1.0)]),
        (notice[:10] + notice[13:], [(0, size - 4, (size - 3) / size)]),
        (notice[:10] + ["other"] + notice[11:], [(0, size - 1, (size - 1) / size)]),
        (notice + notice, [(0, size - 1, 1.0), (size, 2 * size - 1, 1.0)]),
        (notice[2:7] + notice, [(5, 5 + size - 1, 1.0)]),
        (notice[:4] * 500 + notice, [(2000, 2000 + size - 1, 1.0)]),
        (notice[9:12] + notice[3:6] + notice, [(6, 6 + size - 1, 1.0)]),
        (notice[13:16] + notice[9:12] + notice[3:6] + notice, [(9, 9 + size - 1, 1.0)]),
        (notice[:15] + filler + notice[15:], []),
        (notice[15:] + notice[:15], []),
        (notice[:9] * 6, []),
        (filler, []),
    ]
    docs_df = make_documents(
        spark, [(doc_id, " ".join(text)) for doc_id, (text, _) in enumerate(cases)]
    )
    for doc_id, _, matches in rows_of(
        scan_licenses(docs_df, standard_templates(spark))
    ):
        spans = [
            (match["first_word"], match["last_word"], match["coverage"])
            for match in matches
        ]
        assert spans == cases[doc_id][1]
        assert {match["label"] for match in matches} <= {"mit"}


def test_detects_every_standard_notice(spark):
    docs_df = make_documents(spark, list(enumerate(NOTICES.values())))
    results = sorted(rows_of(scan_licenses(docs_df, standard_templates(spark))))
    for label, (_, _, matches) in zip(NOTICES, results, strict=True):
        assert {match["label"] for match in matches} == {label}
        assert f"{label} notice" in {match["template"] for match in matches}
