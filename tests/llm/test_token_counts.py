"""Test that the compiled transducer's token counts exactly match SentencePiece."""

import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import transducer
from tallyhouse.llm.token_counts import (
    compile_model,
    count_tokens_per_text,
    count_tokens,
    compute_state_maps,
)
from tallyhouse.llm.transducer import SPACE, Merges, Transducer
from tests.helpers import bag_of
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents


@pytest.fixture(scope="module")
def model_file(tokenizer_dir):
    return str(tokenizer_dir / "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def merges(model_file):
    return compile_model(model_file)


@pytest.mark.parametrize("chunk_symbols", [3, 256])
def test_counts_match_sentencepiece_regardless_of_chunk_boundaries(
    merges, library, chunk_symbols
):
    rng = random.Random(1)
    alphabets = (
        merges.pieces,
        "ab",
        " \n",
        "=-* ",
        "ether s",
        f"{SPACE} a\x00é中\U0001f9ec",
    )
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 60)))
        for alphabet in alphabets
        for _ in range(50)
    ]
    texts += [f"x{char * length}y" for char in " a=." for length in range(70)]
    expected = list(map(len, library.encode(texts)))
    assert count_tokens_per_text(Transducer(merges), texts, chunk_symbols) == expected


@pytest.mark.parametrize("unit", ["a", " ", "=", "ha"])
def test_long_repetition_has_bounded_entry_states_per_chunk(merges, library, unit):
    fst = Transducer(merges)
    text = "xy" + unit * 50_001
    assert count_tokens_per_text(fst, [text]) == [len(library.encode(text))]
    symbols = np.append(fst.symbols(text)[: 150 * 256 - 1], transducer.END_OF_TEXT)
    transitions, _ = compute_state_maps(fst, symbols.reshape(150, 256))
    assert transitions.shape[1] <= 20


def test_counts_are_correct_after_state_cache_reset(merges, library, monkeypatch):
    monkeypatch.setattr(transducer, "MAX_CACHED_STATES", 5)
    fst = Transducer(merges)
    for text in ("The first text.", "And then another.", "The first text."):
        assert count_tokens_per_text(fst, [text]) == [len(library.encode(text))]


def test_rejects_invalid_bpe_vocabulary():
    with pytest.raises(ValueError, match="Not a BPE vocabulary"):
        Merges({"a": -9, "b": -9, "ab": -2, "abb": -1})


def test_count_tokens_handles_edge_case_rows(spark, model_file, library):
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    expected = Counter(
        (doc_id, len(text.encode()), len(library.encode(text)))
        for doc_id, text in texts
    )
    assert (
        bag_of(count_tokens(make_documents(spark, EDGE_CASE_ROWS), model_file))
        == expected
    )
