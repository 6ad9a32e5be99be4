"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from string import whitespace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tallyhouse.llm.expressions import utf8_bytes
from tallyhouse.llm.workers import batch_by_size, prepare_workers

ID_BYTES = 4
CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_BYTES = 40
# Latin, Greek and Cyrillic letters, none of which is a combining character.
LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
TRAILING_PUNCTUATION = b'.,;:!?)"*#$%&'
# ``Encoder`` encodes word by word only if that matches whole-text encoding on this input.
PROBE_TEXT = " It's 12\t34 a\nb\r\n\x0b\x0cc  . , \u0301e 's New York, camelCase?! ÉTÉs... a.b)".encode()
PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


class Encoder(dict[bytes, bytes]):
    """Encodes UTF-8 text as little-endian 32-bit ids, without special tokens, padding or truncation.

    If the tokenizer drops whitespace and splits letters from trailing punctuation, text can be
    encoded word by word. Most words recur, so this dict caches their ids and is cleared when
    full. Other tokenizers fall back to whole-text encoding.
    """

    def __init__(self, definition: str, cached_words: int = CACHED_WORDS) -> None:
        self._capacity = cached_words
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._model = self._tokenizer.model
        self._spellings = self._spell_letters()
        self._letters = frozenset(map(chr, self._spellings))
        added_tokens = (
            t.content.encode()
            for t in self._tokenizer.get_added_tokens_decoder().values()
        )
        separators = set(TRAILING_PUNCTUATION + whitespace.encode())
        self._is_wordwise = self._by_words(PROBE_TEXT) == self._whole(
            PROBE_TEXT
        ) and not any(
            token.decode().isalpha() or separators.intersection(token)
            for token in added_tokens
        )

    def encode(self, text: bytes) -> bytes:
        return self._by_words(text) if self._is_wordwise else self._whole(text)

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(TRAILING_PUNCTUATION)
        if stem != word and stem[-1:].isalpha():
            ids = self[stem] + self[word[len(stem) :]]
        elif self._letters.issuperset(decoded := word.decode(errors="replace")):
            tokens = self._model.tokenize(decoded.translate(self._spellings))
            ids = _ids_to_bytes([token.id for token in tokens])
        else:
            ids = self._whole(word)
        if len(self) >= self._capacity:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids

    def _spell_letters(self) -> dict[int, str]:
        """Map the code point of each letter that never splits a word to its normalized form.

        Words made of these letters skip normalization and pre-tokenization, which cost more than
        the model itself.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is None or pre_tokenizer is None:
            return {}

        def pre_tokenize(text: str) -> list[str]:
            return [
                part
                for part, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(text)
                )
            ]

        normalized = {ord(letter): "".join(pre_tokenize(letter)) for letter in LETTERS}
        return {
            code: s
            for code, s in normalized.items()
            if pre_tokenize(f"a{code:c}a") == [f"a{s}a"]
        }

    def _by_words(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def _whole(self, text: bytes) -> bytes:
        encoded = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return _ids_to_bytes(encoded.ids)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    end_id: int,
    cached_words: int = CACHED_WORDS,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result if it exceeds ``max_tokens``.

    Each piece has a ``doc_id``, a ``piece`` index, the ``start`` and ``length`` of its tokens in
    the document, and ``ids`` as little-endian unsigned 32-bit integers. Empty or null text yields
    one piece containing only ``end_id``. The tokenizer's JSON file is read only on the driver.
    Each worker caches up to ``cached_words`` words, at about 150 bytes each.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    eos_bytes = end_id.to_bytes(ID_BYTES, "little")

    def iter_pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
        encoder = _get_cached_encoder(tokenizer_broadcast.value, cached_words)
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids = encoder.encode(text.as_py()) + eos_bytes
            for piece_index, start in enumerate(
                range(0, len(ids) // ID_BYTES, max_tokens)
            ):
                piece = ids[start * ID_BYTES : (start + max_tokens) * ID_BYTES]
                yield doc_id, piece_index, start, len(piece) // ID_BYTES, piece

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_by_size(iter_pieces(batch), lambda row: len(row[-1])):
                yield pa.record_batch(list(zip(*rows)), schema=PIECE_SCHEMA)

    texts = documents.select(F.col("doc_id").cast("bigint"), utf8_bytes().alias("text"))
    return texts.mapInArrow(tokenize_batches, from_arrow_schema(PIECE_SCHEMA))


def _ids_to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str, cached_words: int) -> Encoder:
    """Return this worker's encoder, reusing its tokenizer and word cache across tasks."""
    return Encoder(definition, cached_words)
