"""Train a text quality classifier on labelled documents, and use it to score or filter a corpus.

The model is a regularised quadratic discriminant over document-level text statistics. Scores
depend only on the text. Scoring reads each text once and requires no shuffle.
"""

import math
import string
from collections import Counter
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.discriminant import Discriminant, compute_class_moments
from tallyhouse.llm.expressions import utf8_bytes
from tallyhouse.llm.workers import prepare_workers
from tallyhouse.operators.joins import balanced_join
from tallyhouse.runtime.scratch import stage

QUALITY_THRESHOLD = 0.3
POOLING = 0.5
SHRINKAGE = 0.2
PUNCTUATION = b".,;:?'\"()-"
SYMBOLS = string.punctuation.encode().translate(None, PUNCTUATION)
CHARACTER_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    PUNCTUATION,
    SYMBOLS,
)
SHORT_WORD_BYTES = 3


def extract_text_features(text: bytes) -> list[float]:
    """Extract features from UTF-8 text, transformed to be roughly normal. Empty text yields zeros.

    Word count, bytes per word and words per line are log-transformed. The arcsine square root
    transform is applied to the proportions of uppercase letters, digits, punctuation, symbols,
    short words, the most frequent word, consecutive duplicate words, duplicate words, duplicate
    trigrams and duplicate lines.
    """
    words = text.split()
    frequencies = Counter(words)
    lines = [line for line in text.splitlines() if line]
    trigram_hashes = set(
        map(hash, zip(words, islice(words, 1, None), islice(words, 2, None)))
    )
    word_count = max(len(words), 1)
    line_count = max(len(lines), 1)
    byte_count = max(len(text), 1)
    short_words = (
        word for word in frequencies if len(word) <= SHORT_WORD_BYTES and word.isalpha()
    )
    word_stats = (
        sum(map(frequencies.get, short_words)),
        max(frequencies.values(), default=1) - 1,
        sum(map(eq, words, islice(words, 1, None))),
        len(words) - len(frequencies),
        max(len(words) - 2, 0) - len(trigram_hashes),
    )
    ratios = (
        *(
            (len(text) - len(text.translate(None, chars))) / byte_count
            for chars in CHARACTER_CLASSES
        ),
        *(count / word_count for count in word_stats),
        (len(lines) - len(set(lines))) / line_count,
    )
    length_stats = (len(words), len(text) / word_count, len(words) / line_count)
    return [
        *map(math.log1p, length_stats),
        *(math.asin(math.sqrt(ratio)) for ratio in ratios),
    ]


NUM_FEATURES = len(extract_text_features(b""))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 500_000,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> Discriminant:
    """Fit the model on documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Samples at most ``max_examples`` labels by hashing the id. Labels are deduplicated, and an id
    with both labels is an example of each class. Other values and null ids are ignored.
    """
    prepare_workers(documents.sparkSession)
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    valid_labels = valid_labels.select(
        "doc_id", F.col("quality").cast("int").alias("label")
    ).distinct()
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    sampled = valid_labels.filter(
        sample_key * valid_labels.count() <= max_examples
    ).orderBy(sample_key, "label")
    texts = documents.select("doc_id", utf8_bytes().alias("text"))
    examples = balanced_join(
        texts, stage(sampled.limit(max_examples)), on="doc_id", how="inner"
    )
    moments = compute_class_moments(
        examples, lambda batch: _feature_matrix(batch["text"]), NUM_FEATURES
    )
    return Discriminant.fit(moments, pooling, shrinkage)


def score_quality(documents: DataFrame, model: Discriminant) -> DataFrame:
    """Return each document's ``doc_id`` and ``score``, the probability that it is high quality."""
    prepare_workers(documents.sparkSession)
    return documents.select("doc_id", _score(model).alias("score"))


def drop_low_quality(
    documents: DataFrame, model: Discriminant, min_score: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the documents that score at least ``min_score``."""
    prepare_workers(documents.sparkSession)
    return documents.filter(_score(model) >= min_score)


def _score(model: Discriminant) -> Column:
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(_feature_matrix(texts)))

    return score(utf8_bytes())


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([extract_text_features(text.as_py()) for text in texts]).reshape(
        -1, NUM_FEATURES
    )
