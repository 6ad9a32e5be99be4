"""Cluster near-duplicate documents by SimHash fingerprint and keep one document per cluster.

Text is split on ASCII whitespace, and only ASCII letters are lowercased. Every shingle of
``shingle_words`` words is hashed with XXH64, including duplicates; a shorter text is one shingle.
A fingerprint bit is set if it is set in more than half of the hashes, so a text with no words has
a fingerprint of zero.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tallyhouse.llm.expressions import utf8_bytes
from tallyhouse.llm.identity import (
    IDENTITY_COLUMNS,
    identity_columns,
    join_document_results,
)
from tallyhouse.llm.pigeonring import FINGERPRINT_BITS, BUCKET_ROWS, find_spanning_edges
from tallyhouse.llm.workers import prepare_workers
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import balanced_join
from tallyhouse.runtime.scratch import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 65_535


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash fingerprint of UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    while batch := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    majority_bits = np.packbits(2 * bit_counts > len(words) - width + 1)
    return int.from_bytes(majority_bits.tobytes(), signed=True)


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. The component
    id is the smallest id in the connected component, and is null only if all its ids are null.
    ``bucket_rows`` limits how many fingerprints are compared pairwise in one bucket and does not
    affect the result.
    """
    clustered = _with_representatives(
        documents, shingle_words, max_distance, bucket_rows
    )
    component_id = F.coalesce("leader.doc_id", "doc_id")
    return clustered.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Keep exactly one row per connected component: the one with the smallest id, nulls last.

    Ties are broken by text hash. Among exact duplicates, an arbitrary row is kept.
    """
    clustered = _with_representatives(
        documents, shingle_words, max_distance, bucket_rows
    )
    is_representative = F.col("row_hash") == F.col("leader.row_hash")
    duplicates = stage(
        clustered.filter(~is_representative | F.col("leader.is_repeated")).select(
            *IDENTITY_COLUMNS, is_representative.alias("keep_once")
        ),
        repeated_leaders=F.count_if("keep_once"),
    )
    flagged = join_document_results(documents, duplicates.rows)
    deduplicated = flagged.filter("keep_once IS NULL")
    if duplicates.metrics["repeated_leaders"]:
        deduplicated = deduplicated.union(
            flagged.filter("keep_once").dropDuplicates(list(IDENTITY_COLUMNS))
        )
    return deduplicated.select("document.*")


def _with_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return each row's identity columns, ``fingerprint`` and cluster representative (``leader``).

    The representative is null for single-row clusters. Texts are read once and never shuffled.
    Fingerprints are deduplicated before the similarity search.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}.")
    prepare_workers(documents.sparkSession)

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprints = stage(
        documents.select(
            *identity_columns(), simhash_udf(utf8_bytes()).alias("fingerprint")
        )
    ).rows
    sort_key = F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        *IDENTITY_COLUMNS,
        (F.col("count") > 1).alias("is_repeated"),
    )
    distinct_fingerprints = stage(
        fingerprints.groupBy("fingerprint", *IDENTITY_COLUMNS)
        .count()
        .groupBy("fingerprint")
        .agg(F.min(sort_key).alias("first_row"), F.sum("count").alias("copies"))
    )
    edges = find_spanning_edges(distinct_fingerprints, max_distance, bucket_rows)
    components = stage(
        find_connected_components(edges, "one", "other").toDF("fingerprint", "root")
    )
    members = balanced_join(
        distinct_fingerprints.rows, components, on="fingerprint"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    clusters = stage(
        members.groupBy("root")
        .agg(F.min("first_row").alias("leader"), F.sum("copies").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    representatives = balanced_join(
        members.select("fingerprint", "root"), clusters, on="root", how="inner"
    )
    return balanced_join(
        fingerprints, stage(representatives.drop("root")), on="fingerprint"
    )
