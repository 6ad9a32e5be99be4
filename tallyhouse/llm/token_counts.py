"""Count tokens per document with a compiled transducer, without materializing the tokens.

Spark distributes the documents across tasks without a shuffle. Each task splits its texts into
fixed-length chunks and processes them as a vectorized batch. This gives each chunk a state map
from entry state to exit state and token count. A parallel prefix scan composes the maps, so
counting one long text is as fast as counting many short ones.
"""

from collections.abc import Sequence
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.expressions import utf8_bytes
from tallyhouse.llm.transducer import END_OF_TEXT, START, Merges, Transducer
from tallyhouse.llm.workers import batch_by_size, prepare_workers

CHUNK_SYMBOLS = 256
CONTEXT_SYMBOLS = 16
# Texts whose token counts detect models that normalise, trim whitespace or lack byte fallback.
PROBE_TEXTS = (
    "tokenization",
    "  two  spaces \t\n",
    "ﬁ Ａ ½ é",
    "\U0001f9ec\U00013000\x00",
)


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes`` and ``n_tokens``, excluding BOS/EOS tokens.

    ``model_file`` is only read on the driver. Empty or null text has zero tokens, and special
    token strings are treated as ordinary text.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    merges = spark.sparkContext.broadcast(compile_model(model_file))

    @F.arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        transducer = _get_cached_transducer(merges.value)
        batches = batch_by_size(text.as_py().decode(errors="replace") for text in texts)
        counts = [
            count
            for batch in batches
            for count in count_tokens_per_text(transducer, batch)
        ]
        return pa.array(counts, pa.int64())

    return documents.select(
        "doc_id",
        F.length(utf8_bytes()).cast("bigint").alias("n_bytes"),
        count_tokens_udf(utf8_bytes()).alias("n_tokens"),
    )


def compile_model(model_file: str) -> Merges:
    """Load the merges of a SentencePiece BPE model with byte fallback and no normalisation."""
    model = SentencePieceProcessor(model_file=str(model_file))
    reserved_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = (
        i for i in range(len(model)) if not any(check(i) for check in reserved_checks)
    )
    merges = Merges(
        {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in normal_ids
        }
    )
    if count_tokens_per_text(Transducer(merges), PROBE_TEXTS) != [
        len(model.encode(text)) for text in PROBE_TEXTS
    ]:
        raise ValueError(
            f"{model_file} is not BPE with byte fallback and without normalisation."
        )
    return merges


def count_tokens_per_text(
    transducer: Transducer, texts: Sequence[str], chunk_symbols: int = CHUNK_SYMBOLS
) -> list[int]:
    """Return the token count of each text, padding its last chunk with ``END_OF_TEXT``."""
    transducer.trim()
    encoded = [transducer.symbols(text) for text in texts]
    ends = np.cumsum([len(symbols) // chunk_symbols + 1 for symbols in encoded])
    stream = np.full(ends[-1] * chunk_symbols, END_OF_TEXT, np.uint16)
    for start, symbols in zip([0, *ends * chunk_symbols], encoded):
        stream[start : start + len(symbols)] = symbols
    running_total = prefix_scan(
        *compute_state_maps(transducer, stream.reshape(-1, chunk_symbols))
    )
    return np.diff(running_total[ends - 1], prepend=0).tolist()


def compute_state_maps(
    transducer: Transducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each chunk and entry state, return the next chunk's entry index and the token count.

    Entry 0 is the state predicted from the symbols just before the chunk. Any other exit state of
    a chunk becomes an entry state of the next chunk, and of all chunks sharing that chunk's
    predicted state. The maps therefore converge in a few passes, even on repetitive text where the
    state always depends on the start of the text.
    """
    contexts = np.roll(chunks[:, -CONTEXT_SYMBOLS:], 1, axis=0)
    predicted_states = transducer.run(np.full(len(chunks), START), contexts)[0].tolist()
    entries_by_prediction = {state: {state: 0} for state in predicted_states}
    chunk_entries = [entries_by_prediction[state] for state in predicted_states]
    mapped_counts, results = [0] * len(chunks), []
    while pending := [
        (chunk_id, entry_index, state)
        for chunk_id, entries in enumerate(chunk_entries)
        if len(entries) > mapped_counts[chunk_id]
        for state, entry_index in islice(entries.items(), mapped_counts[chunk_id], None)
    ]:
        mapped_counts = [len(entries) for entries in chunk_entries]
        chunk_ids, entry_indices, states = np.array(pending).T
        states, emitted = transducer.run(states, chunks[chunk_ids])
        next_entries = (
            chunk_entries[chunk_id]
            for chunk_id in ((chunk_ids + 1) % len(chunks)).tolist()
        )
        exit_indices = [
            entries.setdefault(s, len(entries))
            for entries, s in zip(next_entries, states.tolist())
        ]
        results.append((chunk_ids, entry_indices, exit_indices, emitted))

    state_maps, token_counts = np.zeros((2, len(chunks), max(mapped_counts)), np.int64)
    for chunk_ids, entry_indices, exit_indices, emitted in results:
        state_maps[chunk_ids, entry_indices], token_counts[chunk_ids, entry_indices] = (
            exit_indices,
            emitted,
        )
    return state_maps, token_counts


def prefix_scan(state_maps: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Return cumulative token counts per chunk by composing state maps with a doubling stride."""
    stride = 1
    while stride < len(state_maps):
        entry_indices = state_maps[:-stride]
        token_counts[stride:] = token_counts[:-stride] + np.take_along_axis(
            token_counts[stride:], entry_indices, 1
        )
        state_maps[stride:] = np.take_along_axis(state_maps[stride:], entry_indices, 1)
        stride *= 2
    return token_counts[:, 0]


@lru_cache(maxsize=1)
def _get_cached_transducer(merges: Merges) -> Transducer:
    """Return the worker's cached transducer so compiled transitions are reused across tasks."""
    return Transducer(merges)
