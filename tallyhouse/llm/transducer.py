"""Compile a SentencePiece BPE vocabulary into a deterministic transducer that counts tokens.

A sequence of pieces is a text's BPE tokenization if and only if each piece is allowed to follow
the previous one; see Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(CIAA 2024). A state holds the last piece of the text so far and the partial matches of longer
pieces. Each transition is annotated with the net number of tokens its character emits, which is
zero or negative when the character completes a longer piece.

Transitions are compiled lazily, since a corpus only uses a small fraction of them.
"""

from __future__ import annotations

import math
import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
# Symbol 0 marks the end of a text. Symbols 1 to 4 represent characters that never merge and emit
# that many tokens. Higher symbols represent mergeable characters.
END_OF_TEXT = 0
FIRST_MERGING_SYMBOL = 5
UNCOMPILED, START = 0, 1
# The first code points that take two, three and four bytes in UTF-8.
UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)
MAX_CACHED_STATES = 100_000


class Merges:
    """Adjacency rules for BPE pieces. Pieces are sorted so sets of them form compact bitmasks."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        merge_pairs = {piece: _last_merge(piece, scores) for piece in scores}
        self.pieces = sorted(
            piece for piece in scores if len(piece) == 1 or merge_pairs[piece]
        )
        piece_ids = {piece: index for index, piece in enumerate(self.pieces)}
        self._scores = [scores[piece] for piece in self.pieces]
        self._right_half: dict[int, int] = {}
        self._extensions: dict[int, list[int]] = defaultdict(list)
        for piece in filter(merge_pairs.get, self.pieces):
            left, right = merge_pairs[piece]
            if any(
                len(half) > 1 and scores[half] < scores[piece] for half in (left, right)
            ):
                raise ValueError(
                    f"Not a BPE vocabulary: {piece!r} outranks one of its halves."
                )
            self._right_half[piece_ids[piece]] = piece_ids[right]
            self._extensions[piece_ids[left]].append(piece_ids[piece])
        # Bitmask of each piece and its transitive right extensions, relative to the piece's id.
        self._family = [1] * len(self.pieces)
        for piece in reversed(range(len(self.pieces))):
            self._family[piece] = self._grown_from(piece, math.inf)

    def followers(self, last: int | None) -> int:
        """Return a bitmask of the pieces that may follow ``last``.

        A piece is allowed if no merge across the boundary between the two would take priority.
        """
        allowed = -1
        suffix = last
        parent_score = -math.inf
        while suffix is not None:
            for extension in self._extensions[suffix]:
                if self._scores[extension] > parent_score:
                    right = self._right_half[extension]
                    allowed &= ~(
                        self._grown_from(right, self._scores[extension]) << right
                    )
            suffix, parent_score = self._right_half.get(suffix), self._scores[suffix]
        return allowed

    def _grown_from(self, piece: int, score: float) -> int:
        """Return a bitmask of ``piece`` and its extensions, relative to the piece's id.

        Only includes extensions that still start with ``piece`` when merging reaches ``score``.
        """
        later_extensions = (
            ext for ext in self._extensions[piece] if self._scores[ext] <= score
        )
        return 1 + sum(self._family[ext] << (ext - piece) for ext in later_extensions)


class PrefixCandidates(NamedTuple):
    """Candidate pieces that start with ``prefix`` and are allowed at its start position.

    ``allowed`` is a bitmask relative to piece id ``first``. ``tokens_before`` is the token count
    at the start of the prefix minus the token count of the whole text so far.
    """

    prefix: str
    first: int
    allowed: int
    tokens_before: int


class State(NamedTuple):
    last_piece: int | None = None
    begun: tuple[PrefixCandidates, ...] = ()


class Transducer:
    """A state transition table that processes many chunks of text in one vectorized pass."""

    def __init__(self, merges: Merges) -> None:
        self._pieces = merges.pieces
        self._followers = lru_cache(maxsize=8192)(merges.followers)
        self._merging = sorted(
            {char for piece in self._pieces if len(piece) > 1 for char in piece}
        )
        self._width = FIRST_MERGING_SYMBOL + len(self._merging)
        code_points = np.arange(sys.maxunicode + 1)
        self._symbols = (
            1 + np.searchsorted(UTF8_LENGTH_BOUNDARIES, code_points, "right")
        ).astype(np.uint16)
        self._symbols[[ord(piece) for piece in self._pieces if len(piece) == 1]] = 1
        self._symbols[list(map(ord, self._merging))] = range(
            FIRST_MERGING_SYMBOL, self._width
        )
        self._symbols[ord(" ")] = self._symbols[ord(SPACE)]
        self._clear()

    def symbols(self, text: str) -> np.ndarray:
        """Encode text as transducer symbols, including the leading space the tokenizer adds."""
        return self._symbols[
            np.frombuffer((text and f" {text}").encode("utf-32-le"), "<u4")
        ]

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each chunk from its start state and return the end states and token counts."""
        token_counts = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            transitions = states * self._width + symbols
            states = self._targets.take(transitions)
            if not states.all():
                for transition in np.unique(transitions[states == UNCOMPILED]).tolist():
                    self._compile(transition)
                states = self._targets.take(transitions)
            token_counts += self._emitted.take(transitions)
        return states, token_counts

    def trim(self) -> None:
        """Reset the table if it exceeds ``MAX_CACHED_STATES``, invalidating all state ids."""
        if len(self._states) > MAX_CACHED_STATES:
            self._clear()

    def _clear(self) -> None:
        self._states = [None, State()]
        self._numbers = {State(): START}
        self._targets = np.zeros(len(self._states) * self._width, np.int32)
        self._emitted = np.zeros(len(self._targets), np.int8)

    def _compile(self, transition: int) -> None:
        source, symbol = divmod(transition, self._width)
        target, emitted = State(), symbol
        if symbol >= FIRST_MERGING_SYMBOL:
            char = self._merging[symbol - FIRST_MERGING_SYMBOL]
            target, emitted = self._step(self._states[source], char)
        if target not in self._numbers:
            self._numbers[target] = len(self._states)
            self._states.append(target)
        if len(self._states) * self._width > len(self._targets):
            self._targets = np.pad(self._targets, (0, len(self._targets)))
            self._emitted = np.pad(self._emitted, (0, len(self._emitted)))
        self._targets[transition], self._emitted[transition] = (
            self._numbers[target],
            emitted,
        )

    def _step(self, state: State, char: str) -> tuple[State, int]:
        """Extend every partial match by ``char``. Exactly one allowed piece ends with it."""
        empty_match = PrefixCandidates("", 0, self._followers(state.last_piece), 0)
        partial_matches = []
        for prefix, previous_first, allowed, tokens_before in (
            *state.begun,
            empty_match,
        ):
            prefix += char
            first = bisect_left(self._pieces, prefix)
            count = (
                bisect_left(self._pieces, prefix + chr(sys.maxunicode), first) - first
            )
            allowed = (allowed >> (first - previous_first)) & ((1 << count) - 1)
            if allowed & 1 and self._pieces[first] == prefix:
                last_piece, emitted, allowed = first, tokens_before + 1, allowed - 1
            if allowed:
                partial_matches.append((prefix, first, allowed, tokens_before))
        candidates = tuple(
            PrefixCandidates(*fields, before - emitted)
            for *fields, before in partial_matches
        )
        return State(last_piece, candidates), emitted


def _last_merge(piece: str, scores: Mapping[str, float]) -> tuple[str, str] | None:
    """Return the final pair BPE merges to form ``piece``, or None. Ties go to the leftmost pair."""
    parts = list(piece)
    while len(parts) > 2:
        pair_scores = [
            scores.get(left + right, -math.inf) for left, right in pairwise(parts)
        ]
        if max(pair_scores) == -math.inf:
            return None
        index = pair_scores.index(max(pair_scores))
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return tuple(parts) if len(parts) == 2 else None
