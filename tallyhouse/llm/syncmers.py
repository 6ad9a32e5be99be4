"""Fingerprint documents with closed syncmers, using only built-in functions and no shuffle.

A k-mer (a substring of k bytes) is a closed syncmer if its first or last s-mer has the minimum
hash among its s-mers. This depends only on the k-mer itself, so a passage has the same anchors
wherever it appears, and texts that share 2k - s - 1 consecutive bytes share an anchor. See
Edgar, "Syncmers are more sensitive than minimizers" (PeerJ 2021).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import to_hex, bind, split_into_runs

KMER_BYTES = 24
SMER_BYTES = 5
# Process long texts in blocks of this many k-mers to bound the size of the s-mer hash arrays.
BLOCK_KMERS = 16_384


def fingerprint(text: Column, k: int = KMER_BYTES, s: int = SMER_BYTES) -> Column:
    """Return a text's anchors as a struct of ``starts``, ``hashes`` and their shared ``width``.

    Offsets and widths are in UTF-8 bytes. About 2 in k - s + 1 positions become anchors. A first
    or last s-mer that ties for the minimum counts as the minimum. A text too short to contain a
    syncmer, including an empty or null text, is treated as a single anchor.
    """
    if not 0 < s < k:
        raise ValueError(
            f"The inner length must lie between 0 and k = {k}, but is {s}."
        )

    def build_anchors(data: Column, starts: Column) -> Column:
        has_syncmers = F.array_size(starts) > 0
        width = F.when(has_syncmers, k).otherwise(F.length(data))
        starts = F.when(has_syncmers, starts).otherwise(F.array(F.lit(0)))
        hashes = F.transform(
            starts, lambda start: F.xxhash64(F.substring(data, start + 1, width))
        )
        return F.struct(
            starts.alias("starts"), hashes.alias("hashes"), width.alias("width")
        )

    return bind(
        F.coalesce(text, F.lit("")).cast("binary"),
        lambda data: bind(
            _syncmer_starts(data, k, s), lambda starts: build_anchors(data, starts)
        ),
    )


def digest(anchors: Column) -> Column:
    """Hash a fingerprint to 16 hex digits for equality checks."""
    return to_hex(F.xxhash64(anchors))


def dice_similarity(left: Column, right: Column) -> Column:
    """Return the Dice coefficient, from 0 to 1, of two fingerprints' distinct anchors."""
    intersection_size = F.array_size(F.array_intersect(left["hashes"], right["hashes"]))
    sizes = (F.array_size(F.array_distinct(side["hashes"])) for side in (left, right))
    return 2 * intersection_size / sum(sizes)


def shared_spans(left: Column, right: Column) -> Column:
    """Return two texts' matching spans as an array of ``start``, ``other_start`` and ``length``.

    Offsets and lengths are in bytes. Each occurrence of an anchor matches all of its occurrences
    in the other text. Overlapping or adjacent matches with the same relative offset merge into one
    span, so a repeated passage is reported once per pair of occurrences. Only the first and last
    match of each span are materialized, so the cost scales with the number of anchors and spans
    rather than the number of matches.
    """

    def build_spans(groups: Column, width: Column) -> Column:
        def find_endpoints(side: str) -> Column:
            return F.sort_array(
                F.flatten(F.transform(groups, lambda group: _span_ends(group, side)))
            )

        def build_span(first: Column, last: Column) -> Column:
            shift = F.shiftright(first, 32)
            start = first.bitwiseAND(2**32 - 1)
            return F.struct(
                start.cast("int").alias("start"),
                (start + shift).cast("int").alias("other_start"),
                (last - first + width).cast("int").alias("length"),
            )

        # Spans with the same shift are disjoint, so their sorted first and last matches line up.
        return F.sort_array(
            F.zip_with(find_endpoints("before"), find_endpoints("after"), build_span)
        )

    def has_different_neighbours(group: Column) -> Column:
        first = F.get(group, 0)
        last = F.element_at(group, -1)
        return (first["before"] != last["before"]) | (first["after"] != last["after"])

    occurrences = F.concat(
        _anchor_occurrences(left, is_other=False),
        _anchor_occurrences(right, is_other=True),
    )
    boundary_groups = F.filter(
        _group_array_by_key(occurrences, "hash"), has_different_neighbours
    )
    return bind(
        boundary_groups,
        lambda groups: bind(left["width"], lambda width: build_spans(groups, width)),
    )


def _syncmer_starts(data: Column, k: int, s: int) -> Column:
    last_start, max_offset = F.length(data) - k, k - s
    cell_size = (max_offset + 1) // 2

    def find_block_syncmers(block_start: Column, block_end: Column) -> Column:
        def hash_smers(cell_start: Column) -> Column:
            positions = F.sequence(
                cell_start, F.least(cell_start + (cell_size - 1), block_end)
            )
            return F.transform(
                positions, lambda pos: F.crc32(F.substring(data, pos, s))
            )

        cells = F.transform(
            F.sequence(block_start + 1, block_end, F.lit(cell_size)), hash_smers
        )
        offsets = bind(
            cells,
            lambda hashes: _closed_syncmer_positions(hashes, cell_size, max_offset),
        )
        return F.transform(F.sort_array(offsets), lambda offset: block_start + offset)

    block_starts = F.sequence(F.lit(0), last_start, F.lit(BLOCK_KMERS))
    block_ends = F.transform(
        block_starts,
        lambda start: F.least(start + BLOCK_KMERS, last_start + 1) + max_offset,
    )
    starts = F.flatten(F.zip_with(block_starts, block_ends, find_block_syncmers))
    return F.when(last_start >= 0, starts).otherwise(F.array())


def _closed_syncmer_positions(cells: Column, cell_size: int, max_offset: int) -> Column:
    """Return the start of each window of ``max_offset + 1`` values with its minimum at either end.

    Values are grouped into cells of half a window, so a window fully covers the cell adjacent to
    its endpoint. A single comparison with the neighbouring cells' minima therefore prunes most
    candidate endpoints. Any value that could still rule out a remaining candidate is itself a
    candidate, either in the same cell or two cells away.
    """

    def search(values: Column, minima: Column) -> Column:
        def find_candidates(threshold: Column, cell_index: Column) -> Column:
            positions = F.sequence(
                cell_index * cell_size, cell_index * cell_size + (cell_size - 1)
            )
            return F.filter(positions, lambda pos: F.get(values, pos) <= threshold)

        def find_endpoints(candidates: Column, direction: int) -> Column:
            def is_minimum(
                pos: Column, cell_candidates: Column, cell_index: Column
            ) -> Column:
                def is_smaller_in_window(other_pos: Column) -> Column:
                    in_window = ((other_pos - pos) * direction).between(1, max_offset)
                    return (F.get(values, other_pos) < F.get(values, pos)) & in_window

                return (
                    (F.get(values, pos) <= F.get(minima, cell_index + direction))
                    & ~F.exists(cell_candidates, is_smaller_in_window)
                    & ~F.exists(
                        F.get(candidates, cell_index + 2 * direction),
                        is_smaller_in_window,
                    ).eqNullSafe(True)
                    & F.get(values, pos + direction * max_offset).isNotNull()
                )

            return F.flatten(
                F.transform(
                    candidates,
                    lambda cell, i: F.filter(
                        cell, lambda pos: is_minimum(pos, cell, i)
                    ),
                )
            )

        def find_window_starts(candidates: Column) -> Column:
            starts_from_ends = F.transform(
                find_endpoints(candidates, -1), lambda end: end - max_offset
            )
            return F.array_union(find_endpoints(candidates, 1), starts_from_ends)

        thresholds = F.transform(
            minima, lambda _, i: F.greatest(F.get(minima, i - 1), F.get(minima, i + 1))
        )
        return bind(F.transform(thresholds, find_candidates), find_window_starts)

    cell_minima = F.transform(cells, lambda hashes: F.array_min(hashes))
    return bind(
        F.flatten(cells),
        lambda values: bind(cell_minima, lambda minima: search(values, minima)),
    )


def _anchor_occurrences(anchors: Column, is_other: bool) -> Column:
    """Return each anchor with its neighbours' hash and distance encoded as ``before``/``after``.

    Each text uses a different sentinel for a missing neighbour, so spans end at text boundaries.
    """

    def build_occurrences(hashes: Column, starts: Column) -> Column:
        def build_occurrence(start: Column, index: Column) -> Column:
            def encode_neighbour(neighbour_index: Column) -> Column:
                code = F.get(hashes, neighbour_index).bitwiseXOR(
                    F.get(starts, neighbour_index) - start
                )
                return F.coalesce(code, F.lit(int(is_other)))

            return F.struct(
                F.get(hashes, index).alias("hash"),
                encode_neighbour(index - 1).alias("before"),
                encode_neighbour(index + 1).alias("after"),
                F.lit(is_other).alias("is_other"),
                start.alias("start"),
            )

        return F.transform(starts, build_occurrence)

    return bind(
        anchors, lambda bound: build_occurrences(bound["hashes"], bound["starts"])
    )


def _span_ends(occurrences: Column, side: str) -> Column:
    """Return an anchor's matches whose neighbours differ on ``side``, as ``shift * 2**32 + start``.

    Neighbouring anchors always overlap, and identical bytes produce identical anchors, so a span
    extends past a match if and only if the neighbours match too. Occurrences with the same
    neighbour are matched as a group, which keeps long runs of a repeated line cheap.
    """

    def pack_match(start: Column, other_start: Column) -> Column:
        return F.shiftleft((other_start - start).cast("bigint"), 32) + start

    def find_matches(left_group: Column, right_occurrences: Column) -> Column:
        def pair_with_group(right: Column) -> Column:
            return F.transform(
                left_group, lambda left: pack_match(left["start"], right["start"])
            )

        right_endpoints = F.filter(
            right_occurrences, lambda right: right[side] != F.get(left_group, 0)[side]
        )
        return F.flatten(F.transform(right_endpoints, pair_with_group))

    left_occurrences = F.transform(
        F.filter(occurrences, lambda item: ~item["is_other"]),
        lambda left: F.struct(left[side].alias(side), left["start"].alias("start")),
    )
    return bind(
        F.filter(occurrences, lambda item: item["is_other"]),
        lambda right_occurrences: F.flatten(
            F.transform(
                _group_array_by_key(left_occurrences, side),
                lambda group: find_matches(group, right_occurrences),
            )
        ),
    )


def _group_array_by_key(items: Column, key: str) -> Column:
    """Group an array of structs into sorted subarrays by ``key``, which must be the first field."""

    def split_groups(sorted_items: Column) -> Column:
        return split_into_runs(
            F.transform(sorted_items, lambda _, index: index),
            lambda left, right: F.get(sorted_items, left)[key]
            == F.get(sorted_items, right)[key],
            lambda first, last: F.slice(sorted_items, first + 1, last - first + 1),
        )

    return bind(F.sort_array(items), split_groups)
