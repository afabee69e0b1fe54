"""Span utilities: interval merging and approximate substring matching."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort ``(start, end)`` spans and merge those that are adjacent or overlapping."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def substring_distance(pattern: Sequence, text: Sequence) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text."""
    return min(_distances_by_end(pattern, text))


def find_closest_span(pattern: Sequence, text: Sequence) -> tuple[int, int, int]:
    """Return the ``substring_distance`` and the start and end of the first span at that distance."""
    distances = list(_distances_by_end(pattern, text))
    distance = min(distances)
    end = distances.index(distance)
    length = list(_distances_by_end(pattern[::-1], text[:end][::-1])).index(distance)
    return distance, end - length, end


def _distances_by_end(pattern: Sequence, text: Sequence) -> Iterator[int]:
    """Yield the minimum edit distance at each end offset, using Myers' bit-vector algorithm (1999).

    Each column of the edit distance matrix is encoded as bitmasks of its positive and negative vertical deltas.
    """
    match_masks = defaultdict(int)
    for index, element in enumerate(pattern):
        match_masks[element] |= 1 << index
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) >> 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    yield distance
    for element in text:
        matches = match_masks.get(element, 0)
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        horiz_pos = vert_neg | (full_mask & ~(diag_zero | vert_pos))
        horiz_neg = vert_pos & diag_zero
        vert_pos = full_mask & (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1))
        vert_neg = full_mask & diag_zero & horiz_pos << 1
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        yield distance
