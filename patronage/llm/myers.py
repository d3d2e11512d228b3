"""Minimum edit distance between a pattern and any substring of a text, using Myers's bit-parallel algorithm (1999).

Bit ``i`` of ``vp`` or ``vn`` (positive or negative vertical delta) is set if the distance increases or decreases from
row ``i`` to the next in the current column of the dynamic programming matrix, so a few bitwise operations advance a
whole column. ``hp`` and ``hn`` are the horizontal deltas, and ``d0`` marks the rows whose diagonal delta is zero.
"""

from collections import defaultdict

import numpy as np

WORD_BITS = 64


def _advance_column[Bits](
    match_mask: Bits, vp: Bits, vn: Bits, mask: int
) -> tuple[Bits, Bits, Bits, Bits]:
    """Return the next column's vertical and horizontal deltas as ``(vp, vn, hp, hn)``."""
    d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
    hp, hn = vn | ~(d0 | vp), vp & d0
    return (hn << 1 | ~(d0 | hp << 1)) & mask, hp << 1 & d0 & mask, hp, hn


def find_best_match(pattern: str, text: str) -> tuple[int, int]:
    """Return the minimum edit distance and the end offset of the first best match. The pattern may have any length."""
    match_masks: dict[str, int] = defaultdict(int)
    for position, character in enumerate(pattern):
        match_masks[character] |= 1 << position
    last_bit = len(pattern) - 1
    mask = vp = (1 << len(pattern)) - 1
    vn = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, character in enumerate(text, 1):
        vp, vn, hp, hn = _advance_column(match_masks[character], vp, vn, mask)
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        if distance < best[0]:
            best = distance, end
    return best


def min_edit_distances(match_masks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the minimum edit distances for a batch of pattern/text pairs, with patterns of at most 64 characters.

    ``match_masks[j, c]`` is a bitmask of the positions in pattern ``c`` that match character ``j`` of its text.
    """
    mask = 2**WORD_BITS - 1
    distances = lengths.astype(np.uint64)
    last_bit = distances - 1
    min_distances = distances.copy()
    vp = np.full(len(lengths), mask, np.uint64)
    vn = np.zeros(len(lengths), np.uint64)
    for match_mask in match_masks:
        vp, vn, hp, hn = _advance_column(match_mask, vp, vn, mask)
        distances += hp >> last_bit & 1
        distances -= hn >> last_bit & 1
        np.minimum(min_distances, distances, out=min_distances)
    return min_distances.astype(np.int64)
