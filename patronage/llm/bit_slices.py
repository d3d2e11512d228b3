"""Bit-sliced Hamming range search over 64-bit values, with 64 comparisons per machine word."""

from collections.abc import Iterator

import numpy as np

from patronage.llm.ragged import ranges, slice_by_budget

BITS = 64
_ALL_LANES_MASK = np.uint64(2**BITS - 1)
_LOW_LANE_MASKS = np.array([2**count - 1 for count in range(BITS + 1)], np.uint64)
_BLOCKS_PER_BATCH = 16_384


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack every 64 bits along the last axis into one value, least significant bit first."""
    return np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little")).view(
        "<u8"
    )


def find_hamming_pairs(
    probes: np.ndarray,
    targets: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs ``(i, j)`` where ``probes[i]`` and ``targets[j]`` are within Hamming distance ``radius``.

    Only targets with ``starts[i] <= j < stops[i]`` are considered. Targets are transposed into bit planes:
    word ``w`` of plane ``b`` holds bit ``b`` of the 64 targets in block ``w``, one per lane.
    Pairs are yielded in batches of bounded size.
    """
    planes = pack_bits(unpack_bits(np.pad(targets, (0, -len(targets) % BITS))).T)
    block_counts = np.where(stops > starts, (stops - 1) // BITS - starts // BITS + 1, 0)
    for chunk in slice_by_budget(block_counts, _BLOCKS_PER_BATCH):
        probe_idx = np.repeat(np.arange(chunk.start, chunk.stop), block_counts[chunk])
        blocks = ranges(starts[chunk] // BITS, block_counts[chunk])
        lane_start, lane_stop = (
            np.clip(bound[probe_idx] - blocks * BITS, 0, BITS)
            for bound in (starts, stops)
        )
        candidate_idx, lane_masks = _filter_lanes_by_distance(
            planes,
            blocks,
            probes[probe_idx],
            _LOW_LANE_MASKS[lane_stop] & ~_LOW_LANE_MASKS[lane_start],
            radius,
        )
        match_idx, lane_idx = np.nonzero(unpack_bits(lane_masks))
        yield probe_idx[candidate_idx[match_idx]], blocks[
            candidate_idx[match_idx]
        ] * BITS + lane_idx


def _filter_lanes_by_distance(
    planes: np.ndarray,
    blocks: np.ndarray,
    probes: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the selected lanes of its block.

    Return the indices of probes that have a match within ``radius``, and the masks of their matching lanes.
    """
    width = max(radius.bit_length(), 1)
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    bias = 2**width - 1 - radius
    counters = [
        np.full(len(lane_masks), _ALL_LANES_MASK * (bias >> level & 1))
        for level in range(width)
    ]
    candidate_idx = np.arange(len(lane_masks))
    for start_bit in range(0, BITS, 2**width):
        diff_planes = (
            planes[bit, blocks] ^ (probes >> bit & 1) * _ALL_LANES_MASK
            for bit in range(start_bit, start_bit + 2**width)
        )
        lane_masks = lane_masks & ~_add_planes(counters, diff_planes, width - 1)
        active_idx = np.flatnonzero(lane_masks)
        candidate_idx, blocks, probes, lane_masks, *counters = (
            array[active_idx]
            for array in (candidate_idx, blocks, probes, lane_masks, *counters)
        )
        if not len(active_idx):
            break
    return candidate_idx, lane_masks


def _add_planes(
    counters: list[np.ndarray], planes: Iterator[np.ndarray], level: int
) -> np.ndarray:
    """Sum ``2 ** (level + 1)`` bit planes with a carry-save adder tree and return the carry out of ``level``."""
    left, right = (
        _add_planes(counters, planes, level - 1) if level else next(planes)
        for _ in range(2)
    )
    partial_sum = left ^ right
    carry = left & right | partial_sum & counters[level]
    counters[level] ^= partial_sum
    return carry
