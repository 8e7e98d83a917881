"""Bit-sliced Hamming distance search that compares 64 fingerprints at a time.

A block stores 64 fingerprints as 64 words, one bit plane per bit position, so each fingerprint
occupies one lane of every word. Distances to a query are accumulated in the same layout, with one
word per counter bit.
"""

from collections.abc import Iterator

import numpy as np

_LANES = 64
_BITS = 64
_BLOCKS_PER_BATCH = 1 << 14
_PLANES_BETWEEN_CHECKS = 8
_LOWER_LANE_MASKS = np.array([(1 << lane) - 1 for lane in range(_LANES + 1)], np.uint64)


def find_hamming_pairs(
    fingerprints: np.ndarray,
    range_starts: np.ndarray,
    range_ends: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs (i, j) of fingerprints within Hamming distance `radius`.

    Only candidates with `range_starts[i] <= j < range_ends[i]` are compared. Pairs are yielded in
    batches of at most about one million.
    """
    fingerprints = fingerprints.view(np.uint64)
    planes = _to_bit_planes(fingerprints)
    first_block = range_starts // _LANES
    n_blocks = np.where(
        range_starts < range_ends, (range_ends - 1) // _LANES - first_block + 1, 0
    )
    cumulative_blocks = np.cumsum(n_blocks)
    for batch_start in range(0, n_blocks.sum(), _BLOCKS_PER_BATCH):
        scan_ids = np.arange(
            batch_start, min(batch_start + _BLOCKS_PER_BATCH, cumulative_blocks[-1])
        )
        query_ids = np.searchsorted(cumulative_blocks, scan_ids, side="right")
        block_ids = (
            first_block[query_ids]
            + scan_ids
            - (cumulative_blocks[query_ids] - n_blocks[query_ids])
        )
        low, high = (
            np.clip(bound[query_ids] - block_ids * _LANES, 0, _LANES)
            for bound in (range_starts, range_ends)
        )
        lane_masks = _LOWER_LANE_MASKS[high] & ~_LOWER_LANE_MASKS[low]
        matches, lane_masks = _scan(
            planes, fingerprints[query_ids], block_ids, lane_masks, radius
        )
        match_idx, lane_idx = np.nonzero(_bits(lane_masks))
        yield query_ids[matches[match_idx]], block_ids[
            matches[match_idx]
        ] * _LANES + lane_idx


def _bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    raw_bytes = words.astype("<u8").view(np.uint8)
    return np.unpackbits(raw_bytes, bitorder="little").reshape(-1, _BITS)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes, where word [b, k] holds bit b of each fingerprint in block k."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    packed = np.packbits(_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def _scan(
    planes: np.ndarray,
    queries: np.ndarray,
    block_ids: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the (query, block) pairs with a match within `radius`.

    Only the lanes set in `lane_masks` are considered.
    """
    # Bias the counters so that they overflow exactly when the distance exceeds the radius.
    n_counter_bits = max(1, radius.bit_length())
    bias = (1 << n_counter_bits) - 1 - radius
    counters = [lane_masks * np.uint64(bias >> i & 1) for i in range(n_counter_bits)]
    candidates = np.arange(len(lane_masks))
    for bit in range(0, _BITS, 2):
        diff_a, diff_b = (
            planes[plane_idx].take(block_ids)
            ^ -(queries >> np.uint64(plane_idx) & np.uint64(1))
            for plane_idx in (bit, bit + 1)
        )
        # Add two planes at once with a carry-save adder, then propagate the carry to higher bits.
        partial_sum = diff_a ^ diff_b
        counters[0], carry = (
            counters[0] ^ partial_sum,
            diff_a & diff_b | counters[0] & partial_sum,
        )
        for i in range(1, n_counter_bits):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            candidates, queries, block_ids, lane_masks, *counters = (
                array[active]
                for array in (candidates, queries, block_ids, lane_masks, *counters)
            )
            if not len(active):
                break
    return candidates, lane_masks
