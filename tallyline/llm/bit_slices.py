"""Bit-sliced Hamming search that compares a fingerprint with 64 others per machine instruction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallyline.llm.arrays import chunks, concat_ranges

BITS = 64

_LANES = 64
_COMPARISON_BATCH_SIZE = 1 << 14
_LOW_LANE_MASKS = np.array([(1 << count) - 1 for count in range(_LANES + 1)], np.uint64)


def find_hamming_pairs(
    fingerprints: np.ndarray, limits: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < limits[i]`` within Hamming distance ``radius``."""
    planes = _to_bit_planes(fingerprints)
    rows = np.flatnonzero(limits > np.arange(len(limits)) + 1)
    first_blocks = (rows + 1) // _LANES
    block_counts = (limits[rows] - 1) // _LANES - first_blocks + 1
    for batch in chunks(block_counts, _COMPARISON_BATCH_SIZE):
        row = np.repeat(rows[batch], block_counts[batch])
        block = concat_ranges(first_blocks[batch], block_counts[batch])
        masks = _lane_mask_before(limits[row], block) & ~_lane_mask_before(
            row + 1, block
        )
        matched, masks = _filter_lanes_within_radius(
            planes, fingerprints[row], block, masks, radius
        )
        match_idx, lane = np.nonzero(_unpack_bits(masks))
        yield row[matched[match_idx]], block[matched[match_idx]] * _LANES + lane


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes, where ``[bit, block]`` packs that bit of 64 fingerprints."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % _LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def _filter_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of probes with a match among their block's active lanes.

    Each lane has a bit-sliced counter, with one bit in each word of ``counter``. It is initialised
    to overflow when the distance exceeds ``radius``. A block is pruned once all its active lanes
    have overflowed.
    """
    width = max(radius.bit_length(), 2)
    bias = (1 << width) - 1 - radius
    counter = [
        np.full_like(masks, _LOW_LANE_MASKS[-1] * (bias >> i & 1)) for i in range(width)
    ]
    indices = np.arange(len(masks))
    for start in range(0, BITS, 4):
        a, b, c, d = (
            planes[bit][blocks] ^ -(probes >> bit & 1)
            for bit in range(start, start + 4)
        )
        counter[0], carry_ab = _carry_save_add(counter[0], a, b)
        counter[0], carry_cd = _carry_save_add(counter[0], c, d)
        counter[1], carry = _carry_save_add(counter[1], carry_ab, carry_cd)
        for i in range(2, width):
            counter[i], carry = counter[i] ^ carry, counter[i] & carry
        masks = masks & ~carry
        active = np.flatnonzero(masks)
        if len(active) < len(masks):
            state = (indices, probes, blocks, masks, *counter)
            indices, probes, blocks, masks, *counter = (
                values[active] for values in state
            )
    return indices, masks


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bits in each lane and return the sum and carry."""
    partial_sum = a ^ b
    return partial_sum ^ c, a & b | partial_sum & c


def _lane_mask_before(positions: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    return _LOW_LANE_MASKS[np.clip(positions - blocks * _LANES, 0, _LANES)]


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
