"""Bit-sliced Hamming distance search that compares a fingerprint with 64 others at a time.

Each block of 64 fingerprints is transposed into 64 words: word `b` is the bit plane holding bit
`b` of every fingerprint, one per lane. The distance counters are bit-sliced too, with one word per
counter bit, so a few bitwise operations update all 64 counters.
"""

import numpy as np

from tickerlake.llm.texts import positions_in_runs

LANES = 64
_ALL_LANES_MASK = np.uint64(2**64 - 1)
# Number of planes between early-exit checks, which prune blocks with no lane within the radius.
_PLANES_PER_CHECK = 8


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into a matrix with one row per bit and one column per block."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_matching_lanes(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe index and lane of each match among the active lanes of a probe's block."""
    # Bias the counters so that they overflow exactly when the distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counter_bits = [
        np.full(len(probes), _ALL_LANES_MASK * (bias >> i & 1)) for i in range(width)
    ]
    probe_idx = np.arange(len(probes))
    for bit in range(0, 64, 2):
        a, b = (
            planes[i][blocks] ^ (probes >> i & 1) * _ALL_LANES_MASK
            for i in (bit, bit + 1)
        )
        # A carry-save adder consumes two planes at once, leaving a single carry to propagate.
        parity = a ^ b
        carry = a & b | parity & counter_bits[0]
        counter_bits[0] ^= parity
        for counter_bit in counter_bits[1:]:
            counter_bit ^= carry
            carry &= ~counter_bit
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_PER_CHECK == 0:
            active_idx = np.flatnonzero(lane_masks)
            probe_idx, probes, blocks, lane_masks, *counter_bits = (
                values[active_idx]
                for values in (probe_idx, probes, blocks, lane_masks, *counter_bits)
            )
    match_idx, lane_idx = np.nonzero(_unpack_bits(lane_masks))
    return probe_idx[match_idx], lane_idx


def find_close_pairs(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> np.ndarray:
    """Return a 2 x N array of index pairs of same-bucket fingerprints within Hamming `radius`.

    Buckets are stored contiguously, with lengths `bucket_sizes`. Small buckets share a block.
    """
    rows = np.arange(len(fingerprints))
    bucket_starts = rows - positions_in_runs(bucket_sizes)
    block_counts = np.where(
        rows > bucket_starts, (rows - 1) // LANES - bucket_starts // LANES + 1, 0
    )
    rows = rows.repeat(block_counts)
    bucket_starts = bucket_starts.repeat(block_counts)
    blocks = bucket_starts // LANES + positions_in_runs(block_counts)
    skip_low = np.maximum(bucket_starts - LANES * blocks, 0).astype(np.uint64)
    skip_high = np.maximum(LANES * (blocks + 1) - rows, 0).astype(np.uint64)
    lane_masks = _ALL_LANES_MASK << skip_low & _ALL_LANES_MASK >> skip_high
    probe_idx, lane_idx = find_matching_lanes(
        to_bit_planes(fingerprints), fingerprints[rows], blocks, lane_masks, radius
    )
    return np.stack([rows[probe_idx], LANES * blocks[probe_idx] + lane_idx])
