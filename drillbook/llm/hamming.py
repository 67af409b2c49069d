"""Bit utilities for arrays of 64-bit fingerprints and their Hamming neighbourhoods."""

from itertools import combinations

import numpy as np


def to_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8", copy=False).view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def from_bits(bits: np.ndarray) -> np.ndarray:
    """Pack rows of bits into 64-bit values, the inverse of ``to_bits``."""
    return np.packbits(bits, bitorder="little").view("<u8")


def generate_flip_masks(positions: range, radius: int) -> np.ndarray:
    """Return every mask with at most ``radius`` bits set, using only the given positions."""
    subsets = (
        subset
        for n_bits in range(radius + 1)
        for subset in combinations(positions, n_bits)
    )
    return np.array(
        [sum(1 << position for position in subset) for subset in subsets], np.uint64
    )
