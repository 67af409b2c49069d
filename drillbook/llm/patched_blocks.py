"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores ``BLOCK_SIZE`` values relative to the block minimum, bit-packed at a width that fits most
of them. The rest are exceptions, whose high bits are stored in a patch list. The layout is little-endian:

    uint32  minimum
    uint8   bit width
    uint8   number of exceptions
    uint8   bytes used for each exception's high bits
    bits    the low ``width`` bits of each value
    for each exception: uint8 position, followed by its high bits

Encoding and decoding are both vectorized across blocks.
"""

import math

import numpy as np

BLOCK_SIZE = 256

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("n_exceptions", "u1"), ("patch_bytes", "u1")]
)


def encode(
    values: np.ndarray, percentile: float = 90.0
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` as PFOR blocks and return the bytes and the byte offset of each block.

    Each block uses the smallest bit width that fits ``percentile`` percent of its values. The last block
    is padded with the last value.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100.")
    blocks = (
        np.concatenate([values, values[-1:].repeat(-len(values) % BLOCK_SIZE)])
        .astype("<u4")
        .reshape(-1, BLOCK_SIZE)
    )
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    blocks -= headers["minimum"][:, None]
    rank = math.ceil(BLOCK_SIZE * percentile / 100) - 1
    headers["width"] = _bit_length(np.partition(blocks, rank)[:, rank])
    high_bits = blocks >> headers["width"][:, None]
    block_indices, positions = np.divmod(np.flatnonzero(high_bits > 0), BLOCK_SIZE)
    headers["n_exceptions"] = np.bincount(block_indices, minlength=len(blocks))
    headers["patch_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    encoded_sizes = _fixed_bytes(headers) + headers["n_exceptions"] * (
        headers["patch_bytes"].astype(np.int64) + 1
    )
    block_offsets = np.cumsum(encoded_sizes) - encoded_sizes
    data = np.zeros(encoded_sizes.sum(), np.uint8)
    data[_build_index_ranges(block_offsets, _HEADER_DTYPE.itemsize)] = headers.view(
        np.uint8
    ).reshape(-1, _HEADER_DTYPE.itemsize)
    for width, block_mask in _group_by_width(headers):
        data[
            _build_index_ranges(
                block_offsets[block_mask] + _HEADER_DTYPE.itemsize,
                BLOCK_SIZE * width // 8,
            )
        ] = _pack(blocks[block_mask], width)

    exception_offsets = _exception_offsets(headers, block_offsets, block_indices)
    patches = high_bits[block_indices, positions]
    data[exception_offsets] = positions
    for byte_index in range(int(headers["patch_bytes"].max(initial=0))):
        has_byte = headers["patch_bytes"][block_indices] > byte_index
        data[exception_offsets[has_byte] + 1 + byte_index] = (
            patches[has_byte] >> 8 * byte_index
        ) & 0xFF
    return data, block_offsets


def decode(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks at ``block_offsets`` in ``data`` into a flat array of values."""
    headers = (
        data[_build_index_ranges(block_offsets, _HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    blocks = np.zeros((len(block_offsets), BLOCK_SIZE), "<u4")
    for width, block_mask in _group_by_width(headers):
        blocks[block_mask] = _unpack(
            data[
                _build_index_ranges(
                    block_offsets[block_mask] + _HEADER_DTYPE.itemsize,
                    BLOCK_SIZE * width // 8,
                )
            ],
            width,
        )

    block_indices = np.repeat(np.arange(len(block_offsets)), headers["n_exceptions"])
    exception_offsets = _exception_offsets(headers, block_offsets, block_indices)
    patches = np.zeros(len(block_indices), np.uint32)
    for byte_index in range(int(headers["patch_bytes"].max(initial=0))):
        has_byte = headers["patch_bytes"][block_indices] > byte_index
        patches[has_byte] |= (
            data[exception_offsets[has_byte] + 1 + byte_index].astype(np.uint32)
            << 8 * byte_index
        )
    blocks[block_indices, data[exception_offsets]] |= (
        patches << headers["width"][block_indices]
    )
    return (blocks + headers["minimum"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _build_index_ranges(starts: np.ndarray, length: int) -> np.ndarray:
    return starts[:, None] + np.arange(length)


def _group_by_width(headers: np.ndarray) -> list[tuple[int, np.ndarray]]:
    return [
        (width, headers["width"] == width)
        for width in np.unique(headers["width"]).tolist()
        if width
    ]


def _fixed_bytes(headers: np.ndarray) -> np.ndarray:
    return _HEADER_DTYPE.itemsize + headers["width"].astype(np.int64) * (
        BLOCK_SIZE // 8
    )


def _exception_offsets(
    headers: np.ndarray, block_offsets: np.ndarray, block_indices: np.ndarray
) -> np.ndarray:
    """Return each exception's byte offset, given its block index. ``block_indices`` must be sorted ascending."""
    counts = headers["n_exceptions"].astype(np.int64)
    ranks_in_block = (
        np.arange(len(block_indices)) - (np.cumsum(counts) - counts)[block_indices]
    )
    return (block_offsets + _fixed_bytes(headers))[block_indices] + ranks_in_block * (
        headers["patch_bytes"][block_indices] + 1
    )


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each group of eight values into ``width`` bytes, using four 64-bit words as a buffer."""
    lanes = (blocks & (2**width - 1)).reshape(-1, 8).T.astype(np.uint64, order="C")
    words = np.zeros((4, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word_index, shift = divmod(lane * width, 64)
        words[word_index] |= values << shift
        if shift + width > 64:
            words[word_index + 1] |= values >> (64 - shift)
    return words.T.copy().view(np.uint8)[:, :width].reshape(len(blocks), -1)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = (
        np.pad(packed.reshape(-1, width), [(0, 0), (0, 32 - width)])
        .view("<u8")
        .T.copy()
    )
    lanes = np.empty((8, words.shape[1]), np.uint32)
    for lane in range(8):
        word_index, shift = divmod(lane * width, 64)
        values = words[word_index] >> shift
        if shift + width > 64:
            values |= words[word_index + 1] << (64 - shift)
        lanes[lane] = values & (2**width - 1)
    return lanes.T.reshape(-1, BLOCK_SIZE)
