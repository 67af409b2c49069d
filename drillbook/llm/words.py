"""Vectorized tokenization of text batches into arrays of word offsets and hashes."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the multipliers of the SplitMix64 generator.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Kana and Chinese characters are written without spaces, so each character counts as a word.
_CJK_RANGE = slice(0x3040, 0xA000)

_WHITE_SPACE = re.compile(rb"\s")
_STRETCH_BYTES = 2**19


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def to_code_points(texts: pa.StringArray) -> np.ndarray:
    """Concatenate the texts into one array of code points, with a newline after each text."""
    return np.frombuffer(
        "\n".join([*texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32
    )


def iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Yield chunks of a long text to limit memory use, splitting before ASCII whitespace to keep words intact."""
    start = 0
    while match := _WHITE_SPACE.search(text, start + _STRETCH_BYTES):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


class HashedWords:
    """Word offsets and ``hashes`` for a batch of texts.

    ``starts`` and ``ends`` index into the array returned by ``to_code_points``, and ``owners`` holds the
    index of the text that each word belongs to.
    """

    def __init__(
        self,
        texts: pa.StringArray,
        starts: np.ndarray,
        ends: np.ndarray,
        hashes: np.ndarray,
    ):
        self.starts = starts
        self.ends = ends
        self.hashes = hashes
        self.text_starts = np.concatenate(
            [[0], np.cumsum(pc.utf8_length(texts).to_numpy() + 1)]
        )
        self.counts = np.diff(np.searchsorted(starts, self.text_starts))
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each shingle of ``size`` words. Shingles never span texts."""
        n_windows = max(len(self) - size + 1, 0)
        window_hashes = np.zeros(n_windows, np.uint64)
        for offset in range(size):
            window_hashes = (
                window_hashes * _HASH_BASE + self.hashes[offset : offset + n_windows]
            )
        first_indices = np.flatnonzero(
            self.owners[:n_windows] == self.owners[size - 1 :]
        )
        return first_indices, mix64(window_hashes[first_indices])

    def numbers(self) -> np.ndarray:
        """Return each word's zero-based index within its text."""
        return np.arange(len(self)) - np.repeat(
            np.cumsum(self.counts) - self.counts, self.counts
        )

    def offsets(
        self, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of word spans within their texts, in code points."""
        text_starts = self.text_starts[self.owners[first_indices]]
        return (
            self.starts[first_indices] - text_starts,
            self.ends[last_indices] - text_starts,
        )


class Words(HashedWords):
    """Lowercase alphanumeric tokens for a batch of texts, with the texts' code points in ``codes``."""

    def __init__(self, texts: pa.StringArray):
        self.codes = to_code_points(pc.utf8_lower(texts))
        alphabet = np.arange(self.codes.max(initial=0) + 1, dtype=np.uint32)
        classes = np.strings.isalnum(alphabet.view("U1")).astype(np.uint8)
        classes[_CJK_RANGE] *= 2
        classes = np.pad(classes.take(self.codes), 1)
        is_boundary = (classes[:-1] & classes[1:]) != 1
        starts = np.flatnonzero(is_boundary & (classes[1:] > 0))
        ends = np.flatnonzero(is_boundary & (classes[:-1] > 0))

        self._powers = np.full(len(self.codes) + 1, _HASH_BASE, np.uint64).cumprod()
        self._sums = np.zeros_like(self._powers)
        np.cumsum(self._powers[:-1] * self.codes, out=self._sums[1:])
        super().__init__(texts, starts, ends, self.hash_between(starts, ends))

    def hash_between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit hash of each character span."""
        aligned = (self._sums[ends] - self._sums[starts]) * self._powers[
            len(self.codes) - starts
        ]
        return mix64(aligned * pow(_HASH_BASE, -len(self.codes), 2**64))


def hash_words(texts: pa.StringArray) -> HashedWords:
    """Compute word offsets and hashes with ``Words``. A single text may be very long, so it is processed in chunks."""
    if len(texts) != 1:
        return Words(texts)
    chunk_results, offset = [], 0
    for chunk in iter_text_chunks(texts.cast(pa.binary())[0].as_py()):
        words = Words(pa.array([chunk], pa.string()))
        chunk_results.append((words.starts + offset, words.ends + offset, words.hashes))
        offset += len(words.codes) - 1
    return HashedWords(texts, *map(np.concatenate, zip(*chunk_results)))
