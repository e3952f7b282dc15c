"""Vectorized word splitting, word hashing and n-gram hashing for batches of texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

from matinee.llm.ragged import (
    binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)

WHITE_SPACE = b" \t\n\v\f\r"

# A word is a run of bytes of the same class; class 0 marks separators.
NON_SPACE = np.array([byte not in WHITE_SPACE for byte in range(256)], np.uint8)
ALPHANUMERIC = np.array(
    [byte >= 0x80 or chr(byte).isalnum() for byte in range(256)], np.uint8
)
ALPHANUMERIC_OR_SYMBOL = NON_SPACE + ALPHANUMERIC

# Odd multipliers: the golden ratio constant and the SplitMix64 finaliser constants.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Words:
    """Word spans: word `i` is `content[starts[i]:stops[i]]`; text `t` starts at word `offsets[t]`."""

    content: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray
    byte_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, class_table: np.ndarray = NON_SPACE) -> Self:
        """Split texts wherever the byte class changes (on ASCII whitespace by default)."""
        content, byte_offsets = get_bytes_and_offsets(texts)
        byte_classes = np.frombuffer(
            content.tobytes().translate(class_table.tobytes()), np.uint8
        )
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[byte_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        runs = np.flatnonzero(byte_classes[bounds[:-1]] > 0)
        starts = bounds[runs]
        offsets = np.searchsorted(starts, byte_offsets)
        return cls(content, starts, bounds[runs + 1], offsets, byte_offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def values(self) -> pa.Array:
        """Return the words as a binary array."""
        bounds = np.append(
            np.column_stack([self.starts, self.stops]).ravel(), len(self.content)
        )
        return binary_array(self.content, bounds).take(np.arange(0, 2 * len(self), 2))

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `prefix_length` bytes."""
        lengths = self.stops - self.starts
        if prefix_length is not None:
            lengths = np.minimum(lengths, prefix_length)
        padded = np.concatenate([self.content, np.zeros(8, np.uint8)])
        u64_view = np.ndarray(len(self.content) + 1, "<u8", padded, strides=(1,))
        first_chunk = u64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_chunk + lengths.view(np.uint64) * GOLDEN_RATIO_64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                u64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for index in pending:
            start = self.starts[index]
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.content[start : start + lengths[index]]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each `width`-word n-gram within a text, and per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)


def rolling_hashes(
    hashes: np.ndarray,
    starts: np.ndarray,
    width: int | np.ndarray,
    base: int = GOLDEN_RATIO_64,
) -> np.ndarray:
    """Return a polynomial hash of `width` word hashes per start. Cost is independent of `width`."""

    def compute_powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes) + 1, factor, np.uint64))

    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * compute_powers(base)[:-1], out=sums[1:])
    return mix64(
        (sums[starts + width] - sums[starts])
        * compute_powers(pow(base, -1, 1 << 64))[starts]
    )
