"""Vectorized word tokenization and hashing for batches of texts, using NumPy on the UTF-8 bytes."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_SPAN_BYTES = 24


def byte_class(pattern: bytes) -> bytes:
    """Return a lookup table with a 1 for every byte that matches the pattern."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
UTF8_CONTINUATION = byte_class(rb"[\x80-\xBF]")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in a flat array: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> RaggedArray:
        """View strings as rows of bytes. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_spans(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> RaggedArray:
        return cls(values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[row_indices]
        return RaggedArray.of_spans(
            self.values, starts, self.offsets[row_indices + 1] - starts
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row where `mask` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def with_first(self, value: int) -> RaggedArray:
        return RaggedArray(
            np.insert(self.values, self.offsets[:-1], value),
            self.offsets + np.arange(len(self) + 1),
        )

    def with_last(self, value: int) -> RaggedArray:
        return RaggedArray(
            np.insert(self.values, self.offsets[1:], value),
            self.offsets + np.arange(len(self) + 1),
        )

    def is_in(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a `byte_class`."""
        return np.frombuffer(self.values.tobytes().translate(lookup_table), bool)

    def lowered(self) -> RaggedArray:
        """Lowercase ASCII letters only."""
        return RaggedArray(
            np.frombuffer(self.values.tobytes().lower(), np.uint8), self.offsets
        )

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


@dataclass(frozen=True)
class WordSpans:
    """Start and end byte offsets of the words in a batch of texts. `starts` has one row per text."""

    texts: RaggedArray
    starts: RaggedArray
    ends: np.ndarray

    @classmethod
    def find(cls, texts: RaggedArray, word_bytes: bytes = NOT_SPACE) -> WordSpans:
        in_word = texts.is_in(word_bytes)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            texts, RaggedArray(starts, np.searchsorted(starts, texts.offsets)), ends
        )

    @property
    def counts(self) -> np.ndarray:
        return self.starts.lengths

    @property
    def sizes(self) -> np.ndarray:
        return self.ends - self.starts.values

    def hashes(self) -> RaggedArray:
        return RaggedArray(
            hash_spans(self.texts.values, self.starts.values, self.ends),
            self.starts.offsets,
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Hashing of short spans is vectorized over 8-byte blocks."""
    padded = data.tobytes() + bytes(8)
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    hashes = mix64(
        (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * _GOLDEN_GAMMA
    )
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        active = np.flatnonzero(sizes > offset)
        hashes[active] = mix64(
            hashes[active]
            ^ (
                blocks[starts[active] + offset]
                & _LOW_BYTE_MASKS[np.minimum(sizes[active] - offset, 8)]
            )
        )
    long_indices = np.flatnonzero(sizes > _SHORT_SPAN_BYTES)
    spans = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
    hashes[long_indices] = np.fromiter(
        (xxhash.xxh3_64_intdigest(padded[start:end]) for start, end in spans), np.uint64
    )
    return hashes


def hash_windows(
    word_hashes: RaggedArray, width: int
) -> tuple[RaggedArray, np.ndarray]:
    """Hash each sliding window of `width` words within a row. Also return each window's first word index."""
    counts = np.maximum(word_hashes.lengths - width + 1, 0)
    window_starts = concat_ranges(word_hashes.offsets[:-1], counts)
    rolling = np.zeros(max(len(word_hashes.values) - width + 1, 0), np.uint64)
    for offset in range(width):
        rolling = (
            rolling * _GOLDEN_GAMMA + word_hashes.values[offset : offset + len(rolling)]
        )
    return (
        RaggedArray(mix64(rolling[window_starts]), lengths_to_offsets(counts)),
        window_starts,
    )


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` that is true at positions covered by any range."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(depth[:size]) > 0
