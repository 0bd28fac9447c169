"""Compute shingle sets and MinHash signatures for texts, encoded as LSH forest sort keys."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from gaugeline.llm.arrays import (
    RaggedArray,
    WordSpans,
    hash_windows,
    mix64,
    lengths_to_offsets,
)

NUM_TREES = 32
# Each tree has its own signature. The first hashes form the root key, and the rest form the path digits.
ROOT_HASHES = 4
PATH_DIGITS = 4
DIGIT_BITS = 8
NUM_HASHES = NUM_TREES * (ROOT_HASHES + PATH_DIGITS)

SIGNATURE_SCHEMA = "n_shingles bigint, fingerprint binary, roots array<bigint>, paths array<int>, sketch array<bigint>"

_SEEDS = mix64(np.arange(1, NUM_HASHES + 1, dtype=np.uint64))


def shingle_sets(column: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A non-empty text with fewer than `width` words is padded to a single shingle.
    """
    word_hashes = WordSpans.find(RaggedArray.of_texts(column).lowered()).hashes()
    pad_lengths = np.where(
        word_hashes.lengths > 0, np.maximum(width - word_hashes.lengths, 0), 0
    )
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.offsets[1:], pad_lengths), 0
    )
    shingles, _ = hash_windows(
        RaggedArray(padded, lengths_to_offsets(word_hashes.lengths + pad_lengths)),
        width,
    )
    values = shingles.values.view(np.int64)
    offsets = shingles.offsets.tolist()
    for start, end in zip(offsets, offsets[1:]):
        values[start:end].sort()
    is_first_occurrence = np.ones(len(values) + 1, bool)
    is_first_occurrence[1:-1] = values[1:] != values[:-1]
    is_first_occurrence[shingles.offsets] = True
    return RaggedArray(values, shingles.offsets).where(is_first_occurrence[:-1])


def sign(column: pa.Array, width: int) -> dict:
    """Compute the `SIGNATURE_SCHEMA` columns for each text.

    Identical shingle sets share a `fingerprint`, and `sketch` holds one bit of each MinHash value.
    """
    shingles = shingle_sets(column, width)
    minhashes = mix64(_compute_minhashes(shingles) + _SEEDS)
    tree_hashes = minhashes.reshape(len(shingles), NUM_TREES, ROOT_HASHES + PATH_DIGITS)
    digits = (tree_hashes[..., ROOT_HASHES:] >> (64 - DIGIT_BITS)).astype(np.uint32)
    shifts = DIGIT_BITS * np.arange(PATH_DIGITS, dtype=np.uint32)[::-1]

    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return RaggedArray(
            matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
        ).to_lists()

    return {
        "n_shingles": shingles.lengths,
        "fingerprint": [
            xxhash.xxh3_128_digest(row)
            for row in np.split(shingles.values, shingles.offsets[1:-1])
        ],
        "roots": to_list_array(
            tree_hashes[..., :ROOT_HASHES].sum(axis=2).view(np.int64)
        ),
        "paths": to_list_array(
            np.bitwise_or.reduce(digits << shifts, axis=2).view(np.int32)
        ),
        "sketch": to_list_array(
            np.packbits((minhashes & 1).astype(bool), axis=1).view(np.int64)
        ),
    }


def _compute_minhashes(shingles: RaggedArray) -> np.ndarray:
    """Return each shingle set's minimum under every hash function.

    Each hash function multiplies by an odd constant, which permutes the odd integers modulo 2**32.
    """
    minhashes = np.zeros((len(shingles), NUM_HASHES), np.uint64)
    nonempty_rows = np.flatnonzero(shingles.lengths)
    odd_hashes = shingles.values.astype(np.uint32) | 1
    starts = shingles.offsets[nonempty_rows]
    permuted = np.empty_like(odd_hashes)
    for index, multiplier in enumerate(_SEEDS.astype(np.uint32) | 1):
        minhashes[nonempty_rows, index] = np.minimum.reduceat(
            np.multiply(odd_hashes, multiplier, out=permuted), starts
        )
    return minhashes
