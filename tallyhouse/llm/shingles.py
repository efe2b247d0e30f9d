"""Vectorized 64-bit hashing of words and word shingles.

Texts are tokenized on ASCII whitespace, and only the letters A to Z are lowercased.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    LOW_BYTE_MASKS,
    RaggedArray,
    sliding_uint64_windows,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    splitmix64_hash,
)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Return each text's word hashes in order. A null text produces an empty row."""
    data, offsets = RaggedArray.of_texts(texts)
    is_word_byte = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1

    # Hash each word in 8-byte chunks, mixing in each chunk's distance from the end of the word.
    chunk_counts = (ends - starts + 7) >> 3
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * concat_ranges(0, chunk_counts)
    bytes_left = np.repeat(ends, chunk_counts) - chunk_starts
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
    hashes = splitmix64_hash(
        (
            sliding_uint64_windows(lowercased)[chunk_starts]
            & LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        )
        + bytes_left.view(np.uint64) * _HASH_MULTIPLIER
    )
    return RaggedArray(
        np.add.reduceat(hashes, lengths_to_offsets(chunk_counts)[:-1]),
        np.searchsorted(starts, offsets),
    )


def extend(sequences: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Combine each n-gram hash with the next word's hash to produce the (n+1)-gram hash."""
    return splitmix64_hash(sequences * _HASH_MULTIPLIER + words)


def shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return each text's sorted, distinct shingle hashes.

    A text shorter than `shingle_size` words has one shingle, and a text with no words has none.
    """
    words = word_hashes(texts)
    # Zero-pad between texts so that a short text still forms a full shingle.
    padded_offsets = lengths_to_offsets(words.lengths + shingle_size)
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.lengths)] = words.values
    hashes = padded[: padded_offsets[-1]]
    for shift in range(1, shingle_size):
        hashes = extend(hashes, padded[shift : shift + padded_offsets[-1]])

    counts = np.maximum(words.lengths - shingle_size + 1, np.minimum(words.lengths, 1))
    shingles = RaggedArray.of_lengths(
        hashes[concat_ranges(padded_offsets[:-1], counts)], counts
    )
    for row_id in np.flatnonzero(counts > 1):
        shingles.row(row_id).sort()
    unique_indices, _ = find_runs(shingles.owners, shingles.values)
    return RaggedArray(
        shingles.values[unique_indices],
        np.searchsorted(unique_indices, shingles.offsets),
    )


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sorted sets."""
    merged = np.concatenate([left, right])
    merged.sort(kind="stable")
    return int(np.count_nonzero(merged[1:] == merged[:-1]))
