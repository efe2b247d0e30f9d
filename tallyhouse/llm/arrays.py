"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in slices of this size so that the working arrays fit in the CPU cache.
SLICE_BYTES, SLICE_ROWS = 2**19, 2**11

# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit word.
LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class RaggedArray(NamedTuple):
    """Variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> RaggedArray:
        offsets = lists.offsets.to_numpy()
        return cls(lists.flatten().to_numpy(), offsets - offsets[0])

    @classmethod
    def of_texts(cls, texts: pa.Array) -> RaggedArray:
        """Build rows of bytes from a string or binary array. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive elements that are equal on all keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def sliding_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset of `data` as a uint64. Zero padding allows short reads past the end."""
    padded = np.concatenate([data, np.zeros(24, np.uint8)])
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=1)


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finaliser, which is bijective."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `target_bytes` bytes in `column`. Larger values are never split."""
    for batch in batches:
        row_sizes = np.maximum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(),
            target_bytes // SLICE_ROWS,
        )
        for start, length in zip(
            *find_runs(lengths_to_offsets(row_sizes)[:-1] // target_bytes)
        ):
            yield batch.slice(start, length)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by `key` so that no group spans batches. Group sizes must be bounded."""
    pending = []
    for batch in batches:
        starts, _ = find_runs(batch[key].to_numpy())
        if starts[-1] or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*pending, batch.slice(0, starts[-1])])
            pending = []
        pending.append(batch.slice(starts[-1]))
    if pending:
        yield pa.concat_batches(pending)
