"""Executor-side logic for substring deduplication: split texts into segments and search one shard for repeats.

A *window* is a substring of the target length. Its *anchor* is its minimizer (the substring with the lowest hash), so
identical windows have the same anchor at the same offset. A *segment* spans consecutive windows that share an anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import (
    LOW_BYTE_MASKS,
    RaggedArray,
    columns,
    sliding_uint64_windows,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    split_batches_by_size,
)
from tallyhouse.llm.induced_sort import SENTINEL, sort_suffixes
from tallyhouse.llm.spill import SpillManager, SpillableBatch, PriorityQueue

# Bytes per symbol for suffix sorting. Symbols are aligned to the anchor so identical windows are split the same way.
SYMBOL_BYTES = 7

# Minimum window size guaranteed to contain a complete symbol.
SHORTEST_WINDOW = 2 * SYMBOL_BYTES - 1

# Number of windows ranked per chunk, and the mask for the low bits of a rank, which store its position.
_STEP, _PLACE_BITS = 2**16, 2**24 - 1
LONGEST_WINDOW = _PLACE_BITS - _STEP


def find_segments(
    texts: pa.Array, window: int, hot_anchors: np.ndarray
) -> Iterator[dict[str, np.ndarray]]:
    """Yield batches of segments that together contain every window of the texts exactly once.

    Each segment has its text's `row` index, a `start` and `length`, `anchor` and `digest` hashes, and a `phase` (the
    offset of its first symbol). Consecutive identical segments, as in periodic text, are run-length encoded: `copies`
    is the count and `reach` the distance to the last. For `hot_anchors`, each window is its own segment and anchor.
    """
    data, offsets = RaggedArray.of_texts(texts)
    anchor_bytes = max(window // 3, 8)
    for chunk_start in range(0, len(data) - window + 1, _STEP):
        chunk = data[chunk_start : chunk_start + _STEP + window - 1]
        anchor_offsets = _minimizer_positions(chunk, window, anchor_bytes)
        ends = np.append(
            offsets[
                slice(
                    *np.searchsorted(offsets, [chunk_start, chunk_start + len(chunk)])
                )
            ]
            - chunk_start,
            len(chunk),
        )
        bounds = np.union1d(
            find_runs(anchor_offsets)[0],
            np.append(ends, ends - window + 1).clip(0, len(anchor_offsets)),
        )
        rows = np.searchsorted(offsets, chunk_start + bounds[:-1], side="right") - 1
        within_text = chunk_start + bounds[:-1] + window <= offsets[rows + 1]
        rows, starts, counts = (
            rows[within_text],
            bounds[:-1][within_text],
            np.diff(bounds)[within_text],
        )
        anchors = _hash_byte_ranges(chunk, anchor_offsets[starts], anchor_bytes)

        is_hot = np.searchsorted(hot_anchors, anchors, side="right") > np.searchsorted(
            hot_anchors, anchors
        )
        n_splits = np.where(is_hot, counts, 1)
        rows, counts, anchors, is_hot = (
            np.repeat(column, n_splits) for column in (rows, counts, anchors, is_hot)
        )
        starts = concat_ranges(starts, n_splits)
        lengths = np.where(is_hot, window, counts + window - 1)
        digests = _hash_byte_ranges(chunk, starts, lengths)

        run_starts, copies = find_runs(rows, digests)
        segment_cols = {
            "row": rows,
            "start": chunk_start + starts - offsets[rows],
            "length": lengths,
            "anchor": np.where(is_hot, digests, anchors),
            "digest": digests,
            "phase": np.where(
                is_hot, 0, (anchor_offsets[starts] - starts) % SYMBOL_BYTES
            ),
        }
        reach = starts[run_starts + copies - 1] - starts[run_starts]
        yield {name: column[run_starts] for name, column in segment_cols.items()} | {
            "copies": copies,
            "reach": reach,
        }


def _minimizer_positions(
    data: np.ndarray, window: int, anchor_bytes: int
) -> np.ndarray:
    """Return each window's minimizer position: the leftmost candidate whose first eight bytes have the lowest hash."""
    n_positions = len(data) - anchor_bytes + 1
    ranks = sliding_uint64_windows(data)[:n_positions] * 0x9E3779B97F4A7C15
    ranks &= ~np.uint64(_PLACE_BITS)
    ranks |= np.arange(n_positions, dtype=np.uint64)
    buffer = np.empty_like(ranks)
    n_covered = 1
    n_candidates = window - anchor_bytes + 1
    while step := min(n_covered, n_candidates - n_covered):
        ranks, buffer = (
            np.minimum(ranks[:-step], ranks[step:], out=buffer[: len(ranks) - step]),
            ranks,
        )
        n_covered += step
    ranks &= _PLACE_BITS
    return ranks.view(np.int64)


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    content = data.tobytes()
    ranges = zip(starts.tolist(), (starts + lengths).tolist())
    return np.array(
        [xxh3_64_intdigest(content[start:end]) for start, end in ranges], np.uint64
    ).view(np.int64)


def merge_spans(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans within each row. Spans must be sorted by row ID and start."""
    row_offsets = row_ids.astype(np.int64) << 32
    max_ends = np.maximum.accumulate(row_offsets + ends)
    run_starts, run_lengths = find_runs(
        np.cumsum(row_offsets + starts > np.append(-1, max_ends)[:-1])
    )
    return (
        row_ids[run_starts],
        starts[run_starts],
        max_ends[run_starts + run_lengths - 1] - row_offsets[run_starts],
    )


class _Chunk(NamedTuple):
    """A batch of a shard's segments, with each symbol's segment index (`owners`) and byte offset (`places`)."""

    content: RaggedArray
    owners: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, segments: pa.RecordBatch) -> _Chunk:
        content = RaggedArray.of_texts(segments["content"])
        phases = segments["phase"].to_numpy()
        counts = (content.lengths - phases) // SYMBOL_BYTES + 1
        row_ids = np.repeat(np.arange(len(segments)), counts)
        return cls(
            content,
            row_ids,
            (content.offsets[:-1] + phases)[row_ids]
            + SYMBOL_BYTES * concat_ranges(0, counts),
        )

    def symbols(self) -> np.ndarray:
        is_complete = (
            self.places + SYMBOL_BYTES <= self.content.offsets[self.owners + 1]
        )
        values = (
            sliding_uint64_windows(self.content.values)[self.places]
            & LOW_BYTE_MASKS[SYMBOL_BYTES]
        )
        return np.where(is_complete, values.view(np.int64) + 1, SENTINEL)


class ShardSearch:
    """Finds the repeated windows in a shard of distinct segments, each with its `content`, `phase` and `copies`.

    A window consists of a *core* of complete symbols, a few leading bytes (*head*) and a few trailing bytes (*tail*).
    Suffixes with identical cores are adjacent in the suffix array, so only heads and tails remain to be compared.
    """

    def __init__(
        self,
        segments: Iterable[pa.RecordBatch],
        window: int,
        spill_manager: SpillManager,
    ):
        self._window, self._disk = window, spill_manager
        self._core = (window - SYMBOL_BYTES + 1) // SYMBOL_BYTES
        self._segments: list[SpillableBatch] = []
        self._text: list[SpillableBatch] = []
        for chunk in split_batches_by_size(
            segments, "content", SYMBOL_BYTES * spill_manager.page_rows
        ):
            self._segments.append(spill_manager.park(chunk))
            self._text.append(
                spill_manager.park(
                    pa.record_batch({"symbol": _Chunk.of(chunk).symbols()})
                )
            )
        self._positions = lengths_to_offsets([chunk.rows for chunk in self._text])

    def repeated_spans(self) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row per segment span (`begin` to `end`) covered by repeated windows."""
        repeated = self._by_position(map(self._repeated_windows, self._equal_cores()))
        for segments, chunk, symbol_indices, matches in repeated:
            order = np.argsort(symbol_indices)
            row_ids = chunk.owners[symbol_indices[order]]
            core_starts = (
                chunk.places[symbol_indices[order]] - chunk.content.offsets[row_ids]
            )
            max_head, min_head = (
                heads[order]
                for heads in columns(matches, "longest_head", "shortest_head")
            )
            row_ids, begins, ends = merge_spans(
                row_ids, core_starts - max_head, core_starts - min_head + self._window
            )
            spans = segments.drop_columns(["content", "phase", "copies"]).take(row_ids)
            yield spans.append_column("begin", pa.array(begins)).append_column(
                "end", pa.array(ends)
            )

    def _by_position(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """Group rows by the chunk containing their text position, which is stored in `priority`."""
        queue = PriorityQueue(self._disk, self._positions[1:-1])
        for batch in batches:
            queue.push(batch)
        for page, spillable_batch in enumerate(self._segments):
            if rows := queue.pop_page(page):
                segments = spillable_batch.load()
                yield segments, _Chunk.of(segments), rows[
                    "priority"
                ].to_numpy() - self._positions[page], rows

    def _intervals(self) -> Iterator[pa.RecordBatch]:
        """Label each suffix with its LCP interval, identified by the rank of the first suffix with the same core."""
        rank_offset = last_interval = 0
        for positions, lcp in sort_suffixes(self._text, self._disk):
            intervals = np.maximum.accumulate(
                np.where(
                    lcp < self._core, rank_offset + np.arange(len(lcp)), last_interval
                )
            )
            yield pa.record_batch({"priority": positions, "interval": intervals})
            rank_offset = rank_offset + len(lcp)
            last_interval = intervals[-1]

    def _equal_cores(self) -> Iterator[pa.RecordBatch]:
        """Return batches of complete intervals, with each core's surrounding bytes and range of valid head lengths."""
        queue = PriorityQueue(
            self._disk, np.arange(0, self._positions[-1], self._disk.page_rows)
        )
        for segments, chunk, symbol_indices, suffixes in self._by_position(
            self._intervals()
        ):
            row_ids = chunk.owners[symbol_indices]
            core_starts = chunk.places[symbol_indices]
            min_head = core_starts + self._window - chunk.content.offsets[row_ids + 1]
            valid = np.flatnonzero(min_head < SYMBOL_BYTES)
            row_ids = row_ids[valid]
            core_starts = core_starts[valid]
            words = sliding_uint64_windows(chunk.content.values)
            max_head = np.minimum(
                core_starts - chunk.content.offsets[row_ids], SYMBOL_BYTES - 1
            )
            core_ends = core_starts + self._core * SYMBOL_BYTES
            cores = {
                "priority": suffixes["interval"].take(valid),
                "position": suffixes["priority"].take(valid),
                "copies": segments["copies"].take(row_ids),
                "shortest": min_head[valid],
                "longest": max_head,
                # Reverse the byte order so that the low bytes are the ones adjacent to the core.
                "before": words[core_starts - max_head].byteswap()
                >> (8 * (8 - max_head)).view(np.uint64),
                "after": words[core_ends],
                "further": words[core_ends + 8],
            }
            queue.push(pa.record_batch(cores))
        return (page for page, _ in queue.drain())

    def _repeated_windows(self, cores: pa.RecordBatch) -> pa.RecordBatch:
        """Return the cores of windows that occur more than once, with the min and max head length of those windows."""
        intervals, copies, min_head, max_head = columns(
            cores, "priority", "copies", "shortest", "longest"
        )
        contexts = columns(cores, "before", "after", "further")
        is_repeated_core = (
            np.bincount(intervals - intervals.min(), copies)[
                intervals - intervals.min()
            ]
            > 1
        )
        shortest_head = np.full(len(cores), SYMBOL_BYTES)
        longest_head = np.full(len(cores), -1)
        for head in range(SYMBOL_BYTES):
            tail = self._window - head - self._core * SYMBOL_BYTES
            rows = np.flatnonzero(
                is_repeated_core & (min_head <= head) & (head <= max_head)
            )
            masks = LOW_BYTE_MASKS[[head, min(tail, 8), max(tail - 8, 0)]]
            keys = [
                context[rows] & mask for context, mask in zip(contexts, masks) if mask
            ] + [intervals[rows]]
            order = np.lexsort(keys)
            run_starts, run_lengths = find_runs(*(key[order] for key in keys))
            rows = rows[order]
            rows = rows[
                np.repeat(np.add.reduceat(copies[rows], run_starts) > 1, run_lengths)
            ]
            shortest_head[rows], longest_head[rows] = (
                np.minimum(shortest_head[rows], head),
                head,
            )
        result = pa.record_batch(
            {
                "priority": cores["position"],
                "shortest_head": shortest_head,
                "longest_head": longest_head,
            }
        )
        return result.filter(longest_head >= 0)
