"""Task-local priority queues that spill to disk when they exceed a memory budget."""

from __future__ import annotations

import weakref
from collections import defaultdict, deque
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import find_runs
from tallyhouse.llm.storage import resolve_filesystem

# Bytes of memory budget reserved per page row, leaving headroom for arrays derived from the page.
BUDGET_PER_PAGE_ROW = 2**10


class _SpillFile:
    """A write-once spill file, deleted when the last batch referencing it is garbage collected."""

    def __init__(self, folder: str):
        self.files, parent = resolve_filesystem(folder)
        self.files.create_dir(parent)
        self.path = f"{parent}/spill-{uuid4().hex}"
        self.sink = self.files.open_output_stream(self.path, buffer_size=2**20)
        weakref.finalize(self, self.files.delete_file, self.path)

    def read(self, offset: int, length: int) -> bytes:
        with self.files.open_input_file(self.path) as source:
            return source.read_at(length, offset)


class SpillableBatch:
    """A record batch stored either in memory or in a spill file."""

    def __init__(self, batch: pa.RecordBatch):
        self.rows = len(batch)
        self.size = batch.get_total_buffer_size()
        self._batch, self._schema = batch, batch.schema
        self._file, self._extent = None, (0, 0)

    def load(self) -> pa.RecordBatch:
        if self._file is None:
            return self._batch
        return pa.ipc.read_record_batch(self._file.read(*self._extent), self._schema)

    def move_to(self, file: _SpillFile) -> None:
        self._extent = file.sink.tell(), file.sink.write(self._batch.serialize())
        self._file, self._batch = file, None


class SpillManager:
    """Buffers a task's batches and spills them to `folder` whenever they exceed `budget` bytes.

    Spill files are uniquely named and private to the task, so the task can be retried on any executor.
    """

    def __init__(self, folder: str, budget: int):
        self.page_rows = max(budget // BUDGET_PER_PAGE_ROW, 1)
        self.spilled_bytes = 0
        self._folder, self._budget = folder, budget
        self._in_memory: weakref.WeakSet[SpillableBatch] = weakref.WeakSet()
        self._bytes_at_most = 0

    def park(self, batch: pa.RecordBatch) -> SpillableBatch:
        # Copy the batch, because a slice would keep its entire parent buffer in memory.
        spillable = SpillableBatch(pa.concat_batches([batch]))
        self._in_memory.add(spillable)
        self._bytes_at_most += spillable.size
        if self._bytes_at_most > self._budget:
            self._bytes_at_most = sum(buffered.size for buffered in self._in_memory)
        if self._bytes_at_most > self._budget:
            self._spill()
        return spillable

    def _spill(self) -> None:
        file = _SpillFile(self._folder)
        with file.sink:
            while self._in_memory:
                self._in_memory.pop().move_to(file)
        self.spilled_bytes += self._bytes_at_most
        self._bytes_at_most = 0


class PriorityQueue:
    """A monotone priority queue that range-partitions rows by `priority` into pages starting at `bounds`.

    Rows are popped one page at a time in insertion order, so a stable sort of each page gives the total order.
    """

    def __init__(self, spill_manager: SpillManager, bounds: np.ndarray):
        self._disk = spill_manager
        self._bounds = np.asarray(bounds, np.int64)
        self._pages: dict[int, deque[SpillableBatch]] = defaultdict(deque)

    def push(self, batch: pa.RecordBatch) -> None:
        page_ids = np.searchsorted(
            self._bounds, batch["priority"].to_numpy(), side="right"
        )
        if (page_ids[1:] < page_ids[:-1]).any():
            sort_indices = np.argsort(
                page_ids.astype(np.min_scalar_type(len(self._bounds))), kind="stable"
            )
            batch = batch.take(sort_indices)
            page_ids = page_ids[sort_indices]
        for start, length in zip(*find_runs(page_ids)):
            self._pages[page_ids[start]].append(
                self._disk.park(batch.slice(start, length))
            )

    def pop_page(self, page_id: int) -> pa.RecordBatch | None:
        batches = self._pages.pop(page_id, None)
        return (
            pa.concat_batches([batch.load() for batch in batches]) if batches else None
        )

    def drain(self) -> Iterator[tuple[pa.RecordBatch, int]]:
        """Yield batches in ascending page order, each with the minimum priority that may still be pushed.

        A page covering a single priority can be arbitrarily large, since it is yielded in chunks.
        """
        edges = [np.iinfo(np.int64).min, *self._bounds.tolist(), np.iinfo(np.int64).max]
        for page_id, (low, high) in enumerate(zip(edges, edges[1:])):
            while self._pages.get(page_id):
                yield (
                    (self._pop_part(page_id), low)
                    if high - low == 1
                    else (self.pop_page(page_id), high)
                )

    def _pop_part(self, page_id: int) -> pa.RecordBatch:
        pending = self._pages[page_id]
        batches = []
        num_rows = 0
        while pending and num_rows < self._disk.page_rows:
            num_rows += pending[0].rows
            batches.append(pending.popleft().load())
        return pa.concat_batches(batches)
