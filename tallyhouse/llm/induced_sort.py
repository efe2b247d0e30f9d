"""Build the suffix array and LCP (longest common prefix) array of one shard by external-memory induced sorting.

See Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013). A *seed* is an S* (LMS)
suffix, which starts at a local minimum of the text, and a *phrase* is the LMS substring from one seed to the next.
Given the sorted seeds, one ascending and one descending pass over a priority queue sort all other suffixes, inducing
each from its successor in the text. The same passes first sort and name the phrases. Recursively sorting the suffixes
of this reduced text, which is at most half as long, gives the order of the seeds.

Each tuple carries its own phrase and LCP values, so the text is only ever read sequentially.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    RaggedArray,
    columns,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from tallyhouse.llm.spill import SpillManager, SpillableBatch, PriorityQueue

# String terminator. It sorts before all symbols and never matches, not even another sentinel.
SENTINEL = 0

_UP, _DOWN = 1, -1
_UNBOUNDED = np.iinfo(np.int32).max
_SAMPLES_PER_PAGE = 32


def sort_suffixes(
    text: list[SpillableBatch], spill: SpillManager
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of suffix positions in descending suffix order, with each suffix's LCP with its predecessor.

    Each batch in `text` must hold complete strings, in a `symbol` column of positive integers below 2**61.
    """
    splitters = _sample_splitters(text, spill.page_rows)
    seed_counts = [len(_Chunk.read(batch).seeds) for batch in text]
    seed_offsets = lengths_to_offsets(seed_counts)
    rank_queue = PriorityQueue(spill, seed_offsets[1:-1])
    if reduced_text := _name_phrases(text, seed_offsets, splitters, spill):
        _enqueue_ranks(sort_suffixes(reduced_text, spill), rank_queue)
    del reduced_text
    for suffixes in _induce_suffixes(
        _sorted_seeds(text, seed_offsets, rank_queue, spill), splitters, spill
    ):
        origin, offset, lcp = columns(suffixes, "origin", "at", "lcp")
        yield origin + offset, lcp


class _Chunk(NamedTuple):
    """A batch of complete strings, with its seed positions and the run length of each seed's first symbol."""

    symbols: np.ndarray
    seeds: np.ndarray
    seed_runs: np.ndarray

    @classmethod
    def read(cls, batch: SpillableBatch) -> _Chunk:
        symbols = batch.load()["symbol"].to_numpy()
        starts, lengths = find_runs(symbols)
        run_symbols = symbols[starts]
        local_minima = (
            np.flatnonzero(
                (run_symbols[1:-1] < run_symbols[:-2])
                & (run_symbols[1:-1] < run_symbols[2:])
            )
            + 1
        )
        seed_runs = (symbols == SENTINEL).astype(np.int32)
        seed_runs[starts[local_minima]] = lengths[local_minima]
        seeds = np.flatnonzero(seed_runs)
        return cls(symbols, seeds, seed_runs[seeds])

    @property
    def is_end(self) -> np.ndarray:
        return self.symbols[self.seeds] == SENTINEL

    def between(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        lengths = ends - starts + 1
        return RaggedArray.of_lengths(
            self.symbols[concat_ranges(starts, lengths)], lengths
        ).to_arrow()

    def two_phrases(self, seed_ids: np.ndarray) -> pa.ListArray:
        return self.between(
            self.seeds[seed_ids],
            self.seeds[np.minimum(seed_ids + 2, len(self.seeds) - 1)],
        )

    def seed_tuples(self, seed_ids: np.ndarray, chunk_offset: int) -> dict:
        """Return tuple columns for the given seeds and their preceding phrases. The chunk starts at `chunk_offset`."""
        starts = _lag(self.seeds + self.is_end, 0)[seed_ids]
        ends = self.seeds[seed_ids]
        phrases = self.between(starts, ends)
        return {
            "origin": chunk_offset + starts,
            "phrase": phrases,
            "at": ends - starts,
            "run": self.seed_runs[seed_ids],
        }


def _build_suffix_batch(
    origin: np.ndarray, phrase: pa.ListArray, priority: np.ndarray | int = 0, **fields
) -> pa.RecordBatch:
    """Build a record batch of suffix tuples.

    Each suffix starts at offset `at` in a `phrase`, which starts at `origin`. `run` is its first symbol's run length.

    For seeds and sorted output, `lcp` is the LCP with the previous suffix. A queued induced tuple instead describes its
    parent, the suffix that induced it: the `round` that emitted the parent, and that round's minimum LCP from the
    previous parent inducing the same symbol up to this parent (`lcp`) and after it (`lcp_after`).
    """
    int32_cols = {
        name: fields.get(name, 0) for name in ("at", "run", "lcp", "lcp_after", "round")
    }
    int32_cols = {
        name: np.full(len(origin), np.asarray(value), np.int32)
        for name, value in int32_cols.items()
    }
    return pa.record_batch(
        {
            "priority": np.full(len(origin), priority),
            "origin": origin,
            "phrase": phrase,
            **int32_cols,
        }
    )


def _sample_splitters(text: list[SpillableBatch], page_rows: int) -> np.ndarray:
    """Sample symbols that partition the suffixes into roughly equal pages. A symbol spanning several pages repeats."""
    rng = np.random.default_rng(0)
    samples_per_page = min(_SAMPLES_PER_PAGE, page_rows)
    symbols = (batch.load()["symbol"].to_numpy() for batch in text)
    sample = [
        chunk[rng.random(len(chunk)) < samples_per_page / page_rows]
        for chunk in symbols
    ]
    return np.sort(np.concatenate([[SENTINEL], *sample]))[
        samples_per_page::samples_per_page
    ]


def _name_phrases(
    text: list[SpillableBatch],
    seed_offsets: np.ndarray,
    splitters: np.ndarray,
    spill: SpillManager,
) -> list[SpillableBatch]:
    """Return the reduced text, with each phrase replaced by an integer name, or an empty list if there are no phrases.

    Names are assigned in descending phrase order, so descending suffixes of the reduced text give ascending seeds.
    """

    def iter_unsorted_seeds() -> Iterator[pa.RecordBatch]:
        for chunk, seed_offset in zip(map(_Chunk.read, text), seed_offsets):
            seed_ids = np.flatnonzero(~chunk.is_end)
            starts = chunk.seeds[seed_ids]
            ends = chunk.seeds[seed_ids + 1]
            yield _build_suffix_batch(
                seed_offset + seed_ids,
                chunk.between(starts, ends),
                at=ends - starts,
                run=1,
                lcp=1,
            )

    name_queue = PriorityQueue(spill, seed_offsets[1:-1])
    last_name = 0
    last_length = 0
    carried_lcp = 0
    for suffixes in _induce_suffixes(iter_unsorted_seeds(), splitters, spill):
        origin, offset, lcp = columns(suffixes, "origin", "at", "lcp")
        phrase_rows = np.flatnonzero(offset == 0)
        phrase_lcp = np.minimum.reduceat(
            np.concatenate([[carried_lcp], lcp, [_UNBOUNDED]]),
            np.append(0, phrase_rows + 2),
        )
        phrase_lcp, carried_lcp = phrase_lcp[:-1], phrase_lcp[-1]
        if len(phrase_rows):
            lengths = suffixes["phrase"].value_lengths().to_numpy()[phrase_rows]
            names = last_name + np.cumsum(
                phrase_lcp < np.maximum(lengths, _lag(lengths, last_length))
            )
            name_queue.push(
                pa.record_batch({"priority": origin[phrase_rows], "name": names})
            )
            last_name, last_length = names[-1], lengths[-1]

    def build_reduced_batch(page: int) -> SpillableBatch:
        symbols = np.full(seed_offsets[page + 1] - seed_offsets[page], SENTINEL)
        if rows := name_queue.pop_page(page):
            symbols[rows["priority"].to_numpy() - seed_offsets[page]] = rows[
                "name"
            ].to_numpy()
        return spill.park(pa.record_batch({"symbol": symbols}))

    return [build_reduced_batch(page) for page in range(len(text))] if last_name else []


def _enqueue_ranks(
    seeds: Iterator[tuple[np.ndarray, np.ndarray]], rank_queue: PriorityQueue
) -> None:
    """Enqueue each seed's rank and its LCP, in phrases, with the previous and next seeds, keyed by seed index."""
    rank_offset = 0
    for (seed_ids, lcp_below), (_, next_batch_lcp) in pairwise(
        chain(seeds, [(None, np.zeros(1, np.int32))])
    ):
        rank = rank_offset + np.arange(len(seed_ids))
        lcp_above = np.append(lcp_below[1:], next_batch_lcp[:1])
        rank_queue.push(
            pa.record_batch(
                {
                    "priority": seed_ids,
                    "rank": rank,
                    "below": lcp_below,
                    "above": lcp_above,
                }
            )
        )
        rank_offset += len(seed_ids)


def _sorted_seeds(
    text: list[SpillableBatch],
    seed_offsets: np.ndarray,
    rank_queue: PriorityQueue,
    spill: SpillManager,
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds in ascending order, converting the recursion's LCP values from phrases to symbols.

    Adjacent seeds differ within two phrases after their common phrases, so each seed carries those two for comparison.
    """
    seeds_by_rank = PriorityQueue(
        spill, np.arange(0, seed_offsets[-1], spill.page_rows)
    )
    chunk_offsets = lengths_to_offsets([batch.rows for batch in text])
    for page, chunk in enumerate(map(_Chunk.read, text)):
        yield _build_suffix_batch(
            **chunk.seed_tuples(np.flatnonzero(chunk.is_end), chunk_offsets[page])
        )
        if ranked := rank_queue.pop_page(page):
            seed_ids, rank, lcp_below, lcp_above = columns(
                ranked, "priority", "rank", "below", "above"
            )
            seed_ids = seed_ids - seed_offsets[page]
            lookahead_cols = {
                "below": chunk.two_phrases(seed_ids + lcp_below),
                "above": chunk.two_phrases(seed_ids + lcp_above),
            }
            rank_cols = {
                "priority": rank,
                "lcp": chunk.seeds[seed_ids + lcp_below] - chunk.seeds[seed_ids],
            }
            seeds_by_rank.push(
                pa.record_batch(
                    rank_cols
                    | lookahead_cols
                    | chunk.seed_tuples(seed_ids, chunk_offsets[page])
                )
            )

    last_lookahead = pa.array([[SENTINEL]])
    for seeds, _ in seeds_by_rank.drain():
        seeds = seeds.take(np.argsort(seeds["priority"].to_numpy()))
        prev_lookaheads = pa.concat_arrays([last_lookahead, seeds["above"][:-1]])
        lcp = seeds["lcp"].to_numpy() + _common_prefix_lengths(
            RaggedArray.of_lists(prev_lookaheads), RaggedArray.of_lists(seeds["below"])
        )
        yield _build_suffix_batch(
            seeds["origin"], seeds["phrase"], at=seeds["at"], run=seeds["run"], lcp=lcp
        )
        last_lookahead = seeds["above"][-1:]


def _common_prefix_lengths(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    lcp = np.zeros(len(left.lengths), np.int64)
    rows, depth = np.arange(len(lcp)), 0
    while len(rows):
        symbols = left.values[left.offsets[rows] + depth]
        rows = rows[
            (symbols == right.values[right.offsets[rows] + depth])
            & (symbols != SENTINEL)
        ]
        lcp[rows] = depth = depth + 1
    return lcp


def _induce_suffixes(
    seeds: Iterable[pa.RecordBatch], splitters: np.ndarray, spill: SpillManager
) -> Iterator[pa.RecordBatch]:
    """Yield all suffixes in descending order, inducing L-type suffixes from the seeds, then S-type from L-type."""
    ascending = _InductionPass(_UP, splitters, spill).run(seeds)
    l_type_batches = [
        spill.park(suffixes.filter(suffixes["priority"].to_numpy() % 2 == 0))
        for suffixes in ascending
    ]

    def iter_l_type_descending() -> Iterator[pa.RecordBatch]:
        carried_lcp = 0
        while l_type_batches:
            if suffixes := l_type_batches.pop().load():
                suffixes = suffixes.take(np.arange(len(suffixes))[::-1])
                origin, offset, run, lcp = columns(
                    suffixes, "origin", "at", "run", "lcp"
                )
                yield _build_suffix_batch(
                    origin,
                    suffixes["phrase"],
                    at=offset,
                    run=run,
                    lcp=_lag(lcp, carried_lcp),
                )
                carried_lcp = lcp[-1]

    return _InductionPass(_DOWN, splitters, spill).run(iter_l_type_descending())


class _Suffixes(NamedTuple):
    """Suffixes within one page's phrases. `row` indexes the phrase, and `parent` indexes the inducing suffix."""

    priority: np.ndarray
    row: np.ndarray
    at: np.ndarray
    run: np.ndarray
    parent: np.ndarray

    @classmethod
    def join(cls, parts: list[_Suffixes]) -> _Suffixes:
        return cls(*map(np.concatenate, zip(*parts)))

    def pick(self, indices: np.ndarray) -> _Suffixes:
        return _Suffixes(*(field[indices] for field in self))


class _InductionPass:
    """An ascending or descending induction pass that processes one queue page per round.

    A suffix's priority is twice its first symbol, signed by the direction, plus one for a seed. Induced suffixes
    therefore come first within each symbol's bucket.
    """

    def __init__(self, direction: int, splitters: np.ndarray, spill: SpillManager):
        symbols, page_counts = np.unique(direction * splitters, return_counts=True)
        hot_symbols = symbols[page_counts > 1]
        self._direction = direction
        self._queue = PriorityQueue(
            spill,
            np.unique(
                np.concatenate([2 * symbols, 2 * hot_symbols + 1, 2 * hot_symbols + 2])
            ),
        )
        self._least_by_round = np.zeros(0, np.int32)
        self._last = dict.fromkeys(("priority", "run", "round", "lcp_after"), 0)

    def run(self, seeds: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the seeds and all suffixes induced from them, in sorted order."""
        for batch in seeds:
            phrases = RaggedArray.of_lists(batch["phrase"])
            first_symbols = phrases.values[
                phrases.offsets[:-1] + batch["at"].to_numpy()
            ]
            self._queue.push(
                batch.set_column(
                    0, "priority", pa.array(2 * self._direction * first_symbols + 1)
                )
            )
        for page, limit in self._queue.drain():
            in_page, deferred = self._induce(page, limit)
            order = _argsort_suffixes(in_page, len(page))
            ranks = _invert_permutation(order)
            sorted_suffixes = in_page._replace(
                parent=np.where(in_page.parent < 0, -1, ranks[in_page.parent])
            ).pick(order)
            lcp = self._common_prefixes(page, sorted_suffixes)
            self._push(page, deferred._replace(parent=ranks[deferred.parent]), lcp)
            self._least_by_round = np.append(self._least_by_round, lcp.min())
            yield _suffix_batch_from_page(page, sorted_suffixes, lcp=lcp)

    def _induce(self, page: pa.RecordBatch, limit: int) -> tuple[_Suffixes, _Suffixes]:
        """Return this page's suffixes (queued, then induced) and the induced suffixes that belong to later pages."""
        phrases = RaggedArray.of_lists(page["phrase"])
        priority, offset, run = columns(page, "priority", "at", "run")
        in_page = [
            _Suffixes(
                priority, np.arange(len(page)), offset, run, np.full(len(page), -1)
            )
        ]
        deferred = []
        n_processed = 0
        while len((frontier := in_page[-1]).row):
            priority = (
                2
                * self._direction
                * phrases.values[phrases.offsets[frontier.row] + frontier.at - 1]
            )
            run = np.where(priority == frontier.priority, frontier.run + 1, 1)
            candidates = _Suffixes(
                priority,
                frontier.row,
                frontier.at - 1,
                run,
                n_processed + np.arange(len(run)),
            )
            is_induced = (frontier.at > 0) & (priority >= frontier.priority)
            in_page.append(
                candidates.pick(np.flatnonzero(is_induced & (priority < limit)))
            )
            deferred.append(
                candidates.pick(np.flatnonzero(is_induced & (priority >= limit)))
            )
            n_processed += len(run)
        return _Suffixes.join(in_page), _Suffixes.join(deferred)

    def _common_prefixes(self, page: pa.RecordBatch, suffixes: _Suffixes) -> np.ndarray:
        """Compute LCPs of sorted suffixes. Adjacent induced suffixes in a bucket have their parents' LCP plus one."""
        carried_lcp, lcp_after, rounds = (
            column[suffixes.row]
            for column in columns(page, "lcp", "lcp_after", "round")
        )
        current = {
            "priority": suffixes.priority,
            "run": suffixes.run,
            "round": rounds,
            "lcp_after": lcp_after,
        }
        previous = {
            name: _lag(values, self._last[name]) for name, values in current.items()
        }
        self._last = {name: values[-1] for name, values in current.items()}

        gap = suffixes.priority - previous["priority"]
        is_seed = suffixes.priority & 1 == 1
        is_queued = suffixes.parent < 0
        cross_round = np.flatnonzero(
            (gap == 0) & is_queued & (rounds != previous["round"])
        )
        lcp_between = _range_minima(
            self._least_by_round,
            previous["round"][cross_round] + 1,
            rounds[cross_round],
        )
        carried_lcp[cross_round] = np.minimum.reduce(
            [carried_lcp[cross_round], previous["lcp_after"][cross_round], lcp_between]
        )
        lcp = (gap == 0) * (carried_lcp * is_queued + ~is_seed)
        # A bucket's first seed and last induced suffix match only for the shorter of their leading runs.
        lcp = np.where(
            is_seed & (gap == 1), np.minimum(suffixes.run, previous["run"]), lcp
        )
        lcp[suffixes.priority >> 1 == SENTINEL] = 0

        newly_induced = (
            np.flatnonzero((gap[1:] == 0) & ~is_queued[1:] & ~is_queued[:-1]) + 1
        )
        while True:
            updated_lcp = 1 + _range_minima(
                lcp,
                suffixes.parent[newly_induced - 1] + 1,
                suffixes.parent[newly_induced] + 1,
            )
            if np.array_equal(updated_lcp, lcp[newly_induced]):
                return lcp
            lcp[newly_induced] = updated_lcp

    def _push(self, page: pa.RecordBatch, induced: _Suffixes, lcp: np.ndarray) -> None:
        induced = induced.pick(np.lexsort((induced.parent, induced.priority)))
        range_starts = _lag(induced.parent + 1, 0)
        range_starts[find_runs(induced.priority)[0]] = 0
        lcp_before = _range_minima(lcp, range_starts, induced.parent + 1)
        lcp_after = np.minimum.accumulate(np.append(lcp, _UNBOUNDED)[::-1])[::-1][
            induced.parent + 1
        ]
        self._queue.push(
            _suffix_batch_from_page(
                page,
                induced,
                lcp=lcp_before,
                lcp_after=lcp_after,
                round=len(self._least_by_round),
            )
        )


def _suffix_batch_from_page(
    page: pa.RecordBatch, suffixes: _Suffixes, **fields
) -> pa.RecordBatch:
    origin = page["origin"].take(suffixes.row)
    phrase = page["phrase"].take(suffixes.row)
    return _build_suffix_batch(
        origin, phrase, suffixes.priority, at=suffixes.at, run=suffixes.run, **fields
    )


def _argsort_suffixes(suffixes: _Suffixes, n_queued: int) -> np.ndarray:
    """Argsort by priority, breaking ties by arrival order for the first `n_queued` and by parent order for the rest."""
    order = np.argsort(suffixes.priority, kind="stable")
    ranks = _invert_permutation(order)
    induced_slots = np.flatnonzero(order >= n_queued)
    starts, lengths = find_runs(suffixes.priority[order[induced_slots]])
    bucket_keys = np.repeat(starts, lengths) * len(order)
    while True:
        sort_keys = bucket_keys + ranks[suffixes.parent[order[induced_slots]]]
        if (sort_keys[1:] > sort_keys[:-1]).all():
            return order
        order[induced_slots] = order[induced_slots][
            np.argsort(sort_keys, kind="stable")
        ]
        ranks[order[induced_slots]] = induced_slots


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return inverse


def _lag(values: np.ndarray, fill_value: int) -> np.ndarray:
    """Shift `values` right by one, filling the first position with `fill_value`."""
    return np.concatenate([np.array([fill_value], values.dtype), values])[:-1]


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return `min(values[start:end])` for each range, using a sparse table."""
    levels = np.frexp(ends - starts)[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values) + 1), np.int32)
    table[0, :-1] = values
    for level, (prev_row, next_row) in enumerate(pairwise(table)):
        np.minimum(
            prev_row[: -(2**level)], prev_row[2**level :], out=next_row[: -(2**level)]
        )
    minima = np.full(len(starts), _UNBOUNDED, np.int32)
    non_empty = np.flatnonzero(ends > starts)
    row_offsets = levels[non_empty] * table.shape[1]
    cells = table.ravel()
    minima[non_empty] = np.minimum(
        cells[row_offsets + starts[non_empty]],
        cells[row_offsets + ends[non_empty] - (1 << levels[non_empty])],
    )
    return minima
