"""Test the external suffix sort against a naive sort of all suffixes, with memory budgets from a few bytes up."""

import gc
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.induced_sort import SENTINEL, sort_suffixes
from tallyhouse.llm.spill import SpillManager, PriorityQueue


def spill_strings(strings, spill_manager, chunk_size):
    chunks = [
        strings[start : start + chunk_size]
        for start in range(0, len(strings), chunk_size)
    ]
    symbols = [
        np.array(
            [symbol for string in chunk for symbol in (*string, SENTINEL)], np.int64
        )
        for chunk in chunks
    ]
    return [spill_manager.park(pa.record_batch({"symbol": chunk})) for chunk in symbols]


def assert_sorted_with_prefixes(strings, spill_manager, chunk_size=3):
    suffixes = [
        tuple(string[start:]) for string in strings for start in range(len(string) + 1)
    ]
    actual = [
        pair
        for batch in sort_suffixes(
            spill_strings(strings, spill_manager, chunk_size), spill_manager
        )
        for pair in zip(*batch)
    ]
    assert sorted(position for position, _ in actual) == [
        index for index, suffix in enumerate(suffixes) if suffix
    ]
    sorted_suffixes = [suffixes[position] for position, _ in actual]
    assert sorted_suffixes == sorted(sorted_suffixes, reverse=True)
    for previous, suffix, (_, lcp) in zip(
        [(), *sorted_suffixes], sorted_suffixes, actual
    ):
        assert lcp <= min(len(previous), len(suffix)) and previous[:lcp] == suffix[:lcp]
        assert lcp in (len(previous), len(suffix)) or previous[lcp] != suffix[lcp]


@pytest.mark.parametrize("budget", [2**12, 2**15, 2**26])
@pytest.mark.parametrize("alphabet", [1, 2, 4, 2**56])
def test_matches_naive_sort(tmp_path, alphabet, budget):
    rng = np.random.default_rng(alphabet + budget)
    base = rng.integers(1, alphabet + 1, 90).tolist()
    strings = [
        base[start : start + length] for start, length in rng.integers(0, 45, (12, 2))
    ]
    strings += [np.repeat(base[:8], rng.integers(1, 5, 8)).tolist() for _ in range(5)]
    assert_sorted_with_prefixes(
        [*strings, base[:3] * 9, [], base[:1]], SpillManager(str(tmp_path), budget)
    )


def test_deep_recursion_on_a_fibonacci_word(tmp_path):
    previous_word, word = [1], [1, 2]
    while len(word) < 600:
        previous_word, word = word, word + previous_word
    assert_sorted_with_prefixes(
        [word, previous_word], SpillManager(str(tmp_path), 2**16)
    )


def test_empty_input_yields_no_suffixes(tmp_path):
    assert list(sort_suffixes([], SpillManager(str(tmp_path), 2**20))) == []


def test_input_over_memory_budget_spills_to_disk_and_cleans_up(tmp_path):
    spill_manager = SpillManager(str(tmp_path), 2**22)
    rng = np.random.default_rng(1)
    chunks = []
    for _ in range(40):
        symbols = rng.integers(1, 50, 8000)
        symbols[39::40] = SENTINEL
        chunks.append(spill_manager.park(pa.record_batch({"symbol": symbols})))
    tracemalloc.start()
    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = 0
    suffix_count = 0
    for positions, _ in sort_suffixes(chunks, spill_manager):
        suffix_count += len(positions)
        peak_bytes = max(
            peak_bytes,
            pa.total_allocated_bytes()
            - baseline_bytes
            + tracemalloc.get_traced_memory()[0],
        )
    tracemalloc.stop()
    assert suffix_count == 40 * 7800
    assert peak_bytes < 3 * 2**22 < spill_manager.spilled_bytes
    del chunks
    gc.collect()
    assert not list(tmp_path.iterdir())


def test_priority_queue_is_stable_across_spill_files(tmp_path):
    queue = PriorityQueue(SpillManager(str(tmp_path), 1), [5, 6])
    for arrival in range(3):
        queue.push(pa.record_batch({"priority": [9, 5, 1], "arrival": [arrival] * 3}))
    popped = [
        tuple(row.values()) for page, _ in queue.drain() for row in page.to_pylist()
    ]
    assert popped == [
        (priority, arrival) for priority in (1, 5, 9) for arrival in range(3)
    ]
