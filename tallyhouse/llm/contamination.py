"""Benchmark contamination detection using size-partitioned MinHash containment search.

See Zhu et al., "LSH Ensemble: Internet-Scale Domain Search" (2016). A short item within a long document has a very low
Jaccard similarity to it, so no single signature length suits all pairs. Items and documents are therefore partitioned
by set size, in powers of two. For each pair of partitions, the containment threshold and size bounds determine the
MinHash collision probability, which in turn sets the number of samples and the minimum number of matches.

Samples come from one-permutation hashing (Li, Owen and Zhang, 2012), so a signature of any length can be derived from
a sorted set. Every candidate is then verified against the full sets. The corpus is scanned once per block of items and
is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import RaggedArray, concat_ranges, split_batches_by_size
from tallyhouse.llm.shingles import shingle_sets
from tallyhouse.llm.storage import save_result, use_small_batches
from tallyhouse.operators.frames import union_all

MATCHES_TYPE = (
    "array<struct<item_id: long, item_shingles: long, shared_shingles: long>>"
)

# Per-item overhead added to the text size when sizing blocks.
_BYTES_PER_ITEM = 32


@dataclass(frozen=True)
class ContainmentSearch:
    """Search settings. An item matches a document that contains at least `percent` of the item's distinct shingles.

    `miss_rate` bounds the false negative probability for a pair exactly at the threshold. Items are broadcast in
    blocks of about `block_bytes`.
    """

    percent: int = 75
    shingle_words: int = 5
    miss_rate: float = 1e-7
    block_bytes: int = 2**22

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100.")

    def tune(self, min_item_size: int, max_doc_size: int) -> tuple[int, int]:
        """Return the number of bin index bits and the minimum number of matching bins for these set size bounds."""
        min_shared = math.ceil(min_item_size * self.percent / 100)
        for bits in range(1, 65):
            # A shared shingle yields a matching sample if it has the minimum hash in its bin across both sets.
            load_factor = (max_doc_size * 100 / self.percent) / 2**bits
            if min_matches := _binomial_lower_bound(
                min_shared, -math.expm1(-load_factor) / load_factor, self.miss_rate
            ):
                return bits, min_matches
        return 64, 1


def find_contamination(
    docs: DataFrame, items: DataFrame, search: ContainmentSearch = ContainmentSearch()
) -> DataFrame:
    """Return `doc_id`, `item_id`, `item_shingles`, `shared_shingles` and `containment` for each document-item match.

    `items` must have `item_id` and `text`. The threshold is inclusive, and shingles may occur anywhere in a text of
    any length. An item shorter than one shingle matches only a text of exactly the same words. Null or blank documents
    and items never match. Null IDs are passed through. Duplicate documents are each reported, while duplicate items
    are deduplicated. Other columns are ignored, and the result is empty if either input is empty.
    """
    use_small_batches(docs.sparkSession)
    match_dfs = [
        docs.select("doc_id", inline(match_expr))
        for match_expr in _match_exprs_by_block(items, search)
    ]
    if len(match_dfs) > 1:
        match_dfs = [save_result(df, "contamination") for df in match_dfs]
    return union_all(match_dfs).withColumn(
        "containment", col("shared_shingles") / col("item_shingles")
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, search: ContainmentSearch = ContainmentSearch()
) -> DataFrame:
    """Drop the rows of `docs` matched by `find_contamination` and return the rest unchanged."""

    def build_join_key(df: DataFrame) -> Column:
        return struct(df["doc_id"].alias("id"), xxhash64(df["text"]).alias("check"))

    matches = find_contamination(
        docs.select(build_join_key(docs).alias("doc_id"), "text"), items, search
    )
    contaminated_keys = save_result(matches.select("doc_id").distinct(), "contaminated")
    return docs.join(
        contaminated_keys,
        build_join_key(docs) == contaminated_keys["doc_id"],
        "left_anti",
    )


def _match_exprs_by_block(
    items: DataFrame, search: ContainmentSearch
) -> Iterator[Column]:
    """Yield one expression per item block that returns the items contained in a row's `text`."""
    items = (
        items.select(col("item_id").cast("long"), "text")
        .where("text IS NOT NULL")
        .distinct()
    )
    total_bytes = (
        items.agg(F.sum(octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 0
    )
    num_blocks = total_bytes // search.block_bytes + 1
    for block_id in range(num_blocks):
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).toArrow()
        yield _build_match_expr(
            items.sparkSession.sparkContext.broadcast(block_items), search
        )


def _build_match_expr(broadcast_items, search: ContainmentSearch) -> Column:
    def find_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _ItemIndex(broadcast_items.value, search)
        for texts in batches:
            chunks = split_batches_by_size([pa.record_batch({"text": texts})], "text")
            yield pa.concat_arrays([index.find(chunk["text"]) for chunk in chunks])

    # Mark the UDF nondeterministic so that Spark does not evaluate it again in an inferred non-empty filter.
    return arrow_udf(find_matches, MATCHES_TYPE).asNondeterministic()("text")


def _binomial_lower_bound(trials: int, success_prob: float, alpha: float) -> int:
    """Return the largest success count that is reached with probability at least `1 - alpha`."""
    if success_prob >= 1:
        return trials
    log_pmf = trials * math.log1p(-success_prob)
    cdf = 0.0
    for successes in range(trials):
        cdf += math.exp(log_pmf)
        if cdf > alpha:
            return successes
        log_pmf += math.log(
            (trials - successes) / (successes + 1) * success_prob / (1 - success_prob)
        )
    return trials


class _PartitionedSets(NamedTuple):
    """Sorted shingle sets with their size partitions. A hash is its bin's minimum if `steps` has any bin bit set."""

    members: RaggedArray
    owners: np.ndarray
    steps: np.ndarray
    partitions: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> _PartitionedSets:
        shingles = shingle_sets(texts, shingle_words)
        xor_deltas = shingles.values ^ np.roll(shingles.values, 1)
        xor_deltas[shingles.offsets[:-1][shingles.lengths > 0]] = np.iinfo(
            np.uint64
        ).max
        return cls(shingles, shingles.owners, xor_deltas, np.frexp(shingles.lengths)[1])


class _ItemPartition:
    """MinHash samples for the items in one size partition, supporting any signature length."""

    def __init__(
        self, items: _PartitionedSets, partition_id: int, search: ContainmentSearch
    ):
        indices = np.flatnonzero(items.partitions[items.owners] == partition_id)
        indices = indices[np.argsort(items.members.values[indices])]
        self._samples = items.members.values[indices]
        self._steps = items.steps[indices]
        self._items = items.owners[indices]
        self._item_count = len(items.partitions)
        # A hash prefix lookup table rejects most non-matching samples before the binary search.
        self._shift = 64 - min(len(indices).bit_length() + 5, 24)
        self._occupied = np.zeros(2 ** (64 - self._shift), bool)
        self._occupied[self._samples >> self._shift] = True

        min_item_size = int(
            items.members.lengths[items.partitions == partition_id].min()
        )
        bin_bits, min_matches = zip(
            *(
                search.tune(min_item_size, 2**doc_partition)
                for doc_partition in range(32)
            )
        )
        self._bin_widths = np.array([2 ** (64 - bits) for bits in bin_bits], np.uint64)
        self._agreeing = np.array(min_matches)

    def candidates(self, docs: _PartitionedSets) -> np.ndarray:
        """Return the pairs with enough matching samples, encoded as `doc_index * item_count + item_index`."""
        widths = np.repeat(self._bin_widths[docs.partitions], docs.members.lengths)
        probes = np.flatnonzero(docs.steps >= widths)
        probes = probes[
            self._occupied[(docs.members.values[probes] >> self._shift).view(np.int64)]
        ]
        starts, ends = (
            np.searchsorted(self._samples, docs.members.values[probes], side)
            for side in ("left", "right")
        )
        entries, probes = concat_ranges(starts, ends - starts), np.repeat(
            probes, ends - starts
        )
        is_match = self._steps[entries] >= widths[probes]
        pairs = (
            docs.owners[probes[is_match]] * self._item_count
            + self._items[entries[is_match]]
        )
        pairs, match_counts = np.unique(pairs, return_counts=True)
        return pairs[
            match_counts >= self._agreeing[docs.partitions[pairs // self._item_count]]
        ]


class _ItemIndex:
    """Containment search index over one block of benchmark items."""

    def __init__(self, items: pa.Table, search: ContainmentSearch):
        self._search = search
        self._ids = items["item_id"].combine_chunks()
        self._items = _PartitionedSets.of(
            items["text"].combine_chunks(), search.shingle_words
        )
        self._sizes = self._items.members.lengths
        partition_ids = np.unique(self._items.partitions[self._sizes > 0])
        self._partitions = [
            _ItemPartition(self._items, partition_id, search)
            for partition_id in partition_ids
        ]

    def find(self, texts: pa.Array) -> pa.ListArray:
        docs = _PartitionedSets.of(texts, self._search.shingle_words)
        pairs = np.sort(
            np.concatenate(
                [
                    np.zeros(0, int),
                    *(part.candidates(docs) for part in self._partitions),
                ]
            )
        )
        doc_indices, item_indices = np.divmod(pairs, len(self._ids))
        set_pairs = (
            (docs.members.row(i), self._items.members.row(j))
            for i, j in zip(doc_indices, item_indices)
        )
        overlaps = np.array(
            [
                (doc.take(doc.searchsorted(item), mode="clip") == item).sum()
                for doc, item in set_pairs
            ],
            int,
        )

        is_contained = (
            100 * overlaps >= self._search.percent * self._sizes[item_indices]
        )
        fields = [
            self._ids.take(item_indices[is_contained]),
            self._sizes[item_indices[is_contained]],
            overlaps[is_contained],
        ]
        matches = pa.StructArray.from_arrays(
            fields, ["item_id", "item_shingles", "shared_shingles"]
        )
        offsets = np.searchsorted(doc_indices[is_contained], np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), matches)
