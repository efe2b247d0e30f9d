"""Document scoring with a stupid-backoff language model trained on the corpus itself.

See Brants et al., "Large Language Models in Machine Translation" (2007). The model is never materialised on a single
node. It is expressed as a relational plan: explode the n-grams, partition them by hash, count each partition, join the
counts back to the n-grams, and sum per document.

One Spark row per n-gram would shuffle many times the corpus size, so n-grams are batched into packets. A packet is a
row whose packed columns hold the distinct n-grams of one document block in one hash partition. This also
pre-aggregates counts and avoids skew: even the most frequent n-gram takes only one entry per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    split_batches_by_size,
)
from tallyhouse.llm.shingles import extend, word_hashes
from tallyhouse.llm.storage import save_result, workspace
from tallyhouse.operators.frames import union_with_label
from tallyhouse.operators.sizing import get_shuffle_partitions

_PACKET_SCHEMA = "part long, block long, steps binary, counts binary"
_TOTALS_SCHEMA = "part long, block long, totals binary"


def compute_backoff_scores(
    docs: DataFrame,
    order: int = 3,
    backoff_factor: float = 0.4,
    block_words: int = 2**20,
    fan_in: int = 2**12,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_backoffs`, `log10_score` and `perplexity` for each row of `docs`.

    A word's score is the relative frequency of the longest observed n-gram ending in it, up to `order` words,
    multiplied by `backoff_factor` for each context word dropped. Counts are leave-one-out, because a document would
    never back off if its own n-grams were counted. A word absent from all other documents backs off once more, to a
    count of one. `log10_score` is the sum of the words' log scores, and `perplexity` is `10 ** -mean(log scores)`.

    Null or blank text has zero words, a score of 0 and null perplexity. Text is never truncated. Each row is a
    separate document regardless of `doc_id`, so duplicate rows contribute to each other's counts. Other columns are
    ignored, and empty input returns no rows. `block_words` controls task size and `fan_in` bounds the number of
    packets per task; neither affects the result.
    """
    if order < 1 or fan_in < 2 or not 0 < backoff_factor <= 1:
        raise ValueError(
            "order must be at least 1, fan_in at least 2, and factor above 0 and at most 1."
        )
    with workspace(docs.sparkSession) as save:
        blocks = save(_encode_blocks(docs, block_words), "blocks")
        corpus_words = blocks.agg(F.sum("words")).first()[0] or 0
        num_blocks = math.ceil(corpus_words / block_words)
        num_partitions = min(max(num_blocks, get_shuffle_partitions(docs)), fan_in)
        # Process n-gram orders sequentially so that only one order's shuffle files are on disk at a time.
        ngram_orders = range(1, order + 1)
        counts = {
            n: _join_to_counts(
                _explode_ngrams(blocks, n, num_partitions),
                num_partitions,
                num_blocks,
                fan_in,
                save,
            )
            for n in ngram_orders
        }
        scores = _sum_per_document(
            blocks, union_with_label(counts, "n"), order, backoff_factor, corpus_words
        )
        mean_log_score = try_divide("log10_score", "n_words")
        return save_result(
            scores.withColumn("perplexity", F.pow(10, -mean_log_score)), "scores"
        )


def _encode_blocks(docs: DataFrame, block_words: int) -> DataFrame:
    """Group whole documents into blocks and dictionary-encode each block's word hashes."""

    def encode_block(
        doc_ids: list[pa.Array], hashed_texts: list[RaggedArray]
    ) -> pa.RecordBatch:
        words = pa.array(
            np.concatenate([text.values for text in hashed_texts])
        ).dictionary_encode()
        block = {
            "doc_ids": pa.ListArray.from_arrays(
                [0, sum(map(len, doc_ids))], pa.concat_arrays(doc_ids)
            ),
            "words": [len(words)],
            "lengths": [_pack(np.concatenate([text.lengths for text in hashed_texts]))],
            "vocabulary": [_pack(words.dictionary.to_numpy())],
            "tokens": [_pack(words.indices.to_numpy())],
        }
        return pa.record_batch(block)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, hashed_texts, block_size = [], [], 0
        for batch in split_batches_by_size(batches, "text", min(block_words, 2**19)):
            doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
            hashed_texts.append(word_hashes(batch["text"]))
            block_size += len(batch) + len(hashed_texts[-1].values)
            if block_size >= block_words:
                yield encode_block(doc_ids, hashed_texts)
                doc_ids, hashed_texts, block_size = [], [], 0
        if doc_ids:
            yield encode_block(doc_ids, hashed_texts)

    schema = "doc_ids array<long>, words long, lengths binary, vocabulary binary, tokens binary"
    blocks = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        encode_partition, schema
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def _hash_ngrams(block: dict, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the end position and hash of each n-gram in a block."""
    words = _unpack(block["vocabulary"]).view(np.uint64)[_unpack(block["tokens"])]
    ends = np.flatnonzero(concat_ranges(0, _unpack(block["lengths"])) >= n - 1)
    return ends, reduce(extend, (words[ends - lag] for lag in reversed(range(n))))


def _explode_ngrams(blocks: DataFrame, n: int, num_partitions: int) -> DataFrame:
    def explode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            yield _build_packets(
                block["block"],
                *np.unique(_hash_ngrams(block, n)[1], return_counts=True),
                num_partitions,
            )

    return blocks.drop("doc_ids").mapInArrow(explode_partition, _PACKET_SCHEMA)


def _build_packets(
    block_id: int, hashes: np.ndarray, counts: np.ndarray, num_partitions: int
) -> pa.RecordBatch:
    """Build one packet per hash partition of a block, holding the sorted, delta-encoded hashes and their counts."""
    partition_ids = ((hashes >> 32) * num_partitions >> 32).view(np.int64)
    starts, lengths = find_runs(partition_ids)
    slices = [slice(start, start + length) for start, length in zip(starts, lengths)]
    deltas = np.diff(hashes, prepend=np.uint64(0))
    deltas[starts] = hashes[starts]
    packed = [
        pa.array([_pack(column[span]) for span in slices], pa.binary())
        for column in (deltas, counts)
    ]
    return pa.record_batch(
        [partition_ids[starts], np.full(len(slices), block_id), *packed],
        ["part", "block", "steps", "counts"],
    )


class _CountTable(NamedTuple):
    """N-gram counts aggregated across packets, with each packet's row indices into the table."""

    hashes: np.ndarray
    counts: np.ndarray
    rows: list[np.ndarray]

    @classmethod
    def of(cls, packets: pa.Table) -> _CountTable:
        hashes = [np.cumsum(_unpack(deltas)) for deltas in packets["steps"].to_pylist()]
        counts = np.concatenate(
            [_unpack(counts) for counts in packets["counts"].to_pylist()]
        )
        encoded = pa.array(np.concatenate(hashes).view(np.uint64)).dictionary_encode()
        indices = encoded.indices.to_numpy()
        indices_by_packet = np.split(
            indices, lengths_to_offsets(list(map(len, hashes)))[1:-1]
        )
        return cls(
            encoded.dictionary.to_numpy(),
            np.bincount(indices, counts).astype(np.int64),
            indices_by_packet,
        )

    def joined_to(self, packets: pa.Table) -> pa.Table:
        totals = pa.array([_pack(self.counts[indices]) for indices in self.rows])
        return packets.select(["part", "block"]).append_column("totals", totals)


def _join_to_counts(
    packets: DataFrame, num_partitions: int, num_blocks: int, fan_in: int, save: Save
) -> DataFrame:
    """Return corpus-wide counts for each packet's n-grams. Counts follow packet order, so hashes are omitted.

    Each hash partition of the count table is built and joined in the same task, which avoids an extra shuffle.
    Above `fan_in` blocks, adding partitions would only produce tiny packets, so tree aggregation is used instead:
    each group of blocks is pre-aggregated, then looks up its totals as a single block using finer partitions.
    """
    if num_blocks <= fan_in:
        joined = packets.groupBy("part").applyInArrow(
            lambda group: _CountTable.of(group).joined_to(group), _TOTALS_SCHEMA
        )
        return save(joined, "totals")
    num_groups = math.ceil(num_blocks / fan_in)
    split_factor = min(num_groups, fan_in)

    def pre_aggregate(group: pa.Table) -> pa.Table:
        hashes, counts, _ = _CountTable.of(group)
        sort_order = np.argsort(hashes)
        return pa.table(
            _build_packets(
                group["team"][0].as_py(),
                hashes[sort_order],
                counts[sort_order],
                num_partitions * split_factor,
            )
        )

    def propagate_totals(group: pa.Table, group_totals: pa.Table) -> pa.Table:
        count_table = _CountTable.of(group)
        count_table.counts[np.argsort(count_table.hashes)] = _unpack_totals(
            group_totals, "finer_part"
        )
        return count_table.joined_to(group)

    with workspace(packets.sparkSession) as save_temp:
        packets = save_temp(
            packets.withColumn("team", pmod(xxhash64("block"), lit(num_groups))),
            "packets",
        )
        grouped = packets.groupBy("part", "team")
        group_totals = _join_to_counts(
            grouped.applyInArrow(pre_aggregate, _PACKET_SCHEMA),
            num_partitions * split_factor,
            num_groups,
            fan_in,
            save_temp,
        )
        group_totals = group_totals.selectExpr(
            f"part DIV {split_factor} AS part",
            "block AS team",
            "part AS finer_part",
            "totals",
        )
        return save(
            grouped.cogroup(group_totals.groupBy("part", "team")).applyInArrow(
                propagate_totals, _TOTALS_SCHEMA
            ),
            "totals",
        )


def _unpack_totals(packets: pa.Table, *sort_cols: str) -> np.ndarray:
    sorted_packets = packets.sort_by([(name, "ascending") for name in sort_cols])
    return np.concatenate(
        [np.zeros(0, np.int64), *map(_unpack, sorted_packets["totals"].to_pylist())]
    )


def _sum_per_document(
    blocks: DataFrame,
    counts: DataFrame,
    order: int,
    backoff_factor: float,
    corpus_words: int,
) -> DataFrame:
    def score_block(documents: pa.Table, packets: pa.Table) -> pa.Table:
        (block,) = documents.drop_columns("doc_ids").to_pylist()
        lengths = _unpack(block["lengths"])
        doc_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        totals = _unpack_totals(packets, "n", "part")

        context_counts = np.maximum(corpus_words - lengths, 1)[doc_indices]
        frequencies = 1 / context_counts
        backoffs = np.zeros(len(doc_indices), np.int16)
        for n in range(1, order + 1):
            ends, hashes = _hash_ngrams(block, n)
            other_doc_counts = np.zeros(len(doc_indices), np.int64)
            other_doc_counts[ends], totals = _leave_one_out_counts(
                hashes, doc_indices[ends], totals
            )
            backoffs[ends] += 1
            seen = np.flatnonzero(other_doc_counts)
            frequencies[seen], backoffs[seen] = (
                other_doc_counts[seen] / context_counts[seen],
                0,
            )
            context_counts = np.roll(other_doc_counts, 1)

        backoff_counts, log_sums = (
            np.bincount(doc_indices, values, len(lengths))
            for values in (backoffs, np.log10(frequencies))
        )
        scores = {
            "doc_id": documents["doc_ids"].combine_chunks().flatten(),
            "n_words": lengths,
            "n_backoffs": backoff_counts.astype(np.int64),
            "log10_score": log_sums + backoff_counts * math.log10(backoff_factor),
        }
        return pa.table(scores)

    cogrouped = blocks.groupBy("block").cogroup(counts.groupBy("block"))
    return cogrouped.applyInArrow(
        score_block, "doc_id long, n_words long, n_backoffs long, log10_score double"
    )


def _leave_one_out_counts(
    hashes: np.ndarray, doc_indices: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's count outside its own document, and the unconsumed remainder of `totals`."""
    sort_order = np.argsort(hashes, kind="stable")
    hashes = hashes[sort_order]
    (_, block_counts), (_, doc_counts) = find_runs(hashes), find_runs(
        hashes, doc_indices[sort_order]
    )
    counts = np.empty(len(sort_order), np.int64)
    counts[sort_order] = np.repeat(
        totals[: len(block_counts)], block_counts
    ) - np.repeat(doc_counts, doc_counts)
    return counts, totals[len(block_counts) :]


def _pack(values: np.ndarray) -> bytes:
    """Serialise unsigned integers as byte planes, which compress well. All-zero high planes are omitted."""
    num_planes = (int(values.max(initial=1)).bit_length() + 7) // 8
    byte_planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:num_planes]
    return bytes([num_planes]) + zstandard.compress(byte_planes.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((byte_planes.shape[1], 8), np.uint8)
    values[:, : packed[0]] = byte_planes.T
    return values.view("<i8").ravel()
