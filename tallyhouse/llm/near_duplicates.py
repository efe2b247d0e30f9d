"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification on shingle sets.

1. Compute all signatures in one pass. Documents with identical shingle sets are deduplicated to the lowest ID.
2. Filter sets that share a band key by their odd sketches, producing small candidate clusters.
3. Recompute shingles only for those clusters, and verify the pairs that pass the filter with exact Jaccard similarity.

Both comparisons use `group_links`, so neither a hot band key nor a large cluster ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
)
from xxhash import xxh3_128_digest

from tallyhouse.llm.arrays import RaggedArray, split_batches_by_size
from tallyhouse.llm.equal_rows import distinct_texts
from tallyhouse.llm.group_links import PairMatcher, plan_blocks, spanning_links
from tallyhouse.llm.odd_sketch import OddSketcher
from tallyhouse.llm.shingles import intersection_size, shingle_sets
from tallyhouse.llm.storage import SaveFn, save_result, workspace
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.dedup import first_per_key

# Approximate upper bound on the text size of one comparison block.
BLOCK_BYTES = 2**20


def near_duplicate_groups(
    docs: DataFrame,
    sketcher: OddSketcher = OddSketcher(),
    shingle_size: int = 5,
    block_docs: int = 256,
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Two documents match if their shingle sets have a Jaccard similarity of at least `sketcher.percent` (inclusive).
    `component_id` is the smallest ID in the connected component, and that document is marked `kept`.

    A text shorter than `shingle_size` words has one shingle. A null or blank text has none and never matches. Texts are
    never truncated. Rows with the same ID are treated as one document and share a component. A row with a null ID
    never matches, has no component and is kept. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    with workspace(docs.sparkSession) as save:
        signatures = save(
            _compute_signatures(texts, sketcher, shingle_size), "signatures"
        )
        comparable = signatures.where("n_shingles > 0 AND doc_id IS NOT NULL")
        distinct_sets = save(first_per_key(comparable, ["digest"], ["doc_id"]), "sets")
        clusters = _candidate_clusters(distinct_sets, sketcher, block_docs, save)

        weight = least(
            greatest(col("n_bytes") / BLOCK_BYTES, lit(1 / block_docs)), lit(0.5)
        )
        candidates = clusters.join(distinct_sets, "doc_id").select(
            "group", "doc_id", "sketch", weight.alias("weight")
        )
        blocks = plan_blocks(save(candidates, "candidates"), save).join(
            distinct_texts(texts, save), "doc_id"
        )
        edges = spanning_links(
            blocks,
            ["sketch", "text"],
            _exact_jaccard_matcher(sketcher, shingle_size),
            save,
        )

        representatives = distinct_sets.select("digest", col("doc_id").alias("first"))
        duplicate_edges = comparable.join(representatives, "digest").select(
            "doc_id", "first"
        )
        roots = connected_components(edges.union(duplicate_edges), "label", "root")
        clustered = signatures.join(roots, col("doc_id") == col("node"), "left")
        component_id = coalesce("root", "doc_id").alias("component_id")
        is_kept = isnull("root").alias("kept")
        return save_result(
            clustered.select("doc_id", "n_shingles", component_id, is_kept),
            "near-duplicates",
        )


def drop_near_duplicates(
    docs: DataFrame, sketcher: OddSketcher = OddSketcher(), shingle_size: int = 5
) -> DataFrame:
    """Return the rows kept by `near_duplicate_groups` with all columns, deduplicated on `doc_id` and `text`."""
    duplicate_ids = (
        near_duplicate_groups(docs, sketcher, shingle_size)
        .where("NOT kept")
        .select("doc_id")
    )
    retained_docs = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    return retained_docs.dropDuplicates(["doc_id", "text"])


def _compute_signatures(
    texts: DataFrame, sketcher: OddSketcher, shingle_size: int
) -> DataFrame:
    def to_list_array(matrix: np.ndarray) -> pa.ListArray:
        return RaggedArray(
            matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1)
        ).to_arrow()

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            shingles = shingle_sets(batch["text"], shingle_size)
            bands, sketches = sketcher.sign(shingles)
            signatures = {
                "doc_id": batch["doc_id"],
                "n_bytes": RaggedArray.of_texts(batch["text"]).lengths,
                "n_shingles": shingles.lengths,
                "digest": [
                    xxh3_128_digest(shingles.row(i).tobytes())
                    for i in range(len(batch))
                ],
                "bands": to_list_array(bands),
                "sketch": to_list_array(sketches),
            }
            yield pa.record_batch(signatures)

    schema = "doc_id long, n_bytes long, n_shingles long, digest binary, bands array<long>, sketch array<long>"
    return texts.mapInArrow(compute_batch_signatures, schema)


def _candidate_clusters(
    distinct_sets: DataFrame, sketcher: OddSketcher, block_docs: int, save: SaveFn
) -> DataFrame:
    """Assign each `doc_id` that may have a near duplicate to one `group` containing all its candidate matches."""
    buckets = distinct_sets.select(
        explode("bands").alias("group"), "doc_id", lit(1 / block_docs).alias("weight")
    )
    blocks = plan_blocks(buckets, save).join(
        distinct_sets.select("doc_id", "sketch"), "doc_id"
    )
    roots = connected_components(
        spanning_links(blocks, ["sketch"], _sketch_matcher(sketcher), save),
        "label",
        "root",
    )
    return roots.select(
        col("root").alias("group"), explode(array("node", "root")).alias("doc_id")
    ).distinct()


def _sketch_matcher(sketcher: OddSketcher) -> PairMatcher:
    def build_predicate(batch: pa.RecordBatch):
        sketches = RaggedArray.of_lists(batch["sketch"]).values.reshape(len(batch), -1)
        threshold = sketcher.least_estimate
        return (
            lambda left, right: sketcher.estimate(sketches[left], sketches[right])
            >= threshold
        )

    return build_predicate


def _exact_jaccard_matcher(sketcher: OddSketcher, shingle_size: int) -> PairMatcher:
    def build_predicate(batch: pa.RecordBatch):
        prefilter = _sketch_matcher(sketcher)(batch)
        shingles = shingle_sets(batch["text"], shingle_size)
        sets = np.split(shingles.values, shingles.offsets[1:-1])
        sizes = shingles.lengths

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = prefilter(left, right)
            left, right = left[is_match], right[is_match]
            overlap = np.array(
                [
                    intersection_size(sets[a], sets[b])
                    for a, b in zip(left.tolist(), right.tolist())
                ],
                int,
            )
            is_match[is_match] = 100 * overlap >= sketcher.percent * (
                sizes[left] + sizes[right] - overlap
            )
            return is_match

        return is_similar

    return build_predicate
