"""Exact substring deduplication: remove long repeated substrings from a corpus using sharded suffix arrays.

A single suffix array cannot hold a corpus, and sharding by document would miss cross-shard duplicates. Instead, texts
are split into segments (see `segments`) and partitioned by anchor, which colocates all occurrences of a substring.
Only hashes are shuffled until the recurring anchors are known, and identical segments are sent to their shard once,
with a count. Each shard is then suffix-sorted by `induced_sort` within a fixed memory budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    greatest,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    to_binary,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import RaggedArray, columns
from tallyhouse.llm.equal_rows import distinct_texts
from tallyhouse.llm.expressions import let
from tallyhouse.llm.segments import (
    LONGEST_WINDOW,
    SHORTEST_WINDOW,
    ShardSearch,
    find_segments,
    merge_spans,
)
from tallyhouse.llm.spill import SpillManager
from tallyhouse.llm.storage import SaveFn, save_result, workspace
from tallyhouse.sources.folders import scratch_folder

SPANS_TYPE = "array<struct<start: long, end: long>>"

# Maximum number of hot anchors sent to every task. The hot anchor threshold is raised as needed to stay within it.
MAX_HOT_ANCHORS = 2**20

_SEGMENT_COLUMNS = ("start", "length", "anchor", "digest", "phase", "copies", "reach")


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning and memory settings for the search. They do not affect the result."""

    segments_per_shard: int = 2**14
    # An anchor with more distinct segments than this is hot: its windows are partitioned individually.
    segments_per_anchor: int = 2**16
    # Per-task memory budget for queues. Anything beyond it spills to files under `spark.checkpoint.dir`.
    memory_bytes: int = 2**26


def with_repeats(
    docs: DataFrame, min_bytes: int = 200, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Add a `repeats` column with the maximal UTF-8 byte spans of each `text` covered by repeated substrings.

    A substring of `min_bytes` bytes is repeated if it also starts at any other position in any text. All occurrences
    are reported, including the first, and they may overlap. Substrings never cross document boundaries.

    Null, empty or short texts have no spans, and texts are never truncated. Each row is a separate document, even if
    its `doc_id` is null or not unique, so duplicate rows count as repeats of each other. Empty input returns no rows.
    Other columns are preserved, but an existing `repeats` column is replaced.
    """
    if not SHORTEST_WINDOW <= min_bytes <= LONGEST_WINDOW:
        raise ValueError(
            f"min_bytes must be between {SHORTEST_WINDOW} and {LONGEST_WINDOW}."
        )
    texts = _select_binary_content(docs)
    with workspace(docs.sparkSession) as save, scratch_folder(
        docs.sparkSession, "spill"
    ) as spill_dir:
        occurrences, distinct_segments = _find_recurring_segments(
            texts, min_bytes, np.zeros(0, np.int64), save
        )
        if len(
            hot_anchors := _collect_hot_anchors(
                distinct_segments, sharding.segments_per_anchor
            )
        ):
            occurrences, distinct_segments = _find_recurring_segments(
                texts, min_bytes, hot_anchors, save
            )
        source_texts = _select_binary_content(distinct_texts(docs, save))
        segment_spans = save(
            _search_shards(
                source_texts, distinct_segments, min_bytes, sharding, spill_dir.path
            ),
            "covered",
        )
        spans = save_result(_spans_by_document(occurrences, segment_spans), "repeats")
    repeats = coalesce(spans["repeats"], array().cast(SPANS_TYPE))
    base_df = docs.drop("repeats")
    return base_df.join(spans, _document_key(base_df) == spans["doc"], "left").select(
        base_df["*"], repeats.alias("repeats")
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove the spans found by `with_repeats` from each `text`, dropping rows that the spans cover entirely.

    Characters partially covered by a span are removed too. Texts without repeats, including null and empty ones, are
    unchanged, as are all other columns.
    """
    packed = docs.select("doc_id", "text", struct(docs.drop("text")["*"]).alias("rest"))
    packed = with_repeats(packed, min_bytes, sharding)
    clean_text = when(
        col("text").isNotNull(),
        remove_spans("text", "repeats", whole_characters=True).cast("string"),
    )
    retained_docs = packed.where(
        covered_bytes("repeats") < greatest(octet_length("text"), lit(1))
    )
    return retained_docs.select(
        *[
            (clean_text if name == "text" else col("rest")[name]).alias(name)
            for name in docs.columns
        ]
    )


def covered_bytes(spans: Column | str) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_spans(
    text: Column | str, spans: Column | str, whole_characters: bool = False
) -> Column:
    """Return the bytes of `text` outside the sorted, disjoint `spans`. `whole_characters` drops partial characters."""

    def strip_spans(content: bytes | None, row_spans: list[dict]) -> bytes:
        if not row_spans:
            return content or b""
        bounds = [
            0,
            *(bound for span in row_spans for bound in (span["start"], span["end"])),
            len(content),
        ]
        chunks = (content[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        return b"".join(
            chunk.decode(errors="ignore").encode() if whole_characters else chunk
            for chunk in chunks
        )

    def strip_spans_batch(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            (strip_spans(a.as_py(), b.as_py()) for a, b in zip(contents, span_lists)),
            pa.binary(),
            size=len(span_lists),
        )

    return arrow_udf(strip_spans_batch, "binary")(to_binary(text, lit("utf-8")), spans)


def _document_key(docs: DataFrame) -> Column:
    """Build a join key from the ID and text hash, to distinguish documents with null or duplicate IDs."""
    return struct(docs["doc_id"].alias("id"), xxhash64(docs["text"]).alias("check"))


def _select_binary_content(docs: DataFrame) -> DataFrame:
    return docs.select(
        _document_key(docs).alias("doc"), col("text").cast("binary").alias("content")
    )


def _find_recurring_segments(
    texts: DataFrame, window: int, hot_anchors: np.ndarray, save: SaveFn
) -> tuple[DataFrame, DataFrame]:
    """Return all segment occurrences whose anchor recurs, and the distinct segments with a count and one location."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment_cols in find_segments(batch["content"], window, hot_anchors):
                yield pa.record_batch(
                    {"doc": batch["doc"].take(segment_cols.pop("row"))} | segment_cols
                )

    schema = ", ".join(
        [
            f"doc {dict(texts.dtypes)['doc']}",
            *(f"{name} long" for name in _SEGMENT_COLUMNS),
        ]
    )
    with workspace(texts.sparkSession) as save_temp:
        segments = save_temp(texts.mapInArrow(segment_batches, schema), "segments")
        anchor_counts = segments.groupBy("anchor").agg(F.sum("copies").alias("copies"))
        # Materialize both sides of the join so that AQE can split the skewed partition of a hot anchor.
        recurring_anchors = save_temp(
            anchor_counts.where("copies > 1").select("anchor"), "anchors"
        )
        occurrences = save(
            segments.join(recurring_anchors, "anchor", "left_semi"), "places"
        )
    first_location = F.min(struct("doc", "start", "length", "phase")).alias("place")
    distinct_segments = occurrences.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"), first_location
    )
    return occurrences, save(
        distinct_segments.select("anchor", "digest", "copies", "place.*"), "distinct"
    )


def _collect_hot_anchors(distinct: DataFrame, threshold: int) -> np.ndarray:
    threshold = max(threshold, distinct.count() // MAX_HOT_ANCHORS)
    hot_anchors = distinct.groupBy("anchor").count().where(col("count") > threshold)
    return np.sort(hot_anchors.select("anchor").toArrow()["anchor"].to_numpy())


def _search_shards(
    texts: DataFrame,
    distinct: DataFrame,
    window: int,
    sharding: ShardingConfig,
    spill: str,
) -> DataFrame:
    """Return the spans of each distinct segment that are covered by repeated windows."""
    memory_budget = sharding.memory_bytes

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from ShardSearch(
            batches, window, SpillManager(spill, memory_budget)
        ).repeated_spans()
        # The Python worker is reused across tasks and would otherwise hold the queues' memory through later stages.
        pa.default_memory_pool().release_unused()

    def extract_segments(content: Column) -> Column:
        def attach_content(segment: Column) -> Column:
            return segment.withField(
                "content", substring(content, segment["start"] + 1, segment["length"])
            )

        return transform("wanted", attach_content)

    doc_segments = distinct.groupBy("doc").agg(
        collect_list(struct(*distinct.drop("doc").columns)).alias("wanted")
    )
    segments = (
        texts.join(doc_segments, "doc")
        .select(inline(let(col("content"), extract_segments)))
        .drop("start", "length")
    )
    n_shards = distinct.count() // sharding.segments_per_shard + 1
    return segments.repartition(n_shards, "anchor").mapInArrow(
        search_partition, "anchor long, digest long, begin long, end long"
    )


def _spans_by_document(places: DataFrame, segment_spans: DataFrame) -> DataFrame:
    def merge_spans_batch(spans: pa.Array) -> pa.Array:
        starts, ends = columns(
            pa.RecordBatch.from_struct_array(spans.flatten()), "start", "end"
        )
        row_ids = RaggedArray.of_lengths(
            starts, spans.value_lengths().to_numpy()
        ).owners
        row_ids, starts, ends = merge_spans(row_ids, starts, ends)
        merged = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        return pa.ListArray.from_arrays(
            np.searchsorted(row_ids, np.arange(len(spans) + 1)).astype(np.int32), merged
        )

    span = expr("struct(start + begin AS start, start + end + reach AS end)")
    doc_spans = (
        places.join(segment_spans, ["anchor", "digest"])
        .groupBy("doc")
        .agg(collect_set(span).alias("spans"))
    )
    return doc_spans.select(
        "doc",
        arrow_udf(merge_spans_batch, SPANS_TYPE)(sort_array("spans")).alias("repeats"),
    )
