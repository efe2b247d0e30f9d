"""Connected components of similar documents within groups of any size, without materialising all pairs.

Each group is split into task-sized blocks, and its leader (the minimum `doc_id`) is replicated to every block. Members
connected to the leader within their own block are resolved, so a group of near-duplicates needs only this pass. The
unmatched members are then compared against every other block in tiles (pairs of blocks), so no connection is missed.
A task compares only members it has not yet connected, and emits at most one edge per member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.llm.arrays import columns, find_runs, align_batches_to_groups
from tallyhouse.llm.storage import SaveFn

# Takes a batch of members and returns a vectorised predicate that tests pairs of row indices for a match.
PairMatcher = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]

# Small tiles are batched together, up to a total weight of this many blocks.
BLOCKS_PER_BATCH = 4


def plan_blocks(members: DataFrame, save: SaveFn) -> DataFrame:
    """Drop singleton groups and annotate each remaining member with its group's `leader` and number of `blocks`.

    `members` must have `group`, `doc_id` and `weight`, the fraction of a block that the member occupies.
    """
    groups = members.groupBy("group").agg(
        count("*").alias("members"),
        F.min("doc_id").alias("leader"),
        ceil(F.sum("weight")).alias("blocks"),
    )
    # Materialise the groups before joining so that adaptive query execution can split a skewed group.
    return members.join(
        save(groups.where("members > 1").drop("members"), "groups"), "group"
    )


def spanning_links(
    members: DataFrame, feature_cols: Sequence[str], matcher: PairMatcher, save: SaveFn
) -> DataFrame:
    """Return edges from `label` to `root` with the same connected components as all matching pairs within groups.

    `members` is the output of `plan_blocks` and must include the `feature_cols` that `matcher` reads.
    """
    home_block = _block_id(col("blocks"))
    block_ids = when(
        col("doc_id") == col("leader"), _all_block_ids(col("blocks"))
    ).otherwise(array(home_block))
    tiled_members = members.withColumn("block", explode(block_ids)).withColumn(
        "tile", xxhash64("group", "block")
    )
    tiled_members = tiled_members.withColumns(
        {"side": col("doc_id"), "label": col("doc_id")}
    )
    is_split = col("blocks") > 1
    first_pass = _connect_tiles(tiled_members, matcher).where(
        is_split | (col("label") != col("root"))
    )
    first_pass = save(
        first_pass.withColumns(
            {name: when(is_split, col(name)) for name in feature_cols}
        ),
        "blocks",
    )

    split_members = (
        first_pass.where(is_split & (col("block") == home_block))
        .withColumn("label", col("root"))
        .drop("root")
    )
    cross_block_edges = save(
        _select_edges(
            _connect_tiles(_build_unmatched_tiles(split_members, save), matcher)
        ),
        "tiles",
    )
    return _select_edges(first_pass).union(cross_block_edges)


def _select_edges(components: DataFrame) -> DataFrame:
    return components.select("label", "root").where("label != root")


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), num_blocks)


def _all_block_ids(num_blocks: Column) -> Column:
    return sequence(lit(0).cast("long"), num_blocks - 1)


def _build_unmatched_tiles(members: DataFrame, save: SaveFn) -> DataFrame:
    """Pair each block of a group's unmatched members (side 0) with each block of all its members (side 1) in a tile."""
    is_unmatched = col("label") != col("leader")
    block_counts = (
        members.where(is_unmatched)
        .groupBy("group")
        .agg(ceil(F.sum("weight")).alias("loose_blocks"))
    )
    num_unmatched_blocks = col("loose_blocks")

    def assign_tile(side: int, unmatched_block: Column, block: Column) -> Column:
        return struct(
            xxhash64("group", unmatched_block, block).alias("tile"),
            lit(side).alias("side"),
        )

    member_tiles = transform(
        _all_block_ids(num_unmatched_blocks),
        lambda block_id: assign_tile(1, block_id, col("block")),
    )
    unmatched_tiles = transform(
        _all_block_ids(col("blocks")),
        lambda block_id: assign_tile(0, _block_id(num_unmatched_blocks), block_id),
    )
    assignments = when(is_unmatched, concat(member_tiles, unmatched_tiles)).otherwise(
        member_tiles
    )
    return (
        members.drop("tile", "side")
        .join(save(block_counts, "loose"), "group")
        .select("*", inline(assignments))
    )


def _connect_tiles(tiled_members: DataFrame, matcher: PairMatcher) -> DataFrame:
    """Add the `root` label of each row's component within its `tile`. Rows on the same `side` are not compared."""

    def add_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in align_batches_to_groups(_split_batches_by_weight(batches), "tile"):
            yield tiles.append_column(
                "root", tiles["label"].take(_find_roots(tiles, matcher))
            )

    schema = StructType([*tiled_members.schema, StructField("root", LongType())])
    return (
        tiled_members.repartition("tile")
        .sortWithinPartitions("tile", "side", "label")
        .mapInArrow(add_roots, schema)
    )


def _split_batches_by_weight(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, length in zip(
            *find_runs(np.cumsum(batch["weight"].to_numpy()) // BLOCKS_PER_BATCH)
        ):
            yield batch.slice(start, length)


def _find_roots(tiles: pa.RecordBatch, matcher: PairMatcher) -> np.ndarray:
    """Return the lowest row index in each row's connected component. All rows scan their candidates in lockstep."""
    tile, side, label = columns(tiles, "tile", "side", "label")
    sort_order = np.lexsort((label, tile))
    starts, lengths = find_runs(tile[sort_order], label[sort_order])
    roots = np.empty_like(sort_order)
    roots[sort_order] = np.repeat(sort_order[starts], lengths)

    is_match = matcher(tiles)
    rows = np.arange(len(tiles))
    candidates = _run_ends(tile, side)
    tile_ends = _run_ends(tile)
    while (has_candidate := candidates < tile_ends[rows]).any():
        rows = rows[has_candidate]
        candidates = candidates[has_candidate]
        disconnected = np.flatnonzero(roots[rows] != roots[candidates])
        matched = disconnected[is_match(rows[disconnected], candidates[disconnected])]
        roots = _union_components(roots, rows[matched], candidates[matched])
        candidates = candidates + 1
    return roots


def _run_ends(*keys: np.ndarray) -> np.ndarray:
    starts, lengths = find_runs(*keys)
    return np.repeat(starts + lengths, lengths)


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
