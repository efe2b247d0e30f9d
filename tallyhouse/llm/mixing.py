"""Resample sources to target weights, using pivotal sampling (dependent rounding) to choose copy counts.

See Deville and Tillé, "Unequal probability sampling without replacement through a splitting method" (1998). A source
with a sampling rate of 1.4 includes every document once, and a second time with probability 0.4. Independent Bernoulli
draws would miss the target by many documents. Instead, each pivotal step moves expected word mass between two
unresolved documents until one is rounded up or down, preserving both the inclusion probabilities and the total. The
unresolved document advances up a reduction tree of small groups, so a source of any size is rounded in parallel.

Uses only built-in DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    try_add,
    when,
    xxhash64,
)

from tallyhouse.llm.equal_rows import number_duplicate_rows
from tallyhouse.llm.expressions import let, word_count
from tallyhouse.llm.storage import SaveFn, save_result, workspace
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.windows import SlicedWindow, running_sum


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `source` and `size`, the word count of each row's full text (0 if null or blank)."""
    return save_result(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `weight_cycle` round-robin, in code point order with nulls last."""
    sources = sizes.select("source", isnull("source").alias("unnamed")).distinct()
    ranked = (
        SlicedWindow.over(sources, [], ["unnamed", "source"])
        .compute(rank=running_sum(lit(1)))
        .rows
    )
    weight = lit([float(weight) for weight in weight_cycle])[
        (col("rank") - 1) % len(weight_cycle)
    ]
    return ranked.select("source", weight.alias("weight"))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Return each `source` with its `source_size` and `target` word count.

    Allocates `budget` times the total word count by weight. Each target is capped at `max_copies` times the source
    size, and the excess is redistributed until no target exceeds its cap. A source without a positive weight gets a
    target of 0, and duplicate entries in `weights` are summed. Null is treated as a regular source.
    """
    sources = union_all(
        [sizes.select("source", "size"), weights.select("source", "weight")]
    ).groupBy("source")
    weight = greatest(F.sum("weight").cast("double"), lit(0.0)).alias("weight")
    sources = sources.agg(F.sum("size").alias("source_size"), weight).where(
        "source_size IS NOT NULL"
    )
    sources = save_result(
        sources.withColumn("cap", col("source_size") * max_copies), "sources"
    )
    total_words, total_weight = (
        sources.agg(F.sum("source_size"), F.sum("weight")).na.fill(0).first()
    )

    # Water-filling: sources saturate in order of cap / weight. Capping too few or too many gives a lower fill level.
    weighted = sources.where("weight > 0").withColumn("full_at", expr("cap / weight"))
    saturation_window = SlicedWindow.over(weighted, [], ["full_at", "source"])
    running_totals = saturation_window.compute(
        caps=running_sum("cap"), weights=running_sum("weight")
    ).rows
    remaining_words = budget * total_words - (col("caps") - col("cap"))
    remaining_weight = greatest(total_weight - col("weights"), lit(0.0)) + col("weight")
    fill_level = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    return sources.select(
        "source",
        "source_size",
        least("cap", col("weight") * fill_level).alias("target"),
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Return each row of `document_sizes` with its source's `source_size` and `target`, and its number of `copies`.

    Every source ends up within half a document of its target from `compute_source_targets`. The result is deterministic
    for the same rows and `seed`, regardless of partitioning. Each tree node holds about `fan_in` documents.

    Documents with no words get zero copies. Each row is a separate document regardless of `doc_id`, so duplicate rows
    are distributed over the tree like any others and may get different copy counts. Empty input returns no rows.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2.")
    with workspace(sizes.sparkSession) as save:
        doc_counts = sizes.groupBy(struct("source").alias("key")).agg(
            count("*").alias("nodes")
        )
        targets = compute_source_targets(sizes, weights, budget, max_copies).withColumn(
            "key", struct("source")
        )
        targets = save(targets.join(doc_counts, "key"), "targets")
        units = number_duplicate_rows(sizes.select("doc_id", "source", "size"), "twin")
        units = units.select(
            "doc_id", "twin", "size", struct("source").alias("key")
        ).join(targets, "key")

        sampling_rate = when(
            col("size") > 0, col("target") / col("source_size")
        ).otherwise(0.0)
        units = units.select(
            struct("source", "source_size", "target", "nodes").alias("of"),
            "doc_id",
            "twin",
            "size",
            floor(sampling_rate).alias("copies"),
            ((sampling_rate - floor(sampling_rate)) * col("size")).alias("mass"),
        )
        max_source_docs = targets.agg(F.max("nodes")).first()[0] or 0
        rounded = _hierarchical_pivotal_sample(
            units, max_source_docs, seed, fan_in, save
        )
        plan = rounded.select(
            "doc_id", "of.source", "size", "of.source_size", "of.target", "copies"
        )
        return save_result(plan, "mix")


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate the rows of `docs` according to `plan_mix`, adding or replacing a 1-based `copy` column.

    Rows with the same ID, source and size share a join key, so one of them is used for all of their copies.
    """

    def join_key(df: DataFrame, size: Column) -> Column:
        return to_json(
            struct(df["doc_id"].alias("id"), df["source"].alias("of"), size.alias("n"))
        ).alias("doc")

    copy_counts = (
        plan.where("copies > 0")
        .groupBy(join_key(plan, plan["size"]))
        .agg(F.sum("copies").alias("copies"))
    )
    keyed_docs = docs.select(
        join_key(docs, word_count(docs["text"])), struct(docs["*"]).alias("row")
    )
    sampled = keyed_docs.dropDuplicates(["doc"]).join(copy_counts, "doc")
    sampled = sampled.select(
        "row", explode(sequence(lit(1), col("copies").cast("int"))).alias("number")
    )
    doc_cols = [col("row")[name].alias(name) for name in docs.drop("copy").columns]
    return sampled.select(*doc_cols, col("number").alias("copy"))


def _hierarchical_pivotal_sample(
    units: DataFrame, max_source_docs: int, seed: int, fan_in: int, save: SaveFn
) -> DataFrame:
    """Round each unit's `mass` (expected words beyond its whole `copies`) to zero or one additional copy."""
    resolved_dfs, level = [], 0
    while fan_in**level < max_source_docs:
        level += 1
        leaf = pmod(xxhash64(lit(seed), "doc_id", "twin", "size"), col("of.nodes"))
        uniform_draw = (
            xxhash64(lit(seed), lit(level), "doc_id", "twin", "size") / 2.0**64 + 0.5
        )
        unit = struct(
            leaf.alias("leaf"),
            uniform_draw.alias("coin"),
            "doc_id",
            "twin",
            "size",
            "copies",
            "mass",
        )
        nodes = units.groupBy("of", floor(leaf / fan_in**level).alias("node"))
        nodes = nodes.agg(sort_array(collect_list(unit)).alias("entrants"))
        units = save(
            nodes.select("of", inline(_duels(col("entrants")))).drop("leaf", "coin"),
            "duels",
        )
        resolved_dfs.append(units.where("mass = 0"))
        units = units.where("mass > 0")
    # Round the last unresolved unit of each source to the nearest whole copy.
    return union_all(
        [
            *resolved_dfs,
            units.withColumn(
                "copies", expr("copies + int(2 * mass >= size AND mass > 0)")
            ),
        ]
    )


def _duels(entrants: Column) -> Column:
    """Apply pivotal steps sequentially to a node's units, keeping the unresolved unit first in the array."""

    def merge(acc: Column, incoming: Column) -> Column:
        return concat(
            let(acc[0], lambda pivot: _pivotal_step(pivot, incoming)),
            F.slice(acc, 2, F.size(acc)),
        )

    return aggregate(
        F.slice(entrants, 2, F.size(entrants)),
        _with_nullable_fields(F.slice(entrants, 1, 1)),
        merge,
    )


def _with_nullable_fields(units: Column) -> Column:
    return transform(units, lambda unit: _update_unit(unit, unit["mass"]))


def _update_unit(unit: Column, mass: Column, extra_copies: Column | int = 0) -> Column:
    """Set a unit's mass and add `extra_copies`. `try_add` keeps nullability consistent, as `F.aggregate` requires."""
    updated = unit.withField("mass", try_add(mass, lit(0.0)))
    return updated.withField("copies", try_add(unit["copies"], lit(extra_copies)))


def _pivotal_step(pivot: Column, incoming: Column) -> Column:
    """Redistribute mass between two units and return both, with the unresolved unit first.

    The recipient takes mass up to its size, and is chosen with a probability that preserves both expected values.
    """
    total_mass = pivot["mass"] + incoming["mass"]
    upper = least(pivot["size"], total_mass)
    lower = greatest(total_mass - incoming["size"], lit(0.0))

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        rounded_up = array(
            _update_unit(donor, total_mass - recipient["size"]),
            _update_unit(recipient, lit(0.0), 1),
        )
        rounded_down = array(
            _update_unit(recipient, total_mass), _update_unit(donor, lit(0.0))
        )
        return when(
            (total_mass >= recipient["size"]) & (recipient["size"] > 0), rounded_up
        ).otherwise(rounded_down)

    pivot_selected = (incoming["mass"] == 0) | (
        incoming["coin"] * (upper - lower) < pivot["mass"] - lower
    )
    return when(pivot_selected, transfer_mass(pivot, incoming)).otherwise(
        transfer_mass(incoming, pivot)
    )
