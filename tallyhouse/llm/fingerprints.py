"""FracMinHash document fingerprints, implemented with built-in column expressions.

See Irber et al., "Lightweight compositional analysis of metagenomes with FracMinHash" (2022). A fingerprint keeps every
shingle hash in the lowest `1 / scale` of the hash range, so it grows with the text and all fingerprints sample shingles
consistently. This supports containment queries between texts of very different sizes, and merging by union.

A fingerprint is a sorted array of distinct hashes. If a short text has no hash below the threshold, its minimum hash is
kept instead so that short texts remain distinguishable. Only a text without words has an empty fingerprint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_min,
    array_union,
    concat,
    get,
    greatest,
    lit,
    lpad,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.expressions import let, tokenize

_HASH_RANGE = 2**63


@dataclass(frozen=True)
class ScaledSketch:
    """Samples one in `scale` distinct shingles of `shingle_words` words. A shorter text forms a single shingle."""

    scale: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if min(self.scale, self.shingle_words) < 1:
            raise ValueError("scale and shingle_words must be at least 1.")

    def of(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text, ignoring ASCII case and whitespace differences."""

        def hash_shingles(tokens: Column) -> Column:
            def hash_shingle_at(start: Column) -> Column:
                shingle_tokens = [
                    get(tokens, start + offset) for offset in range(self.shingle_words)
                ]
                return shiftrightunsigned(xxhash64(*shingle_tokens), 1)

            starts = sequence(
                lit(0), greatest(size(tokens) - self.shingle_words, lit(0))
            )
            return transform(F.slice(starts, 1, size(tokens)), hash_shingle_at)

        return self.trim(let(tokenize(text), hash_shingles))

    def trim(self, hashes: Column) -> Column:
        """Downsample an array of hashes, such as a finer-scale fingerprint, to a fingerprint at this scale."""

        def downsample(values: Column) -> Column:
            min_hash = array_compact(array(array_min(values)))
            return sort_array(array_union(F.filter(values, self._is_sampled), min_hash))

        return let(hashes, downsample)

    def merge(self, *fingerprints: Column | str) -> Column:
        """Merge fingerprints. The result is identical to fingerprinting the union of their source shingles."""
        return self.trim(concat(*fingerprints))

    def containment(self, query: Column, target: Column) -> Column:
        """Estimate the fraction of `query`'s shingles in `target`. Use `resemblance` if `query` has no sampled hash."""
        fraction = size(array_intersect(query, target)) / size(query)
        return when(self._is_sampled(get(query, 0)), fraction).otherwise(
            self.resemblance(query, target)
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity. Two empty fingerprints have a similarity of 1."""
        intersection_size = size(array_intersect(left, right))
        return when(left == right, 1.0).otherwise(
            intersection_size / size(array_union(left, right))
        )

    def _is_sampled(self, value: Column) -> Column:
        return value <= _HASH_RANGE // self.scale - 1


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as a string of 16 hexadecimal digits per hash."""
    return array_join(
        transform(fingerprint, lambda value: lpad(F.hex(value), 16, "0")), ""
    )


def with_fingerprints(
    docs: DataFrame, sketch: ScaledSketch = ScaledSketch(), **text_cols: str
) -> DataFrame:
    """Add a `fingerprint` column for `text`, or one column per `name="text column"` argument, without a shuffle.

    Null or blank text has an empty fingerprint. Text is never truncated, and equal texts have equal fingerprints.
    No other columns are read. An existing column with the same name is replaced, and empty input returns no rows.
    """
    return docs.withColumns(
        {
            name: sketch.of(text_col)
            for name, text_col in (text_cols or {"fingerprint": "text"}).items()
        }
    )
