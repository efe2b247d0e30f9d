"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    pmod,
    regexp_like,
    row_number,
    substring,
    when,
    xxhash64,
)

from tallyhouse.llm.expressions import json_literal
from tallyhouse.llm.storage import use_small_batches

UNDETERMINED = "und"

# Texts are compressed in chunks of this size. In a longer chunk, its own earlier content would outweigh the dictionary.
CHUNK_BYTES = 2**12

# The compressor skips matching in the last bytes of its input, and stores a chunk raw unless compression saves several
# bytes. Without this padding, which compresses well with any dictionary, short texts would tie across all languages.
_TAIL_PADDING = b" " + bytes(32)

# Zstandard format constants: the type code for compressed blocks and literals, and the literal size fields' bit widths.
_COMPRESSED = 2
_LITERAL_SIZE_BITS = (10, 10, 14, 18)

PREDICTION_SCHEMA = "lang_pred string, score double, margin double, rejected boolean"

_NON_LETTERS_TO_SPACES = bytes(
    code if code > 0x7F or chr(code).isalpha() else 0x20 for code in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """One zstandard raw-content dictionary per language, holding sample text for the compressor to match against."""

    dictionaries: dict[str, bytes]
    level: int = 6

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        sample_docs: int = 512,
        excerpt_chars: int = 2**10,
        dictionary_bytes: int = 2**17,
        max_languages: int = 256,
    ) -> LanguageModel:
        """Fit a model on `text` and `lang`, sampling up to `sample_docs` distinct texts per language by hash.

        Each text contributes up to `excerpt_chars` characters from a hash-derived offset until the dictionary is full,
        so neither one long text nor common headers can dominate it. Rows with no label or no letters are ignored, and
        duplicates count once. Raise `ValueError` if there are more than `max_languages` distinct labels.
        """
        training_df = labelled_docs.where(col("lang").isNotNull() & _has_letter("text"))
        training_df = training_df.select("lang", xxhash64("text").alias("draw"), "text")
        counts = (
            training_df.groupBy("lang")
            .agg(approx_count_distinct("draw"))
            .take(max_languages + 1)
        )
        if len(counts) > max_languages:
            raise ValueError(f"The labels name more than {max_languages} languages.")

        # Pre-filter to the lowest hashes before ranking, so a dominant language does not skew a single task.
        fractions = json_literal(
            {lang: 2 * sample_docs / count for lang, count in counts},
            "map<string, double>",
        )
        sampled_df = training_df.where(
            col("draw") / 2.0**64 + 0.5 <= fractions[col("lang")]
        )
        start = (
            pmod("draw", greatest(length("text") - excerpt_chars, lit(0)) + 1).cast(
                "int"
            )
            + 1
        )
        excerpts_df = sampled_df.withColumn(
            "text", substring("text", start, excerpt_chars)
        ).distinct()
        rank = (
            row_number().over(Window.partitionBy("lang").orderBy("draw")).alias("place")
        )
        selected_df = excerpts_df.select("lang", rank, "text").where(
            col("place") <= sample_docs
        )

        samples = defaultdict(list)
        for lang, _, excerpt in sorted(selected_df.collect()):
            samples[lang].append(excerpt)
        return cls(
            {
                lang: _normalize_text(" ".join(texts))[:dictionary_bytes]
                for lang, texts in samples.items()
            }
        )

    def guess(self, text: Column, min_margin: float = 0.02) -> Column:
        """Predict the language of the full text, as a struct of `lang_pred`, `score`, `margin` and `rejected`.

        `margin` is the fraction of bytes the best language saves over the runner-up. Predictions below `min_margin` are
        `rejected`. `score` is the best language's probability, assuming each byte saved doubles its likelihood.

        Ties resolve to the first language by name, with a margin of 0. A single-language model gives a margin of 1.
        The result is `und` and rejected if the text is null or has no letters, or if the model is empty.
        """
        languages = sorted(self.dictionaries)
        dictionaries = [self.dictionaries[lang] for lang in languages]
        level = self.level

        def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = [
                _build_compressor(dictionary, level) for dictionary in dictionaries
            ]
            for texts in batches:
                valid_rows = np.flatnonzero(
                    texts.is_valid().to_numpy(zero_copy_only=False) & bool(languages)
                )
                lang_indices, (scores, margins) = np.full(
                    len(texts), len(languages)
                ), np.zeros((2, len(texts)))
                if len(valid_rows):
                    contents = (
                        _normalize_text(texts[row].as_py()) for row in valid_rows
                    )
                    sizes = np.array(
                        [
                            [
                                _compressed_size(compressor, content)
                                for compressor in compressors
                            ]
                            for content in contents
                        ]
                    )
                    (
                        lang_indices[valid_rows],
                        scores[valid_rows],
                        margins[valid_rows],
                    ) = _select_best_languages(sizes.T)
                rejected = (margins < min_margin) | (lang_indices == len(languages))
                fields = [
                    pa.array([*languages, UNDETERMINED]).take(lang_indices),
                    scores,
                    margins,
                    rejected,
                ]
                yield pa.StructArray.from_arrays(
                    fields, ["lang_pred", "score", "margin", "rejected"]
                )

        return arrow_udf(classify, PREDICTION_SCHEMA)(when(_has_letter(text), text))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.02
) -> DataFrame:
    """Return `doc_id` and the fields of `LanguageModel.guess` for each row, without a shuffle.

    Predictions depend only on `text`, so null ids, duplicate rows and extra columns do not affect them. Empty input
    gives empty output.
    """
    use_small_batches(docs.sparkSession)
    return docs.select(
        "doc_id", model.guess(docs["text"], min_margin).alias("guess")
    ).select("doc_id", "guess.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.02
) -> DataFrame:
    """Drop rows whose language prediction is rejected, leaving the rest unchanged."""
    use_small_batches(docs.sparkSession)
    return docs.where(~model.guess(docs["text"], min_margin)["rejected"])


def _has_letter(text: Column | str) -> Column:
    return regexp_like(text, lit(r"\p{L}"))


def _normalize_text(text: str) -> bytes:
    """Lowercase the text and strip ASCII digits and punctuation, which reflect formatting rather than language."""
    return b" ".join(text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split())


def _build_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(level)
    return zstandard.ZstdCompressor(
        level, zstd_dict, write_content_size=False, write_dict_id=False
    )


def _compressed_size(compressor: zstandard.ZstdCompressor, content: bytes) -> int:
    chunks = (
        content[start : start + CHUNK_BYTES]
        for start in range(0, len(content), CHUNK_BYTES)
    )
    frames = (compressor.compress(b" " + chunk + _TAIL_PADDING) for chunk in chunks)
    return sum(len(frame) + _huffman_bytes_saved(frame) for frame in frames)


def _huffman_bytes_saved(frame: bytes) -> int:
    """Read the bytes saved by Huffman coding from a single-block frame's headers (RFC 8878, 3.1.1.2 and 3.1.1.3).

    This saving must be excluded: it comes from the text's own letter frequencies and is largest when the dictionary
    fits worst.
    """
    block_start = zstandard.frame_header_size(frame)
    block_type = frame[block_start] >> 1 & 3
    literals_header = int.from_bytes(frame[block_start + 3 : block_start + 8], "little")
    if block_type != _COMPRESSED or literals_header & 3 != _COMPRESSED:
        return 0
    size_bits = _LITERAL_SIZE_BITS[literals_header >> 2 & 3]
    raw_size = (literals_header >> 4) % 2**size_bits
    compressed_size = (literals_header >> 4 + size_bits) % 2**size_bits
    return raw_size - compressed_size


def _select_best_languages(
    sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's best language index, score and margin from a (language, text) matrix of compressed sizes."""
    best_size, runner_up_size = np.sort(
        np.vstack([sizes, np.full(sizes.shape[1], np.inf)]), axis=0
    )[:2]
    return (
        sizes.argmin(axis=0),
        1 / np.exp2(best_size - sizes).sum(axis=0),
        1 - best_size / runner_up_size,
    )
