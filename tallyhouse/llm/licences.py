"""Detect licences in text using a positional inverted index of rare licence words.

Each template is indexed by its words with the highest inverse document frequency (IDF) in the corpus, along with their
offsets. When a text contains an indexed word, each posting votes for a template and its implied start position. A start
with at least two votes is a candidate, and it matches if the passage there contains all of the template's key phrases
and most of its IDF weight.

Only built-in DataFrame functions are used. The index is a literal whose size scales with the templates, and no text is
shuffled.
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    contains,
    explode,
    flatten,
    forall,
    get,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.llm.expressions import json_literal, let, tokenize
from tallyhouse.llm.licence_texts import NAMES, NOTICES, Template

# Letters, digits and all non-ASCII characters. Java matches listed characters much faster than a union of ranges.
LICENCE_WORD_PATTERN = f"[{string.ascii_lowercase}{string.digits}\x80-\U0010ffff]+"

# Each template is indexed by the rarer half of its words, with the count clamped to these bounds.
FEWEST_INDEX_WORDS, MOST_INDEX_WORDS = 2, 8

# Allow one word of slack on each side of a passage per this many template words.
WORDS_PER_ALLOWED_EDIT = 6

_POSTINGS_TYPE = "map<string, array<struct<template: int, offset: int>>>"
_TEMPLATES_TYPE = (
    "array<struct<label: string, length: int, slack: int, key_phrases: array<string>, "
    "shares: array<struct<word: string, share: double>>>>"
)


@dataclass(frozen=True)
class LicenceIndex:
    templates: Sequence[Template]
    idf: dict[str, float]

    @classmethod
    def build(
        cls, docs: DataFrame, templates: Sequence[Template] = NAMES + NOTICES
    ) -> LicenceIndex:
        """Build an index that weights each template word by its IDF over all of `docs`."""
        if not templates or not all(_tokenize(template.text) for template in templates):
            raise ValueError("Give at least one template, and none without words.")
        vocabulary = sorted(
            {word for template in templates for word in _tokenize(template.text)}
        )
        matched_words = array_distinct(
            F.filter(
                tokenize("text", LICENCE_WORD_PATTERN),
                lambda word: word.isin(vocabulary),
            )
        )
        # Append an empty token to every document to get the total document count in the same pass.
        occurrences_df = docs.select(
            explode(array_append(matched_words, "")).alias("word")
        )
        doc_freqs = dict(occurrences_df.groupBy("word").count().collect())
        idf = {
            word: math.log1p((doc_freqs.get("", 0) + 1) / (doc_freqs.get(word, 0) + 1))
            for word in vocabulary
        }
        return cls(tuple(templates), idf)

    def matches(self, tokens: Column, min_score: float = 0.75) -> Column:
        """Return an array of matches in `tokens`, each with a `template` index, `label`, `start` offset and `score`."""
        templates = json_literal(
            [self._describe(template) for template in self.templates], _TEMPLATES_TYPE
        )

        def verify(candidate: Column) -> Column:
            return let(
                templates[candidate["template"]],
                lambda template: _verify_candidate(tokens, candidate, template),
            )

        return F.filter(
            transform(self._candidates(tokens), verify),
            lambda match: match["score"] >= min_score,
        )

    def _candidates(self, tokens: Column) -> Column:
        postings = self._postings()
        index = json_literal(postings, _POSTINGS_TYPE)

        def get_votes(position: Column) -> Column:
            def build_vote(posting: Column) -> Column:
                return struct(
                    posting["template"].alias("template"),
                    (position - posting["offset"]).alias("start"),
                )

            return transform(index[tokens[position]], build_vote)

        def find_repeated_votes(sorted_votes: Column) -> Column:
            return array_distinct(
                F.filter(sorted_votes, lambda vote, i: vote == get(sorted_votes, i + 1))
            )

        positions = array_compact(
            transform(
                tokens, lambda word, position: when(word.isin(list(postings)), position)
            )
        )
        return let(
            sort_array(flatten(transform(positions, get_votes))), find_repeated_votes
        )

    def _postings(self) -> dict[str, list[dict]]:
        postings = defaultdict(list)
        for template_id, template in enumerate(self.templates):
            tokens = _tokenize(template.text)
            words_by_idf = sorted(set(tokens), key=lambda word: (-self.idf[word], word))
            n_index_words = min(
                max(len(words_by_idf) // 2, FEWEST_INDEX_WORDS), MOST_INDEX_WORDS
            )
            for offset, word in enumerate(tokens):
                if word in words_by_idf[:n_index_words]:
                    # Duplicate the posting for a single-word template so it reaches the two-vote threshold.
                    postings[word] += [{"template": template_id, "offset": offset}] * (
                        1 if len(tokens) > 1 else 2
                    )
        return postings

    def _describe(self, template: Template) -> dict:
        tokens = _tokenize(template.text)
        total_idf = sum(self.idf[word] for word in sorted(set(tokens)))
        return {
            "label": template.label,
            "length": len(tokens),
            "slack": len(tokens) // WORDS_PER_ALLOWED_EDIT,
            "key_phrases": [
                f" {' '.join(_tokenize(phrase))} "
                for phrase in re.findall("{(.*?)}", template.text)
            ],
            "shares": [
                {"word": word, "share": self.idf[word] / total_idf}
                for word in sorted(set(tokens))
            ],
        }


def scan_licences(
    docs: DataFrame, index: LicenceIndex, min_score: float = 0.75
) -> DataFrame:
    """Return `doc_id`, `n_words`, licence `matches`, their sorted `labels` and the best `score` for each row of `docs`.

    Null or blank texts have no words, and texts without matches score 0. Texts are scanned in full regardless of
    length, and all templates matching at the same position are reported. Results depend only on `text`, so null ids,
    duplicate rows and extra columns do not affect them. Empty input gives empty output.
    """

    def scan(tokens: Column) -> Column:
        return struct(
            size(tokens).cast("long").alias("n_words"),
            index.matches(tokens, min_score).alias("matches"),
        )

    scanned_df = docs.select(
        "doc_id", inline(transform(array(tokenize("text", LICENCE_WORD_PATTERN)), scan))
    )
    score = coalesce(array_max("matches.score"), lit(0.0))
    return scanned_df.withColumns(
        {"labels": distinct_labels(col("matches")), "score": score}
    )


def distinct_labels(matches: Column) -> Column:
    return sort_array(array_distinct(matches["label"]))


def _verify_candidate(tokens: Column, candidate: Column, template: Column) -> Column:
    """Add `label` and `score` to the candidate. The score is null if the passage is missing any key phrase."""

    def score_passage(passage: Column) -> Column:
        def add_weight(acc: Column, entry: Column) -> Column:
            return acc + when(
                array_contains(passage, entry["word"]), entry["share"]
            ).otherwise(0.0)

        passage_text = concat(lit(" "), array_join(passage, " "), lit(" "))
        weight = F.round(aggregate(template["shares"], lit(0.0), add_weight), 6)
        return when(
            forall(
                template["key_phrases"], lambda phrase: contains(passage_text, phrase)
            ),
            weight,
        )

    start = greatest(candidate["start"] - template["slack"], lit(0))
    passage = F.slice(
        tokens,
        start + 1,
        candidate["start"] + template["length"] + template["slack"] - start,
    )
    return candidate.withField("label", template["label"]).withField(
        "score", let(passage, score_passage)
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(LICENCE_WORD_PATTERN, text.encode().lower().decode())
