"""Synthetic documents and single-machine reference implementations of the operators."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import data_folder, make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc content start end group block tile label root node weight size copies copy mass key of row rest place draw "
    "score margin guess matches labels repeats fingerprint kept n_words payload sha1 original page slot kind json a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Ünï ÇÖDÉ\u00a0glued \u212aelvin 🙂",
    "nul\x00 inside\x00\x00",
]


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    """Generate a text of `num_words` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def make_documents_df(rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from `(doc_id, text[, lang[, source]])` rows and add conflicting columns."""
    padded_rows = [
        (*row, *["en", "web"][len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return with_conflicting_columns(
        make_df(padded_rows, DOCUMENT_SCHEMA).repartition(3)
    )


def read_sample_table(
    name: str, *columns: str, folder: str | None = None
) -> list[tuple]:
    table = pq.read_table(
        f"{folder or data_folder('sf0.001')}/{name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def reference_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(
        pattern, re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )


def reference_shingles(text: str | None) -> set[tuple]:
    words = reference_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def reference_near_duplicates(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [(doc_id, reference_shingles(text)) for doc_id, text, *_ in rows]
    clusters = {doc_id: {doc_id} for doc_id, _ in shingle_sets if doc_id is not None}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        [pair for pair in shingle_sets if pair[0] is not None and pair[1]], 2
    ):
        overlap = len(left_shingles & right_shingles)
        if 4 * overlap >= 3 * (len(left_shingles) + len(right_shingles) - overlap):
            merged = clusters[left_id] | clusters[right_id]
            clusters |= dict.fromkeys(merged, merged)
    canonical_ids = {doc_id: min(cluster) for doc_id, cluster in clusters.items()}
    return [
        (
            doc_id,
            len(shingles),
            canonical_ids.get(doc_id),
            canonical_ids.get(doc_id) == doc_id,
        )
        for doc_id, shingles in shingle_sets
    ]


def reference_containment(
    rows: list[tuple], items: list[tuple], threshold_percent: int = 75
) -> list[tuple]:
    item_shingles = [
        (item_id, shingles)
        for item_id, text in set(items)
        if (shingles := reference_shingles(text))
    ]
    doc_shingles = ((doc_id, reference_shingles(text)) for doc_id, text, *_ in rows)
    pairs = (
        (doc_id, item_id, len(item), len(item & doc))
        for doc_id, doc in doc_shingles
        for item_id, item in item_shingles
    )
    return [
        (*pair, pair[3] / pair[2])
        for pair in pairs
        if 100 * pair[3] >= threshold_percent * pair[2]
    ]


def reference_repeated_spans(
    texts: list[str | None], min_length: int
) -> list[list[tuple[int, int]]]:
    encoded_texts = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        data[start : start + min_length]
        for data in encoded_texts
        for start in range(len(data) - min_length + 1)
    )
    spans_per_text = [[] for _ in encoded_texts]
    for data, spans in zip(encoded_texts, spans_per_text):
        for start in range(len(data) - min_length + 1):
            if substring_counts[data[start : start + min_length]] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + min_length,
                    )
                )
    return spans_per_text


def segments_outside_spans(
    text: str | None, spans: list[tuple[int, int]]
) -> list[bytes]:
    data = (text or "").encode()
    boundaries = [0, *(offset for span in spans for offset in span), None]
    return [data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]


def reference_backoff_scores(
    texts: list[str | None], order: int
) -> list[tuple[int, int, float]]:
    """Return the word count, back-off steps and score of each text, using leave-one-out n-gram counts."""

    def count_ngrams(words: tuple) -> Counter:
        return Counter(
            words[end - n : end]
            for end in range(1, len(words) + 1)
            for n in range(min(order, end) + 1)
        )

    corpus = [tuple(reference_words(text)) for text in texts]
    results = []
    corpus_counts = defaultdict(int)
    for words in corpus:
        for ngram, count in count_ngrams(words).items():
            corpus_counts[ngram] += count
    for words in corpus:
        doc_counts = count_ngrams(words)
        backoff_steps = 0
        score = 0.0
        for end in range(1, len(words) + 1):
            ngram = words[max(end - order, 0) : end]
            while ngram and corpus_counts[ngram] == doc_counts[ngram]:
                ngram = ngram[1:]
                backoff_steps = backoff_steps + 1
            count = corpus_counts[ngram] - doc_counts[ngram] if ngram else 1
            score += math.log10(
                count / max(corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]], 1)
            )
        results.append(
            (len(words), backoff_steps, score + backoff_steps * math.log10(0.4))
        )
    return results
