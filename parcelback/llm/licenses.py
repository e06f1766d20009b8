"""License detection with a positional inverted index of rare words, using only built-in Spark functions.

The first pass computes the document frequency of each template word. The index then maps each template's rarest
words to their offsets in the template. The second pass looks up each document's words in the index. A word at
position p with a posting at offset o implies that the template starts at p - o, and postings that agree on this
start form one candidate alignment. Only these candidates are verified. Document text is never shuffled.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelback.llm.columns import PassthroughColumns, eval_once, null_to_empty, words
from parcelback.llm.license_templates import TEMPLATES, Template

# Matches runs of digits, lowercase ASCII letters and non-ASCII characters.
LICENSE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_POSTINGS_TYPE = "map<string, array<struct<template: int, offset: int>>>"
_ENTRIES_TYPE = (
    "array<struct<label: string, drift: int, phrases: array<string>,"
    " terms: array<struct<word: string, offset: int, weight: double>>>>"
)


def _tokenize_template(text: str) -> list[str]:
    return re.findall(LICENSE_WORD, text.encode().lower().decode())


def _tokenize_column(text: str) -> Column:
    return words(
        F.translate(null_to_empty(text), _UPPER_CASE, _UPPER_CASE.lower()), LICENSE_WORD
    )


def compute_idf(
    docs: DataFrame, vocabulary: Sequence[str], text: str = "text"
) -> dict[str, float]:
    """Compute the smoothed inverse document frequency of each word in `vocabulary` across all documents."""
    doc_terms = F.array_distinct(
        F.filter(_tokenize_column(text), lambda word: word.isin(*vocabulary))
    )
    # Tokens are never empty, so the empty string is a safe sentinel for the total document count.
    counts = dict(
        docs.select(F.explode(F.array_append(doc_terms, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + counts.get("", 0)) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


class LicenseIndex:
    """Inverted index of each template's rarest words, with the metadata needed to verify an alignment.

    A notice is indexed by just enough of its rarest words that a text containing none of them cannot reach
    `min_coverage`. A name is indexed by its single rarest word. Index lookups therefore have no false negatives.
    """

    def __init__(
        self,
        templates: Sequence[Template],
        idf: Mapping[str, float],
        min_coverage: float,
        drift: int,
    ) -> None:
        self.min_coverage = min_coverage
        self.postings: dict[str, list[dict]] = defaultdict(list)
        self.entries: list[dict] = []
        for template_id, template in enumerate(templates):
            tokens = _tokenize_template(template.text)
            total_idf = sum(idf[word] for word in tokens)
            terms = [
                {"word": word, "offset": pos, "weight": idf[word] / total_idf}
                for pos, word in enumerate(tokens)
            ]
            phrases = [
                f" {' '.join(_tokenize_template(phrase))} "
                for phrase in template.key_phrases or [template.text]
            ]
            miss_budget, max_drift = (
                (1 - min_coverage, drift) if template.key_phrases else (0, 0)
            )
            self.entries.append(
                {
                    "label": template.label,
                    "drift": max_drift,
                    "phrases": phrases,
                    "terms": terms,
                }
            )
            for term in sorted(terms, key=lambda term: -term["weight"]):
                self.postings[term["word"]].append(
                    {"template": template_id, "offset": term["offset"]}
                )
                miss_budget -= term["weight"]
                if miss_budget < 0:
                    break

    def matches(self, tokens: Column) -> Column:
        """Return the verified matches in a token array, sorted by start position."""
        verified = F.transform(
            self._alignments(tokens), lambda alignment: self._verify(tokens, alignment)
        )
        return F.sort_array(
            F.filter(verified, lambda match: match["coverage"] >= self.min_coverage)
        )

    def _alignments(self, tokens: Column) -> Column:
        """Return distinct (start, template) pairs, each packed into a long so Spark deduplicates them by hashing."""
        postings = F.from_json(F.lit(json.dumps(self.postings)), _POSTINGS_TYPE)
        positions = F.array_compact(
            F.transform(
                tokens, lambda word, pos: F.when(word.isin(*self.postings), pos)
            )
        )

        def get_candidates(pos: Column) -> Column:
            return F.transform(
                postings[F.get(tokens, pos)],
                lambda posting: F.shiftleft((pos - posting["offset"]).cast("long"), 32)
                + posting["template"],
            )

        return F.array_distinct(F.flatten(F.transform(positions, get_candidates)))

    def _verify(self, tokens: Column, alignment: Column) -> Column:
        start = F.shiftright(alignment, 32).cast("int")
        template_id = alignment.bitwiseAND(0xFFFFFFFF).cast("int")
        entry = F.get(
            F.from_json(F.lit(json.dumps(self.entries)), _ENTRIES_TYPE), template_id
        )

        def slice_with_drift(pos: Column, length: Column | int) -> Column:
            slice_start = F.greatest(pos - entry["drift"], F.lit(0))
            return F.slice(
                tokens,
                slice_start + 1,
                F.greatest(pos + length + entry["drift"] - slice_start, F.lit(0)),
            )

        def add_matched_weight(acc: Column, term: Column) -> Column:
            found = F.array_contains(
                slice_with_drift(start + term["offset"], 1), term["word"]
            )
            return acc + F.when(found, term["weight"]).otherwise(0.0)

        has_phrases = eval_once(
            F.concat(
                F.lit(" "),
                F.array_join(slice_with_drift(start, F.size(entry["terms"])), " "),
                F.lit(" "),
            ),
            lambda passage: F.forall(
                entry["phrases"], lambda phrase: F.contains(passage, phrase)
            ),
        )
        coverage = F.when(
            has_phrases,
            F.round(F.aggregate(entry["terms"], F.lit(0.0), add_matched_weight), 9),
        )
        return F.struct(
            F.greatest(start, F.lit(0)).cast("long").alias("start"),
            template_id.alias("template"),
            entry["label"].alias("label"),
            coverage.alias("coverage"),
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_coverage: float = 0.8,
    drift: int = 4,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `n_words`, `matches`, `licenses` (sorted distinct labels) and `score` (highest coverage) to each row.

    Each match has a zero-based token position `start`, the `template` index, its `label`, and its `coverage`: the
    IDF-weighted fraction of template tokens found within `drift` tokens of their expected position. A notice with
    insertions or deletions can match at several nearby start positions. Matching ignores ASCII case and punctuation.
    Null or empty text has no words, no matches and a score of 0. Duplicate rows are preserved and each is scored.
    """
    template_tokens = [_tokenize_template(template.text) for template in templates]
    if not template_tokens or not all(template_tokens):
        raise ValueError("there must be templates, and each must hold a word")
    idf = compute_idf(docs, sorted(set().union(*template_tokens)), text)
    index = LicenseIndex(templates, idf, min_coverage, drift)
    passthrough = PassthroughColumns(
        docs, keep, ["n_words", "matches", "licenses", "score"]
    )
    scan_result = F.transform(
        F.array(_tokenize_column(text)),
        lambda tokens: F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            index.matches(tokens).alias("matches"),
        ),
    )
    return docs.select(*passthrough.renamed, F.inline(scan_result)).select(
        *passthrough.restored,
        "n_words",
        "matches",
        F.sort_array(F.array_distinct("matches.label")).alias("licenses"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("score"),
    )
