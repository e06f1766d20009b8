"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters are bit-sliced: each slot holds one bit per
language, so a bitwise AND of an n-gram's slots tests membership in all languages at once. Counting hits over a text
gives each language's n-gram match rate. Fuller filters produce more false positives, so each match rate is corrected
for its filter's false positive rate. The language with the highest corrected rate is the prediction.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelback.llm.batches import broadcast_model, map_column, map_slices, mix_hash64
from parcelback.llm.columns import column, null_to_empty, with_row_struct
from parcelback.operators.joins import join_with_auto_broadcast
from parcelback.sources.workspace import scratch_tables

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_SLOT_BITS, _SLOTS_PER_NGRAM = 21, 3
_SLOT_MASK = (1 << _SLOT_BITS) - 1
_STEP = 1 << 15
_MAX_BUFFERED_COUNTS = 200_000
_BLANK, _BOUNDARY = ord(" "), 0
# Unicode has no letters beyond its first four planes.
_CODE_POINTS = 0x40000
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def _build_case_folding_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space."""
    characters = map(chr, range(_CODE_POINTS))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else _BLANK
            for c in characters
        ],
        "u4",
    )


def _hash_ngrams(
    texts: Sequence[str], folding_table: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (n-gram hashes, text indices) array pairs, each in ascending order of text index.

    Texts are case-folded and padded with spaces, and consecutive spaces are collapsed. No n-gram spans two texts.
    """
    code_points = np.frombuffer(
        "".join(f" {text}  " for text in texts).encode("utf-32-le"), "u4"
    )
    lengths = np.array([len(text) + 3 for text in texts])
    codes = folding_table.take(code_points, mode="clip")
    text_indices = np.repeat(np.arange(len(texts), dtype="i4"), lengths)
    codes[np.cumsum(lengths) - 1] = _BOUNDARY
    keep_mask = np.concatenate([[True], (codes[1:] != _BLANK) | (codes[:-1] != _BLANK)])
    codes = np.append(codes[keep_mask], np.zeros(_MAX_NGRAM_LENGTH, "u4"))
    text_indices = text_indices[keep_mask]
    for start in range(0, len(text_indices), _STEP):
        chunk_text_indices = text_indices[start : start + _STEP]
        hashes = np.zeros(len(chunk_text_indices), "u8")
        within_text = np.ones(len(chunk_text_indices), bool)
        for offset in range(_MAX_NGRAM_LENGTH):
            last_codes = codes[
                start + offset : start + offset + len(chunk_text_indices)
            ]
            hashes = mix_hash64(hashes + last_codes)
            within_text = within_text & (last_codes != _BOUNDARY)
            is_valid = within_text if offset else within_text & (last_codes != _BLANK)
            yield hashes[is_valid], chunk_text_indices[is_valid]


@dataclass(frozen=True, eq=False)
class LanguageFilters:
    """Bloom filters for `languages`. Bit b of `slices[p, slot]` belongs to language 8p + b. 2 MB per 8 languages."""

    languages: tuple[str, ...]
    slices: np.ndarray
    false_positive_rates: np.ndarray
    folding: np.ndarray

    def shares(self, texts: Sequence[str]) -> np.ndarray:
        """Estimate the n-gram match rate for each text and language, corrected for false positives."""
        hits = np.zeros((len(texts), 8 * len(self.slices)))
        totals = np.zeros(len(texts))
        for hashes, text_indices in _hash_ngrams(texts, self.folding):
            if not len(text_indices):
                continue
            span = slice(text_indices[0], text_indices[-1] + 1)
            slots = [
                (hashes >> (_SLOT_BITS * k) & _SLOT_MASK).view("i8")
                for k in range(_SLOTS_PER_NGRAM)
            ]
            for plane, bits in enumerate(self.slices):
                masks = np.bitwise_and.reduce([bits.take(slot) for slot in slots])
                mask_counts = np.bincount(
                    (text_indices - span.start) * 256 + masks,
                    minlength=256 * (span.stop - span.start),
                )
                hits[span, 8 * plane : 8 * plane + 8] += (
                    mask_counts.reshape(-1, 256) @ _BYTE_TO_BITS
                )
            totals[span] += mask_counts.reshape(-1, 256).sum(axis=1)
        observed_rates = hits[:, : len(self.languages)] / np.maximum(totals, 1)[:, None]
        return np.clip(
            (observed_rates - self.false_positive_rates)
            / np.maximum(1 - self.false_positive_rates, 1e-9),
            0,
            1,
        )

    def predict(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
        """Return the top-scoring language and its match rate for each text."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        match_rates = self.shares(texts)
        has_letters = [any(map(str.isalpha, text)) for text in texts]
        predictions = [
            self.languages[index] if is_valid else UNDETERMINED
            for index, is_valid in zip(match_rates.argmax(axis=1), has_letters)
        ]
        return predictions, match_rates.max(axis=1) * has_letters


def _ngram_counts(sample: DataFrame, folding_table: np.ndarray) -> DataFrame:
    """Count each `ngram` per `language` in (language, text) rows, pre-aggregating before the shuffle."""

    def merge_counts(counts: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(counts)
            .group_by(["language", "ngram"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return totals.rename_columns({"n_sum": "n"})

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = []
        for batch in batches:
            for hashes, text_indices in _hash_ngrams(
                batch["text"].to_pylist(), folding_table
            ):
                columns = {
                    "language": batch["language"].take(text_indices),
                    "ngram": hashes.view("i8"),
                }
                counts.append(
                    merge_counts(
                        [pa.table(columns | {"n": np.ones(len(hashes), "i8")})]
                    )
                )
            counts = [merge_counts(counts)]
            if counts[0].num_rows > _MAX_BUFFERED_COUNTS:
                yield from counts.pop().to_batches()
        for remaining in counts:
            yield from remaining.to_batches()

    partial_counts = map_slices(
        sample.select("text", "language"),
        count_ngrams,
        "language int, ngram long, n long",
    )
    return partial_counts.groupBy("language", "ngram").agg(F.sum("n").alias("n"))


def fit_language_filters(
    labelled_docs: DataFrame,
    *,
    max_docs_per_language: int = 3000,
    min_frequency: float = 1e-6,
    min_affinity: float = 0.3,
    text: str = "text",
    lang: str = "lang",
) -> LanguageFilters:
    """Fit Bloom filters on the rows that have a language label and a text with at least one letter.

    Languages with more than `max_docs_per_language` rows are downsampled to about that many by text hash, and texts
    are deduplicated. An n-gram is added to a language's filter if its relative frequency is at least `min_frequency`,
    which bounds the filter's load, and at least `min_affinity` times its highest frequency in any language. This
    excludes n-grams from foreign-language quotations and mislabelled rows.
    """
    docs = labelled_docs.select(
        column(lang).cast("string").alias("lang"), column(text).alias("text")
    )
    docs = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    doc_counts = dict(sorted(docs.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the column {lang} holds more than {MAX_LANGUAGES} languages")
    folding_table = _build_case_folding_table()
    bits = np.zeros((-(-len(doc_counts) // 8), 1 << _SLOT_BITS), "u1")
    if not doc_counts:
        return LanguageFilters((), bits, np.zeros(0), folding_table)

    language_index = (
        F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1
    ).cast("int")
    is_sampled = (
        F.pmod(
            F.xxhash64("text"), F.get(F.lit(list(doc_counts.values())), language_index)
        )
        < max_docs_per_language
    )
    with scratch_tables(labelled_docs.sparkSession) as materialize:
        counts = materialize(
            _ngram_counts(
                docs.filter(is_sampled)
                .distinct()
                .withColumn("language", language_index),
                folding_table,
            )
        )
        totals = materialize(counts.groupBy("language").agg(F.sum("n").alias("total")))
        frequency = F.col("n") / F.col("total")
        threshold = F.greatest(
            F.lit(min_frequency),
            min_affinity * F.max(frequency).over(Window.partitionBy("ngram")),
        )
        typical_ngrams = (
            join_with_auto_broadcast(counts, totals, ["language"])
            .withColumn("typical", frequency >= threshold)
            .filter("typical")
        )
        slot_exprs = [
            f"shiftrightunsigned(ngram, {_SLOT_BITS * k}) & {_SLOT_MASK}"
            for k in range(_SLOTS_PER_NGRAM)
        ]
        slot_masks = (
            typical_ngrams.selectExpr(
                "language", f"explode(array({', '.join(slot_exprs)})) AS slot"
            )
            .groupBy(F.expr("language div 8 AS plane"), "slot")
            .agg(F.expr("bit_or(shiftleft(1, language % 8)) AS mask"))
            .toArrow()
        )
    bits[slot_masks["plane"].to_numpy(), slot_masks["slot"].to_numpy()] = slot_masks[
        "mask"
    ].to_numpy()
    fill_ratios = np.array(
        [
            (bits[language // 8] >> language % 8 & 1).mean()
            for language in range(len(doc_counts))
        ]
    )
    return LanguageFilters(
        tuple(doc_counts), bits, fill_ratios**_SLOTS_PER_NGRAM, folding_table
    )


def identify_language(
    docs: DataFrame,
    filters: LanguageFilters,
    *,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `lang_pred`, predicted from the full text only, and `score`, that language's n-gram match rate.

    Null texts and texts without letters get `und` with score 0, as do all texts if no languages were fitted. Ties
    go to the language that sorts first. The filters are broadcast; `MAX_LANGUAGES` limits their size to 64 MB.
    """
    broadcast_filters = broadcast_model(docs.sparkSession, filters)
    output_schema = "lang_pred string, score double"
    return map_column(
        docs,
        null_to_empty(text),
        lambda batch: broadcast_filters.value.predict(batch.to_pylist()),
        output_schema,
        keep,
    )


def filter_language(
    docs: DataFrame,
    filters: LanguageFilters,
    *,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.45,
    text: str = "text",
) -> DataFrame:
    """Return the unmodified rows whose predicted language is in `wanted` (default: any) with at least `min_score`.

    If no languages were fitted and `wanted` is None, texts cannot be scored, so only those without letters are dropped.
    """
    if not filters.languages and wanted is None:
        return docs.filter(column(text).rlike(r"\p{L}"))
    packed_docs, row_struct_col = with_row_struct(docs)
    is_allowed_language = F.col("lang_pred").isin(
        [
            language
            for language in wanted or filters.languages
            if language != UNDETERMINED
        ]
    )
    predictions = identify_language(
        packed_docs, filters, text=text, keep=[row_struct_col]
    )
    return predictions.filter(
        is_allowed_language & (F.col("score") >= min_score)
    ).select(f"{row_struct_col}.*")
