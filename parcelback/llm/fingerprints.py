"""Similarity digests from statistically improbable features, based on Roussev (2010).

Each 64-byte sliding window gets an entropy score, and scores are ranked by their rarity in the corpus. Each run of
64 consecutive windows votes for its rarest window, and windows with enough votes become the document's features.
Selection depends only on nearby bytes, so a passage yields the same features at any offset. Features are inserted into
a sequence of small Bloom filters, and two digests are compared by their bit overlap beyond what is expected by chance.
"""

import math
from base64 import b64decode, b64encode
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from parcelback.llm.batches import map_column, map_slices
from parcelback.llm.columns import null_to_empty

WINDOW_BYTES = 64
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160

_MIN_VOTES = 16
_BITS_PER_FEATURE = 5
_MAX_SCORE = 1000
_INVALID_WINDOW_SCORE = _MAX_SCORE + 1
# Low-entropy windows (mostly one repeated byte) are rare in prose but uninformative, so they rank last.
_MAX_WEAK_SCORE = 100
_SIGNIFICANT_DEVIATIONS = 5
_STEP = 1 << 16
_POSITION_BITS = 22
# Increase in sum(count * log2(count)) per additional occurrence of a byte, in fixed point so that sums are exact.
_FIXED_POINT_SCALE = 1 << 12
_ENTROPY_DELTAS = np.diff(
    [
        round(_FIXED_POINT_SCALE * n * math.log2(max(n, 1)))
        for n in range(WINDOW_BYTES + 1)
    ]
).astype(np.int32)


def entropy_scores(data: np.ndarray) -> np.ndarray:
    """Return the entropy of each sliding window, scaled from 0 (one repeated byte) to 1000 (all bytes distinct)."""
    matches_ahead = np.zeros(len(data), np.uint8)
    matches_behind = np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW_BYTES):
        is_match = (data[lag:] == data[:-lag]).view(np.uint8)
        matches_ahead[:-lag] += is_match
        matches_behind[lag:] += is_match
    deltas = _ENTROPY_DELTAS.take(matches_behind)
    deltas[WINDOW_BYTES:] -= _ENTROPY_DELTAS.take(matches_ahead[:-WINDOW_BYTES])
    return _MAX_SCORE - np.cumsum(deltas, dtype=np.int32)[
        WINDOW_BYTES - 1 :
    ] * _MAX_SCORE // int(_ENTROPY_DELTAS.sum())


def _score_windows(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the concatenated texts, their start offsets and the entropy score of the window at each offset.

    Windows that are not fully inside a text get `_INVALID_WINDOW_SCORE`.
    """
    data = b"\0".join([bytes(2 * WINDOW_BYTES), *texts, bytes(3 * WINDOW_BYTES)])
    text_offsets = (
        2 * WINDOW_BYTES + 1 + np.cumsum([0, *(len(text) + 1 for text in texts)])
    )
    byte_array = np.frombuffer(data, np.uint8)
    scores = np.full(len(data), _INVALID_WINDOW_SCORE, np.uint16)
    for start in range(text_offsets[0], text_offsets[-1], _STEP):
        end = min(start + _STEP, text_offsets[-1])
        scores[start:end] = entropy_scores(byte_array[start : end + WINDOW_BYTES - 1])
    scores[text_offsets[:, None] - np.arange(1, WINDOW_BYTES + 1)] = (
        _INVALID_WINDOW_SCORE
    )
    return data, text_offsets, scores


def _select_feature_positions(ranks: np.ndarray) -> np.ndarray:
    """Return the positions whose rank is the leftmost minimum in at least `_MIN_VOTES` runs of windows."""
    positions = []
    for start in range(WINDOW_BYTES, len(ranks) - WINDOW_BYTES, _STEP):
        chunk = ranks[start - WINDOW_BYTES : start + _STEP + WINDOW_BYTES].astype(
            np.uint32
        )
        minima = chunk << _POSITION_BITS | np.arange(len(chunk), dtype=np.uint32)
        for level in range(WINDOW_BYTES.bit_length() - 1):
            minima = np.minimum(minima[: -(1 << level)], minima[1 << level :])
        run_starts = np.flatnonzero(np.concatenate([[True], minima[1:] != minima[:-1]]))
        selected = minima[
            run_starts[np.diff(run_starts, append=len(minima)) >= _MIN_VOTES]
        ]
        offsets = (
            selected[selected >> _POSITION_BITS < _INVALID_WINDOW_SCORE]
            % (1 << _POSITION_BITS)
        ).astype(np.int64) - WINDOW_BYTES
        positions.append(start + offsets[(offsets >= 0) & (offsets < _STEP)])
    return np.concatenate(positions)


def select_features(
    texts: Sequence[bytes], rarity_ranks: Sequence[int]
) -> list[list[bytes]]:
    """Return each text's features in order. A text shorter than one window is used whole as a single feature."""
    data, text_offsets, scores = _score_windows(texts)
    positions = _select_feature_positions(
        np.array([*rarity_ranks, _INVALID_WINDOW_SCORE], np.uint16)[scores]
    )
    positions_by_text = np.split(
        positions, np.searchsorted(positions, text_offsets[1:-1])
    )
    return [
        [data[start : start + WINDOW_BYTES] for start in starts.tolist()] or [text]
        for text, starts in zip(texts, positions_by_text)
    ]


def _encode_bloom_filters(features: Sequence[bytes]) -> str:
    hashes = np.fromiter(
        map(xxh3_64_intdigest, dict.fromkeys(features)), np.uint64
    ).view(np.int64)
    bit_indices = (hashes[:, None] >> 11 * np.arange(_BITS_PER_FEATURE)) % FILTER_BITS
    filters = np.zeros((-(-len(hashes) // FEATURES_PER_FILTER), FILTER_BITS), bool)
    filters[np.arange(len(hashes))[:, None] // FEATURES_PER_FILTER, bit_indices] = True
    return b64encode(np.packbits(filters)).decode()


def digests(texts: Sequence[bytes], rarity_ranks: Sequence[int]) -> list[str]:
    """Return each text's digest as Base64-encoded Bloom filters, one 256-byte filter per roughly 9 kB of text."""
    return [
        _encode_bloom_filters(features)
        for features in select_features(texts, rarity_ranks)
    ]


def _decode_bloom_filters(digest: str) -> list[tuple[int, int]]:
    raw = b64decode(digest)
    filter_bytes = FILTER_BITS // 8
    filters = (
        int.from_bytes(raw[offset : offset + filter_bytes])
        for offset in range(0, len(raw), filter_bytes)
    )
    return [(bits, bits.bit_count()) for bits in filters]


def digest_similarity(left: str, right: str) -> float:
    """Estimate the fraction of both digests' set bits due to shared features: 1 for identical texts, 0 if unrelated."""
    if left == right:
        return 1.0
    filter_lists = _decode_bloom_filters(left), _decode_bloom_filters(right)
    shared_bits = [[0.0] * len(filters) for filters in filter_lists]
    for i, (bits_a, count_a) in enumerate(filter_lists[0]):
        for j, (bits_b, count_b) in enumerate(filter_lists[1]):
            observed = (bits_a & bits_b).bit_count()
            expected = count_a * count_b / FILTER_BITS
            stddev = math.sqrt(
                expected * (1 - count_a / FILTER_BITS) * (1 - count_b / FILTER_BITS)
            )
            if observed >= max(
                _BITS_PER_FEATURE, expected + _SIGNIFICANT_DEVIATIONS * stddev
            ):
                # Solve observed = overlap + (count_a - overlap) * (count_b - overlap) / (FILTER_BITS - overlap).
                overlap = (
                    (observed - expected)
                    * FILTER_BITS
                    / (FILTER_BITS - count_a - count_b + observed)
                )
                shared_bits[0][i] += overlap
                shared_bits[1][j] += overlap
    bit_counts = [count for filters in filter_lists for _, count in filters]
    return sum(map(min, shared_bits[0] + shared_bits[1], bit_counts)) / sum(bit_counts)


def fit_rarity_ranks(docs: DataFrame, *, text: str = "text") -> tuple[int, ...]:
    """Rank each entropy score by its frequency across all windows in the corpus, rarest first.

    Digests are comparable only if they were built with the same ranks, so store the ranks alongside them.
    """

    def count_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_INVALID_WINDOW_SCORE + 1, np.int64)
        for batch in batches:
            counts += np.bincount(
                _score_windows(batch[0].to_pylist())[2], minlength=len(counts)
            )
        yield pa.record_batch(
            {
                "score": np.arange(_INVALID_WINDOW_SCORE),
                "n": counts[:_INVALID_WINDOW_SCORE],
            }
        )

    partial_counts = map_slices(
        docs.select(null_to_empty(text).cast("binary").alias("text")),
        count_scores,
        "score long, n long",
    )
    counts = dict(partial_counts.groupBy("score").sum("n").collect())
    scores_by_rarity = sorted(
        range(_INVALID_WINDOW_SCORE),
        key=lambda score: (score <= _MAX_WEAK_SCORE, counts.get(score, 0)),
    )
    return tuple(np.argsort(scores_by_rarity).tolist())


def fingerprint(
    docs: DataFrame,
    rarity_ranks: Sequence[int],
    *,
    text: str = "text",
    output: str = "fingerprint",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the digest of each full text as `output`. Nulls are treated as empty, and equal texts get equal digests."""
    return map_column(
        docs,
        null_to_empty(text).cast("binary"),
        lambda batch: [digests(batch.to_pylist(), rarity_ranks)],
        f"{output} string",
        keep,
    )


def similarity_column(left: Column | str, right: Column | str) -> Column:
    """Return the `digest_similarity` (0 to 1) of two digest columns, or null if either is null."""

    @F.arrow_udf("double")
    def compare(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        pairs = zip(left_digests.to_pylist(), right_digests.to_pylist())
        return pa.array(
            [None if None in pair else digest_similarity(*pair) for pair in pairs],
            pa.float64(),
        )

    return compare(left, right)
