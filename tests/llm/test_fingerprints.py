import math
from base64 import b64decode
from collections import Counter

import numpy as np
import pytest

from parcelback.llm import fingerprints
from parcelback.llm.fingerprints import (
    digest_similarity,
    digests,
    entropy_scores,
    fingerprint,
    fit_rarity_ranks,
    similarity_column,
    select_features,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose

CORPUS = [generate_prose(seed, 400) for seed in range(40)]


@pytest.fixture(scope="module")
def rarity(spark):
    return fit_rarity_ranks(documents(spark, CORPUS))


def get_entropy_scores(text: bytes) -> list[int]:
    return entropy_scores(np.frombuffer(text, np.uint8)).tolist()


def test_sliding_window_entropy_matches_shannon_formula():
    text = generate_prose(0, 80).encode() + b"a" * 90 + bytes(range(200))
    window_counts = (Counter(text[i : i + 64]).values() for i in range(len(text) - 63))
    expected = [
        sum(n / 64 * math.log2(64 / n) for n in counts) / 6 * 1000
        for counts in window_counts
    ]
    assert get_entropy_scores(text) == pytest.approx(expected, abs=1.01)


def test_rarity_ranks_are_ordered_by_corpus_frequency(rarity):
    counts = Counter(
        score for text in CORPUS for score in get_entropy_scores(text.encode())
    )
    counts_by_rank = [
        counts[score] for score in sorted(range(101, 1001), key=rarity.__getitem__)
    ]
    assert counts_by_rank == sorted(counts_by_rank)


@pytest.mark.parametrize("step", [100, 1 << 16])
def test_selected_features_match_brute_force_voting(rarity, monkeypatch, step):
    monkeypatch.setattr(fingerprints, "_STEP", step)
    texts = [
        generate_prose(seed, 300).encode()[:size]
        for seed, size in enumerate([0, 63, 64, 65, 1500, 10, 700])
    ]
    for text, features in zip(texts, select_features(texts, rarity), strict=True):
        ranks = (
            [rarity[score] for score in get_entropy_scores(text)]
            if len(text) >= 64
            else []
        )
        windows = (
            range(max(start, 0), min(start + 64, len(ranks)))
            for start in range(-63, len(ranks))
        )
        votes = Counter(
            min(window, key=ranks.__getitem__) for window in windows if window
        )
        assert features == (
            [text[i : i + 64] for i in sorted(votes) if votes[i] >= 16] or [text]
        )


@pytest.mark.parametrize("n_words", [300, 30_000])
def test_similarity_reflects_overlap_regardless_of_position(rarity, n_words):
    text = generate_prose(100, n_words).encode()
    other = generate_prose(101, n_words).encode()
    half = len(text) // 2
    variants = [text, text[half:] + text[:half], other[:half] + text[:half], other]
    original, reordered, half_shared, unrelated = digests(variants, rarity)
    assert (
        digest_similarity(original, reordered) > 0.8
        and digest_similarity(original, unrelated) < 0.01
    )
    assert digest_similarity(original, half_shared) == pytest.approx(0.5, abs=0.12)
    assert digest_similarity(original, half_shared) == pytest.approx(
        digest_similarity(half_shared, original)
    )
    assert len(b64decode(original)) <= 256 + 0.04 * len(text)


def test_digests_are_independent_of_batching(spark, rarity):
    df = fingerprint(
        documents(spark, EDGE_CASE_TEXTS * 2 + CORPUS[:3]), rarity
    ).selectExpr("*", "string(null) AS missing")
    df = df.select(
        "text",
        "fingerprint",
        *(
            similarity_column("fingerprint", other)
            for other in ("fingerprint", "missing")
        ),
    )
    for text, digest, self_similarity, null_similarity in df.collect():
        assert ([digest], self_similarity, null_similarity) == (
            digests([(text or "").encode()], rarity),
            1.0,
            None,
        )
