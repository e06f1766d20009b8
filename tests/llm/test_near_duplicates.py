import random
from itertools import combinations

import duckdb
import numpy as np
import pytest

from parcelback.llm import near_duplicates
from parcelback.llm.components import find_connected_components
from parcelback.llm.jobs import duplicate_groups
from parcelback.llm.jobs_sql import DUPLICATE_GROUPS
from parcelback.llm.minmax_hash import MinMaxHash
from parcelback.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from parcelback.operators import joins
from parcelback.sources.readers import create_small_df
from parcelback.sources.workspace import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    ascii_lower,
    write_corpus,
    documents,
    generate_prose,
    read_table_rows,
    with_edge_case_texts,
    split_words,
)
from tests.support import LARGE_INPUT_SETTINGS, assert_same_rows, settings


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(texts: dict, shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(ascii_lower(text))
        shingles[doc_id] = {
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    def is_similar(a: set, b: set) -> bool:
        return (
            bool(a)
            and 2 * len(a) > len(b)
            and 180 * len(a & b) >= 80 * (len(a) + len(b))
        )

    roots = reference_connected_components(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if is_similar(shingles[a], shingles[b])
        ],
    )
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = [f"edit{rng.random()}"] * rng.randint(0, 1)
    return " ".join(words)


def generate_near_duplicate_texts() -> list[str]:
    """Generate clusters near the similarity threshold, edit chains, prefixes, and distinct texts sharing a passage."""
    rng = random.Random(0)
    passage = generate_prose(0, 70)
    texts = [
        apply_random_edits(generate_prose(1 + n % 3, 100), rng.randint(0, 12), rng)
        for n in range(300)
    ]
    for seed in range(10, 14):
        texts.append(generate_prose(seed, 120))
        texts.extend(
            apply_random_edits(texts[-1], rng.randint(1, 5), rng) for _ in range(30)
        )
    texts += [" ".join(generate_prose(20, 200).split()[:n]) for n in range(1, 200, 7)]
    texts += [
        f"{passage} {generate_prose(100 + n, rng.randint(3, 40))}" for n in range(150)
    ]
    rng.shuffle(texts)
    return texts


def test_sample_document_groups_match_brute_force(spark, small_dir, tmp_path):
    edge_cases = [
        "a b c d e",
        "A b c d e f",
        "b c d e",
        "One",
        "one ",
        "É",
        "é",
        "",
        None,
    ]
    rows = with_edge_case_texts(read_table_rows(small_dir)) + [
        {"doc_id": 10**6 + n, "text": t} for n, t in enumerate(edge_cases)
    ]
    expected = brute_force_duplicate_groups(
        {row["doc_id"]: row["text"] for row in rows}, 2
    )
    assert_same_rows(
        duplicate_groups(spark, write_corpus(tmp_path, rows)).collect(), expected
    )
    duckdb_result = duckdb.read_parquet(f"{tmp_path}/documents.parquet").query(
        "documents", DUPLICATE_GROUPS
    )
    assert_same_rows(duckdb_result.fetchall(), expected)


def test_overlapping_clusters_match_brute_force(spark):
    texts = generate_near_duplicate_texts()
    groups = near_duplicate_groups(documents(spark, texts), MinMaxHash(shingle_words=2))
    assert_same_rows(
        groups.collect(), brute_force_duplicate_groups(dict(enumerate(texts)), 2)
    )


def test_five_word_shingles_match_brute_force_with_salted_shuffle_joins(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    texts = generate_near_duplicate_texts() + [generate_prose(1, 100)] * 300
    with settings(spark, LARGE_INPUT_SETTINGS):
        groups = near_duplicate_groups(documents(spark, texts)).collect()
    assert_same_rows(groups, brute_force_duplicate_groups(dict(enumerate(texts)), 5))


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs compared in each round."""
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def count_and_confirm(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    return pair_counts


def test_cluster_near_larger_cluster_avoids_all_pairs_comparison(spark, compared):
    original = generate_prose(1, 200)
    rng = random.Random(2)
    variant = f"{original} {generate_prose(2, 18)}"
    texts = [apply_random_edits(original, 1, rng) for _ in range(1500)] + [
        apply_random_edits(variant, 1, rng) for _ in range(700)
    ]
    texts += [
        f"{variant} {' '.join(f'own{n}x{k}' for k in range(40))}" for n in range(700)
    ]
    groups = near_duplicate_groups(documents(spark, texts), MinMaxHash(shingle_words=2))
    assert groups.filter("kept").count() == 1 and sum(compared) < 2 * len(texts)


def test_comparison_count_is_linear_for_large_groups(spark, compared):
    original = generate_prose(1, 150)
    passage = generate_prose(2, 80)
    rng = random.Random(1)
    texts = [
        apply_random_edits(original, rng.randint(0, 25), rng) for _ in range(2000)
    ] + [generate_prose(3, 50)] * 2000
    texts += [f"{passage} {generate_prose(10 + n, 30)}" for n in range(2000)]
    near_duplicate_groups(documents(spark, texts), MinMaxHash(shingle_words=2))
    assert sum(compared) < 4 * len(texts)


def test_handles_duplicate_and_null_ids(spark):
    text_a = generate_prose(1, 50)
    text_b = generate_prose(2, 50)
    pairs = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_b),
        (3, text_b),
        (None, text_a),
        (4, None),
        (5, None),
    ]
    docs = create_small_df(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in pairs],
        DOCUMENTS_SCHEMA,
    )
    assert {
        (row.doc_id, row.component_id) for row in near_duplicate_groups(docs).collect()
    } == {
        *((doc_id, 1) for doc_id in (1, 2, 3)),
        *((doc_id, doc_id) for doc_id in (None, 4, 5)),
    }
    assert_same_rows(
        drop_near_duplicates(docs).select("doc_id").collect(),
        [(1,), (None,), (4,), (5,)],
    )


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    hasher = MinMaxHash()
    rng = np.random.default_rng(0)
    unions = rng.integers(0, 2**63, (400, 50), np.uint64)
    matches = hasher.signatures(list(unions[:, :45])) == hasher.signatures(
        list(unions[:, 5:])
    )
    assert [matches[:, :120].mean(), matches[:, 120:].mean()] == pytest.approx(
        [0.8, 0.8], abs=0.01
    )
    assert matches.mean(axis=1).var() < 1.2 * 0.8 * 0.2 / 240


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = list(range(600))
    random.Random(0).shuffle(nodes)
    edges = [
        *zip(nodes[:299], nodes[1:300]),
        *((nodes[300], leaf) for leaf in nodes[300:]),
    ]
    edges_df = materialize(
        create_small_df(spark, [{"a": a, "b": b} for a, b in edges], "a long, b long")
    )
    expected = {
        node: root
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    }
    assert dict(find_connected_components(edges_df, materialize).collect()) == expected
