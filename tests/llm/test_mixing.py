import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from parcelback.llm.jobs import source_mix
from parcelback.llm.mixing import mix_corpus, plan_mix
from parcelback.sources.readers import create_small_df
from tests.llm.support import (
    collect_by_id,
    write_corpus,
    read_table_rows,
    with_edge_case_texts,
    split_words,
)


def reference_capped_targets(sizes: dict) -> dict:
    """Compute weighted targets, iteratively capping each at 3x its source size and redistributing the excess."""
    weights = {
        source: i % 3 + 1
        for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))
    }
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            w for s, w in weights.items() if s not in capped
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s, w in weights.items()
            if s not in capped and scale * w > 3 * sizes[s]
        }
        if not newly_capped:
            return {
                source: scale * weight for source, weight in weights.items()
            } | capped
        capped |= newly_capped


def make_sized_docs(spark, sizes: dict):
    pairs = [
        (source, size) for source, doc_sizes in sizes.items() for size in doc_sizes
    ]
    rows = [
        {"doc_id": doc_id, "source": source, "n": size}
        for doc_id, (source, size) in enumerate(pairs)
    ]
    return create_small_df(spark, rows, "doc_id long, source string, n long")


def make_weights_df(spark, **weights):
    return create_small_df(
        spark,
        [{"source": s, "weight": w} for s, w in weights.items()],
        "source string, weight double",
    )


def test_targets_and_sampled_word_counts_match_reference(spark, small_dir, tmp_path):
    small_source_rows = [
        {"doc_id": 10**6 + n, "text": "a b c" * bool(n), "source": s}
        for n, s in enumerate(["", *"Zé😀"])
    ]
    rows = with_edge_case_texts(read_table_rows(small_dir)) + small_source_rows
    mixed = collect_by_id(source_mix(spark, write_corpus(tmp_path, rows)))
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = defaultdict(int)
    for row in rows:
        size = len(split_words(row["text"]))
        source = row.get("source")
        sizes[source] += size
        sampled_sizes[source] += mixed[row["doc_id"]].taken
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
        assert mixed[row["doc_id"]].size == size and mixed[row["doc_id"]].taken in (
            0,
            size,
            2 * size,
            3 * size,
        )
    targets = reference_capped_targets(sizes)
    for row in rows:
        actual = mixed[row["doc_id"]]
        source = row.get("source")
        assert (actual.source_size, actual.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2


def test_rates_meet_source_and_length_constraints_with_shared_exponential_tilt(spark):
    rng = random.Random(0)
    source_specs = [("a", 2, 900), ("b", 4, 500)]
    sizes = {
        name: [2 ** rng.randint(min_exp, min_exp + 6) for _ in range(n)]
        for name, min_exp, n in source_specs
    }
    plan = plan_mix(
        make_sized_docs(spark, sizes), make_weights_df(spark, a=2, b=1), F.col("n")
    ).collect()
    total = sum(row.size for row in plan)
    assert sum(
        row.rate * row.size for row in plan if row.source == "a"
    ) == pytest.approx(2 / 3 * total)
    assert sum(row.rate * row.size for row in plan) == pytest.approx(total)
    assert sum(
        (row.rate - 1) * row.size * math.log2(row.size) for row in plan
    ) == pytest.approx(0, abs=1e-5 * total)
    rates = {(row.source, row.size): row.rate for row in plan}
    assert (
        rates["a", 8] / rates["a", 4]
        == pytest.approx(rates["b", 512] / rates["b", 256])
        and rates["a", 8] > rates["a", 4]
    )
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3 for row in plan
    )


def test_source_targets_are_met_when_length_constraint_is_infeasible(spark):
    sizes = {"a": [2, 3] * 300, "b": [900, 1000], "c": [7] * 40}
    plan = plan_mix(
        make_sized_docs(spark, sizes), make_weights_df(spark, a=9, b=1, c=2), F.col("n")
    ).collect()
    for source in sizes:
        source_rows = [row for row in plan if row.source == source]
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target
        )


def test_resampling_depends_on_seed_but_not_partitioning(spark):
    docs = make_sized_docs(
        spark,
        {"a": [10] * 100, "b": [10] * 300, "unlisted": [10] * 100, None: [None, -5, 0]},
    )
    weights_df = make_weights_df(spark, a=1, b=1)
    baseline = sorted(mix_corpus(docs, weights_df, F.col("n")).collect())
    assert Counter(row.source for row in baseline) == {"a": 250, "b": 250}
    assert (
        sorted(mix_corpus(docs.repartition(5), weights_df, F.col("n")).collect())
        == baseline
    )
    assert (
        sorted(mix_corpus(docs, weights_df, F.col("n"), seed=1).collect()) != baseline
    )


@pytest.mark.parametrize("shared_id", ["7L", "bigint(null)"])
def test_large_duplicate_group_is_split_to_meet_target(spark, shared_id):
    docs = make_sized_docs(spark, {"a": [10] * 200, "b": [10] * 400}).selectExpr(
        f"{shared_id} AS doc_id", "source", "n", "map('variant', doc_id % 5) AS place"
    )

    def mix_and_collect(df):
        sampled_rows = mix_corpus(
            df, make_weights_df(spark, a=1, b=1), F.col("n")
        ).collect()
        return sorted((row.source, row.place["variant"]) for row in sampled_rows)

    baseline = mix_and_collect(docs)
    assert Counter(source for source, _ in baseline) == {"a": 300, "b": 300}
    assert mix_and_collect(docs.repartition(5)) == baseline
