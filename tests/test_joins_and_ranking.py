"""Tests for the skew-handling operators, which must balance partitions without changing results."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from parcelback.operators import joins, ranking
from parcelback.operators.joins import Codebook, HotKeys, join_with_auto_broadcast
from parcelback.sources.readers import create_small_df
from parcelback.sources.workspace import materialize
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_same_rows,
    get_physical_plan,
    settings,
)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key and another third have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(20_000).selectExpr("id AS key", "-id AS value")


def max_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    hot_keys = HotKeys.measure(skewed, ["key"], ["id"])
    assert {value for value, _ in hot_keys.salts["key"]} == {7, None}
    assert_same_rows(
        hot_keys.join(skewed, lookup, ["key"], how).collect(),
        skewed.join(lookup, "key", how).collect(),
    )


def test_salted_join_spreads_hot_and_null_keys_across_partitions(skewed, lookup):
    hot_keys = HotKeys.measure(skewed, ["key"], ["id"])
    assert max_partition_share(skewed.join(lookup, "key", "left")) > 1 / 3
    assert max_partition_share(hot_keys.join(skewed, lookup, ["key"])) < 0.2


def test_summary_is_broadcast_only_within_size_threshold(skewed, lookup, monkeypatch):
    summary_df = materialize(lookup)
    assert "BroadcastHashJoin" in get_physical_plan(
        join_with_auto_broadcast(skewed, summary_df, ["key"])
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    shuffled_df = join_with_auto_broadcast(skewed, summary_df, ["key"])
    assert (
        "BroadcastHashJoin" not in get_physical_plan(shuffled_df)
        and max_partition_share(shuffled_df) < 0.2
    )


@pytest.fixture
def groups():
    rng = random.Random(3)
    values = defaultdict(list)
    for _ in range(3000):
        values[rng.choice(["hot", "hot", str(rng.randint(0, 400))])].append(
            rng.choice([5.0, 0.0, rng.uniform(-9, 1e4)])
        )
    return values


def make_grouped_values_df(spark, groups):
    rows = [
        {"name": name, "value": value}
        for name, values in groups.items()
        for value in values
    ]
    return create_small_df(spark, rows, "name string, value double")


def test_medians_are_exact_across_buckets(spark, groups):
    counts_df = ranking.cumulative_value_counts(
        make_grouped_values_df(spark, groups), ["name"], "value"
    )
    medians_df = counts_df.groupBy("name").agg(F.expr(ranking.median_sql("value")))
    assert dict(medians_df.collect()) == {
        name: statistics.median(values) for name, values in groups.items()
    }


def test_ranks_are_exact_across_buckets(spark, groups):
    distinct_df = make_grouped_values_df(spark, groups).distinct()
    assert (
        ranking.add_range_buckets(distinct_df, ["name", "value"])
        .filter("name = 'hot'")
        .select("slab")
        .distinct()
        .count()
        > 2
    )
    expected = [
        (name, value, rank)
        for name, values in groups.items()
        for rank, value in enumerate(sorted(set(values), reverse=True), start=1)
    ]
    assert_same_rows(
        ranking.with_row_number(
            distinct_df, ["name"], [F.desc("value")], "rank"
        ).collect(),
        expected,
    )


def test_quantile_buckets_stay_balanced_for_narrow_value_range(spark):
    narrow_range_df = spark.range(20_000).selectExpr("0.5 + id * 1e-12 AS score")
    bucketed_df = ranking.add_value_buckets(
        narrow_range_df,
        "score",
        ranking.compute_quantile_boundaries(narrow_range_df, "score"),
    )
    assert (
        max(row["count"] for row in bucketed_df.groupBy("slab").count().collect())
        < 2000
    )


@pytest.mark.parametrize(
    ("limit", "packed_kinds"),
    [(joins.BROADCAST_BYTES, {"bigint"}), (0, {"bigint", "string"})],
)
def test_codebook_round_trips_string_columns(spark, monkeypatch, limit, packed_kinds):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    strings_sql = "array(null, '', ' ', 'a', 'A', 'Омск')"
    df = spark.range(72).selectExpr(
        "id",
        f"{strings_sql}[id % 6] AS city",
        f"{strings_sql}[id div 6 % 6] AS carrier",
    )
    codebook = Codebook.of(df, ["city", "carrier"], materialize)
    packed_df = codebook.pack(df)
    assert {dtype for _, dtype in packed_df.dtypes} == packed_kinds
    assert_same_rows(
        codebook.unpack(packed_df.repartition(3)).select(*df.columns).collect(),
        df.collect(),
    )


def test_salted_row_number_spreads_ties_across_partitions(spark):
    df = spark.range(4000).selectExpr(
        "0 AS everything", "if(id < 3990, 'same', string(id)) AS value"
    )
    ranked_df = ranking.with_salted_row_number(df, ["everything"], ["value"], "place")
    ranks, values = zip(*sorted(ranked_df.select("place", "value").collect()))
    assert ranks == tuple(range(1, 4001)) and list(values) == sorted(values)
    assert max_partition_share(ranked_df) < 0.55
