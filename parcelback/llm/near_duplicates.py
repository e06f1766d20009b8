"""Near-duplicate detection with LSH on min-max hash signatures, verifying every edge on the full shingle sets.

Buckets are never capped or expanded into all pairs:

1. Documents with identical shingle sets are collapsed to a single representative.
2. Buckets of two are compared directly. The center of a larger bucket is the member with the largest total bucket
   size, which among many edits of a text is the one closest to the original. Each document is compared with the
   center it co-occurs with most often.
3. Some buckets still span several connected components, due to chains of edits or dissimilar texts that share a
   passage. An exact similarity join, prefix-filtered on the rarest shingles, finds the edges between these components.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from parcelback.llm.batches import map_column
from parcelback.llm.columns import column, null_to_empty, with_row_struct
from parcelback.llm.components import find_connected_components, with_root
from parcelback.llm.minmax_hash import MinMaxHash
from parcelback.operators.joins import (
    HotKeys,
    join_with_auto_broadcast,
    bloom_filter_by_keys,
)
from parcelback.sources.workspace import Store, materialize, scratch_tables

_PARITY_WORDS = 8
_PARITY_DISTANCE_SQL = " + ".join(
    f"bit_count(parity[{i}] ^ parity_a[{i}])" for i in range(_PARITY_WORDS)
)
_CANDIDATE_COUNT_THRESHOLD = 32


def _to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).view(np.int64))


def _compute_sketches(texts: DataFrame, method: MinMaxHash) -> DataFrame:
    """Return each row's `id`, the `size` and 128-bit `digest` of its shingle set, and its LSH `buckets`."""

    def sketch_batch(batch: pa.Array) -> list:
        sets = list(map(method.shingles, batch.cast(pa.large_binary()).to_pylist()))
        return [
            list(map(len, sets)),
            list(map(xxh3_128_hexdigest, sets)),
            _to_list_array(method.buckets(sets)),
        ]

    return map_column(
        texts,
        F.col("text"),
        sketch_batch,
        "size long, digest string, buckets array<long>",
        ["id"],
    )


def _shingle_sets(texts: DataFrame, method: MinMaxHash) -> DataFrame:
    """Return each row's `id`, its `shingles`, and a `parity` bitmap marking which of 512 bins have an odd count.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """

    def shingle_batch(batch: pa.Array) -> list:
        sets = list(map(method.shingles, batch.cast(pa.large_binary()).to_pylist()))
        n_bins = 64 * _PARITY_WORDS
        histograms = (
            np.bincount(shingles.view(np.int64) % n_bins, minlength=n_bins)
            for shingles in sets
        )
        return [
            _to_list_array(sets),
            _to_list_array(
                [np.packbits(counts % 2).view(np.int64) for counts in histograms]
            ),
        ]

    return map_column(
        texts,
        F.col("text"),
        shingle_batch,
        "shingles array<long>, parity array<long>",
        ["id"],
    )


def _bucket_members(representatives: DataFrame, store: Store) -> DataFrame:
    """Return the `id`s in each `bucket` of two or more, with the bucket size (`crowd`) and member `centrality`."""
    entries = representatives.select("id", F.explode("buckets").alias("bucket"))
    shared_buckets = store(
        entries.groupBy("bucket").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    members = join_with_auto_broadcast(entries, shared_buckets, ["bucket"], "inner")
    return store(
        members.withColumn("centrality", F.sum("crowd").over(Window.partitionBy("id")))
    )


def _pair_with_bucket_centres(members: DataFrame, store: Store) -> DataFrame:
    """Pair the members of each bucket of two, and each document with the most frequent center of its larger buckets."""
    centers = store(
        members.groupBy("bucket").agg(
            F.max(F.struct("centrality", "id"))["id"].alias("a")
        )
    )
    center_pairs = (
        join_with_auto_broadcast(members, centers, ["bucket"], "inner")
        .filter("id != a")
        .repartition("id")
    )
    pair_counts = center_pairs.groupBy(
        "id", "a", F.expr("if(crowd = 2, a, null) AS only_fellow")
    ).count()
    candidates = pair_counts.groupBy("id", "only_fellow").agg(
        F.max(F.struct("count", "a"))["a"].alias("a")
    )
    return store(candidates.selectExpr("a", "id AS b"))


def _confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Filter the materialized (a, b) pairs by exact Jaccard similarity. Hot join keys are salted to avoid skew."""
    hot_keys = HotKeys.measure(pairs, ["a", "b"], ["a", "b"])
    joined = pairs
    for side in "ba":
        side_sets = bloom_filter_by_keys(
            sets.selectExpr(f"id AS {side}", f"shingles AS set_{side}"), pairs, [side]
        )
        joined = hot_keys.join(joined, side_sets, [side], "inner")
    overlap = "bigint(size(array_intersect(set_a, set_b)))"
    total_size = "(bigint(size(set_a)) + size(set_b))"
    return joined.filter(
        f"{100 + min_percent} * {overlap} >= {min_percent} * {total_size}"
    ).select("a", "b")


def _find_unresolved_docs(
    members: DataFrame, components: DataFrame, store: Store
) -> DataFrame:
    """Return the documents in buckets that still contain an uncompared pair from different components."""
    labeled = with_root(members.filter("crowd > 2"), components, "id", "root")
    mixed_buckets = store(
        labeled.groupBy("bucket")
        .agg(F.expr("min(root) != max(root) AS mixed"))
        .filter("mixed")
    )
    return store(
        join_with_auto_broadcast(labeled, mixed_buckets, ["bucket"], "left_semi")
        .select("id", "root", "centrality")
        .distinct()
    )


def _select_prefix_shingles(
    sets: DataFrame, min_percent: int, store: Store
) -> DataFrame:
    """Apply prefix filtering: keep the shingles that could be the rarest one a set shares with a similar set.

    With shingles ordered by rarity, the overlap of two sets is at most `rest`, the number of shingles from the first
    shared one onward. This gives `reach`, an upper bound on the size of a similar set. Shingles unique to one set
    count toward the ordering but are dropped.
    """
    entries = sets.select(
        "*",
        F.xxhash64("shingles").alias("variant"),
        F.size("shingles").cast("long").alias("size"),
    )
    entries = entries.withColumn("shingle", F.explode("shingles")).drop("shingles")
    shingle_stats = entries.groupBy("shingle").agg(
        F.count("*").alias("frequency"),
        F.max(F.struct("centrality", "root"))["root"].alias("main_root"),
    )
    entries = join_with_auto_broadcast(
        entries, store(shingle_stats.filter("frequency > 1")), ["shingle"], "inner"
    )
    suffix_length = F.dense_rank().over(
        Window.partitionBy("id", "variant").orderBy(F.desc("frequency"), "shingle")
    )
    return store(
        entries.withColumn("rest", suffix_length.cast("long"))
        .filter(f"100 * rest >= {min_percent} * size")
        .withColumn(
            "reach", F.expr(f"({100 + min_percent} * rest) div {min_percent} - size")
        )
        .select("shingle", "id", "root", "main_root", "size", "reach", "parity")
    )


def _find_candidate_probes(prefixes: DataFrame, store: Store) -> DataFrame:
    """Return the (`shingle`, `size`) blocks where each document `a` may match another component, with set count `n`.

    In any cross-component pair, at least one document is outside the shingle's main component, so only those
    documents probe. `likeliest` is the block's candidate with the largest `reach`, and `gap` is the Hamming distance
    between its parity bitmap and that of `a`.
    """
    best = F.max(F.struct("reach", "id", "root", "parity")).alias("best")
    blocks = store(
        prefixes.groupBy("shingle", "size")
        .agg(best, F.count("*").alias("n"))
        .select("*", "best.*")
        .drop("best")
    )
    probe_cols = (f"{name} AS {name}_a" for name in ("root", "size", "reach", "parity"))
    queries = prefixes.filter("root != main_root").selectExpr(
        "shingle", "main_root", "id AS a", *probe_cols
    )
    probes = join_with_auto_broadcast(queries, blocks, ["shingle"], "inner").filter(
        "size <= reach_a AND size_a <= reach"
    )
    parity_distance = f"if(root = root_a, null, {_PARITY_DISTANCE_SQL}) AS gap"
    return store(
        probes.selectExpr(
            *queries.columns, "size", "n", "id AS likeliest", parity_distance
        )
    )


def _merge_by_exact_search(
    sets: DataFrame, components: DataFrame, min_percent: int, store: Store
) -> DataFrame:
    """Merge `components` along every cross-component edge found by an exact similarity join on `sets`."""

    def verify_and_merge(pairs: DataFrame) -> DataFrame:
        return find_connected_components(
            store(_confirmed(store(pairs), sets, min_percent)), store, components
        )

    prefixes = _select_prefix_shingles(sets, min_percent, store)
    probes = _find_candidate_probes(prefixes, store)
    # Many candidates per document indicate a cluster that is not yet merged. One edge per document merges it.
    if (
        probes.agg(F.sum("n")).first()[0] or 0
    ) > _CANDIDATE_COUNT_THRESHOLD * sets.count():
        components = verify_and_merge(
            probes.groupBy("a").agg(F.min_by("likeliest", "gap").alias("b"))
        )
        probes = with_root(
            with_root(probes, components, "a", "root_a"),
            components,
            "main_root",
            "main_root",
        )
        probes = store(probes.filter("root_a != main_root"))
        prefixes = store(
            with_root(
                join_with_auto_broadcast(
                    prefixes, probes, ["shingle", "size"], "left_semi"
                ),
                components,
                "id",
                "root",
            )
        )
    parity_filter = f"{100 + min_percent} * ({_PARITY_DISTANCE_SQL}) <= {100 - min_percent} * (size + size_a)"
    candidates = join_with_auto_broadcast(
        prefixes, probes.drop("main_root"), ["shingle", "size"], "inner"
    )
    candidates = candidates.filter(
        f"root != root_a AND size_a <= reach AND {parity_filter}"
    )
    return verify_and_merge(
        candidates.selectExpr("least(a, id) AS a", "greatest(a, id) AS b").distinct()
    )


def _find_duplicate_components(
    texts: DataFrame, sketches: DataFrame, method: MinMaxHash, store: Store
) -> DataFrame:
    """Return the component `root` of every `node` that is connected to a smaller id."""
    eligible = sketches.filter("size > 0 AND id IS NOT NULL")
    digest_groups = eligible.groupBy("digest").agg(
        F.min("id").alias("a"), F.count("*").alias("n")
    )
    labeled = join_with_auto_broadcast(
        eligible, store(digest_groups.filter("n > 1").drop("n")), ["digest"]
    )
    representatives = (
        labeled.filter("id = a")
        .groupBy("id", "digest")
        .agg(F.first("buckets").alias("buckets"))
        .drop("digest")
    )
    members = _bucket_members(
        store(
            representatives.union(labeled.filter("a IS NULL").select("id", "buckets"))
        ),
        store,
    )

    candidate_ids = store(members.select("id").distinct())
    sets = store(
        _shingle_sets(
            join_with_auto_broadcast(
                texts, candidate_ids, ["id"], "left_semi"
            ).distinct(),
            method,
        )
    )
    exact_edges = labeled.filter("id != a").selectExpr("a", "id AS b")
    center_edges = _confirmed(
        _pair_with_bucket_centres(members, store), sets, method.min_percent
    )
    components = find_connected_components(
        store(exact_edges.union(center_edges)), store
    )

    unresolved = _find_unresolved_docs(members, components, store)
    if unresolved.isEmpty():
        return components
    return _merge_by_exact_search(
        store(join_with_auto_broadcast(sets, unresolved, ["id"], "inner")),
        components,
        method.min_percent,
        store,
    )


def near_duplicate_groups(
    docs: DataFrame,
    method: MinMaxHash = MinMaxHash(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, `n_shingles`, `component_id` (the smallest id in its component) and `kept` flag.

    Text that is null or has no words has no shingles and matches nothing. A row with a null id also matches nothing;
    it is kept and has a null component. Rows that share an id are one document, which can match on any of its texts.
    """
    texts = docs.select(column(doc_id).alias("id"), null_to_empty(text).alias("text"))
    with scratch_tables(docs.sparkSession) as store:
        sketches = store(_compute_sketches(texts, method))
        labeled = with_root(
            sketches.select("id", "size"),
            _find_duplicate_components(texts, sketches, method, store),
            "id",
            "root",
        )
        columns = (
            "id",
            "size AS n_shingles",
            "root AS component_id",
            "id <=> root AS kept",
        )
        groups = materialize(labeled.selectExpr(*columns))
    return groups.withColumnRenamed("id", doc_id)


def drop_near_duplicates(
    docs: DataFrame,
    method: MinMaxHash = MinMaxHash(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, unchanged, breaking ties by JSON sort order."""
    groups = near_duplicate_groups(docs, method, doc_id=doc_id, text=text).toDF(
        "id", "size", "root", "kept"
    )
    id_counts = groups.filter("id IS NOT NULL").groupBy("id", "kept").count()
    duplicate_ids = materialize(id_counts.filter("NOT kept OR count > 1").drop("count"))
    packed, row_col = with_row_struct(docs)
    rows = packed.select(column(doc_id).alias("id"), F.col(row_col).alias("row"))
    deduped = join_with_auto_broadcast(rows, duplicate_ids, ["id"], "left_anti")
    tied_ids = duplicate_ids.filter("kept")
    if not tied_ids.isEmpty():
        first_row = F.min_by("row", F.to_json("row"))
        deduped = deduped.union(
            join_with_auto_broadcast(rows, tied_ids, ["id"], "left_semi")
            .groupBy("id")
            .agg(first_row)
        )
    return deduped.select("row.*")
