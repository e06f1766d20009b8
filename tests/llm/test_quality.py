import re
from collections import Counter

import numpy as np
import pytest

from parcelback.llm.jobs import quality_report
from parcelback.llm.quality import assess_quality
from parcelback.llm.robust import chi_square_quantile, fit_mcd
from parcelback.sources.readers import create_small_df
from parcelback.sources.workspace import materialize
from tests.llm.support import (
    collect_by_id,
    write_corpus,
    documents,
    generate_prose,
    read_table_rows,
    with_edge_case_texts,
    split_words,
)


def reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_statistics_match_reference_and_predictions_match_labels(
    spark, small_dir, tmp_path
):
    eight_words = "a b c d e f g h "
    edge_cases = [
        eight_words,
        "a " * 8,
        "a " * 9,
        eight_words + "x " + eight_words,
        generate_prose(1, 19),
        generate_prose(1, 20),
        generate_prose(2, 60_000) + eight_words * 2,
    ]
    rows = with_edge_case_texts(read_table_rows(small_dir)) + [
        {"doc_id": 10**6 + n, "text": t} for n, t in enumerate(edge_cases)
    ]
    report = collect_by_id(quality_report(spark, write_corpus(tmp_path, rows)))
    assert {row["doc_id"]: reference_statistics(row["text"]) for row in rows} == {
        k: v[1:7] for k, v in report.items()
    }
    assert not any(row.kept for row in report.values() if row.base_failed)
    labelled = [
        (label["quality"], report[label["doc_id"]])
        for label in read_table_rows(small_dir, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row.kept) for quality, row in labelled if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )


def test_outliers_are_detected_per_source(spark):
    prose_texts = [generate_prose(seed, 200) for seed in range(60)]
    table_texts = [text.replace(" ", " | ") for text in prose_texts]
    docs = documents(spark, prose_texts + table_texts[:15], source="essays").union(
        documents(spark, table_texts, source="sheets")
    )
    kept_counts = Counter(
        (row.source, "|" in row.text)
        for row in assess_quality(docs).filter("kept").collect()
    )
    assert kept_counts == {("essays", False): 60, ("sheets", True): 60}


def test_small_groups_fall_back_to_coarser_grouping(spark):
    uppercase_texts = [generate_prose(99, 200).upper()]
    docs = documents(spark, [generate_prose(seed, 200) for seed in range(40)])
    docs = docs.union(documents(spark, uppercase_texts, source=None)).union(
        documents(spark, uppercase_texts, lang=None)
    )
    assert Counter(
        (row.text.isupper(), row.kept) for row in assess_quality(docs).collect()
    ) == {
        (False, True): 40,
        (True, False): 2,
    }
    assert assess_quality(documents(spark, uppercase_texts)).select(
        "distance", "kept"
    ).collect() == [(None, True)]


def test_mcd_recovers_mean_and_covariance_despite_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.8, 0.0], [0.8, 1.0, -0.3], [0.0, -0.3, 2.0]])
    inliers = rng.multivariate_normal([1, 2, 3], covariance, 6000)
    outliers = rng.normal([6, -3, 3], 0.5, (1500, 3))
    samples = {
        "clean": inliers,
        "dirty": np.vstack([inliers, outliers]),
        "flat": np.ones((9, 3)),
    }
    rows = [
        {"group": name, "point": point}
        for name, sample in samples.items()
        for point in sample.tolist()
    ]
    points_df = materialize(
        create_small_df(spark, rows, "group string, point array<double>")
    )
    fitted = collect_by_id(fit_mcd(points_df, [0.02] * 3, materialize), "group")
    estimated_cov = {
        name: np.linalg.inv(np.reshape(row.precision, (3, 3)))
        for name, row in fitted.items()
    }
    assert fitted["dirty"].centre == pytest.approx([1, 2, 3], abs=0.12)
    assert estimated_cov["clean"] == pytest.approx(covariance, abs=0.25)
    assert estimated_cov["dirty"] / estimated_cov["dirty"][0, 0] == pytest.approx(
        covariance, abs=0.25
    )
    assert fitted["dirty"].log_determinant == pytest.approx(
        np.linalg.slogdet(estimated_cov["dirty"])[1]
    )
    assert estimated_cov["flat"] == pytest.approx(0.02**2 * np.eye(3), abs=1e-9)


def test_chi_square_quantiles_match_reference_values():
    assert [
        chi_square_quantile(0.95, 1),
        chi_square_quantile(0.975, 7),
    ] == pytest.approx([3.841, 16.013], abs=1e-3)
