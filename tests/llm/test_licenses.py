import re

import pytest

from parcelback.llm.jobs import license_report
from parcelback.llm.license_templates import NOTICES, TEMPLATES, Template
from parcelback.llm.licenses import LicenseIndex, compute_idf, scan_licenses
from tests.llm.support import (
    ascii_lower,
    collect_by_id,
    write_corpus,
    documents,
    generate_prose,
    read_table_rows,
    with_edge_case_texts,
)

PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


def test_license_name_detection_matches_brute_force_search(spark, small_dir, tmp_path):
    edge_cases = [
        "MIT License",
        "mit mit_license,MIT\nLICENSE; apache-license General  Public License license",
        "License MIT",
        "public license",
        "submit licenses MİT License mit license",
        generate_prose(1, 30_000) + " apache license",
        "general public license " * 2000,
    ]
    rows = with_edge_case_texts(read_table_rows(small_dir)) + [
        {"doc_id": 10**6 + n, "text": t} for n, t in enumerate(edge_cases)
    ]
    report = collect_by_id(license_report(spark, write_corpus(tmp_path, rows)))
    assert len(report) == len(rows)
    for row in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(row["text"]))
        matches = [
            (i, name)
            for i in range(len(words))
            for name, p in PHRASES.items()
            if words[i : i + len(p)] == p
        ]
        positions = [i for i, _ in matches]
        labels = sorted({name for _, name in matches})
        actual = report[row["doc_id"]]
        assert actual[1:5] == (
            len(words),
            len(matches),
            min(positions, default=None),
            max(positions, default=None),
        )
        assert actual.base_labels == ",".join(labels)
        assert set(labels) <= set(actual.labels.split(",")) and (
            actual.score >= 0.8 if actual.labels else actual.score == 0
        )


def test_detects_every_template_embedded_in_prose(spark):
    scanned = collect_by_id(
        scan_licenses(
            documents(
                spark,
                [
                    f"{generate_prose(2, 40)} {t.text} {generate_prose(3, 40)}"
                    for t in TEMPLATES
                ],
            )
        )
    )
    for i, template in enumerate(TEMPLATES):
        assert (40, i, template.label, 1.0) in scanned[i].matches


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    notice = NOTICES[0].text
    # Synthetic variants of the notice.
    variants = [
        notice.replace("this software", "this fine Example software")
        .replace("merge, ", "")
        .replace("hereby", "now"),
        notice.replace("free of charge", "for a charge"),
        " ".join(sorted(notice.split())) + " free of charge without restriction",
        notice.removeprefix("Permission is "),
    ]
    scanned = collect_by_id(scan_licenses(documents(spark, variants)))
    assert [scanned[doc_id].licenses for doc_id in range(4)] == [
        ["mit"],
        [],
        [],
        ["mit"],
    ]
    assert 0.8 <= scanned[0].score < 1


def test_index_contains_high_idf_terms(spark):
    german_docs = documents(spark, ["mit uns", "mit euch", "mit license", None])
    idf = compute_idf(german_docs, ["mit", "license"])
    assert list(
        LicenseIndex([Template("mit", "MIT License")], idf, 0.8, 4).postings
    ) == ["license"]


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, ["text"]), [Template("none", "...")])
