import zlib
from dataclasses import replace

import numpy as np
import pytest

from parcelback.llm.jobs import language_report
from parcelback.llm.language import (
    filter_language,
    fit_language_filters,
    identify_language,
)
from parcelback.sources.readers import create_small_df
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    write_corpus,
    documents,
    generate_prose,
    read_table_rows,
    with_edge_case_texts,
)

# Use ten synthetic languages so that the per-language bits span more than one byte.
SYLLABLES = {
    f"l{i}": " ".join(consonant + vowel for consonant in consonants for vowel in vowels)
    for i, (consonants, vowels) in enumerate(
        (consonants, vowels)
        for consonants in ("tkp", "mnl", "srz", "бдж", "山川木")
        for vowels in ("ae", "ou")
    )
}


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        {"text": generate_prose(seed, 150, syllables), "lang": lang}
        for lang, syllables in SYLLABLES.items()
        for seed in range(30)
    ]
    mislabelled_rows = [
        {"text": generate_prose(99, 150, syllables), "lang": "l0"}
        for syllables in SYLLABLES.values()
    ]
    return fit_language_filters(
        create_small_df(spark, rows + mislabelled_rows, DOCUMENTS_SCHEMA),
        max_docs_per_language=25,
    )


def test_held_out_accuracy_and_edge_case_texts(spark, small_dir, tmp_path):
    rows = with_edge_case_texts(read_table_rows(small_dir))
    held_out = {
        row["doc_id"]: row.get("lang")
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    }
    masked_rows = [
        row | {"lang": "hidden"} if row["doc_id"] in held_out else row for row in rows
    ]
    report = collect_by_id(language_report(spark, write_corpus(tmp_path, masked_rows)))
    for row in rows:
        actual = report[row["doc_id"]]
        assert (
            actual.held_out == (row["doc_id"] in held_out)
            and actual.lang_pred != "hidden"
            and 0 <= actual.score <= 1
        )
        assert (actual.lang_pred == "und") == (
            not any(map(str.isalpha, row["text"] or ""))
        )
    assert (
        np.mean(
            [
                report[doc_id].lang_pred == lang
                for doc_id, lang in held_out.items()
                if lang
            ]
        )
        > 0.98
    )


def test_identifies_ten_languages_despite_label_noise(spark, filters):
    short_docs = documents(
        spark, [generate_prose(500, 12, syllables) for syllables in SYLLABLES.values()]
    )
    predictions = collect_by_id(identify_language(short_docs, filters))
    assert [predictions[doc_id].lang_pred for doc_id in range(10)] == list(SYLLABLES)


def test_prediction_uses_full_text_and_is_independent_of_batching(filters):
    text = (
        generate_prose(1, 20_000, SYLLABLES["l2"])
        + " "
        + generate_prose(2, 30_000, SYLLABLES["l9"])
    )
    assert filters.predict([text])[0] == ["l9"]
    assert filters.shares(["", "tak", text, "mun"])[2] == pytest.approx(
        filters.shares([text])[0]
    )


def test_saturated_bloom_filter_score_is_corrected_for_false_positives(filters):
    noise = np.random.default_rng(0).random(filters.slices.shape[1]) < 0.9
    slices = filters.slices.copy()
    rates = filters.false_positive_rates.copy()
    slices[0] |= noise
    rates[0] = (slices[0] & 1).mean() ** 3
    text = generate_prose(
        3, 3000, " ".join(chr(0x3041 + offset) for offset in range(80))
    )
    assert replace(filters, slices=slices).shares([text])[0, 0] > 0.6
    assert (
        replace(filters, slices=slices, false_positive_rates=rates).shares([text])[0, 0]
        < 0.15
    )


def test_filter_drops_unknown_unwanted_and_non_alphabetic_texts(spark, filters):
    texts = [
        generate_prose(7, 40, SYLLABLES["l1"]),
        generate_prose(7, 40, SYLLABLES["l2"]),
        generate_prose(7, 40, "xy qw vh"),
        "123",
        None,
    ]
    assert set(collect_by_id(filter_language(documents(spark, texts), filters))) == {
        0,
        1,
    }
    assert set(
        collect_by_id(filter_language(documents(spark, texts), filters, wanted=["l2"]))
    ) == {1}


def test_untrained_filters_predict_und_and_drop_only_non_alphabetic_texts(spark):
    docs = documents(spark, ["some words", "42"], lang=None)
    untrained_filters = fit_language_filters(docs)
    assert {
        row[-2:] for row in identify_language(docs, untrained_filters).collect()
    } == {("und", 0.0)}
    assert set(collect_by_id(filter_language(docs, untrained_filters))) == {0}
