"""Test that every operator handles empty tables, null and duplicate rows, and conflicting or special column names."""

import re

import pytest
from pyspark.sql import functions as F

from parcelback.llm.bpe import Codec, round_trip, resolve_tokenizer_path
from parcelback.llm.chat import format_chats
from parcelback.llm.columns import word_count
from parcelback.llm.fingerprints import fingerprint, fit_rarity_ranks
from parcelback.llm.html_text import extract_main_text
from parcelback.llm.jobs import WORD_VOCABULARY, rotating_weights
from parcelback.llm.language import fit_language_filters, identify_language
from parcelback.llm.licenses import scan_licenses
from parcelback.llm.mixing import plan_mix
from parcelback.llm.near_duplicates import near_duplicate_groups
from parcelback.llm.quality import assess_quality
from parcelback.llm.token_counts import count_tokens
from parcelback.sources.readers import create_small_df
from tests.llm.support import DOCUMENTS_SCHEMA, generate_prose, with_edge_case_texts
from tests.support import get_physical_plan

COLUMN_ADDING_OPERATORS = {
    "licences": scan_licenses,
    "mixing": lambda docs: plan_mix(docs, rotating_weights(docs), word_count("text")),
    "quality": assess_quality,
    "encoding": lambda docs: round_trip(
        docs, Codec(resolve_tokenizer_path(WORD_VOCABULARY))
    ),
    "extraction": lambda docs: extract_main_text(docs, html="text"),
    "language": lambda docs: identify_language(docs, fit_language_filters(docs)),
    "fingerprints": lambda docs: fingerprint(docs, fit_rarity_ranks(docs)),
}
OPERATORS = COLUMN_ADDING_OPERATORS | {
    "near copies": near_duplicate_groups,
    "token counts": count_tokens,
    "chat": lambda docs: format_chats(
        docs, conv_id="doc_id", turn="doc_id", role="lang"
    ),
}
CONFLICTING_COLUMNS = (
    "score SIZE kept matches value id root row point group draw weight rate part turn fingerprint token_ids n_words "
    "n_tokens tokenizer language count carried_0 whole_row a.b `q`"
).split()


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert OPERATORS[name](create_small_df(spark, [], DOCUMENTS_SCHEMA)).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_nulls_duplicates_and_conflicting_column_names(spark, name):
    rows = with_edge_case_texts(
        [
            {},
            {},
            *[
                {
                    "doc_id": 1,
                    "text": generate_prose(1, 50),
                    "lang": "xx",
                    "source": "web",
                }
            ]
            * 40,
        ]
    )
    docs = create_small_df(spark, rows, DOCUMENTS_SCHEMA).select(
        "*", *(F.lit("mine").alias(column) for column in CONFLICTING_COLUMNS)
    )
    result_df = OPERATORS[name](docs)
    result_rows = result_df.collect()
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    assert len(result_rows) == (
        len({row.get("doc_id") for row in rows}) if name == "chat" else len(rows)
    )
    assert len({repr(row) for row in result_rows if row[0] == 1}) == 1
    if name in COLUMN_ADDING_OPERATORS:
        passthrough_columns = "value", "carried_0", "point", "draw", "a.b", "`q`"
        assert {
            row[column] for row in result_rows for column in passthrough_columns
        } == {"mine"}
    if name in ("licences", "mixing", "quality", "chat"):
        assert not re.search("Python|Pandas|InArrow", get_physical_plan(result_df))
