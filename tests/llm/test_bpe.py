from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parcelback.llm.bpe import Codec, decode, encode, resolve_tokenizer_path
from parcelback.llm.jobs import WORD_VOCABULARY, token_digests
from parcelback.sources.readers import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    write_corpus,
    documents,
    read_table_rows,
    with_edge_case_texts,
)

BYTE_VOCABULARY = "byte_bpe_50k.json"
SPACES = [" ", "  ", "\n", "\t", "\xa0", "\x1c"]
TEXT_FRAGMENTS = [
    *SPACES,
    "'s",
    "'LL",
    "the",
    "ing",
    "aaa",
    "thenever" * 4,
    "Σ",
    "İ",
    "́",
    "12",
    "</w>",
]
SPECIAL_TOKEN_SAMPLES = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module", params=[WORD_VOCABULARY, BYTE_VOCABULARY])
def pair(request):
    return Codec(resolve_tokenizer_path(request.param)), Tokenizer.from_file(
        resolve_tokenizer_path(request.param)
    )


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS + SPECIAL_TOKEN_SAMPLES) | st.text(max_size=5),
        max_size=12,
    ).map("".join)
)
def test_encode_and_decode_match_reference_tokenizer(pair, text):
    codec, reference = pair
    ids = codec.encode(pa.array([text]))
    expected = reference.encode(text, add_special_tokens=False).ids
    assert ids.to_pylist() == [expected]
    assert codec.decode(ids) == [reference.decode(expected, skip_special_tokens=False)]


def test_splitting_words_into_fragments_preserves_tokens(pair):
    table = pair[0].table
    symbols, split_mask = table.fragments(["lookqzxjthing7up"])
    assert 2 < split_mask.sum() < 8
    assert table.encode(["lookqzxjthing7up"])[0].tolist() == table.merge_one(
        symbols.tolist()
    )


def test_token_digests_match_reference_tokenizer(spark, small_dir, tmp_path):
    reference = Tokenizer.from_file(resolve_tokenizer_path(WORD_VOCABULARY))
    rows = with_edge_case_texts(read_table_rows(small_dir))
    digests_by_id = collect_by_id(token_digests(spark, write_corpus(tmp_path, rows)))
    for row in rows:
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        assert digests_by_id[row["doc_id"]][1:] == (
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )


def test_byte_level_bpe_round_trips_text(spark):
    codec = Codec(resolve_tokenizer_path(BYTE_VOCABULARY))
    rows = decode(encode(documents(spark, EDGE_CASE_TEXTS), codec), codec).collect()
    assert [row.decoded for row in rows] == [row.text or "" for row in rows]
    ids_df = create_small_df(
        spark,
        [{"token_ids": ids} for ids in (None, [], [64, None], [64])],
        "token_ids array<int>",
    )
    assert [row.decoded for row in decode(ids_df, codec).collect()] == [
        None,
        "",
        None,
        "a",
    ]
