import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from parcelback.llm.bpe import Codec, resolve_tokenizer_path
from parcelback.llm.token_counts import TokenLedger, count_tokens
from parcelback.sources import files
from parcelback.sources.readers import create_small_df
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    split_words,
)
from tests.support import assert_same_rows


def reference_token_counts(rows) -> list[tuple]:
    groups = defaultdict(list)
    for row in rows:
        groups[row["source"], row["lang"], "words"].append(row["text"] or "")
    return [
        (
            *key,
            len(texts),
            len(split_words(" ".join(texts))),
            len("".join(texts).encode()),
        )
        for key, texts in groups.items()
    ]


def ids(spark, values):
    return create_small_df(
        spark, [{"doc_id": value} for value in values], "doc_id long"
    )


def test_incremental_totals_match_full_recount_after_each_batch(spark, tmp_path):
    rng, current_rows, doc_ids = random.Random(0), [], [None, *range(25)]
    for batch in range(5):
        deleted_ids = rng.sample(doc_ids, 6)
        rows = [
            {
                "doc_id": rng.choice(doc_ids),
                "text": rng.choice(
                    [None, "", generate_prose(rng.random(), rng.randint(1, 30))]
                ),
                "lang": rng.choice(["en", "fr", None]),
                "source": rng.choice(["a", "b", None]),
            }
            for _ in range(15)
        ]
        ledger = TokenLedger(spark, str(tmp_path), max_journals=2)
        assert ledger.commit(
            f"batch {batch}",
            count_tokens(create_small_df(spark, rows, DOCUMENTS_SCHEMA)),
            ids(spark, deleted_ids),
        )
        changed_ids = {*deleted_ids, *(row["doc_id"] for row in rows)}
        current_rows = [
            row for row in current_rows if row["doc_id"] not in changed_ids
        ] + rows
        assert_same_rows(
            ledger.totals().collect(), reference_token_counts(current_rows)
        )
    level_totals_df = ledger.rollup().groupBy("level").sum("n_docs")
    assert dict(level_totals_df.collect()) == dict.fromkeys(
        ["source_lang", "source", "lang", "all"], len(current_rows)
    )


def test_batch_is_counted_exactly_once_after_failure_and_replay(
    spark, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    ledger = TokenLedger(spark, str(tmp_path))
    first_batch_df = count_tokens(documents(spark, ["a b", "c"]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "commit_json", fail_commit)
        ledger.commit("first", first_batch_df)
    assert ledger.totals().isEmpty()
    assert ledger.commit("first", first_batch_df) and ledger.commit(
        "second", count_tokens(documents(spark, ["a b c d"]))
    )
    assert not ledger.commit("first", first_batch_df)
    assert ledger.totals().collect() == [("web", "xx", "words", 2, 5, 8)]


def test_upserts_apply_per_tokenizer_version_and_deletes_apply_to_all(spark, tmp_path):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    codec = Codec(path)
    tokenizer = Tokenizer.from_file(path)
    ledger = TokenLedger(spark, str(tmp_path))
    ledger.commit("both", count_tokens(documents(spark, EDGE_CASE_TEXTS), [codec]))
    ledger.commit(
        "words only", count_tokens(documents(spark, ["word"] * len(EDGE_CASE_TEXTS)))
    )
    n_tokens = sum(len(tokenizer.encode(text or "").ids) for text in EDGE_CASE_TEXTS)
    totals = dict(ledger.totals().select("tokenizer", "n_tokens").collect())
    assert totals == {"words": len(EDGE_CASE_TEXTS), codec.version: n_tokens}
    ledger.commit("all gone", deleted=ids(spark, range(99)))
    assert ledger.totals().isEmpty()
