from collections import Counter

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from parcelback.llm.bpe import resolve_tokenizer_path
from parcelback.llm.jobs import WORD_VOCABULARY, read_corpus_table
from parcelback.sources.workspace import materialize
from tests.llm.support import (
    write_corpus,
    generate_prose,
    read_table_rows,
    with_edge_case_texts,
    split_words,
)
from tests.llm.test_near_duplicates import brute_force_duplicate_groups
from tests.llm.test_odd_tables import CONFLICTING_COLUMNS


def test_each_stage_processes_previous_stage_output(spark, tiny_dir, tmp_path):
    unknown_lang_doc = {
        "doc_id": 10**6,
        "text": generate_prose(0, 200, "жа бо ду ки ле мы ня по ру со те фи"),
        "source": "src0",
    }
    rows = with_edge_case_texts(read_table_rows(tiny_dir))
    data_dir = write_corpus(tmp_path, [*rows, *rows[:20], unknown_lang_doc])
    docs = read_corpus_table(spark, data_dir).select(
        "*", *(F.lit("mine").alias(column) for column in CONFLICTING_COLUMNS)
    )
    schema, snapshots = docs.dtypes, [docs.collect()]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        docs = materialize(stage(spark, docs, data_dir))
        snapshots.append(docs.collect())
    raw, quality_filtered, language_filtered, deduplicated, mixed, encoded = snapshots

    assert (
        set(mixed)
        < set(deduplicated)
        < set(language_filtered)
        < set(quality_filtered)
        < set(raw)
    )
    assert min(len(split_words(row.text)) for row in quality_filtered) >= 20
    assert {row.doc_id for row in set(quality_filtered) - set(language_filtered)} == {
        unknown_lang_doc["doc_id"]
    }
    groups = brute_force_duplicate_groups(
        {row.doc_id: row.text for row in language_filtered}, 5
    )
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {root for _, _, root, _ in groups}
    )
    assert set(Counter(mixed).values()) == {1, 2, 3}
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_VOCABULARY))
    expected = sorted(
        (row.doc_id, tokenizer.encode(row.text, add_special_tokens=False).ids)
        for row in mixed
    )
    assert sorted((row.doc_id, row.token_ids) for row in encoded) == expected
    assert (
        sorted(
            corpus_pipeline.run_pipeline(spark, data_dir)
            .select("doc_id", "token_ids")
            .collect()
        )
        == expected
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path, [])).count() == 0
