from parcelback.llm.__main__ import main
from tests.llm.support import collect_by_id, write_corpus, read_table_rows


def run_cli(spark, result_path, *args):
    main([*map(str, args), "--result", str(result_path)])
    return spark.read.parquet(str(result_path))


def test_second_batch_updates_ledger_and_produces_comparable_digests(
    spark, tiny_dir, tmp_path
):
    rows = read_table_rows(tiny_dir)
    batch_dirs = [tiny_dir, write_corpus(tmp_path, [rows[0], rows[1] | {"doc_id": -1}])]
    first, second = (
        collect_by_id(
            run_cli(
                spark,
                tmp_path / f"digests{n}",
                "document_fingerprints",
                batch_dir,
                "--output",
                tmp_path / "ranks",
            )
        )
        for n, batch_dir in enumerate(batch_dirs)
    )
    assert second[-1].fingerprint == first[rows[1]["doc_id"]].fingerprint
    for n, batch_dir in enumerate(batch_dirs):
        totals_df = run_cli(
            spark,
            tmp_path / f"totals{n}",
            "token_totals",
            batch_dir,
            "--output",
            tmp_path / "ledger",
        )
        assert [row.n_docs for row in totals_df.filter("level = 'all'").collect()] == [
            len(rows) + n
        ] * 2


def test_chat_template_is_configurable(spark, tiny_dir, tmp_path):
    chats = run_cli(
        spark,
        tmp_path / "chats",
        "formatted_chats",
        tiny_dir,
        "--set",
        "template.opener=<|start|>",
    ).collect()
    assert chats and all(chat.formatted.startswith("<|start|>") for chat in chats)
