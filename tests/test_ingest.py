"""Test CSV ingestion. All CSV text is synthetic, and much of it is deliberately malformed."""

import csv
from itertools import product

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from parcelback.functions.text import has_valid_quotes, split_fields
from parcelback.operators.ingest import parse_export
from parcelback.plans import cleaning, ingest
from parcelback.sources.readers import create_small_df
from tests.support import assert_same_rows, make_input_df


def reference_csv_fields(line: str) -> list[str] | None:
    """Parse a line with Python's csv module; return None unless the fields can round-trip to the same line."""
    try:
        fields = next(csv.reader([line], strict=True))
    except csv.Error:
        return None
    quoting_variants = [
        ['"' + f.replace('"', '""') + '"'] + ([] if set(f) & set('",') else [f])
        for f in fields
    ]
    return (
        fields
        if any(",".join(candidate) == line for candidate in product(*quoting_variants))
        else None
    )


def test_split_fields_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"', repeat=length)
    ]
    lines_df = create_small_df(spark, [{"line": line} for line in lines], "line string")
    parsed_df = lines_df.select(
        "line", F.when(has_valid_quotes("line"), split_fields("line"))
    )
    assert dict(parsed_df.collect()) == {
        line: reference_csv_fields(line) for line in lines
    }


def parse_payments(spark, *lines):
    rows = [
        {"line_id": i, "export_name": "payments", "file_name": "f", "raw_line": line}
        for i, line in enumerate(lines)
    ]
    return (
        parse_export(make_input_df(spark, "export_lines", rows), "payments")
        .orderBy("line_id")
        .collect()
    )


def test_very_long_fields_are_not_truncated(spark):
    field = 'word, ""quoted"" ' * 50_000
    complete, unterminated = parse_payments(
        spark, f'0,1,,"{field}",2', f'0,1,,"{field}'
    )
    assert complete.payment_method == field.replace('""', '"') and complete.amount == 2
    assert unterminated.status == "bad_quotes"


def test_invalid_values_are_set_to_null_and_counted(spark):
    valid, invalid, overflow, short, empty, header = parse_payments(
        spark,
        '0,"7",x, card ,-1.5',
        "0, 7,,,NaN",
        "0,9223372036854775808,,,1d",
        "0,7",
        "",
        ",header",
    )
    assert (
        valid.deliveryorder_id,
        valid.payment_method,
        valid.amount,
        valid.n_bad_values,
    ) == (7, " card ", -1.5, 0)
    assert (
        invalid.deliveryorder_id,
        invalid.amount,
        invalid.n_bad_values,
        overflow.n_bad_values,
    ) == (None, None, 2, 2)
    assert short.is_padded and not valid.is_padded and short.n_bad_values == 0
    assert empty.status == header.status == "skipped"


def test_rejected_lines_are_quarantined_with_file_text_and_reason(
    spark, odd_dir, tmp_path
):
    result_df = ingest.ingest_orders_csv(spark, odd_dir, str(tmp_path))
    lines_df = spark.read.parquet(f"{odd_dir}/export_lines.parquet")
    expected = lines_df.join(
        result_df.filter("status != 'ok'").select("line_id", "status"), "line_id"
    ).collect()
    assert {row.status for row in expected} == {
        "bad_quotes",
        "too_many_fields",
        "bad_date",
    }
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantine").collect(), expected)


def test_csv_file_load_matches_export_load_and_feeds_downstream_jobs(
    spark, tiny_dir, tmp_path
):
    for line in pq.read_table(f"{tiny_dir}/export_lines.parquet").to_pylist():
        with open(tmp_path / line["file_name"], "a", encoding="utf-8") as file:
            print(line["raw_line"], file=file)

    file_stats = ingest.load_csv_files(
        spark, str(tmp_path), f"{tmp_path}/raw"
    ).collect()
    assert_same_rows(file_stats, ingest.load_csv_exports(spark, tiny_dir).collect())
    audit = {
        row.table_name: row
        for row in cleaning.build_clean_layer(spark, f"{tmp_path}/raw").collect()
    }
    assert audit["orders_train"].source_rows == sum(
        f.n_loaded for f in file_stats if f.export_name == "order_lines"
    )


def test_csv_files_load_into_clean_layer_using_per_file_headers(spark, tmp_path):
    file_contents = {
        "orders/july.txt": 'idx,seller_id,buyer_id,"order_create_date",is_return\r\n0,1,2,2025-07-01,true\r\n,,,,,\r\n',
        "orders/october": '\ufeffbuyer_id,order_create_date,seller_id,colour\n3,2025-10-02,4,red\n\n"5,2025-10-02\n',
        "paid.csv": ",amount,deliveryorder_id\n,5,9\n,x,9\n",
        "items.csv": "item_id\n1\n1\nitem_id\n",
        "people.csv": '"user_id\n1\n',
    }
    for name, text in file_contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    names = {
        "order_lines": "orders",
        "payments": "paid.csv",
        "listings": "items.csv",
        "user_accounts": "people.csv",
    }
    paths = {export: f"{tmp_path}/{name}" for export, name in names.items()}
    out_dir = f"{tmp_path}/clean"
    audit = {
        row[:2]: row[2:]
        for row in ingest.clean_csv_files(
            spark, str(tmp_path), out_dir, paths=paths
        ).collect()
    }

    lines_df = (
        cleaning.open_tables(spark, out_dir)
        .lines()
        .select("buyer_id", "seller_id", "is_return", "split")
    )
    assert_same_rows(lines_df.collect(), [(2, 1, True, "train"), (3, 4, None, "test")])
    assert len(audit) == 52 and audit["user_accounts", "user_id"] == (0, 0, 0)
    assert (audit["payments", "amount"], audit["payments_agg", "sum_amount"]) == (
        (2, 1, 1),
        (1, 0, None),
    )
    assert audit["listings", "item_id"] == (3, 1, 1)
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/raw/quarantine")
        .select("file_name", "reason")
        .collect(),
        [
            ("july.txt", "too_many_fields"),
            ("october", "bad_quotes"),
            ("people.csv", "bad_header"),
        ],
    )
