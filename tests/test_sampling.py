import pytest
from parcelback.plans import features, sampling
from parcelback.plans.inputs_sql import CLEAN_CTES
from tests.support import assert_same_rows, run_sql


def chosen(df, sample) -> set[int]:
    return {row.id for row in df.filter(sample.contains()).collect()}


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_sampled_buyers_keep_all_lines_and_report_matches_written_samples(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    buyers = sampling.sample_buyers(spark, data_dir, str(tmp_path)).collect()
    line_counts_sql = f"{CLEAN_CTES} SELECT buyer_id, count(*) FROM history WHERE buyer_id IS NOT NULL GROUP BY ALL"
    assert_same_rows(
        [row[:2] for row in buyers], run_sql(line_counts_sql, data_dir).fetchall()
    )
    full_stats = run_sql(
        f"{CLEAN_CTES} SELECT count(*), count(DISTINCT buyer_id), avg(is_return::INT) FROM history",
        data_dir,
    )
    (full_stats,) = full_stats.fetchall()

    expected = []
    for percent in (15, 22):
        sampled_buyers = [row for row in buyers if row[f"lines_in_{percent}"]]
        assert len(sampled_buyers) == percent * len(buyers) // 100
        assert all(row[f"lines_in_{percent}"] == row.n_lines for row in sampled_buyers)
        agg_exprs = [
            "count(1)",
            "avg(int(is_return))",
            "min(order_create_date)",
            "max(order_create_date)",
        ]
        sample_stats = (
            spark.read.parquet(f"{tmp_path}/sample_{percent}")
            .selectExpr(*agg_exprs)
            .first()
        )
        expected.append(
            (
                percent,
                *full_stats,
                len(sampled_buyers),
                *sample_stats,
                100 * abs(sample_stats[1] - full_stats[2]),
            )
        )
    assert_same_rows(sampling.sample_report(spark, data_dir).collect(), expected)


def test_samples_are_empty_without_buyers(spark, empty_dir):
    assert sampling.sample_buyers(spark, empty_dir).isEmpty()
    empty_stats = (0, 0, None, 0, 0, None, None, None, None)
    assert_same_rows(
        sampling.sample_report(spark, empty_dir).collect(),
        [(15, *empty_stats), (22, *empty_stats)],
    )


def test_sampled_feature_table_downsamples_only_train_split(spark, odd_dir, tmp_path):
    full_df = features.build_feature_table(spark, odd_dir)
    sampled_df = features.build_sampled_feature_table(spark, odd_dir)
    assert sampled_df.exceptAll(full_df).isEmpty()
    assert {row.split for row in full_df.exceptAll(sampled_df).collect()} == {"train"}
    sampling.sample_buyers(spark, odd_dir, str(tmp_path))
    lines_df = spark.read.parquet(f"{tmp_path}/sample_22")
    key_columns = ["deliveryorder_id", "item_id", "order_create_date"]
    assert_same_rows(
        *(
            df.filter("split = 'train'").select(key_columns).collect()
            for df in (sampled_df, lines_df)
        )
    )
