"""Tests for jobs that read a persisted clean or lookup layer from a directory with no raw exports."""

import pytest

from parcelback.plans import (
    cleaning,
    encoding,
    encoding_sql,
    features,
    features_sql,
    history,
    history_sql,
    sampling,
)
from parcelback.plans.lookups import build_lookup_layer
from parcelback.sources.workspace import materialize
from tests.support import assert_matches_sql, assert_same_rows, read_report


@pytest.fixture(scope="module")
def clean_dir(spark, odd_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("clean"))
    cleaning.build_clean_layer(spark, odd_dir, output_dir)
    return output_dir


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (history.history_daily, history_sql.HISTORY_DAILY),
        (history.history_as_of_order, history_sql.HISTORY_AS_OF_ORDER),
        (history.payments_as_of_order, history_sql.PAYMENTS_AS_OF_ORDER),
        (encoding.category_encoding_daily, encoding_sql.CATEGORY_ENCODING_DAILY),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_output_matches_between_clean_layer_and_raw_exports(
    spark, odd_dir, clean_dir, job, sql
):
    assert_matches_sql(job(spark, clean_dir), sql, odd_dir)


def test_samples_match_between_clean_layer_and_raw_exports(spark, odd_dir, clean_dir):
    assert_same_rows(
        *(
            sampling.sample_buyers(spark, data_dir).collect()
            for data_dir in (clean_dir, odd_dir)
        )
    )


def test_full_and_sampled_features_share_one_lookup_layer(
    spark, odd_dir, clean_dir, tmp_path
):
    lookup_dir = str(tmp_path)
    initial_fingerprint = cleaning.open_tables(spark, clean_dir).fingerprint()
    with pytest.raises(FileNotFoundError):
        features.build_feature_table(spark, clean_dir, lookup_dir=lookup_dir)
    build_lookup_layer(spark, clean_dir, lookup_dir)
    full_df = features.build_feature_table(spark, clean_dir, lookup_dir=lookup_dir)
    assert_matches_sql(full_df, features_sql.BUILD_FEATURE_TABLE, odd_dir)
    baseline_df = materialize(
        features.feature_table(cleaning.open_tables(spark, odd_dir))
    )
    expected = (
        features.sample_training_lines(baseline_df, features.SAMPLE_FRACTION)
        .drop("buyer_id")
        .collect()
    )
    assert_same_rows(
        features.build_sampled_feature_table(
            spark, clean_dir, lookup_dir=lookup_dir
        ).collect(),
        expected,
    )
    assert cleaning.open_tables(spark, clean_dir).fingerprint() == initial_fingerprint


def test_clean_layer_check_reports_violations_without_rebuilding(
    spark, tiny_dir, tmp_path
):
    cleaning.build_clean_layer(spark, tiny_dir, str(tmp_path))
    spark.read.parquet(f"{tmp_path}/listings").limit(5).write.parquet(
        f"{tmp_path}/listings", mode="append"
    )
    for args in ((tiny_dir, str(tmp_path)), (str(tmp_path),)):
        results = {
            row.check_name: row
            for row in cleaning.check_clean_layer(spark, *args).collect()
        }
        assert results["listing_key"].n_violations == 5
    assert read_report(tmp_path, "check_report")["verdict"] == "failed"
