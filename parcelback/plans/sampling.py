"""Buyer-level sampling to reduce training cost. A sample includes either all of a buyer's order lines or none."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from parcelback.config import CALENDAR, SEED, Calendar
from parcelback.functions.reshape import named
from parcelback.operators import sampling
from parcelback.plans.cleaning import open_tables
from parcelback.session import run_concurrently
from parcelback.sources.readers import create_small_df
from parcelback.sources.sinks import publish_audit, write_table
from parcelback.sources.workspace import materialize, output_folder

FRACTIONS = (0.15, 0.22)

_REPORT_SCHEMA = """
    sample_pct int, full_lines bigint, full_buyers bigint, full_rate double, sampled_buyers bigint,
    sampled_lines bigint, sampled_rate double, first_date date, last_date date, rate_gap_pp double
"""


def sample_buyers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fractions: Sequence[float] = FRACTIONS,
    seed: int = SEED,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Sample buyers and return each buyer's order line count in the full history and in each written sample.

    Writes each sample's order lines to `sample_<percent>`.
    """
    output_path = output_folder(spark, output_dir, "sample_buyers")
    lines_df = materialize(
        open_tables(spark, data_dir, calendar)
        .history_lines()
        .filter("buyer_id IS NOT NULL")
    )

    def write_sample(sample: sampling.Sample) -> DataFrame:
        name = f"sample_{sample.percent}"
        df = publish_audit(
            write_table(lines_df.filter(sample.contains()), f"{output_path}/{name}"),
            output_path,
            name,
        )
        return df.selectExpr("buyer_id", f"'{sample.percent}' AS sample")

    samples = sampling.draw(lines_df, "buyer_id", fractions, seed)
    sample_dfs = run_concurrently(
        spark, *(partial(write_sample, sample) for sample in samples)
    )
    count_exprs = {
        f"lines_in_{sample.percent}": f"count_if(sample = '{sample.percent}')"
        for sample in samples
    }
    return (
        reduce(
            DataFrame.union,
            sample_dfs,
            lines_df.selectExpr("buyer_id", "'all' AS sample"),
        )
        .groupBy("buyer_id")
        .agg(*named(n_lines="count_if(sample = 'all')", **count_exprs))
    )


def sample_report(
    spark: SparkSession,
    data_dir: str,
    *,
    fractions: Sequence[float] = FRACTIONS,
    seed: int = SEED,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Compare the samples from `sample_buyers` with the full history by size, date range and return rate."""
    totals_df = materialize(
        sampling.key_totals(
            open_tables(spark, data_dir, calendar).history_lines(), "buyer_id"
        )
    )
    samples = sampling.draw(totals_df, "buyer_id", fractions, seed)
    return create_small_df(
        spark, sampling.compare_samples(totals_df, samples), _REPORT_SCHEMA
    )
