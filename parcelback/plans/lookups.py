"""The lookup layer: precomputed history, encoding and price tables shared by the feature jobs."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelback.config import (
    AS_OF,
    CALENDAR,
    DATE,
    DIMENSIONS,
    ENTITIES,
    LABEL,
    MICROCAT,
    PRICE,
    Calendar,
)
from parcelback.operators import history, prices
from parcelback.operators.encoding import target_encoding
from parcelback.plans.cleaning import open_tables, get_or_build_clean_layer
from parcelback.session import run_concurrently
from parcelback.sources import files
from parcelback.sources.readers import create_small_df
from parcelback.sources.sinks import write_with_metrics, write_report
from parcelback.sources.workspace import output_folder, scratch_tables

_AUDIT_SCHEMA = "table_name string, n_rows bigint, n_keys bigint, count_sum bigint, value_sum double"


def _write_lookup(
    df: DataFrame, folder: str, name: str, key: str, count_col: str, value_col: str
) -> dict:
    control_totals = {
        "count_sum": f"coalesce(sum({count_col}), 0)",
        "value_sum": f"coalesce(sum({value_col}), 0D)",
    }
    written = write_with_metrics(
        df, f"{folder}/{name}", {"n_rows": "count(1)"} | control_totals, []
    )
    return written.audit | {
        "table_name": name,
        "n_keys": written.rows.select(key).distinct().count(),
    }


def build_lookup_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Write the 13 lookup tables from the clean layer and return their row counts, key counts and control totals.

    If `data_dir` is already a clean layer, it is not modified and no raw exports are needed. Each key's daily table,
    snapshot and encoding share one aggregation. Pass the output folder to feature jobs as `lookup_dir`.
    """
    clean = get_or_build_clean_layer(open_tables(spark, data_dir, calendar))
    output_path = output_folder(spark, output_dir, "build_lookup_layer")
    write_report(spark, output_path, "lookup_audit", [])

    def write_daily_and_snapshot(
        lookup_df: DataFrame, prefix: str, *audit_cols: str
    ) -> list[dict]:
        is_snapshot = F.col(AS_OF) == calendar.test_start
        daily = lookup_df.filter(~is_snapshot).withColumnRenamed(AS_OF, DATE)
        snapshot = lookup_df.filter(is_snapshot).drop(AS_OF)
        dfs_by_kind = {"daily": daily, "snapshot": snapshot}
        return [
            _write_lookup(df, output_path, f"{prefix}_{kind}", *audit_cols)
            for kind, df in dfs_by_kind.items()
        ]

    def write_lookups_for_key(name: str, key: str) -> list[dict]:
        history_df = store(
            history.history_with_snapshot(enriched_df, [key], calendar.test_start)
        )
        audits = []
        if name in ENTITIES:
            audits += write_daily_and_snapshot(
                history_df, f"hist_{name}", key, "past_orders", "past_returns"
            )
        if name in (*DIMENSIONS, "seller"):
            te_col = "te" if name in DIMENSIONS else "seller_te"
            audits += write_daily_and_snapshot(
                target_encoding(history_df, te_col),
                f"te_{name}",
                key,
                f"{te_col}_count",
                te_col,
            )
        return audits

    def write_price_stats() -> list[dict]:
        audit_cols = MICROCAT, "microcat_price_count", "microcat_median_price"
        return [
            _write_lookup(
                prices.price_stats(enriched_df),
                output_path,
                "microcat_price_stats",
                *audit_cols,
            )
        ]

    keys = ENTITIES | DIMENSIONS
    with scratch_tables(spark) as store:
        enriched_df = store(
            clean.listed(clean.history_lines()).select(
                *keys.values(), DATE, "split", PRICE, LABEL
            )
        )
        results = run_concurrently(
            spark,
            *(partial(write_lookups_for_key, *entry) for entry in keys.items()),
            write_price_stats,
        )
    audit_records = [record for records in results for record in records]
    write_report(spark, output_path, "lookup_audit", audit_records)
    return create_small_df(spark, audit_records, _AUDIT_SCHEMA)


def read_lookups(
    spark: SparkSession, folder: str, calendar: Calendar = CALENDAR
) -> dict[str, DataFrame]:
    """Read a completed lookup layer in the format that `features.add_layers` expects."""
    if not files.read_marker(spark, f"{folder}/lookup_audit.json"):
        raise FileNotFoundError(f"{folder} holds no finished lookup layer")

    def read_daily_and_snapshot(prefix: str) -> DataFrame:
        daily, snapshot = (
            spark.read.parquet(f"{folder}/{prefix}_{kind}")
            for kind in ("daily", "snapshot")
        )
        return daily.withColumnRenamed(DATE, AS_OF).unionByName(
            snapshot.withColumn(AS_OF, F.lit(calendar.test_start))
        )

    encodings = (
        read_daily_and_snapshot(f"te_{name}")
        .withColumnRenamed(key, "category")
        .withColumn("dimension", F.lit(name))
        for name, key in DIMENSIONS.items()
    )
    return {
        entity: read_daily_and_snapshot(f"hist_{entity}") for entity in ENTITIES
    } | {
        "encodings": reduce(DataFrame.unionByName, encodings),
        "medians": spark.read.parquet(f"{folder}/microcat_price_stats"),
    }
