"""Ingest CSV exports into typed tables, tracking the status of every input line."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelback.config import CALENDAR, Calendar
from parcelback.operators import ingest
from parcelback.plans.cleaning import CleanLayer, build_clean_layer
from parcelback.session import run_concurrently
from parcelback.sources.readers import read_csv_lines, read_table, table_path
from parcelback.sources.schemas import EXPORT_FIELDS
from parcelback.sources.sinks import write_report, write_table
from parcelback.sources.workspace import output_folder, scratch_tables


def _clear_accepted_raw_lines(parsed_df: DataFrame) -> DataFrame:
    """Null out `raw_line` for valid rows: lines are parsed once for all outputs, so only rejected rows need it."""
    return parsed_df.withColumn("raw_line", F.expr("if(status = 'ok', null, raw_line)"))


def ingest_orders_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the order export's CSV lines and return each data line's status and, if valid, its values.

    Writes valid rows to `orders` and rejected lines, with their file name, raw text and reason, to `quarantine`.
    """
    out_dir = output_folder(spark, output_dir, "ingest_orders_csv")
    with scratch_tables(spark) as store:
        parsed_df = store(
            _clear_accepted_raw_lines(
                ingest.parse_orders(read_table(spark, data_dir, "export_lines"))
            )
        )
        valid, rejected = run_concurrently(
            spark,
            lambda: write_table(
                ingest.get_valid_rows(parsed_df, "order_lines", "line_id"),
                f"{out_dir}/orders",
            ),
            lambda: write_table(
                ingest.get_rejected_lines(parsed_df), f"{out_dir}/quarantine"
            ),
        )
    write_report(
        spark,
        out_dir,
        "ingest_audit",
        {"orders": valid.audit, "quarantine": rejected.audit},
    )
    valid_df = valid.rows.selectExpr(
        "line_id", "'ok' AS status", *valid.rows.columns[1:]
    )
    return valid_df.unionByName(
        rejected.rows.selectExpr("line_id", "reason AS status"),
        allowMissingColumns=True,
    )


def _load_exports(
    spark: SparkSession, parse: Callable[[str], DataFrame], output_dir: str
) -> DataFrame:
    """Parse all four exports, write them as typed tables and return line counts by status for each file."""

    def load_export(export: str) -> DataFrame:
        parsed_df = store(_clear_accepted_raw_lines(parse(export)))
        write_table(
            ingest.get_valid_rows(parsed_df, export), table_path(output_dir, export)
        )
        return parsed_df.select(
            *ingest.LINE_COLUMNS, "status", "is_padded", "n_bad_values"
        )

    with scratch_tables(spark) as store:
        status_df = reduce(
            DataFrame.union,
            run_concurrently(
                spark, *(partial(load_export, name) for name in EXPORT_FIELDS)
            ),
        )
        _, load_stats = run_concurrently(
            spark,
            lambda: write_table(
                ingest.get_rejected_lines(status_df), f"{output_dir}/quarantine"
            ),
            lambda: write_table(
                ingest.summarise_line_statuses(status_df), f"{output_dir}/line_accounts"
            ),
        )
    return load_stats.rows


def load_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw CSV lines from the `export_lines` table and return line counts by status for each file.

    The typed tables are named so that `output_dir` can serve as the `data_dir` of every other job. Rejected lines
    are written to `quarantine`.
    """
    parse = partial(ingest.parse_export, read_table(spark, data_dir, "export_lines"))
    return _load_exports(
        spark, parse, output_folder(spark, output_dir, "load_csv_exports")
    )


def load_csv_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load CSV files like `load_csv_exports`, matching columns by each file's header.

    `paths` maps export names to files or directories. Any other export is read from the files in `data_dir` that
    are prefixed with its name, such as `payments_07.csv`.
    """
    paths = {name: f"{data_dir}/{name}*.csv*" for name in EXPORT_FIELDS} | dict(
        paths or {}
    )
    if paths.keys() != EXPORT_FIELDS.keys():
        raise ValueError(
            f"there are no such exports: {sorted(paths.keys() - EXPORT_FIELDS.keys())}"
        )

    def parse(export: str) -> DataFrame:
        return ingest.parse_by_header(*read_csv_lines(spark, paths[export]), export)

    return _load_exports(
        spark, parse, output_folder(spark, output_dir, "load_csv_files")
    )


def clean_csv_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    paths: Mapping[str, str] | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Build the clean layer from CSV files and return row, null and distinct counts for every output column.

    Paths are resolved as in `load_csv_files`. The typed exports and `quarantine` are kept in the `raw` subdirectory.
    """
    out_dir = output_folder(spark, output_dir, "clean_csv_files")
    load_csv_files(spark, data_dir, f"{out_dir}/raw", paths=paths)
    build_clean_layer(spark, f"{out_dir}/raw", out_dir, calendar=calendar)
    return CleanLayer(spark, out_dir, calendar).column_accounts()
