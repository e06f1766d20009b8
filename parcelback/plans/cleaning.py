"""The clean layer: typed, deduplicated tables built from the raw exports and validated as stored."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelback.config import (
    CALENDAR,
    DATE,
    ITEM,
    LABEL,
    ORDER,
    ORDER_ITEM_KEY,
    Calendar,
)
from parcelback.operators.cleaning import METHOD_ALIASES, with_split
from parcelback.operators.joins import HotKeys
from parcelback.operators.quality import (
    Check,
    ColumnCheck,
    UniqueKeyCheck,
    RowCheck,
    date_range_check,
    run_checks,
)
from parcelback.plans.inputs import Exports, Tables, hot_order_keys
from parcelback.session import run_concurrently
from parcelback.sources import files
from parcelback.sources.readers import create_small_df
from parcelback.sources.sinks import (
    publish_audit,
    log_failed_checks,
    write_report,
    write_table,
)
from parcelback.sources.workspace import output_folder, shared_folder

# Maps each clean table to its source export and key column.
CLEAN_TABLES = {
    "orders_train": ("order_lines", ORDER),
    "orders_test": ("order_lines", ORDER),
    "payments": ("payments", ORDER),
    "payments_agg": ("payments", ORDER),
    "listings": ("listings", ITEM),
    "user_accounts": ("user_accounts", "user_id"),
}


def _build_clean_table(exports: Exports, table: str) -> DataFrame:
    builders = {
        "orders_train": exports.history_lines,
        "orders_test": lambda: exports.lines(since=exports.calendar.test_start).drop(
            LABEL
        ),
        "payments": exports.payments,
        "payments_agg": exports.payment_totals,
        "listings": exports.listings,
        "user_accounts": exports.users,
    }
    return builders[table]()


def _write_clean_table(exports: Exports, folder: str, table: str) -> DataFrame:
    return publish_audit(
        write_table(_build_clean_table(exports, table), f"{folder}/{table}"),
        folder,
        table,
    )


def clean_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Return typed, deduplicated order lines with their split.

    Writes the labelled period to `orders_train` and the test period, without the label, to `orders_test`.
    """
    write = partial(
        _write_clean_table,
        Exports(spark, data_dir, calendar),
        output_folder(spark, output_dir, "clean_orders"),
    )
    labelled, test = run_concurrently(
        spark, partial(write, "orders_train"), partial(write, "orders_test")
    )
    return labelled.unionByName(test, allowMissingColumns=True)


def clean_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep payments with an order id, parse timestamps and normalize method names. Writes `payments`."""
    return _write_clean_table(
        Exports(spark, data_dir),
        output_folder(spark, output_dir, "clean_payments"),
        "payments",
    )


def aggregate_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate payments per order: count, total, first and last time and dominant method. Writes `payments_agg`."""
    out = output_folder(spark, output_dir, "aggregate_payments")
    return _write_clean_table(Exports(spark, data_dir), out, "payments_agg")


def clean_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return typed listings with an active flag and their lifetime. Writes `listings`."""
    return _write_clean_table(
        Exports(spark, data_dir),
        output_folder(spark, output_dir, "clean_listings"),
        "listings",
    )


def clean_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Return typed users with a seller flag and their tenure. Writes `user_accounts`."""
    out = output_folder(spark, output_dir, "clean_users")
    return _write_clean_table(Exports(spark, data_dir, calendar), out, "user_accounts")


def build_clean_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Write all six clean tables, overwriting existing or partial output, and return their row count audit."""
    exports = Exports(spark, data_dir, calendar)
    out = output_folder(spark, output_dir, "build_clean_layer")

    def write_and_audit(table: str) -> dict:
        source_table, key = CLEAN_TABLES[table]
        stored = write_table(_build_clean_table(exports, table), f"{out}/{table}")
        return {
            "table_name": table,
            "source_rows": exports.raw(source_table).count(),
            "n_rows": stored.audit["n_rows"],
            "n_keys": stored.rows.selectExpr(f"count(DISTINCT {key})").first()[0],
        }

    audit = run_concurrently(
        spark, *(partial(write_and_audit, table) for table in CLEAN_TABLES)
    )
    write_report(spark, out, "row_audit", audit)
    return create_small_df(
        spark,
        audit,
        "table_name string, source_rows bigint, n_rows bigint, n_keys bigint",
    )


def _build_quality_checks(calendar: Calendar) -> dict[str, list[Check]]:
    aliases = ", ".join(f"'{alias}'" for alias in METHOD_ALIASES)
    return {
        "orders_train": [
            date_range_check(
                "train_dates", DATE, calendar.train_start, calendar.last_labelled_day
            ),
            ColumnCheck("train_label", LABEL, expected=True),
            UniqueKeyCheck("train_pairs", ORDER_ITEM_KEY, "warning"),
        ],
        "orders_test": [
            date_range_check(
                "test_dates", DATE, calendar.test_start, calendar.test_end
            ),
            ColumnCheck("test_label", LABEL, expected=False),
            UniqueKeyCheck("test_pairs", ORDER_ITEM_KEY, "warning"),
        ],
        "payments": [
            RowCheck("payment_key", f"{ORDER} IS NULL"),
            RowCheck("payment_alias", f"payment_method IN ({aliases})"),
        ],
        "listings": [
            RowCheck(
                "listing_active", "is_active IS DISTINCT FROM (close_date IS NULL)"
            ),
            UniqueKeyCheck("listing_key", [ITEM]),
        ],
        "user_accounts": [UniqueKeyCheck("user_key", ["user_id"])],
    }


class CleanLayer(Tables):
    """Reader for the tables that `build_clean_layer` wrote to `folder`."""

    def exists(self) -> bool:
        return files.exists(self.spark, f"{self.folder}/orders_train")

    def table(self, name: str) -> DataFrame:
        """Read a table using its stored schema."""
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def lines(self, since: date | None = None, before: date | None = None) -> DataFrame:
        lines = self.table("orders_train").unionByName(
            self.table("orders_test"), allowMissingColumns=True
        )
        lines = with_split(
            lines.filter(F.col(DATE) < (before or self.calendar.after_test)),
            self.calendar,
        )
        return lines.filter(F.col(DATE) >= since) if since else lines

    def listings(self) -> DataFrame:
        return self.table("listings")

    def users(self) -> DataFrame:
        return self.table("user_accounts")

    def payments(self) -> DataFrame:
        return self.table("payments")

    def payment_totals(self) -> DataFrame:
        return self.table("payments_agg")

    def hot_keys(self, *columns: str) -> HotKeys:
        return hot_order_keys(self.lines(), *columns)

    def paths(self) -> list[str]:
        return [f"{self.folder}/{name}" for name in CLEAN_TABLES]

    def column_accounts(self) -> DataFrame:
        """Return row, null and distinct counts for every stored column except `split`."""

        def profile_table(name: str) -> list[dict]:
            table = self.table(name).drop("split")
            # Floating-point sums depend on summation order, so their distinct count is not meaningful.
            distinct_exprs = {
                c: "null" if c == "sum_amount" else f"count(DISTINCT {c})"
                for c in table.columns
            }
            counts = table.selectExpr(
                *(
                    f"array(count(1), count_if({c} IS NULL), {expr})"
                    for c, expr in distinct_exprs.items()
                )
            )
            return [
                {
                    "table_name": name,
                    "column_name": column,
                    **dict(zip(("n_rows", "n_null", "n_distinct"), stats)),
                }
                for column, stats in zip(table.columns, counts.first())
            ]

        profiles = run_concurrently(
            self.spark, *(partial(profile_table, name) for name in CLEAN_TABLES)
        )
        schema = "table_name string, column_name string, n_rows bigint, n_null bigint, n_distinct bigint"
        return create_small_df(
            self.spark, [row for rows in profiles for row in rows], schema
        )

    def check(self, report_dir: str | None = None) -> DataFrame:
        """Run all checks, write `check_report.json` with schemas and the overall status, and return the results."""
        checks = _build_quality_checks(self.calendar)

        def validate_table(name: str) -> tuple[dict, list]:
            table = self.table(name)
            return dict(table.dtypes), (
                run_checks(table, checks[name]).collect() if name in checks else []
            )

        schemas, table_results = zip(
            *run_concurrently(
                self.spark, *(partial(validate_table, name) for name in CLEAN_TABLES)
            )
        )
        results = [row.asDict() for rows in table_results for row in rows]
        log_failed_checks(results)
        errors = [
            result
            for result in results
            if result["severity"] == "error" and not result["passed"]
        ]
        report = {"verdict": "failed" if errors else "passed", "results": results}
        report["schemas"] = dict(zip(CLEAN_TABLES, schemas))
        write_report(self.spark, report_dir or self.folder, "check_report", report)
        schema = "check_name string, severity string, n_checked bigint, n_violations bigint, passed boolean"
        return create_small_df(self.spark, results, schema)


def open_tables(
    spark: SparkSession, folder: str, calendar: Calendar = CALENDAR
) -> Tables:
    """Open `folder` as a clean layer if it contains one, otherwise as raw exports."""
    layer = CleanLayer(spark, folder.rstrip("/"), calendar)
    return layer if layer.exists() else Exports(spark, folder, calendar)


def get_or_build_clean_layer(source: Tables) -> CleanLayer:
    """Return `source` if it is a clean layer, otherwise the clean layer built from its exports.

    The layer is built once and cached in a shared directory keyed by the fingerprint of the source files.
    """
    if isinstance(source, CleanLayer):
        return source
    spark = source.spark
    folder = f"{shared_folder(source.spark)}/clean-layer-{source.fingerprint()}"
    if not files.read_marker(spark, f"{folder}/row_audit.json"):
        build_clean_layer(spark, source.folder, folder, calendar=source.calendar)
    return CleanLayer(spark, folder, source.calendar)


def check_clean_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Validate the clean layer stored in `data_dir` or `output_dir`, building it only if none exists."""
    source = open_tables(spark, data_dir, calendar)
    out = output_folder(spark, output_dir, "check_clean_layer")
    layer = (
        source if isinstance(source, CleanLayer) else CleanLayer(spark, out, calendar)
    )
    if not layer.exists():
        run_concurrently(
            spark,
            *(
                partial(_write_clean_table, source, out, table)
                for table in CLEAN_TABLES
            ),
        )
    return layer.check(out)
