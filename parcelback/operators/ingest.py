"""Parse CSV exports line by line, so that a malformed line cannot corrupt other records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parcelback.config import DATE
from parcelback.functions.reshape import to_column_exprs, named
from parcelback.functions.text import has_valid_quotes, parse_field, split_fields
from parcelback.operators.cleaning import parse_order_dates
from parcelback.operators.joins import join_with_auto_broadcast
from parcelback.sources.schemas import export_schema
from parcelback.sources.workspace import materialize

LINE_COLUMNS = ["line_id", "export_name", "file_name", "raw_line"]


def _split_if_valid(line_col: str) -> Column:
    return F.when(has_valid_quotes(line_col), split_fields(line_col))


def _parse_lines(
    lines: DataFrame,
    export: str,
    indices: Sequence[int | str],
    n_fields: int | str,
    is_header: str,
) -> DataFrame:
    """Parse and validate lines. `indices` (field positions), `n_fields` (expected count) and `is_header` are SQL."""
    schema = export_schema(export)
    field_exprs = {
        column.name: f"get(fields, {index})"
        for index, column in zip(indices, schema, strict=True)
    }
    bad_value_count = " + ".join(
        f"if({column.name} IS NULL AND {field_exprs[column.name]} != '', 1, 0)"
        for column in schema
        if column.dataType != StringType()
    )
    validation_exprs = {
        "status": f"""CASE WHEN raw_line = '' OR {is_header} THEN 'skipped'
                           WHEN fields IS NULL THEN 'bad_quotes' WHEN {n_fields} IS NULL THEN 'bad_header'
                           WHEN size(fields) > {n_fields} THEN 'too_many_fields' ELSE 'ok' END""",
        "is_padded": f"size(fields) < {n_fields}",
        "n_bad_values": bad_value_count,
    }
    return (
        lines.withColumn("fields", _split_if_valid("raw_line"))
        .withColumns(
            {
                column.name: parse_field(field_exprs[column.name], column.dataType)
                for column in schema
            }
        )
        .withColumns(to_column_exprs(validation_exprs))
        .select(*LINE_COLUMNS, *schema.names, *validation_exprs)
    )


def parse_export(lines: DataFrame, export: str) -> DataFrame:
    """Parse one export's rows of `export_lines` into typed columns by position, skipping the unnamed index column.

    `status` is skipped (empty or header), bad_quotes, too_many_fields or ok. On ok lines, `is_padded` flags
    missing trailing fields and `n_bad_values` counts fields that fail type conversion; both load as null.
    """
    n_fields = len(export_schema(export)) + 1
    return _parse_lines(
        lines.filter(f"export_name = '{export}'"),
        export,
        range(1, n_fields),
        n_fields,
        "startswith(raw_line, ',')",
    )


def parse_by_header(lines: DataFrame, headers: DataFrame, export: str) -> DataFrame:
    """Parse the output of `read_csv_lines` like `parse_export`, but resolve columns from each file's header.

    Unknown and unnamed columns are dropped, and missing columns are null. Duplicate column names resolve to the
    first occurrence. If a header has malformed quotes, the lines of its file get status bad_header. Repeated
    headers are treated as data.
    """
    index_exprs = [
        f"int(array_position(names, '{name}')) - 1"
        for name in export_schema(export).names
    ]
    layouts = headers.withColumn("names", _split_if_valid("header")).selectExpr(
        "file_path",
        "header",
        "array_size(names) AS width",
        f"array({', '.join(index_exprs)}) AS places",
    )
    joined_df = join_with_auto_broadcast(lines, materialize(layouts), ["file_path"])
    is_first_match = F.expr(
        "row_number() OVER (PARTITION BY file_path ORDER BY raw_line) = 1"
    )
    flagged_df = joined_df.filter("raw_line != header").withColumn(
        "is_header", F.lit(False)
    )
    flagged_df = flagged_df.union(
        joined_df.filter("raw_line = header").withColumn("is_header", is_first_match)
    )
    lines_with_id = flagged_df.withColumns(
        {"line_id": F.monotonically_increasing_id(), "export_name": F.lit(export)}
    )
    return _parse_lines(
        lines_with_id,
        export,
        [f"places[{i}]" for i in range(len(index_exprs))],
        "width",
        "is_header",
    )


def parse_orders(lines: DataFrame) -> DataFrame:
    """Parse the order export and its dates. Otherwise valid lines with no order date get status bad_date."""
    parsed_df = parse_order_dates(parse_export(lines, "order_lines"))
    return parsed_df.withColumn(
        "status", F.expr(f"if(status = 'ok' AND {DATE} IS NULL, 'bad_date', status)")
    )


def get_valid_rows(parsed_df: DataFrame, export: str, *extra_columns: str) -> DataFrame:
    """Return the typed rows with status ok."""
    return parsed_df.filter("status = 'ok'").selectExpr(
        *extra_columns, *export_schema(export).names
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return malformed lines with their source file, raw text and rejection reason."""
    return parsed_df.filter("status NOT IN ('ok', 'skipped')").selectExpr(
        *LINE_COLUMNS, "status AS reason"
    )


def summarise_line_statuses(parsed_df: DataFrame) -> DataFrame:
    """Count each file's data lines by parse outcome, along with its invalid values."""
    return parsed_df.groupBy("export_name", "file_name").agg(
        *named(
            n_lines="count_if(status != 'skipped')",
            n_bad_quotes="count_if(status = 'bad_quotes')",
            n_too_many_fields="count_if(status = 'too_many_fields')",
            n_loaded="count_if(status = 'ok')",
            n_padded="count_if(status = 'ok' AND is_padded)",
            n_bad_values="sum(if(status = 'ok', n_bad_values, 0))",
        )
    )
