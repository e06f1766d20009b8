"""Data quality audits for cleaned order lines: label balance, label leakage, and join and history coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelback.config import (
    AS_OF,
    CALENDAR,
    DATE,
    DIMENSIONS,
    ENTITIES,
    ITEM,
    LABEL,
    ORDER,
    SPLITS,
    Calendar,
)
from parcelback.functions.dates import as_of_date
from parcelback.functions.reshape import to_column_exprs, named, unpivot_expressions
from parcelback.operators.cleaning import LEAKING_FIELDS


def label_balance(lines: DataFrame) -> DataFrame:
    """Return the row count, date range and label distribution of each split."""
    return lines.groupBy("split").agg(
        *named(
            n_lines="count(1)",
            first_date=f"min({DATE})",
            last_date=f"max({DATE})",
            n_true=f"count_if({LABEL})",
            n_false=f"count_if(NOT {LABEL})",
            n_null=f"count_if({LABEL} IS NULL)",
            return_rate=f"avg(int({LABEL}))",
        )
    )


def audit_label_leakage(lines: DataFrame) -> DataFrame:
    """Compute the return rate of labelled lines with and without each field that is populated after the order."""
    non_null_flags = unpivot_expressions(
        {name: f"{name} IS NOT NULL" for name in LEAKING_FIELDS},
        "field_name",
        "is_filled",
    )
    base_rate = "sum(n_returns) OVER (PARTITION BY field_name) / sum(n_lines) OVER (PARTITION BY field_name)"
    return (
        lines.filter(f"{LABEL} IS NOT NULL")
        .select(non_null_flags, LABEL)
        .groupBy("field_name", "is_filled")
        .agg(
            *named(
                n_lines="count(1)",
                n_returns=f"count_if({LABEL})",
                return_rate=f"avg(int({LABEL}))",
            )
        )
        .withColumn("lift", F.expr(f"try_divide(return_rate, {base_rate})"))
    )


def join_coverage(
    lines: DataFrame, listings: DataFrame, users: DataFrame, payments: DataFrame
) -> DataFrame:
    """Count the lines in each split that match each lookup: listing, buyer, seller and payment.

    Join keys from both sides go through one aggregation instead of four joins, so hot keys are combined map-side.
    """
    join_keys = {
        "listing": ITEM,
        "buyer": "buyer_id",
        "seller": "seller_id",
        "payment": ORDER,
    }
    lookup_keys = (
        listings.select(unpivot_expressions({"listing": ITEM}, "lookup", "key"))
        .union(
            users.select(
                unpivot_expressions(
                    {"buyer": "user_id", "seller": "user_id"}, "lookup", "key"
                )
            )
        )
        .union(
            payments.select(unpivot_expressions({"payment": ORDER}, "lookup", "key"))
        )
    )
    key_counts = (
        lines.select(unpivot_expressions(join_keys, "lookup", "key"), "split")
        .unionByName(lookup_keys, allowMissingColumns=True)
        .groupBy("key", "lookup")
        .agg(
            *named(
                found="bool_or(split IS NULL)",
                **{s: f"count_if(split = '{s}')" for s in SPLITS},
            )
        )
    )
    return (
        key_counts.select(
            "lookup",
            "key",
            "found",
            unpivot_expressions({s: s for s in SPLITS}, "split", "n"),
        )
        .filter("n > 0")
        .groupBy("split", "lookup")
        .agg(
            *named(
                n_lines="sum(n)",
                n_null_key="sum(if(key IS NULL, n, 0))",
                n_matched="sum(if(key IS NOT NULL AND found, n, 0))",
                n_unmatched="sum(if(key IS NOT NULL AND NOT found, n, 0))",
            )
        )
        .withColumn("matched_share", F.expr("n_matched / n_lines"))
    )


def history_coverage(
    lines_with_listings: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Count the lines in each split whose buyer, seller, item, micro-category or city has prior order history."""
    keys = [f"'{entity}', {column}, null" for entity, column in ENTITIES.items()]
    keys += [
        f"'{dimension}', null, {column}" for dimension, column in DIMENSIONS.items()
    ]
    unpivoted_keys = F.expr(
        f"stack({len(keys)}, {', '.join(keys)}) AS (entity, id, text)"
    )
    flag_exprs = {
        "has_key": "id IS NOT NULL OR text IS NOT NULL",
        "seen": f"min({AS_OF}) OVER (PARTITION BY id, text, entity) < {AS_OF}",
    }
    return (
        lines_with_listings.select(
            unpivoted_keys, "split", as_of_date(calendar).alias(AS_OF)
        )
        .groupBy("id", "text", "entity", "split", AS_OF)
        .agg(*named(n="count(1)"))
        .withColumns(to_column_exprs(flag_exprs))
        .groupBy("split", "entity")
        .agg(
            *named(
                n_lines="sum(n)",
                n_null_key="sum(if(has_key, 0, n))",
                n_seen="sum(if(has_key AND seen, n, 0))",
                n_unseen="sum(if(has_key AND NOT seen, n, 0))",
            )
        )
        .withColumn("seen_share", F.expr("n_seen / n_lines"))
    )
