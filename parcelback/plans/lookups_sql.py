"""DuckDB reference query for `build_lookup_layer`."""

from parcelback.config import DIMENSIONS, ENTITIES
from parcelback.plans import encoding_sql, history_sql


def _audit(
    name: str,
    source_query: str,
    predicate: str,
    key: str,
    count_col: str,
    value_col: str,
) -> str:
    return f"""
        SELECT '{name}' AS table_name, count(*) AS n_rows, count(DISTINCT {key}) AS n_keys,
               coalesce(sum({count_col}), 0)::BIGINT AS count_sum, coalesce(sum({value_col}), 0)::DOUBLE AS value_sum
        FROM ({source_query}) WHERE {predicate}"""


def _build_audit_queries(
    kind: str, history_query: str, encoding_query: str
) -> list[str]:
    seller_args = encoding_sql.SELLER_ENCODING, f"is_snapshot = {kind == 'snapshot'}"
    return [
        *(
            _audit(
                f"hist_{e}_{kind}",
                history_query,
                f"entity = '{e}'",
                "entity_id",
                *_HISTORY_SUMS,
            )
            for e in ENTITIES
        ),
        *(
            _audit(
                f"te_{d}_{kind}",
                encoding_query,
                f"dimension = '{d}'",
                "category",
                "te_count",
                "te",
            )
            for d in DIMENSIONS
        ),
        _audit(
            f"te_seller_{kind}",
            *seller_args,
            "seller_id",
            "seller_te_count",
            "seller_te",
        ),
    ]


_HISTORY_SUMS = "past_orders", "past_returns"
_PRICE_SUMS = "microcat_price_count", "microcat_median_price"

BUILD_LOOKUP_LAYER = " UNION ALL ".join(
    [
        *_build_audit_queries(
            "daily", history_sql.HISTORY_DAILY, encoding_sql.CATEGORY_ENCODING_DAILY
        ),
        *_build_audit_queries(
            "snapshot",
            history_sql.HISTORY_SNAPSHOT,
            encoding_sql.CATEGORY_ENCODING_SNAPSHOT,
        ),
        _audit(
            "microcat_price_stats",
            encoding_sql.MICROCAT_PRICE_STATS,
            "true",
            "microcat_name",
            *_PRICE_SUMS,
        ),
    ]
)
