"""The four feature layers: base (24), history (27), encoded (4) and advanced (10).

Every step is a left join to a table with unique keys, and id columns are retained until `select_features`,
so order lines are never dropped or duplicated. The steps are stateless and also run on streaming DataFrames.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby
from operator import itemgetter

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
    LINE_IDS,
    MICROCAT,
    ORDER,
    SMOOTHING,
    WINDOW_DAYS,
    Calendar,
    Smoothing,
)
from parcelback.functions.dates import as_of_date, full_days_between
from parcelback.functions.numbers import smoothed_rate
from parcelback.functions.reshape import to_column_exprs
from parcelback.operators.cleaning import LEAKING_FIELDS
from parcelback.operators.encoding import (
    CATEGORY_KEY,
    unpivot_dimensions,
    target_encoding,
)
from parcelback.operators.history import COUNTERS, frozen_history
from parcelback.operators.joins import (
    NO_HOT_KEYS,
    Codebook,
    HotKeys,
    join_with_auto_broadcast,
)
from parcelback.operators.packing import BitPacker

SECOND_BUILD_PREFIX = "second"

# A lookup table, with columns named as the feature expressions expect, and its join keys.
_Join = tuple[DataFrame, list[str]]

_BASE_EXPRS = {
    "order_dow": "weekday(order_create_date) + 1",
    "order_dom": "dayofmonth(order_create_date)",
    "is_weekend": "tinyint(weekday(order_create_date) >= 5)",
    "order_price": "order_price",
    "log_order_price": "ln(order_price + 1)",
    "delivery_service": "delivery_service",
    "platform_id": "platform_id",
    "city": "city",
    "category_name": "category_name",
    "microcat_name": "microcat_name",
    "item_lifetime_at_order": "datediff(order_create_date, start_day)",
    "is_active_at_order": "tinyint(close_day IS NULL OR close_day > order_create_date)",
    "buyer_gender": "buyer_gender",
    "buyer_iscompany": "tinyint(buyer_iscompany)",
    "buyer_isblocked": "tinyint(buyer_isblocked)",
    "buyer_tenure_days": "buyer_tenure_days",
    "buyer_is_seller": "tinyint(buyer_is_seller)",
    "seller_iscompany": "tinyint(seller_iscompany)",
    "seller_isblocked": "tinyint(seller_isblocked)",
    "seller_tenure_days": "seller_tenure_days",
    "n_pay": "n_pay",
    "pay_sum_amount": "sum_amount",
    "dominant_payment_method": "dominant_payment_method",
    "pay_to_price_ratio": "try_divide(sum_amount, order_price)",
}

# Templates for the nine history features derived from each entity's counters.
_ENTITY_EXPR_TEMPLATES = {
    "{e}_past_orders": "coalesce({e}_past_orders, 0)",
    "{e}_past_returns": "coalesce({e}_past_returns, 0)",
    "{e}_past_return_rate": "try_divide({e}_past_returns, {e}_past_orders)",
    "{e}_past_avg_price": "try_divide({e}_past_price_sum, {e}_past_orders)",
    "{e}_days_since_last_order": "datediff(order_create_date, {e}_last_order_date)",
    "{e}_past_30d_orders": "coalesce({e}_past_30d_orders, 0)",
    "{e}_past_30d_return_rate": "try_divide({e}_past_30d_returns, {e}_past_30d_orders)",
    "{e}_past_7d_orders": "coalesce({e}_past_7d_orders, 0)",
    "{e}_past_7d_return_rate": "try_divide({e}_past_7d_returns, {e}_past_7d_orders)",
}
_HISTORY_EXPRS = {
    name.format(e=e): sql.format(e=e)
    for e in ENTITIES
    for name, sql in _ENTITY_EXPR_TEMPLATES.items()
}

_ADVANCED_EXPRS = {
    "seller_te_count": "seller_past_orders",
    **{
        f"{e}_dynamics_{days}d_diff": f"{e}_past_{days}d_return_rate - {e}_past_return_rate"
        for e in ("buyer", "seller")
        for days in WINDOW_DAYS
    },
    "microcat_median_price": "microcat_median_price",
    "price_to_microcat_median": "if(microcat_median_price > 0, order_price / microcat_median_price, null)",
    "log_price_to_microcat_median": """
        if(microcat_median_price > 0, ln(order_price + 1) - ln(microcat_median_price + 1), null)""",
    "is_first_sale": "tinyint(item_past_orders = 0)",
}

BASE_FEATURES = [*_BASE_EXPRS]
HISTORY_FEATURES = [*_HISTORY_EXPRS]
ENCODED_FEATURES = [
    f"{dimension}_{suffix}" for dimension in DIMENSIONS for suffix in ("te", "te_count")
]
ADVANCED_FEATURES = ["seller_te", *_ADVANCED_EXPRS]
FEATURES_BY_LAYER = {
    1: BASE_FEATURES,
    2: HISTORY_FEATURES,
    3: ENCODED_FEATURES,
    4: ADVANCED_FEATURES,
}

CATEGORICAL_FEATURES = [
    "delivery_service",
    "platform_id",
    "city",
    "category_name",
    "microcat_name",
    "buyer_gender",
    "dominant_payment_method",
]


def get_features_up_to_layer(layer: int) -> list[str]:
    """Return the feature names of layers 1 through `layer` (24, 51, 55 or 65 features)."""
    if layer not in FEATURES_BY_LAYER:
        raise ValueError(f"there is no feature layer {layer}")
    return [
        name
        for layer_number in range(1, layer + 1)
        for name in FEATURES_BY_LAYER[layer_number]
    ]


def _select_with_prefix(
    df: DataFrame, prefix: str, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return df.selectExpr(
        *keys, *(f"{column} AS {prefix}_{column}" for column in columns)
    )


def listing_lookup(listings: DataFrame) -> DataFrame:
    """Return each item's category, micro-category and listing start and close dates."""
    date_exprs = ["date(starttime) AS start_day", "date(close_date) AS close_day"]
    return listings.selectExpr(ITEM, "category_name", MICROCAT, *date_exprs)


def with_listing(
    lines: DataFrame, listings: DataFrame, hot: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Join order lines to `listing_lookup` on item id."""
    return hot.join(lines, listing_lookup(listings), [ITEM])


def _payment_join(payment_totals: DataFrame) -> _Join:
    """Return the payment lookup and its join keys: order id, plus order date for point-in-time totals."""
    keys = [key for key in (ORDER, DATE) if key in payment_totals.columns]
    return (
        payment_totals.select(*keys, "n_pay", "sum_amount", "dominant_payment_method"),
        keys,
    )


def _account_joins(df: DataFrame, users: DataFrame) -> Iterator[_Join]:
    attributes = [column for column in users.columns if column != "user_id"]
    for role in ("seller", "buyer"):
        key = ENTITIES[role]
        if key in df.columns:
            yield _select_with_prefix(users, role, [f"user_id AS {key}"], attributes), [
                key
            ]


def _history_joins(history: Mapping[str, DataFrame]) -> Iterator[_Join]:
    # Join the smallest history first, since each join widens the rows shuffled by the next.
    for entity in ("item", "buyer", "seller"):
        counters = history[entity].withColumnsRenamed(
            {name: f"{entity}_{name}" for name in COUNTERS}
        )
        yield counters, [ENTITIES[entity], AS_OF]


def with_accounts(
    df: DataFrame, users: DataFrame, hot: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Join seller and buyer account attributes, prefixed by role, for whichever id columns `df` has."""
    for accounts, keys in _account_joins(df, users):
        df = hot.join(df, accounts, keys)
    return df


def entity_history(
    lines: DataFrame, calendar: Calendar = CALENDAR, hot: HotKeys | None = None
) -> dict[str, DataFrame]:
    """Build the counters `add_history` needs for these materialized lines; one shuffle per entity if `hot` is set."""
    history = {
        entity: frozen_history(lines, [key], calendar, hot)
        for entity, key in ENTITIES.items()
    }
    # A row with no past orders is equivalent to a missing row, and most items have only that row.
    return history | {"item": history["item"].filter("past_orders > 0")}


def add_history(
    lines: DataFrame,
    history: Mapping[str, DataFrame],
    hot: HotKeys = NO_HOT_KEYS,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Add layer 2 features. `history` maps each entity to its daily and/or frozen counters by id and `as_of_date`."""
    df = lines.withColumn(AS_OF, as_of_date(calendar))
    for counters, keys in _history_joins(history):
        df = hot.join(df, counters, keys)
    return df.withColumns(to_column_exprs(_HISTORY_EXPRS))


def category_encodings(
    listed: DataFrame, calendar: Calendar = CALENDAR, smoothing: Smoothing = SMOOTHING
) -> DataFrame:
    """Compute the target encodings that `add_encodings` needs for these order lines."""
    return target_encoding(
        frozen_history(unpivot_dimensions(listed), CATEGORY_KEY, calendar),
        "te",
        smoothing,
    )


def _encoding_defaults(name: str, smoothing: Smoothing) -> dict:
    """Return expressions that default values with no history to the prior and a count of zero."""
    return {
        name: F.coalesce(name, F.lit(smoothing.prior)),
        f"{name}_count": F.coalesce(f"{name}_count", F.lit(0)),
    }


def add_encodings(
    listed: DataFrame,
    encodings: DataFrame,
    calendar: Calendar = CALENDAR,
    smoothing: Smoothing = SMOOTHING,
) -> DataFrame:
    """Add layer 3 features from a materialized table of `te` and `te_count` by dimension, category and `as_of_date`."""
    df = listed.withColumn(AS_OF, as_of_date(calendar))
    for dimension, column in DIMENSIONS.items():
        lookup = encodings.filter(f"dimension = '{dimension}'")
        lookup = _select_with_prefix(
            lookup, dimension, [f"category AS {column}", AS_OF], ["te", "te_count"]
        )
        df = join_with_auto_broadcast(df, lookup, [column, AS_OF]).withColumns(
            _encoding_defaults(f"{dimension}_te", smoothing)
        )
    return df


def add_user_encoding(
    lines: DataFrame,
    role: str,
    smoothing: Smoothing,
    hot: HotKeys = NO_HOT_KEYS,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Add the buyer's or seller's smoothed past return rate `<role>_te` and `<role>_te_count` to materialized lines."""
    key, name = ENTITIES[role], f"{role}_te"
    encodings = target_encoding(
        frozen_history(lines, [key], calendar).filter("past_orders > 0"),
        name,
        smoothing,
    )
    encoded_df = hot.join(
        lines.withColumn(AS_OF, as_of_date(calendar)), encodings, [key, AS_OF]
    )
    return encoded_df.withColumns(_encoding_defaults(name, smoothing))


def add_advanced(
    df: DataFrame, medians: DataFrame, smoothing: Smoothing = SMOOTHING
) -> DataFrame:
    """Add layer 4 features on top of layer 2. The seller encoding is derived from seller counters without a join.

    `medians` is a materialized table with one median per micro-category, or per micro-category and order date.
    """
    keys = [key for key in (MICROCAT, DATE) if key in medians.columns]
    seller_te = smoothed_rate("seller_past_returns", "seller_past_orders", smoothing)
    joined_df = join_with_auto_broadcast(
        df, medians.select(*keys, "microcat_median_price"), keys
    )
    return joined_df.withColumns(
        {"seller_te": seller_te} | to_column_exprs(_ADVANCED_EXPRS)
    )


def select_features(
    df: DataFrame, features: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Select the ids, split, `features` and `extra_columns`. Raise if a feature is unavailable at order time."""
    leaking_features = set(features) & {*LEAKING_FIELDS, LABEL}
    if leaking_features:
        raise ValueError(
            f"not known when the order is placed: {sorted(leaking_features)}"
        )
    return df.selectExpr(*LINE_IDS, "split", *features, *extra_columns)


def _large_joins(
    listed: DataFrame, lookups: Mapping[str, DataFrame], layer: int
) -> Iterator[_Join]:
    """Yield the lookups whose size scales with order volume, in join order."""
    yield _payment_join(lookups["paid"])
    if "users" in lookups:
        yield from _account_joins(listed, lookups["users"])
    if layer >= 2:
        yield from _history_joins(lookups)


def _apply_joins(
    df: DataFrame,
    joins: Iterable[_Join],
    hot: HotKeys,
    calendar: Calendar,
    codebooks: Sequence[Codebook],
    packed: bool,
) -> DataFrame:
    """Join lookups to the order lines. Consecutive joins on the same keys share a shuffle."""
    packer = BitPacker()
    for codebook in codebooks:
        df = codebook.pack(df)
    if packed:
        joins = list(joins)
        df, *lookups = packer.pack_all([(df, [*LINE_IDS, *ENTITIES.values()]), *joins])
        joins = [
            (lookup, keys) for lookup, (_, keys) in zip(lookups, joins, strict=True)
        ]
    for keys, join_group in groupby(joins, itemgetter(1)):
        if AS_OF in keys:
            df = df.withColumn(AS_OF, as_of_date(calendar))
        df = hot.join_all(df, [lookup for lookup, _ in join_group], keys)
    df = packer.unpack(df)
    for codebook in codebooks:
        df = codebook.unpack(df)
    return df


def _derive_features(
    joined_df: DataFrame,
    lookups: Mapping[str, DataFrame],
    layer: int,
    calendar: Calendar,
) -> DataFrame:
    """Compute features for order lines already joined to all `_large_joins` lookups."""
    df = joined_df.withColumns(
        to_column_exprs(_BASE_EXPRS | _HISTORY_EXPRS if layer >= 2 else _BASE_EXPRS)
    )
    if layer >= 3:
        df = add_encodings(df, lookups["encodings"], calendar)
    if layer >= 4:
        df = add_advanced(df, lookups["medians"])
    return df


def add_layers(
    listed: DataFrame,
    lookups: Mapping[str, DataFrame],
    layer: int,
    hot: HotKeys = NO_HOT_KEYS,
    calendar: Calendar = CALENDAR,
    codebooks: Sequence[Codebook] = (),
    packed: bool = False,
) -> DataFrame:
    """Add the features of layers 1 through `layer` to the output of `with_listing`.

    `lookups` holds `users` and `paid`, plus the `buyer`, `seller` and `item` histories from layer 2, `encodings`
    from layer 3 and `medians` for layer 4. Omit `users` if `with_accounts` was applied to the histories: they are
    narrow and already partitioned by user, which saves two shuffles of the wide order lines. String columns covered
    by `codebooks` are dictionary-encoded for the shuffles. If `packed` is set, the order lines and lookups must be
    materialized tables, and are bit-packed with `BitPacker` for the shuffles.
    """
    joined_df = _apply_joins(
        listed, _large_joins(listed, lookups, layer), hot, calendar, codebooks, packed
    )
    return _derive_features(joined_df, lookups, layer, calendar)


def alias_as_second_build(lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prefix the non-key columns of a second-build lookup to avoid name collisions with the first build."""
    return _select_with_prefix(
        lookup,
        SECOND_BUILD_PREFIX,
        keys,
        [column for column in lookup.columns if column not in keys],
    )


def select_second_build(df: DataFrame) -> DataFrame:
    """Replace the first build's columns with their second-build counterparts."""
    renames = {
        column: column.removeprefix(f"{SECOND_BUILD_PREFIX}_")
        for column in df.columns
        if column.startswith(f"{SECOND_BUILD_PREFIX}_")
    }
    return df.drop(*renames.values()).withColumnsRenamed(renames)


def build_feature_comparison(
    listed: DataFrame,
    lookups_a: Mapping[str, DataFrame],
    lookups_b: Mapping[str, DataFrame],
    hot: HotKeys = NO_HOT_KEYS,
    calendar: Calendar = CALENDAR,
    codebooks: Sequence[Codebook] = (),
    packed: bool = False,
) -> DataFrame:
    """Compute all `add_layers` features per order line from two sets of lookups, as the structs `a` and `b`.

    `listed` must have the listing columns of both builds, the second prefixed by `alias_as_second_build`.
    Both sets of lookups are joined in the same shuffles, so no extra join is needed to align the results.
    """
    joins_b = (
        (alias_as_second_build(lookup, keys), keys)
        for lookup, keys in _large_joins(listed, lookups_b, 4)
    )
    joins = chain.from_iterable(
        zip(_large_joins(listed, lookups_a, 4), joins_b, strict=True)
    )
    joined_df = _apply_joins(listed, joins, hot, calendar, codebooks, packed)
    feature_struct = F.struct(*get_features_up_to_layer(4))
    df_with_a = _derive_features(joined_df, lookups_a, 4, calendar).select(
        *joined_df.columns, feature_struct.alias("a")
    )
    return _derive_features(
        select_second_build(df_with_a), lookups_b, 4, calendar
    ).select("a", feature_struct.alias("b"))


def with_user_as_of_day(history: DataFrame, role: str) -> DataFrame:
    """Recompute tenure and the seller flag as of the start of each day, for a daily history after `with_accounts`."""
    registration_col = f"{role}_registrationtime"
    first_listing_col = f"{role}_firstlistingdate"
    attributes = {
        f"{role}_tenure_days": full_days_between(
            F.col(registration_col), F.col(AS_OF).cast("timestamp_ntz")
        ),
        f"{role}_is_seller": F.expr(
            f"{role}_is_seller AND date({first_listing_col}) < {AS_OF}"
        ),
    }
    return history.withColumns(attributes).drop(registration_col, first_listing_col)
