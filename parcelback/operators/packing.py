"""Bit packing to shrink rows in chained shuffle joins, where every column takes a 64-bit word whatever its range."""

from collections.abc import Collection, Sequence
from functools import partial
from itertools import batched, count
from typing import NamedTuple

from pyspark.sql import DataFrame

from parcelback.session import run_concurrently

_WORD_BITS = 63
_MAX_FIELD_BITS = 32
_MAX_TEXT_CARDINALITY = 31
_INTEGRAL_TYPES = ("boolean", "tinyint", "smallint", "int", "bigint")


class _PackedField(NamedTuple):
    """A column's encoding: `code` is SQL yielding 1 to `n_codes` or null; `value` is a SQL template to decode it."""

    name: str
    n_codes: int
    code: str
    value: str


def _number_fields(table: DataFrame) -> list[_PackedField]:
    """Build encodings for integer, boolean and date columns as offsets from the column minimum."""
    casts = {
        name: (f"bigint({name})", f"{dtype}({{}})")
        for name, dtype in table.dtypes
        if dtype in _INTEGRAL_TYPES
    }
    for name in (name for name, dtype in table.dtypes if dtype == "date"):
        casts[name] = f"bigint(unix_date({name}))", "date_from_unix_date(int({}))"
    if not casts:
        return []
    ranges = table.selectExpr(
        *(f"array(ifnull(min({e}), 0), ifnull(max({e}), 0))" for e, _ in casts.values())
    ).first()
    return [
        _PackedField(
            name,
            high - low + 1,
            f"{to_long} - ({low}L) + 1",
            from_long.format(f"{{}} - 1 + ({low}L)"),
        )
        for (name, (to_long, from_long)), (low, high) in zip(
            casts.items(), ranges, strict=True
        )
    ]


def _text_fields(table: DataFrame) -> list[_PackedField]:
    """Build dictionary encodings for string columns with at most `_MAX_TEXT_CARDINALITY` distinct values."""
    fields = []
    for name in (name for name, dtype in table.dtypes if dtype == "string"):
        hex_values = (
            table.select(name)
            .dropna()
            .distinct()
            .limit(_MAX_TEXT_CARDINALITY + 1)
            .selectExpr(f"hex({name})")
            .collect()
        )
        if 0 < len(hex_values) <= _MAX_TEXT_CARDINALITY:
            literals = ", ".join(
                f"string(X'{hex_value}')" for (hex_value,) in hex_values
            )
            code = f"array_position(array({literals}), {name})"
            value = f"get(array({literals}), int({{}}) - 1)"
            fields.append(_PackedField(name, len(hex_values), code, value))
    return fields


class BitPacker:
    """Packs the narrow columns of materialized tables into 64-bit words and unpacks them after the tables are joined.

    Each column's bit width is derived from its observed values. Columns that need too many bits are left unchanged.
    """

    def __init__(self) -> None:
        self._words = (f"_word_{index}" for index in count())
        self._values: dict[str, list[str]] = {}

    def pack(self, table: DataFrame, keep: Collection[str]) -> DataFrame:
        """Replace the narrow columns of `table`, except those in `keep`, with packed words."""
        return self.pack_all([(table, keep)])[0]

    def pack_all(
        self, tables: Sequence[tuple[DataFrame, Collection[str]]]
    ) -> list[DataFrame]:
        """Pack several tables, each with its own `keep` columns. Column statistics are collected concurrently."""
        jobs = [
            partial(fn, table.drop(*keep))
            for table, keep in tables
            for fn in (_number_fields, _text_fields)
        ]
        encodings = batched(run_concurrently(tables[0][0].sparkSession, *jobs), 2)
        return [
            self._folded(table, numbers + strings)
            for (table, _), (numbers, strings) in zip(tables, encodings)
        ]

    def _folded(self, table: DataFrame, fields: Sequence[_PackedField]) -> DataFrame:
        fields = [
            field for field in fields if field.n_codes.bit_length() <= _MAX_FIELD_BITS
        ]
        codes_by_word, bit_offset = {}, _WORD_BITS
        for field in fields:
            bit_width = field.n_codes.bit_length()
            if bit_offset + bit_width > _WORD_BITS:
                word, bit_offset = next(self._words), 0
            codes_by_word.setdefault(word, []).append(
                f"shiftleft(ifnull({field.code}, 0L), {bit_offset})"
            )
            code = f"nullif(shiftright({word}, {bit_offset}) & {2**bit_width - 1}L, 0L)"
            self._values.setdefault(word, []).append(
                f"{field.value.format(code)} AS {field.name}"
            )
            bit_offset += bit_width
        word_exprs = (
            f"{' | '.join(codes)} AS {word}" for word, codes in codes_by_word.items()
        )
        return table.selectExpr("*", *word_exprs).drop(
            *(field.name for field in fields)
        )

    def unpack(self, rows: DataFrame) -> DataFrame:
        """Restore the columns of all packed tables. They are null where an outer join found no match."""
        decode_exprs = (expr for exprs in self._values.values() for expr in exprs)
        return (
            rows.selectExpr("*", *decode_exprs).drop(*self._values)
            if self._values
            else rows
        )
