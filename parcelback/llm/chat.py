"""Chat formatting with round-trip validation, using only built-in Spark functions.

Every rendered turn is parsed back by a deterministic parser. A mismatch with the source means that the content
conflicts with the grammar, so the turn is rendered again with more escaping until they match. Content that needs no
escaping is left unchanged. The assembled conversation is then parsed and validated again.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelback.llm.columns import column, null_safe_key, eval_once, null_to_empty
from parcelback.operators.joins import join_with_auto_broadcast
from parcelback.operators.ranking import with_salted_row_number
from parcelback.sources.workspace import materialize


@dataclass(frozen=True)
class ChatTemplate:
    r"""Chat template with the grammar `(opener role separator text closer)*`.

    Control strings, including the `reserved` ones, must not appear in a role or text. They are escaped with a backslash
    after their first character, as in `<\/turn>`, so the parser drops one backslash after any such character.
    """

    opener: str = "<turn>"
    separator: str = "<text>"
    closer: str = "</turn>"
    reserved: tuple[str, ...] = ("<|startoftext|>", "<|endoftext|>")

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self._controls):
            raise ValueError(
                "control strings need two or more characters and may not hold a backslash"
            )
        if sum(
            control in other for control in self._controls for other in self._controls
        ) > len(self._controls):
            raise ValueError("no control string may contain another")

    @property
    def _controls(self) -> list[str]:
        return [self.opener, self.separator, self.closer, *self.reserved]

    @property
    def _control(self) -> str:
        return "|".join(map(re.escape, self._controls))

    @property
    def _first_character(self) -> str:
        return f"({'|'.join(sorted({re.escape(control[0]) for control in self._controls}))})"

    def unescape(self, content: Column) -> Column:
        return F.regexp_replace(content, rf"{self._first_character}\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into (role, text) turns. Return null if it does not match the grammar."""
        expected = F.lit(self._controls[:3])

        def parse_turns(controls: Column, fields: Column) -> Column:
            in_order = controls == F.flatten(
                F.array_repeat(expected, (F.size(controls) / 3).cast("int"))
            )
            between_turns = F.array_join(F.filter(fields, lambda _, i: i % 3 == 0), "")
            turns = F.zip_with(
                F.filter(fields, lambda _, i: i % 3 == 1),
                F.filter(fields, lambda _, i: i % 3 == 2),
                lambda role, text: F.struct(
                    self.unescape(role).alias("role"), self.unescape(text).alias("text")
                ),
            )
            return F.when(in_order & (between_turns == ""), turns)

        return eval_once(
            F.regexp_extract_all(formatted, F.lit(self._control), 0),
            lambda controls: eval_once(
                F.split(formatted, self._control),
                lambda fields: parse_turns(controls, fields),
            ),
        )

    def render(self, turn: Column) -> Column:
        """Render a (role, text) turn without escaping its content."""
        return F.concat(
            F.lit(self.opener),
            turn["role"],
            F.lit(self.separator),
            turn["text"],
            F.lit(self.closer),
        )

    def escape(self, turn: Column) -> Column:
        """Return the turn with the least escaping that passes round-trip validation.

        Tries escaping, in order: nothing; control strings; control strings and literal escape sequences; every
        occurrence of a control string's first character.
        """
        lead = self._first_character

        def escape_with(pattern: str) -> Column:
            fields = (
                F.regexp_replace(turn[field], pattern, r"$1\\").alias(field)
                for field in ("role", "text")
            )
            return F.struct(*fields)

        def valid_or_null(escaped: Column) -> Column:
            return F.when(
                eval_once(self.render(escaped), self.parse) == F.array(turn), escaped
            )

        attempts = [
            turn,
            *map(
                escape_with,
                [
                    f"(?={self._control}){lead}",
                    rf"(?s)(?={self._control}|.\\){lead}",
                    lead,
                ],
            ),
        ]
        return F.coalesce(*(eval_once(escaped, valid_or_null) for escaped in attempts))

    def text_under_loss(self, formatted: Column, spans: Column) -> Column:
        """Extract the unescaped text of each loss span."""
        return F.transform(
            spans,
            lambda span: self.unescape(
                F.substring(formatted, span["start"] + 1, span["length"])
            ),
        )


def _with_piece_index(df: DataFrame, max_turns: int) -> DataFrame:
    """Add a `piece` index that splits parts with more than `max_turns` rows. It is 0 for all other parts."""
    counts = df.groupBy("conv_id", "part").count()
    hot_keys = materialize(
        counts.filter(F.col("count") > max_turns).select(
            null_safe_key("conv_id", "part").alias("key")
        )
    )
    if hot_keys.isEmpty():
        return df.selectExpr("*", "0L AS piece")
    keyed = df.withColumn("key", null_safe_key("conv_id", "part"))
    regular, oversized = (
        join_with_auto_broadcast(keyed, hot_keys, ["key"], how)
        for how in ("left_anti", "left_semi")
    )
    ranked = with_salted_row_number(oversized, ["key"], ["turn", "source"], "place")
    chunked = ranked.selectExpr(*df.columns, f"(place - 1) div {max_turns} AS piece")
    return regular.selectExpr(*df.columns, "0L AS piece").union(chunked)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 256,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Return one row per `conv_id`, `part` and `piece`, with the `formatted` text and its `loss_spans`.

    A span holds the zero-based `start` and the `length`, in code points, of one message from a role in `loss_roles`.
    A part covers `turns_per_part` turn numbers. If duplicate or null turn numbers push it over that many turns, it is
    split into pieces of that size. Long conversations are therefore spread across tasks and rows, and can be
    reassembled by ordering on part and piece. The job fails if any row fails the final round-trip validation.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept. Rows with a null conversation id form one conversation. Other columns are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    turn_number = F.coalesce(column(turn).cast("long"), F.lit(2**63 - 1))
    source = F.struct(
        null_to_empty(role).alias("role"), null_to_empty(text).alias("text")
    )
    normalized = turns.select(
        column(conv_id).alias("conv_id"),
        turn_number.alias("turn"),
        source.alias("source"),
    )
    # As a separate key, a literal piece is constant-folded in only some operators, causing an extra shuffle.
    keys = ["conv_id", "section"]
    window = (
        Window.partitionBy(*keys)
        .orderBy("turn", "source")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = (
        _with_piece_index(
            normalized.withColumn("part", F.expr(f"turn div {turns_per_part}")),
            turns_per_part,
        )
        .select("conv_id", F.struct("part", "piece").alias("section"), "turn", "source")
        .repartition(*keys)
        .withColumn("escaped", template.escape(F.col("source")))
        .withColumn(
            "end",
            F.sum(F.length(template.render(F.col("escaped")))).over(window).cast("int"),
        )
    )
    parts = with_offsets.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("end", "source", "escaped"))).alias(
            "turns"
        )
    )

    def to_span(entry: Column) -> Column:
        length = F.length(entry["escaped"]["text"])
        return F.struct(
            (entry["end"] - len(template.closer) - length).alias("start"),
            length.alias("length"),
        )

    def validate_round_trip(formatted: Column) -> Column:
        failure = F.raise_error(
            F.format_string(
                "conversation %s does not survive the round trip", "conv_id"
            )
        )
        return F.when(
            template.parse(formatted) == F.col("turns.source"), formatted
        ).otherwise(failure)

    part_text = eval_once(
        F.array_join(F.transform("turns.escaped", template.render), ""),
        validate_round_trip,
    )
    spans = F.transform(
        F.filter("turns", lambda entry: entry["source"]["role"].isin(list(loss_roles))),
        to_span,
    )
    return parts.select(
        "conv_id", "section.*", part_text.alias("formatted"), spans.alias("loss_spans")
    )
