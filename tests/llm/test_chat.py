import random
import re

import pytest
from pyspark.sql import functions as F

from parcelback.llm.chat import ChatTemplate, format_chats
from parcelback.sources.readers import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import get_physical_plan

# All turns in these tests are synthetic.
TEXT_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<text>",
    "<|endoftext|>",
    "<",
    "\\",
    "<\\",
    "#",
    "### ",
    ":\n",
    "\n",
    "$1",
    "😀",
    "ok",
]
TEMPLATES = [ChatTemplate(), ChatTemplate("### ", ":\n", "\n\n\n", ())]


def chats(spark, turns):
    rows = [dict(zip(["conv_id", "turn", "role", "text"], turn)) for turn in turns]
    return create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def parse_and_collect(formatted_df, template):
    formatted = F.col("formatted")
    loss_texts = template.text_under_loss(formatted, F.col("loss_spans"))
    parsed_df = formatted_df.withColumns(
        {"turns": template.parse(formatted), "loss": loss_texts}
    )
    return parsed_df.orderBy("conv_id", "part", "piece").collect()


@pytest.mark.parametrize("template", TEMPLATES)
def test_adversarial_content_round_trips(spark, template):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 6))) for _ in range(891)
    ] + EDGE_CASE_TEXTS
    turns = [
        (n // 3, n % 3, rng.choice(["assistant", rng.choice(TEXT_FRAGMENTS)]), text)
        for n, text in enumerate(texts)
    ]
    rows = parse_and_collect(
        format_chats(chats(spark, rng.sample(turns, len(turns))), template), template
    )
    assert [tuple(turn) for row in rows for turn in row.turns] == [
        (role, text or "") for _, _, role, text in turns
    ]
    assistant_texts = [text or "" for *_, role, text in turns if role == "assistant"]
    assert [text for row in rows for text in row.loss] == assistant_texts
    assert all(row.formatted.count(template.opener) == 3 for row in rows)
    assert not any(
        reserved in row.formatted for row in rows for reserved in template.reserved
    )


def test_only_conflicting_content_is_escaped(spark):
    turns = [
        (1, 0, "user", r"a < b \n"),
        (1, 1, "assistant", "<b></turn>"),
        (1, 2, "user", r"<\x"),
    ]
    (row,) = format_chats(chats(spark, turns)).collect()
    assert row.formatted == (
        r"<turn>user<text>a < b \n</turn><turn>assistant<text><b><\/turn></turn><turn>user<text><\\x</turn>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == [r"<b><\/turn>"]


def test_turn_order_with_nulls_ties_and_duplicates(spark):
    turns = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        *[(None, 1, None, None)] * 2,
    ]
    rows = parse_and_collect(format_chats(chats(spark, turns)), ChatTemplate())
    assert [turn.text for row in rows for turn in row.turns] == [
        "a",
        "b",
        "",
        "",
        "last",
    ]


def test_long_conversation_is_split_into_parts(spark):
    rows = parse_and_collect(
        format_chats(chats(spark, [(1, n, "assistant", str(n)) for n in range(1000)])),
        ChatTemplate(),
    )
    assert [len(row.turns) for row in rows] == [256, 256, 256, 232]
    assert [text for row in rows for text in row.loss] == [str(n) for n in range(1000)]


@pytest.mark.parametrize(("conv_id", "number"), [(1, 3), (None, None)])
def test_turns_with_duplicate_numbers_are_split_into_pieces(spark, conv_id, number):
    texts = ["again"] * 70 + [f"text {n:02}" for n in range(35)]
    turns = [(conv_id, number, "assistant", text) for text in reversed(texts)] + [
        (2, 0, "assistant", "alone")
    ]
    rows = parse_and_collect(
        format_chats(chats(spark, turns).repartition(3), turns_per_part=25),
        ChatTemplate(),
    )
    assert [(row.piece, len(row.turns)) for row in rows] == [
        (0, 25),
        (1, 25),
        (2, 25),
        (3, 25),
        (4, 5),
        (0, 1),
    ]
    assert [text for row in rows for text in row.loss] == [*texts, "alone"]


def test_uniquely_numbered_turns_require_one_shuffle(spark):
    turns_df = spark.range(12).selectExpr(
        "id div 4 AS conv_id", "id % 4 AS turn", "'user' AS role", "string(id) AS text"
    )
    for input_df in (turns_df, turns_df.union(chats(spark, [(9, 0, "user", "hello")]))):
        assert (
            len(
                re.findall(
                    r"^\(\d+\) Exchange",
                    get_physical_plan(format_chats(input_df)),
                    re.MULTILINE,
                )
            )
            == 1
        )


def test_rejects_malformed_chats_and_ambiguous_delimiters(spark):
    malformed = [
        "<turn>a<text>b",
        "x<turn>a<text>b</turn>",
        "<turn>a</turn>b<text>",
        "<turn>a<text><|endoftext|></turn>",
    ]
    assert set(
        spark.range(1)
        .select(*(ChatTemplate().parse(F.lit(text)) for text in malformed))
        .first()
    ) == {None}
    with pytest.raises(ValueError):
        ChatTemplate("<a>", "<a>b", "</a>")
