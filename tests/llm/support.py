"""Helpers for building small test corpora. All text generated here is synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from parcelback.sources.readers import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "12 34 !!",
    "nul\x00inside and\x1cseparators\x85here too",
    "İstanbul ΟΔΟΣ straße é 𝒳 😀 日本語のテキスト",
    "line\nline\n\n \nline\r\nline\r\n",
    "x" * 70_000,
]


def generate_prose(
    seed: int, n_words: int, syllables: str = "ta ne ri so lu ka me po di vu an el"
) -> str:
    """Generate sentences and lines of random pseudo-words."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    text = "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [85, 7, 6, 2])[0] for word in words
    )
    return re.sub(
        r"(^|\.\s)(\w)", lambda match: match[1] + match[2].upper(), text
    ).strip()


def documents(spark, texts, lang="xx", source="web"):
    """Create a three-partition DataFrame with one document per text and IDs starting at 0."""
    rows = [
        {"doc_id": doc_id, "text": text, "lang": lang, "source": source}
        for doc_id, text in enumerate(texts)
    ]
    return create_small_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def write_corpus(data_dir: Path, rows: list[dict]) -> str:
    """Write `rows` as the `documents` table in `data_dir` and return the directory. Omitted columns are null."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / "documents.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def with_edge_case_texts(rows: list[dict]) -> list[dict]:
    return rows + [
        {"doc_id": -1 - index, "text": text}
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]


def collect_by_id(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
