"""Incrementally maintained token totals by source, language and tokenizer version.

A ledger holds signed entries: +1 for a counted document and -1 to retract an earlier entry. An insert writes a
positive entry, a delete a negative one, and an update both. All totals are additive, so each batch is aggregated and
merged into the stored totals without recounting text or recomputing the totals from scratch.
"""

from collections.abc import Sequence
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelback.llm.batches import broadcast_model, map_column
from parcelback.llm.bpe import Codec
from parcelback.llm.columns import column, null_to_empty, word_count
from parcelback.operators.joins import bloom_filter_by_keys
from parcelback.sources import files
from parcelback.sources.readers import create_small_df
from parcelback.sources.sinks import COMPRESSION
from parcelback.sources.workspace import scratch_tables

WORD_TOKENIZER = "words"

_GROUP_COLUMNS = ["source", "lang", "tokenizer"]
_MEASURE_COLUMNS = ["n_docs", "n_tokens", "n_bytes"]
_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long, n_bytes long"
_ENTRIES_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"


def count_tokens(
    docs: DataFrame, codecs: Sequence[Codec] = (), *, text: str = "text"
) -> DataFrame:
    """Return one row per document and `tokenizer`, with `doc_id`, `source`, `lang`, `n_tokens` and `n_bytes`.

    The `words` tokenizer splits on ASCII whitespace and is always included. Each codec is identified by its
    version, which changes with the content of its file. Null text has zero tokens.
    """
    doc_counts = docs.select(
        *map(column, ["doc_id", "source", "lang"]),
        null_to_empty(text).alias("text"),
        word_count(text).alias("count_0"),
        F.octet_length(null_to_empty(text)).cast("long").alias("n_bytes"),
    )
    if codecs:
        broadcast_codecs = broadcast_model(docs.sparkSession, codecs)

        def count_batch_tokens(texts: pa.Array) -> list[pa.Array]:
            return [
                pc.list_value_length(codec.encode(texts))
                for codec in broadcast_codecs.value
            ]

        schema = ", ".join(f"count_{i} long" for i in range(1, len(codecs) + 1))
        doc_counts = map_column(
            doc_counts,
            F.col("text"),
            count_batch_tokens,
            schema,
            doc_counts.drop("text").columns,
        )
    versions = enumerate([WORD_TOKENIZER, *(codec.version for codec in codecs)])
    structs = [
        F.struct(F.lit(name).alias("tokenizer"), F.col(f"count_{i}").alias("n_tokens"))
        for i, name in versions
    ]
    return doc_counts.select(
        "doc_id", "source", "lang", F.inline(F.array(*structs)), "n_bytes"
    )


def _sum_signed_entries(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum signed entries by `keys`, dropping groups whose measures all net to zero."""
    sums = entries.groupBy(*keys).agg(
        *(F.sum(measure).alias(measure) for measure in _MEASURE_COLUMNS)
    )
    return sums.filter(" OR ".join(f"{measure} != 0" for measure in _MEASURE_COLUMNS))


class TokenLedger:
    """A directory of signed entries and their totals, tracked by a log of numbered commit files.

    Commits are atomic and idempotent: a batch becomes visible only once its commit file exists, and a replayed
    batch is skipped by id. Journals are compacted into one table when there are more than `max_journals`.
    Old files are never deleted, and concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, max_journals: int = 16) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.max_journals = max_journals

    def totals(self) -> DataFrame:
        """Return `n_docs`, `n_tokens` and `n_bytes` by `source`, `lang` and `tokenizer`, including null keys."""
        return self._read(self._head()["totals"], _TOTALS_SCHEMA)

    def rollup(self) -> DataFrame:
        """Return totals and subtotals by source and language. `level` identifies each row's grouping set."""
        sets = [
            ["source", "lang", "tokenizer"],
            ["source", "tokenizer"],
            ["lang", "tokenizer"],
            ["tokenizer"],
        ]
        level = F.get(
            F.lit(["source_lang", "source", "lang", "all"]),
            2 * F.grouping("source") + F.grouping("lang"),
        )
        sums = (F.sum(measure).alias(measure) for measure in _MEASURE_COLUMNS)
        return (
            self.totals()
            .groupingSets(sets, *_GROUP_COLUMNS)
            .agg(level.alias("level"), *sums)
        )

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return True, or return False if `batch_id` was already committed.

        Documents whose `doc_id` is in `deleted` are removed first, for all tokenizers; unknown ids are ignored. Then
        `counts`, the output of `count_tokens`, is upserted by id and tokenizer. Rows with duplicate ids within a
        batch are each counted and later retracted together. The same applies to all rows with a null id.
        """
        head = self._head()
        if batch_id in head["batches"]:
            return False
        existing = self._read(head["journals"], _ENTRIES_SCHEMA)
        with scratch_tables(self.spark) as store:
            upserts = existing.limit(0)
            if counts is not None:
                upserts = store(
                    counts.withColumn("n_docs", F.lit(1)).to(existing.schema)
                )
            changed_keys = upserts.select("doc_id", "tokenizer")
            if deleted is not None:
                changed_keys = changed_keys.union(
                    deleted.selectExpr("bigint(doc_id)", "null")
                )
            entries = upserts
            if head["journals"]:
                entries = upserts.unionByName(
                    self._retractions(existing, store(changed_keys.distinct()))
                )
            journal = self._write(
                _sum_signed_entries(entries, ["doc_id", *_GROUP_COLUMNS])
            )
        delta = self._read([journal], _ENTRIES_SCHEMA).drop("doc_id")
        totals = self._write(
            _sum_signed_entries(
                self._read(head["totals"], _TOTALS_SCHEMA).union(delta), _GROUP_COLUMNS
            )
        )
        journals = [*head["journals"], journal]
        if len(journals) > self.max_journals:
            journals = [
                self._write(
                    _sum_signed_entries(
                        self._read(journals, _ENTRIES_SCHEMA),
                        ["doc_id", *_GROUP_COLUMNS],
                    )
                )
            ]
        batch_ids = [*head["batches"], batch_id]
        state = {"batches": batch_ids, "journals": journals, "totals": [totals]}
        files.commit_json(
            self.spark, f"{self.path}/commits/{len(batch_ids):012d}.json", state
        )
        return True

    @staticmethod
    def _retractions(existing: DataFrame, changed_keys: DataFrame) -> DataFrame:
        """Negate the existing entries that match `changed_keys`. A null tokenizer matches all tokenizers."""
        join_condition = F.expr(
            "doc_id <=> id AND (version IS NULL OR version = tokenizer)"
        )
        matched = bloom_filter_by_keys(existing, changed_keys, ["doc_id"]).join(
            changed_keys.toDF("id", "version"), join_condition, "left_semi"
        )
        return matched.selectExpr(
            "doc_id",
            *_GROUP_COLUMNS,
            *(f"-{measure} AS {measure}" for measure in _MEASURE_COLUMNS),
        )

    def _head(self) -> dict:
        commits = [
            name
            for name in files.list_names(self.spark, f"{self.path}/commits")
            if name.endswith(".json")
        ]
        if not commits:
            return {"batches": [], "journals": [], "totals": []}
        return files.read_json(self.spark, f"{self.path}/commits/{commits[-1]}")

    def _read(self, folders: Sequence[str], schema: str) -> DataFrame:
        if not folders:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _write(self, df: DataFrame) -> str:
        folder = f"rows-{uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}", compression=COMPRESSION)
        return folder
