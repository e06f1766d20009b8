"""Corpus jobs over a directory of tables. Each job applies one operator to a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelback.llm.bpe import Codec, round_trip, resolve_tokenizer_path
from parcelback.llm.chat import ChatTemplate, format_chats
from parcelback.llm.columns import word_count
from parcelback.llm.fingerprints import fingerprint, fit_rarity_ranks
from parcelback.llm.html_text import extract_main_text
from parcelback.llm.language import fit_language_filters, identify_language
from parcelback.llm.license_templates import COMMON_NAMES
from parcelback.llm.licenses import scan_licenses
from parcelback.llm.minmax_hash import MinMaxHash
from parcelback.llm.mixing import plan_mix
from parcelback.llm.near_duplicates import near_duplicate_groups
from parcelback.llm.quality import assess_quality
from parcelback.llm.token_counts import TokenLedger, count_tokens
from parcelback.operators.ranking import with_row_number
from parcelback.sources import files
from parcelback.sources.readers import table_path
from parcelback.sources.workspace import materialize, output_folder

WORD_VOCABULARY = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table, inferring the schema from its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))


def rotating_weights(docs: DataFrame) -> DataFrame:
    """Return the default mixing weights, cycling through 1, 2, 3 over sources sorted by code point, nulls last."""
    sources = docs.select("source").distinct().withColumn("corpus", F.lit(0))
    ranked = with_row_number(
        sources, ["corpus"], [F.col("source").asc_nulls_last()], "place"
    )
    return ranked.selectExpr("source", "(place - 1) % 3 + 1 AS weight")


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses mentioned in each document.

    `n_base`, `first_word`, `last_word` and `base_labels` describe explicit mentions of the MIT, Apache or General
    Public License. `labels` also includes all other names and notices, and `score` is the coverage of the best match.
    """
    scanned = scan_licenses(read_corpus_table(spark, data_dir), keep=["doc_id"])
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(COMMON_NAMES)
    )
    return scanned.withColumn("named", base_matches).select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min("named.start").alias("first_word"),
        F.array_max("named.start").alias("last_word"),
        _join_distinct_labels(F.col("named.label")).alias("base_labels"),
        _join_distinct_labels(F.col("licenses")).alias("labels"),
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mix using `rotating_weights`. `taken` is the number of words each document contributes."""
    doc_sizes = materialize(
        read_corpus_table(spark, data_dir).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    mix_plan = plan_mix(
        doc_sizes, rotating_weights(doc_sizes), F.col("size"), divide_repeats=True
    )
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "rate",
        "copies",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main quality metrics, fixed-rule failure flag, filter decision and outlier distance."""
    return assess_quality(read_corpus_table(spark, data_dir), keep=["doc_id"]).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def token_digests(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token IDs and decoded text, to compare tokenizer runs."""
    codec = Codec(resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir))
    return round_trip(
        read_corpus_table(spark, data_dir), codec, keep=["doc_id"]
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    extracted = extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), keep=["page_id", "url"]
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are `held_out` from training to evaluate accuracy."""
    held_out_expr = "coalesce(crc32(string(doc_id)) % 3 = 1, false) AS held_out"
    docs = read_corpus_table(spark, data_dir).selectExpr(
        "doc_id", held_out_expr, "text", "lang"
    )
    return identify_language(
        docs,
        fit_language_filters(docs.filter("NOT held_out")),
        keep=["doc_id", "held_out"],
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles, which tolerate scattered edits."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir), MinMaxHash(shingle_words=2)
    )


def document_fingerprints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the similarity digest of each document.

    The first run writes `rarity.json` to the output directory. Later runs there reuse it to keep digests comparable.
    """
    docs = read_corpus_table(spark, data_dir)
    ranks_path = (
        f"{output_folder(spark, output_dir, 'document_fingerprints')}/rarity.json"
    )
    if not files.exists(spark, ranks_path):
        files.commit_json(spark, ranks_path, fit_rarity_ranks(docs))
    return fingerprint(docs, files.read_json(spark, ranks_path), keep=["doc_id"])


def token_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    vocabulary: str = WORD_VOCABULARY,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Upsert document token counts into the ledger at `output_dir`, once per input batch, and return its totals."""
    codec = Codec(resolve_tokenizer_path(vocabulary, tokenizer_dir))
    ledger = TokenLedger(spark, output_folder(spark, output_dir, "token_totals"))
    batch_id = f"{files.fingerprint(spark, [table_path(data_dir, 'documents')])} {codec.version}"
    ledger.commit(batch_id, count_tokens(read_corpus_table(spark, data_dir), [codec]))
    return ledger.rollup()


def formatted_chats(
    spark: SparkSession, data_dir: str, *, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each conversation as training text, with the spans of the assistant messages."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"), template)
