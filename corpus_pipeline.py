"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage except the
last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from parcelback.llm.bpe import Codec, round_trip, resolve_tokenizer_path
from parcelback.llm.columns import word_count
from parcelback.llm.jobs import WORD_VOCABULARY, read_corpus_table, rotating_weights
from parcelback.llm.language import filter_language, fit_language_filters
from parcelback.llm.mixing import mix_corpus
from parcelback.llm.near_duplicates import drop_near_duplicates
from parcelback.llm.quality import filter_quality
from parcelback.sources.workspace import materialize, scratch_tables


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    return filter_quality(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language filters on the labelled documents and drop documents that match none of them."""
    return filter_language(docs, fit_language_filters(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% overlap of five-word shingles), keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to 3x) so that each source has its target share of the word count."""
    return mix_corpus(docs, rotating_weights(docs), word_count("text"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing `text` with `token_ids`, `n_tokens` and the `decoded` text."""
    metadata_cols = [name for name in docs.columns if name != "text"]
    encoded = round_trip(
        docs, Codec(resolve_tokenizer_path(WORD_VOCABULARY)), keep=metadata_cols
    )
    return encoded.drop("n_tokens").selectExpr(
        "*", "bigint(size(token_ids)) AS n_tokens"
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each result is written as Parquet and read by the next stage."""
    docs = read_corpus_table(spark, sf_dir)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_tables(spark) as store:
        for stage in upstream_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
