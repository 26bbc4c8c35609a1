"""Queries that run each corpus operator on a full table in a data directory, with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import (
    byte_bpe,
    impact_search,
    jaccard,
    language,
    mixing,
    permutation_index,
    repeats,
)
from quotelake.llm.sharding import assign_shards
from quotelake.llm.templates import extract_text
from quotelake.llm.url_filter import classify_urls
from quotelake.llm.urls import ALLOW, BLOCK

SHARDS = 40
NEIGHBOURS = 20
QUERY_PREDICATE = "vec_id % 20 = 0"

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

# Curated sources make up half of the mixture, and English has twice the weight of any other language.
_CURATED_SOURCES = {
    "reference": range(10, 15),
    "books": range(15, 18),
    "forums": range(18, 20),
}
MIXTURE_CONFIG = mixing.MixtureConfig(
    weights={"web": 0.5, "reference": 0.2, "books": 0.2, "forums": 0.1, "*/en": 2},
    domains={
        f"src{number}": domain
        for domain, numbers in _CURATED_SOURCES.items()
        for number in numbers
    },
    corpus_share=0.8,
    max_epochs=2,
)


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `pages` or `embeddings` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mixture, with one row per sampled document and epoch."""
    mixture = mixing.mix_sources(
        read_corpus(spark, data_dir, "documents"), MIXTURE_CONFIG
    )
    return mixture.select(
        "doc_id", "domain", "lang", "source", "epoch", "draw", "n_tokens"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. 20% are `held_out` from training to measure accuracy."""
    is_held_out = F.expr("crc32(CAST(doc_id AS string)) % 5 = 0")
    docs = read_corpus(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with earlier ones (matches of 50+ bytes) and hash the remaining bytes."""
    deduplicated = repeats.find_duplicate_spans(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top-k neighbours of every 20th vector by quantised inner product."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    index = impact_search.build_impact_index(embeddings)
    return impact_search.search_impact_index(
        index, embeddings.filter(QUERY_PREDICATE), NEIGHBOURS
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page, removing its site template."""
    extracted = extract_text(read_corpus(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_template_blocks", "n_marked_blocks"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and co-locating identical texts."""
    doc_metadata = read_corpus(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 16L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "sha2(text, 256) AS digest",
    )
    return assign_shards(doc_metadata, SHARDS, group=F.col("digest")).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a model trained on the rule-labelled URLs."""
    return classify_urls(
        read_corpus(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first in its connected component (Jaccard threshold 0.8, five-word shingles)."""
    clusters = jaccard.cluster_near_duplicates(
        read_corpus(spark, data_dir, "documents")
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate nearest neighbours of every 20th vector using a permutation index."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    index = permutation_index.build_permutation_index(embeddings)
    return permutation_index.search_permutation_index(
        index, embeddings.filter(QUERY_PREDICATE), NEIGHBOURS
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashes of each document's token ids and decoded text, with its token and character counts."""
    encoded = byte_bpe.encode_texts(
        read_corpus(spark, data_dir, "documents"), offsets=True, decoded=True
    )
    return encoded.selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS long) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "coalesce(try_element_at(token_ends, -1), 0L) AS n_chars",
    )
