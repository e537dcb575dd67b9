"""Corpus queries that run the operators on a data directory, with the signature ``(spark, data_dir)``.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    crc32,
    isnotnull,
    lit,
    octet_length,
    when,
    xxhash64,
)

from countrymart.llm import (
    capture_index,
    chat_repair,
    decontamination,
    jaccard_join,
    language_id,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    url_filter,
    warc,
)
from countrymart.llm.sampling import held_out
from countrymart.sources.constants import constant_table
from countrymart.sources.scratch import materialize, scratch_path

# Crawl policy rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# Tokenizer vocabulary file under TOKENIZER_DIR, and the end-of-document token id.
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 2048-token sequences and return each piece with its token ids and their checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = packing.explode_pieces(
        packing.pack_sequences(docs, tokenizer_path, END_OF_DOCUMENT)
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def repair_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the minimum-cost role repair to each conversation and render it as ChatML."""
    return chat_repair.repair_chats(read_table(spark, data_dir, "conversations"))


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document with the benchmark items it contains."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_documents(docs, benchmark)


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and flags, using positively labelled documents as trusted text."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality_rules.evaluate_documents(
        docs, quality_rules.fit_ngram_ratios(docs, labels.filter("quality = 1"))
    )


def filter_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page URL against the crawl policy. URLs that match no rule are allowed."""
    rules = constant_table(spark, URL_RULES, "host string, path string, verdict string")
    return url_filter.apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packed_pieces(read_table(spark, data_dir, "documents")).drop("token_ids")


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_join.similarity_classes(read_table(spark, data_dir, "documents"))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the holdout set's labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = quality_classifier.score_quality(
        docs,
        quality_classifier.fit_quality_classifier(docs, labels.filter(~held_out())),
    )
    return scored.select("doc_id", held_out().alias("held_out"), *scored.columns[1:])


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, co-locating exact duplicates."""
    content = coalesce("text", lit(""))
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        when(isnotnull("text"), xxhash64("text")).alias("text_hash"),
    )
    docs = materialize(digests, "digests")
    assignments = sharding.assign_shards(
        docs, sharding.link_duplicates(docs, ["size", "text_crc32", "text_hash"])
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to temporary WARC archives, read them back and merge their captures into one index.

    The table has no fetch timestamp, so all records use the placeholder date for unknown times.
    """
    archive_dir = scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, lit(None).cast("timestamp")
    )
    return capture_index.merge_index(warc.read_captures(spark, archive_dir))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
