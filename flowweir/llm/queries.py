"""Predefined queries that run each operator on a corpus directory with its production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowweir.llm import (
    html_extraction,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
)
from flowweir.llm.corpus import read_corpus
from flowweir.llm.personal_candidates import RULE_DETECTORS
from flowweir.llm.spans import span_report_columns

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SHARD_COUNT = 40
SOURCE_WEIGHTS = (1, 2, 3)
QUERY_ID_INTERVAL = 100


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the deterministic 25% holdout set, whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_production_quality_model(
    documents: DataFrame, data_dir: str
) -> quality_classifier.QualityModel:
    """Fit the quality classifier on the corpus labels, excluding the holdout set."""
    labels = read_corpus(documents.sparkSession, data_dir, "labels")
    return quality_classifier.fit_quality_model(
        documents, labels.filter(~is_held_out())
    )


def pack_production_documents(
    documents: DataFrame, tokenizer_dir: str | None = None, low_memory: bool = False
) -> DataFrame:
    """Pack documents into 4096-token sequences. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = packing.pack_documents(
        documents, tokenizer_file, EOS_TOKEN_ID, low_memory=low_memory
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def plan_production_mix(documents: DataFrame) -> DataFrame:
    """Plan a data mix that preserves total word count and document lengths, cycling source weights through 1, 2, 3."""
    doc_sizes = documents.select(
        "doc_id", "source", mixing.word_count("text").alias("size")
    )
    return mixing.plan_mix(
        doc_sizes,
        mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        preserve=[F.log1p("size")],
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and a checksum of its token ids."""
    chunks = pack_production_documents(read_corpus(spark, data_dir, "documents"))
    return chunks.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, predicted label and holdout flag."""
    documents = read_corpus(spark, data_dir, "documents")
    scored_df = quality_classifier.score_quality(
        documents, fit_production_quality_model(documents, data_dir)
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and per-group outlier check."""
    return quality_rules.apply_quality_rules(read_corpus(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    extracted_df = html_extraction.extract_main_text(
        read_corpus(spark, data_dir, "pages")
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the regex-matched spans."""
    documents = read_corpus(spark, data_dir, "documents")
    findings = secret_scan.find_secrets(
        documents, secret_scan.fit_secret_tagger(documents)
    )
    return findings.select(
        "doc_id", *span_report_columns(F.col("spans"), list(secret_scan.PATTERNS))
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stored size, checksum, shard and slot, plus its assignment after adding one shard."""
    text_bytes = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    documents = read_corpus(spark, data_dir, "documents")
    entries = documents.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    rebalanced_shard = sharding.shard_for_key(
        "doc_id", sharding.regular_layout(SHARD_COUNT + 1)
    )
    return sharding.assign_shards(entries, sharding.regular_layout(SHARD_COUNT)).select(
        *entries.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rebalanced_shard.alias("grown_shard")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_ID_INTERVAL == 0)
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based spans."""
    documents = read_corpus(spark, data_dir, "documents")
    findings = personal_data.find_personal_data(
        documents, personal_data.fit_personal_data_model(documents)
    )
    return findings.select(
        "doc_id",
        *span_report_columns(F.col("spans"), [rule.kind for rule in RULE_DETECTORS])
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.75 over five-word shingles."""
    return near_duplicates.cluster_near_duplicates(
        read_corpus(spark, data_dir, "documents")
    )


DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(greatest(len(words) - 4, sign(len(words))))]
    ) AS shingles
    FROM worded
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    plan = plan_production_mix(read_corpus(spark, data_dir, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )
