"""Corpus jobs. Each runs one operator over a full table with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2, size

from landfall.llm import (
    backoff,
    mixing,
    neighbours,
    quality,
    secret_scan,
    simhash,
    substrings,
    tokens,
    toxicity,
    url_rules,
)
from landfall.llm.texts import normalize_whitespace
from landfall.operators.reshape import repartition_if_few_partitions
from landfall.sources.parquet import read_table
from landfall.workspace import generate_temp_path

# Documents scoring at or above this threshold are classified as toxic.
TOXIC_SCORE = 0.7

# Id interval for sampling queries, and the number of neighbours returned per query.
QUERY_EVERY = 20
NEIGHBOURS = 20

# Rules as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

TOKENIZER = "word_bpe_49k.json"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_few_partitions(
        read_table(spark, data_dir, "documents"), "doc_id"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding a third out of training for evaluation."""
    docs = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    classifier = toxicity.train_classifier(
        docs.where(~held_out), labels.where(~held_out)
    )
    predicted = (col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    scored = toxicity.score_documents(docs, classifier)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model."""
    return backoff.backoff_scores(_read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages; return each document's removed word count and remaining text's hash."""
    deduplicated = substrings.deduplicate_substrings(_read_documents(spark, data_dir))
    digest = sha2(normalize_whitespace(col("kept_text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest matching URL rule."""
    pages = read_table(spark, data_dir, "pages")
    classified = url_rules.classify_urls(
        pages, url_rules.create_rules_df(spark, URL_RULES)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, with its source's target."""
    plan = mixing.plan_mix(_read_documents(spark, data_dir), SOURCE_WEIGHTS)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find nearest neighbours by inner product for every twentieth id."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % QUERY_EVERY == 0)
    return neighbours.search_index(
        neighbours.build_index(embeddings), queries, NEIGHBOURS
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    tokenizer = tokens.tokenizer_path(TOKENIZER, tokenizer_dir)
    return tokens.round_trip_documents(
        _read_documents(spark, data_dir), tokenizer
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_bytes", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a hash of the regex-matched spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding.kind.isin(*kinds))

    def count_findings(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")

    return secret_scan.scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_findings, secret_scan.PATTERNS),
        sha2(
            secret_scan.format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256
        ).alias("base_sha256"),
        secret_scan.format_spans(col("secrets")).alias("spans"),
        count_findings(secret_scan.LITERAL),
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quality ledger and return each document's metrics and policy decision."""
    ledger = quality.write_ledger(
        _read_documents(spark, data_dir), generate_temp_path(spark, "quality_ledger")
    )
    bits = col("failed_bits")
    return quality.apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (quality.count_failures(bits, quality.BASE_RULES) > 0).alias("base_failed"),
        "kept",
        "policy_version",
        bits,
        quality.rule_names(bits).alias("failed_rules"),
    )
