"""Training corpus pipeline: filter, deduplicate, redact, mix and tokenize raw documents.

Each stage writes its output as Parquet to the shared directory, where the next stage reads it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from landfall.llm import mixing, quality, secret_scan, simhash, tokens
from landfall.llm.jobs import SOURCE_WEIGHTS, TOKENIZER
from landfall.llm.tables import store
from landfall.operators.reshape import repartition_if_few_partitions
from landfall.sources.parquet import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using the default quality policy.

    Null and empty texts are dropped, long texts are evaluated in full, and duplicate rows are
    either all kept or all dropped.
    """
    return quality.filter_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id (nulls last) in each near-duplicate cluster.

    Null and empty texts form one cluster, long texts are hashed in full, and identical rows are
    deduplicated.
    """
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every document and recompute ``n_chars``.

    Null and empty texts are unchanged, long texts are scanned in full, and duplicate rows are kept.
    """
    return secret_scan.redact_secrets(docs, length="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to approximate each source's target share of words.

    Null and empty texts are dropped, long texts are not truncated, null counts as its own source,
    and duplicate rows are sampled together.
    """
    return mixing.mix_sources(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as little-endian 32-bit token ids, with hashes of the ids and decoded text.

    Null and empty texts have no tokens, long texts are encoded in full, and duplicates are kept.
    """
    return tokens.round_trip_documents(docs, tokens.tokenizer_path(TOKENIZER)).select(
        "doc_id",
        "n_tokens",
        sha2("token_bytes", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "lang",
        "source",
        "token_bytes",
    )


STAGES = [
    ("quality_rules", keep_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    An empty table produces an empty result. Extra columns, regardless of name, pass unchanged
    through every stage except the last.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, _ = store(
            stage(spark, repartition_if_few_partitions(docs, "doc_id"), sf_dir)
        )
    return docs
