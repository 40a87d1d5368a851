"""Small synthetic text corpora and related test helpers."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, spark_partition_id

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Edge cases for word tokenization, line splitting and Unicode handling.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "no break em\x1cseparator\x85next",
    "ÉCOLE École ΟΔΟΣ İstanbul ß 😀 中文 é \x00",
    "x" * 30_000,
    "la " * 20_000,
]

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = [
    *"doc content row count size kept n_words fingerprint start score rule host location".split(),
    *["_0", "_salt", "COPIES", "a.b", "with space"],
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random lowercase words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu".split()
    word_ids = (rng.randrange(vocabulary) + 10 for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    full_rows = [
        (
            doc_id,
            text,
            None,
            source[0] if source else "web",
            None if text is None else len(text),
        )
        for doc_id, text, *source in rows
    ]
    return create_df(spark, full_rows, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def count_matching_partitions(df: DataFrame, condition: str) -> int:
    """Count the partitions that contain at least one row matching ``condition``."""
    tagged_df = df.select(
        "*", spark_partition_id().alias("task"), expr(condition).alias("hit")
    )
    return len({row.task for row in tagged_df.collect() if row.hit})
