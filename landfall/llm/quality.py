"""Document quality rules, with results stored in a ledger of failure bitmasks.

Texts are scanned once. The ledger stores each document's metrics and one bit per failed rule.
Policies are applied as masks, so changing or comparing them never requires rescanning the texts.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    col,
    count,
    expr,
    inline,
    lit,
    shiftleft,
    struct,
)

from landfall.functions.text import column, true_condition_names
from landfall.llm.tables import with_struct_fields
from landfall.llm.texts import (
    TokenizedWords,
    map_text_batches,
    split_words,
    sanitize_text,
    to_utf8_bytes,
)
from landfall.sources.parquet import read_parquet

# Metrics that count the characters matching a regex character class.
CHARACTER_COUNTS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_broken": r"[\x00-\x08\x0E-\x1F\x7F\x{FFFD}]",
}
METRICS = (
    "n_words",
    "word_chars",
    *CHARACTER_COUNTS,
    "n_lettered_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on the metrics. Never reuse a rule's bit, as stored ledgers depend on it."""

    bit: int
    name: str
    fails_when: str


TOO_FEW_WORDS = Rule(0, "too_few_words", "n_words < 50")
REPEATED_PHRASES = Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words")
SYMBOL_HEAVY = Rule(2, "symbol_heavy", "100 * n_symbols > 10 * n_words")
UPPERCASE_HEAVY = Rule(3, "shouting", "100 * n_capitals > 50 * word_chars")
BROKEN_CHARACTERS = Rule(4, "broken_characters", "100 * n_broken > 5 * word_chars")
REPEATED_LINES = Rule(5, "repeated_lines", "100 * n_dup_lines > 30 * n_lines")
ODD_WORD_LENGTH = Rule(
    6, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
)
FEW_ALPHABETIC_WORDS = Rule(
    7, "few_lettered_words", "100 * n_lettered_words < 80 * n_words"
)
DIGIT_HEAVY = Rule(8, "digit_heavy", "100 * n_digits > 30 * word_chars")
TOO_MANY_WORDS = Rule(9, "too_many_words", "n_words > 100000")

BASE_RULES = (TOO_FEW_WORDS, REPEATED_PHRASES)
JUNK_RULES = (SYMBOL_HEAVY, UPPERCASE_HEAVY, BROKEN_CHARACTERS)
STYLE_RULES = (
    REPEATED_LINES,
    ODD_WORD_LENGTH,
    FEW_ALPHABETIC_WORDS,
    DIGIT_HEAVY,
    TOO_MANY_WORDS,
)
RULES = BASE_RULES + JUNK_RULES + STYLE_RULES


def count_failures(bits: Column, rules: Iterable[Rule]) -> Column:
    """Count how many of the given rules are flagged as failed in the bitmask."""
    return bit_count(bits.bitwiseAND(sum({1 << rule.bit for rule in rules})))


@dataclass(frozen=True)
class Policy:
    """Keeps documents that fail no fatal rules and at most ``tolerated`` minor rules."""

    version: int
    fatal: Sequence[Rule]
    minor: Sequence[Rule] = ()
    tolerated: int = 0

    def keeps(self, bits: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        return (count_failures(bits, self.fatal) == 0) & (
            count_failures(bits, self.minor) <= self.tolerated
        )


LENIENT = Policy(1, fatal=BASE_RULES)
STANDARD = Policy(2, fatal=BASE_RULES + JUNK_RULES, minor=STYLE_RULES, tolerated=1)
STRICT = Policy(3, fatal=RULES)
POLICIES = (LENIENT, STANDARD, STRICT)


def evaluate_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text"
) -> DataFrame:
    """Add the ``METRICS`` columns and ``failed_bits`` to each row, without a shuffle.

    ``n_repeat_words`` counts the words covered by trigrams that occur more than once in the text.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.

    Null and empty texts have all-zero metrics and fail ``TOO_FEW_WORDS``. Texts are never
    truncated. Duplicate rows are each evaluated, and empty input returns no rows. Other columns are
    preserved, including nulls, unless an added column has the same name.
    """
    if len({rule.bit for rule in rules} & set(range(63))) < len(rules):
        raise ValueError("Every rule needs a bit of its own from 0 to 62")
    schema = ", ".join(f"{name} bigint" for name in METRICS)
    with_metrics = with_struct_fields(
        docs, map_text_batches(_compute_metrics, schema, sanitize_text(text))
    )
    bits = [shiftleft(expr(rule.fails_when).cast("bigint"), rule.bit) for rule in rules]
    return with_metrics.withColumn(
        "failed_bits", reduce(lambda a, b: a.bitwiseOR(b), bits)
    )


def write_ledger(
    docs: DataFrame,
    path: str,
    rules: Sequence[Rule] = RULES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write each row's id, metrics and failure bitmask to a new Parquet path and read them back."""
    evaluated = evaluate_rules(docs, rules, text)
    ledger = evaluated.select(column(doc_id), *METRICS, "failed_bits")
    ledger.write.parquet(path)
    return read_parquet(docs.sparkSession, path, ledger.schema)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` used to compute it."""
    columns = {
        "kept": policy.keeps(col("failed_bits")),
        "policy_version": lit(policy.version),
    }
    return ledger.withColumns(columns)


def filter_documents(
    docs: DataFrame, policy: Policy = STANDARD, text: str = "text"
) -> DataFrame:
    """Return the rows that pass the policy, preserving all columns regardless of their names."""
    packed = docs.select(struct("*").alias("row"), column(text).alias("text"))
    evaluated = evaluate_rules(packed, [*policy.fatal, *policy.minor])
    return apply_policy(evaluated, policy).where("kept").select("row.*")


def rule_names(bits: Column, rules: Iterable[Rule] = RULES) -> Column:
    """Return the comma-separated names of the rules flagged in the bitmask."""
    return true_condition_names(
        {rule.name: count_failures(bits, [rule]) == 1 for rule in rules}
    )


def ablations(
    ledger: DataFrame, policy: Policy = STANDARD, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Report the effect of removing each rule from a policy, omitting rules with no failures.

    Returns the number of failing documents, the additional documents and words the policy would
    keep without the rule, and the other rules that ``always`` or ``sometimes`` fail with it.
    """
    rule_masks = [
        struct(
            lit(rule.name).alias("rule"),
            lit(1 << rule.bit).cast("bigint").alias("mask"),
        )
        for rule in rules
    ]
    bits, mask = col("failed_bits"), col("mask")
    other_bits = bits.bitwiseXOR(mask)
    regained = (policy.keeps(other_bits) & ~policy.keeps(bits)).cast("int")
    return (
        _aggregate_by_failed_bits(ledger)
        .select("*", inline(array(*rule_masks)))
        .where(bits.bitwiseAND(mask) != 0)
        .groupBy("rule")
        .agg(
            F.sum("documents").alias("failed_documents"),
            F.sum(regained * col("documents")).alias("regained_documents"),
            F.sum(regained * col("words")).alias("regained_words"),
            rule_names(bit_and(other_bits), rules).alias("always"),
            rule_names(bit_or(other_bits), rules).alias("sometimes"),
        )
    )


def policy_retention(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Count the documents and words kept and rejected by each policy version."""
    policy_results = [
        struct(
            lit(policy.version).alias("policy_version"),
            policy.keeps(col("failed_bits")).alias("kept"),
        )
        for policy in policies
    ]
    return (
        _aggregate_by_failed_bits(ledger)
        .select("*", inline(array(*policy_results)))
        .groupBy("policy_version", "kept")
        .agg(F.sum("documents").alias("documents"), F.sum("words").alias("words"))
    )


def _aggregate_by_failed_bits(ledger: DataFrame) -> DataFrame:
    aggregations = count("*").alias("documents"), F.sum("n_words").alias("words")
    return ledger.groupBy("failed_bits").agg(*aggregations)


def _compute_metrics(texts: pa.Array) -> pa.StructArray:
    """Compute metrics for each text, counting characters once per distinct word in the batch."""
    words = split_words(texts)
    per_word = {
        name: pc.count_substring_regex(words.vocabulary, pattern)
        for name, pattern in CHARACTER_COUNTS.items()
    }
    per_word["word_chars"] = pc.utf8_length(words.vocabulary)
    per_word["n_lettered_words"] = pc.match_substring_regex(words.vocabulary, r"\pL")
    metrics = {
        name: words.sum_per_text(np.asarray(values))
        for name, values in per_word.items()
    }
    metrics["n_words"], metrics["n_repeat_words"] = (
        words.lengths,
        _count_repeated_words(words),
    )
    metrics["n_lines"], metrics["n_dup_lines"] = np.transpose(
        list(map(_line_counts, to_utf8_bytes(texts)))
    )
    columns = [metrics[name].astype(np.int64) for name in METRICS]
    return pa.StructArray.from_arrays(columns, METRICS)


def _line_counts(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedWords) -> np.ndarray:
    """Count each text's words in repeated trigrams, pruning unique prefixes one word at a time."""
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    prefix_ids = words.owners[starts].astype(np.int64)
    for offset in range(3):
        prefix_keys = prefix_ids * len(words.vocabulary) + words.ids[starts + offset]
        prefix_ids = (
            pa.array(prefix_keys)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    is_covered = np.zeros(len(words.ids), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return np.bincount(words.owners[is_covered], minlength=len(words.lengths))
