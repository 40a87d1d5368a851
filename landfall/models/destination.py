"""Impute the destination state of arrivals where it is missing or invalid.

The model is a table of rules. For every value of each context below, a rule holds the most frequent
destination and the Wilson lower bound on its share. Each arrival uses the matching rule with the
highest confidence, so a specific context applies only when it has enough support. The empty
context matches every arrival and acts as the fallback.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    sqrt,
    struct,
    xxhash64,
)

from landfall.domain.lookups import state_names
from landfall.functions.text import match_form
from landfall.operators.joins import fits_broadcast, join_lookup

# The z-score for the Wilson lower bound on a rule's observed share.
CONFIDENCE_PENALTY = 2.5


def _context_keys() -> list[Column]:
    """Return a hashed join key for each context: port and origin, port, origin, and empty."""
    port = match_form(col("i94port"))
    origin = col("i94res").cast("bigint")
    contexts = [(port, origin), (port,), (origin,), ()]
    return [xxhash64(lit(index), *fields) for index, fields in enumerate(contexts)]


def with_known_state(arrivals: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Add ``known_state``: the destination if it exactly matches a state code, otherwise null."""
    valid_states = state_names(state_codes).select(
        col("state_id").alias("i94addr"), col("state_id").alias("known_state")
    )
    return join_lookup(arrivals, valid_states, ["i94addr"])


def fit_destination_rules(training: DataFrame) -> DataFrame:
    """Fit one rule (``state`` and ``confidence``) per ``context`` from rows with a known state."""
    mode_count, total = F.max("count"), F.sum("count")
    margin = CONFIDENCE_PENALTY * sqrt(
        mode_count * (1 - mode_count / total) + CONFIDENCE_PENALTY**2 / 4
    )
    wilson_bound = (mode_count + CONFIDENCE_PENALTY**2 / 2 - margin) / (
        total + CONFIDENCE_PENALTY**2
    )
    most_frequent_state = F.min(struct(-col("count"), "known_state"))["known_state"]
    return (
        training.select(
            explode(array(*_context_keys())).alias("context"), "known_state"
        )
        .groupBy("context", "known_state")
        .count()
        .groupBy("context")
        .agg(most_frequent_state.alias("state"), wilson_bound.alias("confidence"))
    )


def predict_destinations(arrivals: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``predicted_state`` to arrivals without using their recorded destination."""
    can_broadcast = fits_broadcast(rules)
    matched, rule_columns = arrivals, []
    for index, context_key in enumerate(_context_keys()):
        rule_columns.append(f"rule_{index}")
        lookup = rules.select(
            "context", struct("confidence", "state").alias(rule_columns[-1])
        )
        keyed = matched.withColumn("context", context_key)
        matched = join_lookup(keyed, lookup, ["context"], small=can_broadcast)
    return matched.select(
        *arrivals.columns, greatest(*rule_columns)["state"].alias("predicted_state")
    )
