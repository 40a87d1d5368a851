"""Match URLs against allowlists and blocklists using equi-joins on hashes.

Each URL is expanded into candidate host suffixes and path prefixes. Candidates are prefiltered on
the first four bytes of the rules' SHA-256 digests, which are small enough to broadcast for over a
million rules. Only the matches are then joined to the rules on the full digest.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    inline,
    left,
    lit,
    max_by,
    raise_error,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from landfall.llm.tables import attach, store
from landfall.llm.texts import sanitize_text
from landfall.operators.joins import fits_broadcast, join_lookup

ALLOW, BLOCK = "allow", "block"
HASH_PREFIX_BYTES = 4
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
ALPHABET = "abcdefghijklmnopqrstuvwxyz"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules for ``classify_urls`` from a short list of (verdict, host, path) tuples."""
    rule_structs = [struct(*map(lit, rule)) for rule in rules]
    rules_array = array(*rule_structs).cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rules_array))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    url: str = "url",
    prefix_bytes: int = HASH_PREFIX_BYTES,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule``, and its ``verdict``.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. A rule matches its host and all
    subdomains, ignoring ASCII case, if its path is a prefix of the URL's. The longest rule takes
    precedence, with ties broken by the longer host, then by block over allow. Unmatched URLs get a
    null rule and the default verdict. URLs are not decoded, and a port or user name is treated as
    part of the host.

    A URL that is null or lacks '://' has an empty host and path. Candidate expansion is bounded by
    the rules, regardless of URL length. Rules without a host are ignored, and a null rule path is
    treated as empty. Duplicate rows are each classified, with salting to spread hot keys across
    tasks. Rules are deduplicated, and either input may be empty. Other columns pass through
    unchanged, including nulls, unless an added column has the same name.
    """
    sanitized_url = sanitize_text(url)
    host = _lower_ascii(regexp_extract(sanitized_url, HOST_AND_PATH_PATTERN, 1))
    parsed = pages.withColumns(
        {"host": host, "path": regexp_extract(sanitized_url, HOST_AND_PATH_PATTERN, 2)}
    )
    rules, rule_count = store(_with_rule_hash(_deduplicate_rules(rules), prefix_bytes))

    hash_prefixes = rules.select("prefix")
    candidates = _with_rule_hash(
        _generate_candidate_rules(parsed.select("host", "path"), rules), prefix_bytes
    ).drop("rule")
    can_broadcast = fits_broadcast(hash_prefixes, rule_count)
    prefix_matches = join_lookup(
        candidates, hash_prefixes, ["prefix"], "semi", small=can_broadcast
    )
    digest_matches = join_lookup(prefix_matches, rules, ["prefix", "digest"], "inner")
    precedence = struct(F.length("rule"), F.length("rule_host"))
    best_matches, _ = store(
        digest_matches.groupBy(concat("host", "path").alias("location"))
        .agg(max_by(struct("rule", "verdict"), precedence).alias("winner"))
        .select("location", "winner.*")
    )
    classified = attach(
        parsed, {"location": concat("host", "path")}, best_matches, salted=True
    )
    return classified.withColumn("verdict", coalesce("verdict", lit(default)))


def _lower_ascii(text: Column) -> Column:
    return translate(text, ALPHABET.upper(), ALPHABET)


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    verdict_error = raise_error(f"A rule's verdict must be '{ALLOW}' or '{BLOCK}'")
    is_block = when(col("verdict").isin(ALLOW, BLOCK), col("verdict") == BLOCK)
    return (
        rules.where(col("host") != "")
        .groupBy(
            _lower_ascii(col("host")).alias("rule_host"),
            sanitize_text("path").alias("rule_path"),
        )
        .agg(
            when(bool_or(is_block.otherwise(verdict_error)), BLOCK)
            .otherwise(ALLOW)
            .alias("verdict")
        )
        .withColumn("rule", concat("rule_host", "rule_path"))
    )


def _with_rule_hash(df: DataFrame, prefix_bytes: int) -> DataFrame:
    """Add the SHA-256 ``digest`` of ``rule``, and its leading bytes as an integer ``prefix``."""
    prefix = conv(F.hex(substring("digest", 1, prefix_bytes)), 16, 10).cast("bigint")
    return df.withColumn("digest", unhex(sha2("rule", 256))).withColumn(
        "prefix", prefix
    )


def _generate_candidate_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into one row per candidate ``rule``: a host suffix plus a path prefix.

    Hosts are truncated to the label counts found in ``rules``, and paths to the path lengths. If
    all rule paths of a given length end in a slash, prefixes of that length must too.
    """
    path_length = F.length("rule_path")
    has_trailing_slash = col("rule_path").endswith("/")
    rule_sizes = rules.agg(
        collect_set(size(split("rule_host", r"\."))),
        collect_set(path_length),
        collect_set(when(~has_trailing_slash, path_length)),
    ).first()
    host_depths, path_lengths, no_slash_lengths = (
        lit(sorted(sizes)).cast("array<int>") for sizes in rule_sizes
    )
    host, path = col("host"), col("path")

    def get_host_suffix(depth: Column) -> Column:
        return call_function("substring_index", host, lit("."), -depth)

    def is_candidate_prefix(prefix: Column) -> Column:
        return prefix.endswith("/") | array_contains(no_slash_lengths, F.length(prefix))

    path_prefixes = F.filter(
        transform(path_lengths, lambda length: left(path, length)), is_candidate_prefix
    )
    return (
        urls.withColumn("path_prefix", explode(array_distinct(path_prefixes)))
        .withColumn(
            "host_suffix",
            explode(array_distinct(transform(host_depths, get_host_suffix))),
        )
        .select("host", "path", concat("host_suffix", "path_prefix").alias("rule"))
    )
