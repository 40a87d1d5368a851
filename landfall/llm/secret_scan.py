"""Detect and redact credentials.

Three regex patterns detect secrets with a recognizable format. Assignments are also parsed, and a
literal is reported at its source location if its value propagates to a sensitive name.
"""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, concat_ws, transform

from landfall.functions.text import column
from landfall.llm.assignments import Constant, parse_assignments
from landfall.llm.texts import map_text_batches, sanitize_text
from landfall.workspace import generate_unique_name

# Maps each kind to (regex, capture group containing the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
LITERAL = "literal"
KINDS = (*PATTERNS, LITERAL)

# Sensitivity weights by keyword. Names are converted to snake case before matching.
NAME_WEIGHTS = {
    r"[a-z]*(?:password|passwd|passphrase|secret)|pwd|credentials?": 1.0,
    r"(?:api|access|private|signing|encryption|license|master)_?key": 1.0,
    r"[a-z]*token|pass|auth|authorization|bearer": 0.8,
    r"key|salt": 0.55,
}

# Prefilter: every keyword above contains one of these, so texts with no match can skip parsing.
NAME_HINTS = r"(?i:pass|secret|pwd|credential|key|token|auth|bearer|salt)"

# Suffixes indicating that a name holds metadata about a secret rather than the secret itself.
DESCRIPTIVE = re.compile(
    r"_(?:count|dir|env|field|file|format|header|hint|id|label|length|message|name|path|policy"
    r"|prefix|prompt|size|ttl|type|uri|url)$"
)

# Common placeholder values that are not real secrets.
PLACEHOLDER = re.compile(
    r"change_?me|example|placeholder|redacted|password|undefined|required|string"
    r"|your[_ -].*|<.*>|\[.*\]|\$[a-z_]+|[x*.0]{4,}",
    re.IGNORECASE,
)

MIN_LENGTH = 6
MIN_SCORE = 0.5
REDACTION = "[SECRET]"
FINDINGS = (
    "array<struct<kind: string, start: int, end: int, name: string, score: double, "
    "value_start: int>>"
)


class Finding(NamedTuple):
    """A match with code point offsets (end exclusive). The secret begins at ``value_start``."""

    kind: str
    start: int
    end: int
    name: str | None
    score: float
    value_start: int


def scan_secrets(
    docs: DataFrame, min_score: float = MIN_SCORE, text: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column of findings, sorted by start offset and then by ``KINDS`` order.

    A regex finding spans the full match, so an 'assign' starts at the name and its secret starts at
    ``value_start``. A 'literal' includes the sensitive name its value propagates to and a score
    from 0 to 1. Findings of different kinds may overlap.

    Null and empty texts have no findings. Texts are never truncated. Duplicate rows are each
    scanned, and empty input returns no rows. Other columns are preserved, including nulls, unless
    one is named ``secrets``. Requires no shuffle.
    """
    scan = partial(_scan, min_score=min_score)
    return docs.withColumn(
        "secrets", map_text_batches(scan, FINDINGS, sanitize_text(text))
    )


def redact_secrets(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    text: str = "text",
    length: str | None = None,
) -> DataFrame:
    """Replace every value detected by ``scan_secrets`` with '[SECRET]'.

    No rows are dropped, and texts without findings, including nulls, are unchanged. ``length``
    optionally names a character count column to update. All other columns are preserved.
    """
    redacted_col = generate_unique_name("redacted")
    redact = partial(_redact, min_score=min_score)
    updates = {text: coalesce(redacted_col, column(text))}
    if length:
        updates[length] = coalesce(F.length(redacted_col), column(length))
    with_redacted = docs.withColumn(
        redacted_col, map_text_batches(redact, "string", sanitize_text(text))
    )
    return with_redacted.withColumns(updates).drop(redacted_col)


def format_spans(secrets: Column) -> Column:
    """Format findings as comma-separated 'kind:start:end' spans."""
    spans = transform(
        secrets,
        lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
    )
    return array_join(spans, ",")


def name_weight(name: str) -> float:
    """Score how likely a name is to hold a secret, from 0 to 1."""
    snake_name = re.sub(
        r"[^a-z]+", "_", re.sub(r"(?<=[a-z])(?=[A-Z])", "_", name).lower()
    ).strip("_")
    if DESCRIPTIVE.search(snake_name):
        return 0.0
    matching_weights = (
        weight
        for pattern, weight in NAME_WEIGHTS.items()
        if re.search(f"(?:^|_)(?:{pattern})(?:_|$)", snake_name)
    )
    return max(matching_weights, default=0.0)


def secret_likelihood(value: Constant) -> float:
    """Score how likely a value is to be a secret rather than a word, variable or sentence."""
    if value.length < MIN_LENGTH:
        return 0.0
    has_letters = any(map(str.isalpha, value.characters))
    is_mixed = has_letters and not value.characters.isdisjoint("0123456789!#$%&*+=@^")
    is_varied = value.length >= 16 and len(value.characters) >= 10
    is_phrase = " " in value.characters
    return (
        30 + 25 * value.is_quoted + 35 * is_mixed + 10 * is_varied - 30 * is_phrase
    ) / 100


def _find_secret_literals(text: str, min_score: float) -> Iterator[Finding]:
    reported: set[Constant] = set()
    for name, value in parse_assignments(text):
        if (
            score := secret_likelihood(value) * name_weight(name)
        ) and score >= min_score:
            for start, end in value.unseen_literals(reported):
                if not PLACEHOLDER.fullmatch(text, start, end):
                    yield Finding(LITERAL, start, end, name, score, start)


def _find_secrets(texts: pa.Array, min_score: float) -> list[list[Finding]]:
    """Return the findings for each text, prefiltering candidates with Arrow's regex engine."""

    def filter_texts(pattern: str) -> Iterator[tuple[int, str]]:
        rows = np.flatnonzero(pc.match_substring_regex(texts, pattern))
        return zip(rows, texts.take(rows).to_pylist())

    findings_by_row = [[] for _ in range(len(texts))]
    for kind, (pattern, group, min_length) in PATTERNS.items():
        for row, text in filter_texts(pattern):
            findings_by_row[row] += [
                Finding(kind, *match.span(), None, 1.0, match.start(group))
                for match in re.finditer(pattern, text, re.ASCII)
                if len(match[group]) >= min_length
            ]
    for row, text in filter_texts(NAME_HINTS):
        findings_by_row[row] += _find_secret_literals(text, min_score)
    return [
        sorted(findings, key=lambda f: (f.start, KINDS.index(f.kind)))
        for findings in findings_by_row
    ]


def _scan(texts: pa.Array, min_score: float) -> pa.Array:
    types = [pa.string(), pa.int32(), pa.int32(), pa.string(), pa.float64(), pa.int32()]
    return pa.array(
        _find_secrets(texts, min_score),
        pa.list_(pa.struct(zip(Finding._fields, types))),
    )


def _redact(texts: pa.Array, min_score: float) -> pa.Array:
    """Return the redacted texts, with null for texts that have no findings."""

    def redact_text(text: str, findings: list[Finding]) -> str:
        segments, position = [], 0
        for start, end in sorted(
            (finding.value_start, finding.end) for finding in findings
        ):
            if start > position or not segments:
                segments.append(text[position:start])
            position = max(position, end)
        return REDACTION.join([*segments, text[position:]])

    redacted_texts = [
        redact_text(texts[row].as_py(), findings) if findings else None
        for row, findings in enumerate(_find_secrets(texts, min_score))
    ]
    return pa.array(redacted_texts, pa.string())
