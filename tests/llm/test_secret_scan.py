"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re

from landfall.llm import jobs, secret_scan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, connect_duckdb

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_pattern_spans(text: str | None) -> list[tuple]:
    text = text or ""
    assignments = re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
    spans = [("assign", *m.span()) for m in assignments if len(m[2]) >= 6]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_texts(spark, texts) -> list:
    docs = with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    return secret_scan.scan_secrets(docs).collect()


def test_pattern_spans_match_reference_regex_search(spark):
    rng = random.Random(0)
    parts = [
        "Token",
        "toKen",
        "api_key",
        "passwd",
        "=",
        ": ",
        '"',
        "😀",
        " ",
        "\n",
        "AKIA",
    ]
    parts += ["QWERTY12", "0123456789ab", "ab", "secret="]
    texts = [*EDGE_CASE_TEXTS, *("".join(rng.choices(parts, k=60)) for _ in range(400))]
    rows = scan_texts(spark, texts * 2)
    assert len(rows) == 2 * len(texts)
    assert {finding.kind for row in rows for finding in row.secrets} == set(
        secret_scan.KINDS
    )
    for row in rows:
        assert [
            f[:3] for f in row.secrets if f.kind != "literal"
        ] == find_pattern_spans(row.text)


def test_locates_literals_that_flow_into_sensitive_identifiers(spark):
    expected = {
        'a = "k7!Qz"\nb = a + "p0#Lm"\nc = b\ndb.password = c': ["k7!Qz", "p0#Lm"],
        'head = "Zx81"\nclientSecret: str = f"{head}-Qp72"': ["Zx81", "-Qp72"],
        "export SEED=m4deUp99\nexport DB_PASS=${SEED}": ["m4deUp99"],
        "$x = 'n0t-real'; $conf['pwd'] = $x . 'At4ll';": ["n0t-real", "At4ll"],
        '{"user": "someone1", "privateKey": "Fake\\"Key42"}': ['Fake\\"Key42'],
        'passphrase = (\n  "made-up-1"\n  "made-up-2"\n)': ["made-up-1", "made-up-2"],
        "<db><password>inv3nted!</password></db>": ["inv3nted!"],
        '<add key="AccessKey" value="inv3nted"/>': ["inv3nted"],
        'link = "Server=db;Uid=me;Pwd=inv3nted;"': ["inv3nted"],
        '#define AUTH_TOKEN "inv3nted"\nrun --password 0therOne': [
            "inv3nted",
            "0therOne",
        ],
        'client.setPassword("swordfish"); credentials := `inv3nted`': [
            "swordfish",
            "inv3nted",
        ],
        'x = "old-v4lue"\nx = read()\npwd = x': [],
        'pwd = os.environ["DB_PASSWORD_1"]\npwd = user_input\nif pwd == "abc12345": pass': [],
        'password_file = "/run/secret1"\ntokenizer = "bpe-50000"\nkey = "username"': [],
        'pwd = "changeme"\npwd = "${UNKNOWN_1}"\npwd = "<your-pwd-1>"\npwd = "a1"': [],
        "It's no secret: everybody knows that the key: patience.": [],
    }
    actual = {
        row.text: [
            row.text[f.start : f.end] for f in row.secrets if f.kind == "literal"
        ]
        for row in scan_texts(spark, expected)
    }
    assert actual == expected


def test_long_assignment_chains_and_repetitive_input_avoid_quadratic_time(spark):
    doubling_chain = 's = "ab12"\n' + "s = s + s\n" * 5000 + "pwd = s"
    repetitive_texts = [
        "key " + part * 50_000
        for part in ("a=", 'a="', "a.", "set", "<a>", "a: ", "a='\\")
    ]
    secrets_by_text = {
        row.text: row.secrets
        for row in scan_texts(spark, [doubling_chain, *repetitive_texts])
    }
    assert [finding[:3] for finding in secrets_by_text[doubling_chain]] == [
        ("literal", 5, 9)
    ]


def test_redaction_replaces_only_secret_values(spark):
    texts = {
        f'é token = "{"0f" * 20}" and AKIA{"X" * 16}.': 'é token = "[SECRET]" and [SECRET].',
        'a = "m4de!Up"; pwd = a': 'a = "[SECRET]"; pwd = a',
        "0f" * 12: "[SECRET]",
        generate_text(1, 30): generate_text(1, 30),
        None: None,
    }
    docs = with_conflicting_columns(documents(spark, list(enumerate(texts))))
    redacted_df = secret_scan.redact_secrets(docs, length="n_chars")
    assert redacted_df.dtypes == docs.dtypes
    assert_rows_equal(
        redacted_df.select("text", "n_chars"),
        [(t, t and len(t)) for t in texts.values()],
    )
    assert not any(
        row.secrets for row in secret_scan.scan_secrets(redacted_df).collect()
    )


def test_assignment_span_includes_name_but_only_value_is_redacted(spark, tmp_path):
    text = f"😀 Token = '{'0f' * 12}' secret=short"
    docs = documents(spark, [(1, text)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pattern_spans = "assign:2:35,hex:11:35"
    digest = hashlib.sha256(pattern_spans.encode()).hexdigest()
    expected = (1, 1, 0, 1, digest, f"{pattern_spans},literal:11:35", 1)
    assert_rows_equal(jobs.secret_spans(spark, str(tmp_path)), [expected])
    assert (
        secret_scan.redact_secrets(docs).first().text
        == "😀 Token = '[SECRET]' secret=short"
    )


def test_empty_input_returns_no_findings(spark):
    assert scan_texts(spark, []) == []


def test_secret_spans_job_counts_and_hashes_pattern_spans(spark, sample_dir):
    expected = []
    for doc_id, text in (
        connect_duckdb(sample_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    ):
        spans = find_pattern_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert_rows_equal(
        jobs.secret_spans(spark, sample_dir).drop("spans", "n_literal"), expected
    )
