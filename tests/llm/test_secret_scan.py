"""Tests for secret detection against a Python regex reference, and for incremental scanning.

All credentials in this file are dummy test values.
"""

import hashlib
import re

from martmill.llm import queries
from martmill.llm.secret_scan import ScanLedger, SecretRule, redact_text, scan_secrets
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.helpers import (
    assert_extra_columns_unchanged,
    documents,
    read_document_rows,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]
HEX_STRING = "0123456789abcdef" * 2


def brute_force_scan(text):
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_RULES
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda span: span[1])


def test_job_matches_brute_force(spark, corpus):
    expected = []
    for doc_id, text in read_document_rows(corpus):
        findings = brute_force_scan(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in findings)
        counts = [
            sum(span[0] == kind for span in findings) for kind, *_ in SECRET_RULES
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    result_df = queries.secret_findings(spark, corpus)
    assert_same_rows(result_df, expected)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))


def test_offsets_are_code_points_and_short_matches_still_consume_text(
    spark, either_size
):
    texts = [
        f"😀é TOKEN = '{HEX_STRING}' 😀 AKIA{'X' * 12} AKIA{'X' * 11} {HEX_STRING[1:]}",
        "token=secret = longenough",
        "api_key:1234567 apikey:12345678",
        "paſſword=12345678",
        f"{HEX_STRING} " * 2_000,
        *[f"passwd={HEX_STRING}"] * 50,
    ]
    docs = with_conflicting_columns(
        documents(spark, [(1, text) for text in texts]), "secrets"
    )
    rows = scan_secrets(docs).collect()
    assert len(rows) == len(texts)
    assert all(row.secrets == brute_force_scan(row.text) for row in rows)
    assert_extra_columns_unchanged(rows)


def test_detects_additional_secret_formats(spark):
    samples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nmadeup\n-----END RSA PRIVATE KEY-----",
        "github": "ghp_" + "x" * 36,
        "slack": "xoxb-made-up-for-a-test",
        "stripe": "sk_live_" + "x" * 20,
        "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
        "url_login": "://someone:madeup@",
    }
    scanned_df = scan_secrets(
        documents(spark, [f"see {text} here" for text in samples.values()])
    )
    findings = [row.secrets for row in scanned_df.orderBy("doc_id").collect()]
    assert findings == [[(kind, 4, 4 + len(text))] for kind, text in samples.items()]


def test_incremental_scan_processes_only_new_blob_rule_pairs(spark, folder):
    ledger = ScanLedger(folder)
    pin_rule = SecretRule("pin", "[0-9]+", 0, 4)
    longer_pin_rule = SecretRule("pin", "[0-9]+", 0, 5)
    uppercase_rule = SecretRule("shout", "[A-Z]+")

    def run_scan(texts, *rules):
        rows = (
            scan_secrets(documents(spark, texts), ledger, rules)
            .orderBy("doc_id")
            .collect()
        )
        scanned_pair_count = sum(
            len(row.versions) for row in ledger.scanned().collect()
        )
        return (
            [len(row.secrets) for row in rows],
            scanned_pair_count,
            ledger.findings().count(),
        )

    assert run_scan(["A 1234", "A 1234", "b"], pin_rule) == ([1, 1, 0], 2, 1)
    assert run_scan(["A 1234", "A 1234", "b"], pin_rule) == ([1, 1, 0], 2, 1)
    assert run_scan(["b", "c 12345", "A 1234"], pin_rule) == ([0, 1, 1], 3, 2)
    assert run_scan(["b", "c 12345", "A 1234"], pin_rule, uppercase_rule) == (
        [0, 1, 2],
        6,
        3,
    )
    assert run_scan(["b", "c 12345", "A 1234"], longer_pin_rule, uppercase_rule) == (
        [0, 1, 1],
        9,
        4,
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        None,
        "",
        "clean 😀",
        f"\ufeff😀 token={HEX_STRING}\ufeff é {HEX_STRING}",
        f"{HEX_STRING}AKIA{'X' * 12}!",
    ]
    redacted_df = (
        scan_secrets(documents(spark, texts)).orderBy("doc_id").select(redact_text("#"))
    )
    assert [row[0] for row in redacted_df.collect()] == [
        *texts[:3],
        "\ufeff😀 #\ufeff é #",
        "#!",
    ]
