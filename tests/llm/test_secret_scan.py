"""Tests for secret scanning and redaction. All credentials in this file are fake."""

from __future__ import annotations

import re

from gatecast.llm import queries
from gatecast.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    ScanResultCache,
    SecretRule,
    redact_secrets,
)
from gatecast.session import create_small_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, sha256, read_table_rows

HEX = "0123456789abcdef" * 2
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def brute_force_secrets(text, whole_match=False):
    secrets = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def test_scan_matches_brute_force_regex_search(spark, as_on_a_cluster):
    texts = [
        f'😀 é API_KEY" : "{HEX}" and {HEX}',
        "token=token: abcdefgh secret=12345 passwd=123456",
        f"AKIA{'X' * 15} AKIAAKIA{'7' * 24}",
        f"{'a' * 23} {'a' * 24}",
        "toKen=abcdefgh",
        f"é {HEX} " * 5000,
        *EDGE_CASE_TEXTS,
    ]
    docs = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    result_df = ScanResultCache.scratch(spark).scan(
        make_documents(spark, docs), BASE_RULES
    )
    assert_rows_equal(
        result_df.select("doc_id", "secrets"),
        [(doc_id, brute_force_secrets(text)) for doc_id, text in docs],
    )


def test_scans_only_uncached_blob_rule_pairs(spark, tmp_path):
    cache = ScanResultCache(spark, str(tmp_path))
    schema = "path string, revision int, text string"
    revisions = [("a", 1, "pin 1234"), ("a", 2, "clean"), ("copy", 1, "pin 1234")]
    pin_rule = SecretRule("pin", r"\d{4}")
    word_rule = SecretRule("word", "pin")

    def scan(rules):
        result_df = cache.scan(
            create_small_df(spark, revisions, schema), rules
        ).orderBy("path", "revision")
        secrets = [
            [tuple(secret) for secret in row.secrets] for row in result_df.collect()
        ]
        return secrets, sum(len(entry.rules) for entry in cache.entries().collect())

    initial_spans = [("word", 0, 3), ("pin", 4, 8)]
    assert scan([pin_rule, word_rule]) == ([initial_spans, [], initial_spans], 4)
    # Output from an interrupted scan has no commit marker and must be ignored.
    spark.range(1).write.parquet(str(tmp_path / "scan-stopped"))
    assert scan([pin_rule, word_rule]) == ([initial_spans, [], initial_spans], 4)
    revisions.append(("new", 1, "99"))
    updated_spans = [("word", 0, 3), ("pin", 4, 6), ("pin", 6, 8)]
    assert scan([SecretRule("pin", r"\d\d"), word_rule]) == (
        [updated_spans, [], updated_spans, [("pin", 0, 2)]],
        4 + 2 + 2,
    )


def test_redacts_known_credential_formats(spark):
    secrets = [
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
        "ghp_" + "Z" * 36,
        "eyJzzzzzzzzzz.eyJyyyyyyyyyy.xxxxxxxxxx",
    ]
    docs_df = make_documents(
        spark,
        enumerate([*[f"é {secret} é" for secret in secrets], "db://me:madeup@host/"]),
    )
    redacted_df = redact_secrets(
        docs_df, ScanResultCache.scratch(spark), FORMAT_RULES, mask="#"
    )
    assert_rows_equal(redacted_df, enumerate(["é # é"] * 3 + ["db://me:#@host/"]))


def test_redaction_merges_overlapping_secrets_and_updates_n_chars(spark):
    rows = [(1, f'token = "{HEX}" é', 44), (2, None, None), (3, "clean", 99)]
    docs_df = create_small_df(spark, rows, "doc_id bigint, text string, n_chars bigint")
    assert_rows_equal(
        redact_secrets(docs_df, ScanResultCache.scratch(spark)),
        [(1, 'token = "[REDACTED]" é', 22), *rows[1:]],
    )


def test_secret_spans_query_matches_brute_force(spark, medium_tables):
    expected = []
    for doc_id, text in read_table_rows(medium_tables, "documents", "doc_id", "text"):
        secrets = brute_force_secrets(text, whole_match=True)
        serialised_spans = ",".join(":".join(map(str, secret)) for secret in secrets)
        counts = [
            sum(secret[0] == rule[0] for secret in secrets) for rule in REFERENCE_RULES
        ]
        expected.append((doc_id, *counts, sha256(serialised_spans), serialised_spans))
    assert_rows_equal(queries.secret_spans(spark, medium_tables), expected)


def test_secret_spans_query_reports_full_assignment_and_applies_min_length_to_value(
    spark, tmp_path
):
    texts = [f'😀 Token = "{HEX}"', "password=12345 secret:123456", None]
    make_documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (0, 1, 0, 1, "assign:2:43,hex:11:43"),
        (1, 1, 0, 0, "assign:15:28"),
        (2, 0, 0, 0, ""),
    ]
    assert_rows_equal(
        queries.secret_spans(spark, str(tmp_path)),
        [(*row, sha256(spans), spans) for *row, spans in expected],
    )
