"""Tests for secret detection and redaction. All keys, passwords and hosts are fake."""

import hashlib
import random
import re

import pytest

from tests.llm.rows import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    has_python_operator,
)
from tunefold.llm import credentials
from tunefold.llm.credentials import find_secrets, redact
from tunefold.sources.scratch import stored

KEY_ID = "AKIA" + "MADEUP00" * 2
OPAQUE = "madeUp/Secret+Value0" * 2
STRONG_RULE_PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]+)", 16),
}
FRAGMENTS = ["token", "API_Key", "paſſwd", "secret", "=", "=", " : ", '"', " ", "\n\n"]
FRAGMENTS += ["AKIA", "XY12Z34", "0123abcd", "😀é"]

# Maps each input text to the substrings that should be detected.
LINKED_SECRET_CASES = {
    f"id {KEY_ID} with {OPAQUE} at https://store.example.com/x": [
        KEY_ID,
        OPAQUE,
        "store.example.com",
    ],
    f"only {OPAQUE} here": [],
    f"{KEY_ID}\n \n{OPAQUE}": [KEY_ID],
    f"[one]\n{KEY_ID}\n[two]\n{OPAQUE}": [KEY_ID],
    f"{KEY_ID}{' ' * 256}{OPAQUE}": [KEY_ID, OPAQUE],
    f"{KEY_ID}{' ' * 257}{OPAQUE}": [KEY_ID],
    f"{KEY_ID} {'word' * 10}": [KEY_ID],
    "😀 user = sam\nhost = db.example.com:5432": [],
    "😀 user = sam\npassword = tr0ub!\nhost = db.example.com:5432": [
        "sam",
        "tr0ub!",
        "db.example.com:5432",
    ],
    "password = tr0ub! and pwd = other1": [],
    'login: sam, token="made-up-long-value"': ["sam", "made-up-long-value"],
    "see postgres://sam:pw1@db.example.com/shop": ["sam", "pw1", "db.example.com"],
    "see https://example.com/page": [],
}


def expected_base_report(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, min_length)) in enumerate(
            STRONG_RULE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return (
        doc_id,
        *(serialized.count(kind) for kind in STRONG_RULE_PATTERNS),
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


def test_weak_candidates_require_complementary_part_in_scope(spark, monkeypatch):
    intermediate_dfs = []
    texts = list(LINKED_SECRET_CASES)
    monkeypatch.setattr(
        credentials, "stored", lambda df: intermediate_dfs.append(df) or stored(df)
    )
    docs_df = make_documents_df(spark, enumerate(texts))
    secrets_df = find_secrets(docs_df)
    actual = {text: [] for text in texts}
    for row in secrets_df.orderBy("start").collect():
        actual[texts[row.document.doc_id]].append(
            texts[row.document.doc_id][row.start : row.end]
        )
    assert actual == LINKED_SECRET_CASES
    assert not any(
        map(
            has_python_operator,
            [secrets_df, redact(docs_df, secrets_df), *intermediate_dfs],
        )
    )


def test_redaction_changes_only_secrets(spark, either_plan):
    redactions = {
        f'😀 token = "{"0a" * 10}" end': '😀 token = "[REDACTED]" end',
        KEY_ID: "[REDACTED]",
        f"{KEY_ID}{'f' * 16} and {OPAQUE}": "[REDACTED] and [REDACTED]",
        f"😀\n{KEY_ID} " * 3000: "😀\n[REDACTED] " * 3000,
    }
    rows = EDGE_CASE_ROWS + [
        (doc_id, text) for text in redactions for doc_id in (7, 7, None)
    ]
    docs_df = make_documents_df(spark, [(*row, -1) for row in rows], "n_chars bigint")
    result = redact(docs_df, find_secrets(docs_df))
    redacted_lengths = {text: len(redacted) for text, redacted in redactions.items()}
    expected = [
        (
            doc_id,
            redactions.get(text, text),
            redacted_lengths.get(text, -1),
            *CONFLICTING_COLUMNS,
        )
        for doc_id, text in rows
    ]
    assert result.dtypes == docs_df.dtypes and sort_rows(result.collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_finds_no_secrets_in_null_or_empty_input(spark, rows):
    assert find_secrets(make_documents_df(spark, rows)).collect() == []
