"""Tests for secret detection and redaction. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorloom.llm.secrets import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    document_secrets,
    find_secrets,
    max_window_entropy,
    redact_secrets,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents, read_texts

# Fake credentials for testing.
RANDOM_KEY = "q7Zr2LxV9bTe4WmK0sHd6YpN3c"
ACCESS_KEY = "AKIA" + "Q2" * 8
DIGEST = "9f3c1a7e5b20d846" * 2

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def entropy(text: str) -> float:
    return -sum(
        n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
    )


def peak(text: str, window_size: int) -> float:
    return max(
        entropy(text[i : i + window_size]) for i in range(len(text) - window_size + 1)
    )


def reference_rule_spans(text: str) -> list[tuple]:
    assignments = re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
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


def reference_secret_spans(text: str) -> list[tuple]:
    spans = reference_rule_spans(text) + [
        (char_class.kind, *match.span())
        for char_class in CHARACTER_CLASSES
        for match in re.finditer(
            f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}", text
        )
        if peak(match[0], char_class.window) >= char_class.min_bits
        and not any(re.fullmatch(pattern, match[0]) for pattern in ALLOW_LIST)
    ]
    spans.sort(key=lambda span: span[1])
    return [
        span
        for i, span in enumerate(spans)
        if "entropy" not in span[0]
        or all(span[2] > prev_span[2] for prev_span in spans[:i])
    ]


def collect_secret_spans(spark, texts, **kwargs) -> list[list[tuple]]:
    spans_per_doc = collect_by_doc_id(
        find_secrets(documents(spark, texts), **kwargs), "secrets"
    )
    return [list(map(tuple, spans)) for spans in spans_per_doc]


def test_finds_expected_spans_in_known_cases(spark):
    cases = {
        '😀 API_KEY": "hunter22"': [("assign", 2, 21)],
        "token=token: abcdefg": [],
        f"{ACCESS_KEY} {ACCESS_KEY[:-1]}": [("access", 0, 20)],
        f"secret={DIGEST}": [("assign", 0, 39), ("hex", 7, 39)],
        f"é {RANDOM_KEY}.": [("entropy_base64", 2, 28)],
        DIGEST.upper(): [("entropy_hex", 0, 32)],
        "A" * 300 + RANDOM_KEY + "A" * 300: [("entropy_base64", 0, 626)],
    }
    assert collect_secret_spans(spark, cases) == list(cases.values())


def test_allow_list_suppresses_only_entropy_findings(spark):
    false_positives = [
        "QuickBrownFoxJumpsOverLazyDog2",
        "/usr/local/bin/python3/fetch_wgz",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        string.ascii_letters,
    ]
    assert collect_secret_spans(spark, [*false_positives, "password=example1"]) == [
        []
    ] * 5 + [[("assign", 0, 17)]]
    assert all(collect_secret_spans(spark, false_positives, allow_list=()))


def test_incremental_entropy_matches_brute_force(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abcdefgh"[: 1 + n % 8], k=6 + n)) for n in range(60)]
    entropy_df = documents(spark, texts).withColumn(
        "bits", max_window_entropy(F.col("text"), "abcdefgh", 6)
    )
    assert collect_by_doc_id(entropy_df, "bits") == pytest.approx(
        [peak(text, 6) for text in texts], abs=1e-9
    )


def test_spans_match_reference_on_random_texts(spark):
    rng = random.Random(3)
    parts = [
        *" \n=:'\"😀é-/",
        "ToKen",
        "paſsword",
        "apikey",
        "abc",
        RANDOM_KEY,
        ACCESS_KEY,
        DIGEST,
    ]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(400)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts]
    assert collect_secret_spans(spark, texts) == [
        reference_secret_spans(text or "") for text in texts
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    repeated_keys = f"é {ACCESS_KEY} " * 20_000
    texts = [
        f"😀 secret={DIGEST}, then {RANDOM_KEY}",
        f"{ACCESS_KEY}!",
        repeated_keys,
        *EDGE_CASE_TEXTS,
    ]
    redacted_df = redact_secrets(find_secrets(documents(spark, texts)), "#")
    assert collect_by_doc_id(redacted_df, "text") == [
        "😀 #, then #",
        "#!",
        "é # " * 20_000,
        *EDGE_CASE_TEXTS,
    ]


def test_document_secrets_matches_reference_on_stored_corpus(spark, corpus):
    def build_expected_row(text: str) -> tuple:
        rule_findings, all_findings = (
            ",".join(":".join(map(str, span)) for span in spans)
            for spans in (reference_rule_spans(text), reference_secret_spans(text))
        )
        counts = (rule_findings.count(kind) for kind in ("assign", "access", "hex"))
        return (
            *counts,
            hashlib.sha256(rule_findings.encode()).hexdigest(),
            all_findings,
        )

    result_df = document_secrets(spark, corpus)
    assert collect_by_doc_id(result_df, *result_df.columns[1:]) == list(
        map(build_expected_row, read_texts(corpus))
    )
