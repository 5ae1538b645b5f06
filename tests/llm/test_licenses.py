from __future__ import annotations

import random

from sensorloom.llm.license_templates import (
    BSD_2_CLAUSE,
    BSD_3_CLAUSE,
    GPL_HEADER,
    MIT,
    TEMPLATES,
)
from sensorloom.llm.licenses import (
    required_band_count,
    document_licenses,
    find_licenses,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    read_texts,
)


def collect_license_matches(spark, texts, *args) -> list[list[tuple]]:
    matches_per_doc = collect_by_doc_id(
        find_licenses(documents(spark, texts), *args), "licenses"
    )
    return [list(map(tuple, matches)) for matches in matches_per_doc]


def test_finds_every_template_at_any_offset(spark):
    cases = [
        (*template, offset)
        for template in TEMPLATES
        for offset in (*range(9), 63, 127, 200)
    ]
    texts = [
        f"{generate_text(1, offset)}\n{license_text.upper()} {generate_text(2, 9)}"
        for _, license_text, offset in cases
    ]
    for (name, _, _), matches in zip(cases, collect_license_matches(spark, texts)):
        assert (name, 1.0) in [match[:2] for match in matches]


def test_distinguishes_similar_licenses(spark):
    cases = {
        BSD_2_CLAUSE: ["BSD-2-Clause"],
        BSD_3_CLAUSE: ["BSD-3-Clause"],
        f"{BSD_3_CLAUSE} {generate_text(1, 600)} {BSD_2_CLAUSE}": [
            "BSD-2-Clause",
            "BSD-3-Clause",
        ],
        GPL_HEADER.format(version=2): ["GPL-2.0-or-later"],
        "GNU Lesser General Public License, version 3": ["LGPL-3.0"],
        "CC BY-NC-SA 4.0, or else under the ISC license": ["CC-BY-NC-SA-4.0", "ISC"],
        MIT.replace("free of charge", "gratis").replace("\n", "\n * "): ["MIT"],
        MIT[: len(MIT) // 2]: [],
        f" {generate_text(1, 300)} ".join(MIT.splitlines()): [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    assert [
        [match[0] for match in matches]
        for matches in collect_license_matches(spark, cases)
    ] == list(cases.values())


def test_reports_match_once_at_first_byte_offset(spark):
    prefix = generate_text(1, 80_000)
    text = f"{prefix} under the MIT license. " + "Under the MIT License. " * 2_000
    assert collect_license_matches(spark, [text]) == [
        [("MIT", 1.0, len(prefix.encode()) + 1)]
    ]


def test_retrieval_matches_brute_force_window_scan(spark):
    def build_shingles(words: list[str]) -> list[tuple]:
        return list(zip(words, words[1:], words[2:]))

    def compute_max_containment(text: list[str], template: list[str]) -> float:
        template_shingles = set(build_shingles(template))
        text_shingles = build_shingles(text)
        stride = 2 ** len(template_shingles).bit_length()
        windows = (
            text_shingles[i : i + 2 * stride]
            for i in range(0, len(text_shingles), stride)
        )
        return max(
            len(template_shingles.intersection(window)) for window in windows
        ) / len(template_shingles)

    rng = random.Random(1)
    templates = {
        f"T{size}": [f"t{size}w{i}" for i in range(size)] for size in (10, 34, 66, 129)
    }
    texts = [
        [f"x{i}" for i in range(rng.randrange(300))]
        + [word if rng.random() > 0.06 else "edit" for word in template]
        + [f"y{i}" for i in range(rng.randrange(300))]
        for template in list(templates.values()) * 100
    ]
    scores = (
        [(name, compute_max_containment(t, w)) for name, w in templates.items()]
        for t in texts
    )
    expected = [
        [score for score in doc_scores if score[1] >= 0.8] for doc_scores in scores
    ]
    actual = collect_license_matches(
        spark, map(" ".join, texts), [(n, " ".join(w)) for n, w in templates.items()]
    )
    assert 100 < sum(map(len, expected)) < 350
    assert [[match[:2] for match in matches] for matches in actual] == expected


def test_band_count_is_minimal_for_false_negative_rate():
    n_bands = required_band_count(0.2, 1e-6)
    assert (1 - 0.2**2) ** n_bands <= 1e-6 < (1 - 0.2**2) ** (n_bands - 1)


def test_stored_corpus_licenses_match_substring_search(spark, corpus):
    notices = {
        "Apache-2.0": "apache license, version 2.0",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "GPL-3.0": "gnu general public license, version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "under the mit license",
    }
    texts = [text.lower() for text in read_texts(corpus)]
    expected = [
        [name for name, notice in notices.items() if notice in text] for text in texts
    ]
    assert (
        any(expected)
        and collect_by_doc_id(document_licenses(spark, corpus), "licenses") == expected
    )
