from __future__ import annotations

import math
import random
import re

import pytest

from sensorloom.llm.decontamination import (
    INDEX_ROWS,
    benchmark_leaks,
    find_leaks,
    find_hamming_matches,
    with_simhash,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    read_texts,
    words,
)

# (words removed, words added) for a substitution, an insertion and a deletion.
EDITS = ((1, 1), (0, 1), (1, 0))


def collect_leaks(spark, texts, items, **options) -> list[list[tuple]]:
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    leaks_per_doc = collect_by_doc_id(
        find_leaks(documents(spark, texts), benchmark_df, **options), "leaks"
    )
    return [list(map(tuple, leaks)) for leaks in leaks_per_doc]


def signed(bits: int) -> int:
    return bits - 2**64 * (bits >> 63)


@pytest.mark.parametrize("size", [3, 23, 47])
def test_simhash_is_bitwise_majority(spark, size):
    rng = random.Random(size)
    windows = [[rng.getrandbits(64) for _ in range(size)] for _ in range(20)]
    windows += [[0] * size, [2**64 - 1] * size]
    windows_df = spark.createDataFrame(
        [(list(map(signed, w)),) for w in windows], "window array<long>"
    )
    expected = [
        signed(
            sum(
                (2 * sum(h >> bit & 1 for h in window) > size) << bit
                for bit in range(64)
            )
        )
        for window in windows
    ]
    result_df = with_simhash(windows_df, 47)
    assert [row[0] for row in result_df.collect()] == expected


@pytest.mark.parametrize(
    "radius, index_rows", [(7, INDEX_ROWS), (7, 2), (0, 1), (9, 999), (9, 4)]
)
def test_block_index_finds_exactly_the_fingerprints_within_hamming_radius(
    spark, radius, index_rows
):
    rng = random.Random(1)
    base_fingerprint = rng.getrandbits(64)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 12)) for n in range(3_000)
    ]
    probes = [
        (n, 7 + 4 * (n % 7 == 0), signed(base_fingerprint ^ mask))
        for n, mask in enumerate(flip_masks)
    ]
    matches_df = find_hamming_matches(
        spark.createDataFrame(probes, "n int, size int, fingerprint long"),
        spark.createDataFrame(
            [(7, signed(base_fingerprint))], "size int, fingerprint long"
        ),
        radius,
        index_rows,
    )
    expected = {n for n in range(3_000) if n % 12 <= radius and n % 7}
    assert {row.n for row in matches_df.collect()} == expected


def test_finds_verbatim_items_at_any_length_and_offset(spark):
    items = [(length, generate_text(length, length)) for length in (*range(5, 82), 400)]
    cases = [(item, offset) for item in items for offset in range(17)]
    texts = [
        f"{generate_text(-1, offset)} {text} {generate_text(1, offset % 3)}"
        for (_, text), offset in cases
    ]
    assert collect_leaks(spark, texts, items) == [
        [(item[0], 1.0, offset)] for item, offset in cases
    ]


def test_flags_reformatted_and_lightly_edited_items_but_not_fragments(
    spark, either_join
):
    first_words = words(1, 27)
    second_words = [*words(2, 20), "straße"]
    items = [(1, " ".join(first_words))] * 2 + [
        (None, " ".join(second_words)),
        (3, None),
        (4, "too few words"),
    ]
    cases = {
        "!!\n".join(second_words).upper(): [(None, 1.0, 0)],
        " ".join([*first_words[:-1], "changed"]): [(1, pytest.approx(22 / 23), 0)],
        " ".join(first_words[:20]): [],
        " ".join(sorted(first_words)): [],
        f"{generate_text(3, 50_000)} {' '.join(first_words + second_words)}": [
            (None, 1.0, 50_027),
            (1, 1.0, 50_000),
        ],
        "too few words": [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    assert collect_leaks(spark, cases, items) == list(cases.values())


@pytest.mark.parametrize("index_rows", [INDEX_ROWS, 4_000])
def test_edited_leaks_match_exact_shingle_containment(spark, index_rows):
    def build_shingles(tokens: list[str]) -> set[tuple]:
        return set(zip(*(tokens[offset:] for offset in range(5))))

    rng, texts, expected = random.Random(1), [], []
    items = [
        (length, generate_text(length, length)) for length in (*range(12, 70), 150, 400)
    ]
    for item_id, item in items * 25:
        original, edited = item.split(), item.split()
        for _ in range(rng.randint(1, len(original) // 18 + 1)):
            position, (n_removed, n_added) = rng.randrange(len(edited)), rng.choice(
                EDITS
            )
            edited[position : position + n_removed] = ["edited"] * n_added
        similarity = len(build_shingles(original) & build_shingles(edited)) / len(
            build_shingles(original)
        )
        texts.append(" ".join(["lead"] * rng.randrange(17) + edited))
        expected.append([(item_id, round(similarity, 9))] * (similarity >= 0.75))
    leaks_per_doc = collect_leaks(spark, texts, items, index_rows=index_rows)
    actual = [
        [(item_id, round(score, 9)) for item_id, score, _ in leaks]
        for leaks in leaks_per_doc
    ]
    assert sum(map(len, actual)) == sum(map(len, expected)) == 997
    assert actual == expected


def test_downweights_shingles_shared_by_many_items(spark):
    items = [(n, f"{generate_text(0, 23)} {generate_text(n, 4)}") for n in range(1, 31)]
    shared_weight = 19 * math.log(2)
    unique_weight = 4 * math.log(31)
    (leaks,) = collect_leaks(spark, [generate_text(0, 23)], items, min_similarity=0.1)
    assert [leak[1] for leak in leaks] == pytest.approx(
        [shared_weight / (shared_weight + unique_weight)] * 30
    )


def test_stored_corpus_leaks_match_substring_search(spark, corpus):
    def normalize(text: str) -> str:
        return " ".join(["", *re.findall(r"[^\W_]+", text.upper()), ""])

    items = list(map(normalize, read_texts(corpus, "benchmark")))
    texts = map(normalize, read_texts(corpus))
    expected = [[n for n, item in enumerate(items) if item in text] for text in texts]
    assert (
        any(expected)
        and collect_by_doc_id(benchmark_leaks(spark, corpus), "item_ids") == expected
    )
