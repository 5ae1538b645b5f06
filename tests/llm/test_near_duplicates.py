from __future__ import annotations

import random
import string
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorloom.llm import near_duplicates
from sensorloom.llm.minhash import MinHash, densified_signatures
from sensorloom.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    near_duplicate_groups,
)
from sensorloom.llm.ragged import Ragged, sizes_to_bounds, mix64
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    split_words,
    read_texts,
    words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_groups(texts: list[str | None]) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        tokens = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
        shingle_sets.append(
            {
                tuple(tokens[i : i + 5])
                for i in range(max(len(tokens) - 4, bool(tokens)))
            }
        )
    labels = list(range(len(shingle_sets)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if not a.isdisjoint(b) and 100 * len(a & b) >= 75 * len(a | b):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return [(len(shingle_sets[i]), label, label == i) for i, label in enumerate(labels)]


def collect_duplicate_groups(spark, texts, minhash=MinHash()) -> list[tuple]:
    result_df = group_near_duplicates(documents(spark, texts), minhash)
    return collect_by_doc_id(result_df, "n_shingles", "component_id", "kept")


def edited(seed: int, original_words: list[str], n_edits: int) -> str:
    edit_positions = random.Random(seed).sample(range(len(original_words)), n_edits)
    return " ".join(
        f"edit{seed}" if i in edit_positions else word
        for i, word in enumerate(original_words)
    )


class SingleBucketMinHash(MinHash):
    """Hash all texts into one LSH bucket, the worst case for star-based candidate generation."""

    def signature(self, text):
        return (
            super().signature(text).withField("bands", F.array(F.lit(1).cast("long")))
        )


def test_groups_match_brute_force(spark, either_join):
    threshold_texts = [
        "a b c d e f g h",
        "a b c d e f g",
        "p q r s t u v",
        "p q r s t u",
    ]
    normalization_texts = ["One  Two", "one\ttwo\n", "one two three", "É", "é"]
    chain = [
        " ".join(words(1, 400)[start : start + 100]) for start in range(0, 300, 10)
    ]
    variants = [edited(seed, words(2, 150), seed % 6) for seed in range(80)]
    long_texts = [edited(seed, words(3, 60_000), 50) for seed in range(2)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *threshold_texts,
        *normalization_texts,
        *chain,
        *variants,
        *long_texts,
    ]
    assert collect_duplicate_groups(spark, texts) == brute_force_groups(texts)


def test_finds_all_duplicates_when_bucket_representative_has_no_match(spark):
    texts = ["short", *(edited(seed, words(seed % 40, 90), 1) for seed in range(120))]
    expected = brute_force_groups(texts)
    assert sum(is_kept for *_, is_kept in expected) == 41
    assert collect_duplicate_groups(spark, texts, SingleBucketMinHash()) == expected


def test_candidate_pairs_stay_bounded_with_boilerplate_and_large_group(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    boilerplate = [
        f"{generate_text(0, 100)} {generate_text(seed, 40)}" for seed in range(1, 1501)
    ]
    duplicates = [edited(seed, words(0, 300)[100:], 1) for seed in range(1500)]
    components = [
        component
        for _, component, _ in collect_duplicate_groups(spark, boilerplate + duplicates)
    ]
    assert components == [*range(1500), *[1500] * 1500]
    assert sum(pair_counts) < 20 * 3000


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_bin_collision_rate_matches_jaccard_similarity(size):
    hashes = mix64(np.arange(200 * size)).reshape(200, size)
    full_signatures, subset_signatures = (
        densified_signatures(
            Ragged(hash_sets.ravel(), sizes_to_bounds([hash_sets.shape[1]] * 200)), 240
        )
        for hash_sets in (hashes, hashes[:, : size * 3 // 4])
    )
    assert (full_signatures == subset_signatures).mean() == pytest.approx(
        0.75, abs=0.01
    )
    assert (
        (full_signatures == subset_signatures)
        .reshape(200, 48, 5)
        .all(axis=2)
        .any(axis=1)
        .all()
    )


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    first_words = words(1, 200)
    second_words = words(2, 200)
    rows = [(7, edited(0, first_words, 0))] * 2 + [
        (7, edited(1, first_words, 1)),
        (None, edited(2, first_words, 1)),
    ]
    rows += [(None, edited(seed, second_words, 1)) for seed in range(2)] + [
        (7, "other"),
        (8, None),
    ]
    deduplicated_rows = drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")
    ).collect()
    assert sorted(str(row.doc_id) for row in deduplicated_rows) == [
        "7",
        "7",
        "8",
        "None",
    ]


def test_stored_corpus_groups_match_brute_force(spark, corpus):
    actual = collect_by_doc_id(
        near_duplicate_groups(spark, corpus), "n_shingles", "component_id", "kept"
    )
    assert actual == brute_force_groups(read_texts(corpus))
