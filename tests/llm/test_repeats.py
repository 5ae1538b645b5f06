from __future__ import annotations

import hashlib
import random
import re
from bisect import bisect_left
from collections import Counter
from itertools import compress

import numpy as np
import pytest

from sensorloom.llm.block_sort import lexicographic, pack, unpack
from sensorloom.llm.repeats import remove_repeats, repeated_spans
from sensorloom.llm.suffix_array import rank_suffixes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    read_texts,
)


def reference_remove_repeats(
    texts: list[str | None], min_length: int
) -> list[tuple[list, bytes]]:
    """Return each text's removed spans and remaining bytes by counting all byte n-grams."""
    encoded = [(text or "").encode() for text in texts]

    def hash_ngrams(data: bytes):
        return (
            hash(data[i : i + min_length]) for i in range(len(data) - min_length + 1)
        )

    counts = Counter(ngram_hash for data in encoded for ngram_hash in hash_ngrams(data))
    results = []
    for data in encoded:
        keep_mask = bytearray([1]) * len(data)
        for i, ngram_hash in enumerate(hash_ngrams(data)):
            if counts[ngram_hash] > 1:
                keep_mask[i : i + min_length] = bytes(min_length)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        results.append((spans, bytes(compress(data, keep_mask))))
    return results


def run_remove_repeats(spark, texts, *args) -> list[tuple[list, bytes]]:
    rows = collect_by_doc_id(
        remove_repeats(documents(spark, texts), *args), "removed_spans", "kept_bytes"
    )
    return [(list(map(tuple, spans)), kept_bytes) for spans, kept_bytes in rows]


def compute_min_ranks(values: list) -> list[int]:
    """Return the zero-based rank of each value, with ties sharing the lowest rank."""
    sorted_values = sorted(values)
    return [bisect_left(sorted_values, value) for value in values]


def test_wide_records_round_trip_through_packing_and_sort_lexicographically():
    records = np.random.default_rng(1).choice(
        [0, 1, 2**31, 2**45 + 7, 2**62], (6, 3_000)
    )
    assert (unpack(pack(records)) == records).all()
    assert lexicographic(records).tolist() == compute_min_ranks(
        list(zip(*records.tolist()))
    )


@pytest.mark.parametrize("depth", [8, 10, 27])
def test_ranks_suffixes_across_blocks(spark, depth):
    rng = random.Random(depth)
    sizes = (1, 2, 300, 301, 302, 303, 304)
    sequences = [rng.choices([0, 1, 2, 256], [1, 120, 4, 4], k=size) for size in sizes]
    blocks_df = spark.createDataFrame(
        [
            (0, block_id, pack(np.array(symbols)))
            for block_id, symbols in enumerate(sequences)
        ],
        "shard long, block long, symbols binary",
    )
    ranked_rows = sorted(rank_suffixes(blocks_df, depth).collect())
    ranks = [int(rank) for row in ranked_rows for rank in unpack(row.ranks)[0]]
    prefixes = [
        tuple((s + [0] * depth)[i : i + depth])
        for s in sequences
        for i in range(len(s))
    ]
    prefixes = [() if 0 in prefix else prefix for prefix in prefixes]
    counts = Counter(filter(None, prefixes))
    assert min(ranks) == 0 and compute_min_ranks(ranks) == compute_min_ranks(prefixes)
    assert [rank % 2 == 1 for rank in ranks] == [
        counts[prefix] > 1 for prefix in prefixes
    ]


def test_removes_repeats_at_min_length_and_keeps_shorter_ones(spark):
    def generate_ascii(seed: int, size: int) -> str:
        return generate_text(seed, size).replace("é", "e")[:size]

    texts = [
        f"1{generate_ascii(1, 200)}2",
        f"3{generate_ascii(1, 200)}4",
        f"5{generate_ascii(2, 199)}6",
        f"7{generate_ascii(2, 199)}8",
        *[
            generate_ascii(3, 300)[:150],
            generate_ascii(3, 300)[150:],
            generate_ascii(3, 300),
        ],
        *[generate_ascii(4, 199), generate_ascii(5, 200)] * 2,
        *["a" * 200, "b" * 201, "\0" * 500, "é" * 40_000],
        f"{generate_text(6, 30_000)} {generate_text(7, 90)} {generate_text(8, 9)} {generate_text(7, 90)}",
        *(
            f"{generate_text(seed, 20)} {generate_text(9, 60)} {generate_text(-seed, 5)}"
            for seed in range(10, 110)
        ),
        *EDGE_CASE_TEXTS,
    ]
    actual = run_remove_repeats(spark, texts, 200, 20_000, 30_000)
    assert actual[:3] == [
        ([(1, 201)], b"12"),
        ([(1, 201)], b"34"),
        ([], texts[2].encode()),
    ]
    assert actual == reference_remove_repeats(texts, 200)


def test_repeat_removal_matches_reference_on_near_duplicates(spark, either_join):
    rng = random.Random(2)
    texts = ["".join(rng.choices("a\0é", k=rng.randint(0, 80))) for _ in range(150)]
    assert run_remove_repeats(spark, texts, 12, 500, 1_500) == reference_remove_repeats(
        texts, 12
    )


def test_repeated_spans_matches_reference_on_stored_corpus(spark, corpus):
    texts = read_texts(corpus)
    expected = [
        (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for size, (spans, kept_bytes) in zip(
            (len(t.encode()) for t in texts), reference_remove_repeats(texts, 200)
        )
    ]
    result_df = repeated_spans(spark, corpus)
    assert collect_by_doc_id(result_df, *result_df.columns[1:]) == expected
