from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from sensorloom.llm.tokens import count_tokens, load_verified_vocabulary, token_counts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    read_texts,
)


@pytest.fixture(scope="module")
def path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def reference_token_counts(tokenizer_path: Path, texts: list[str | None]) -> list[int]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_token_counts_match_reference_on_edge_cases(spark, path):
    rng = random.Random(1)
    parts = [
        *"''   stmdlS\n\t\x85  \x1c1²é中!😀́",
        "re",
        "ve",
        "ll",
        "<|endoftext|>",
        "<|",
    ]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(20_000)
    ]
    code_points = [cp for cp in range(0, 0x32000, 3) if not 0xD800 <= cp <= 0xDFFF]
    unicode_text = "".join(f"a{chr(cp)}1{chr(cp)} " for cp in code_points)
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        unicode_text,
        "ab" * 100_000,
        " " * 5_000,
        generate_text(1, 100_000),
    ]
    counts_df = count_tokens(documents(spark, texts), load_verified_vocabulary(path))
    assert collect_by_doc_id(counts_df, "n_tokens") == reference_token_counts(
        path, texts
    )


def test_whole_tokens_exclude_entries_unreachable_by_merges(spark, tmp_path):
    token_to_id = {
        token: n for n, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(
        models.BPE(token_to_id, [("b", "c"), ("a", "b"), ("ab", "c")])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "tiny.json"))
    vocabulary = load_verified_vocabulary(tmp_path / "tiny.json")
    assert set(vocabulary.whole_tokens) == {b"a", b"b", b"c", b"bc", b"ab"}
    assert collect_by_doc_id(
        count_tokens(documents(spark, ["ab", "abc"]), vocabulary), "n_tokens"
    ) == [1, 2]


def test_rejects_non_byte_level_tokenizer(path):
    with pytest.raises(ValueError, match="byte-level"):
        load_verified_vocabulary(path.with_name("word_bpe_49k.json"))


def test_token_counts_match_reference_on_stored_corpus(spark, corpus, path):
    texts = read_texts(corpus)
    counts = zip(texts, reference_token_counts(path, texts))
    expected = [(len(text.encode()), count, count > 512) for text, count in counts]
    assert (
        collect_by_doc_id(
            token_counts(spark, corpus), "n_bytes", "n_tokens", "over_limit"
        )
        == expected
    )
