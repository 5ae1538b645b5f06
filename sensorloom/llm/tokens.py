"""Exact byte-level BPE token counts, skipping merges for pre-tokens known to be a single token."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorloom.llm.ragged import Ragged, Texts
from sensorloom.llm.tables import load, text_or_empty

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
# Contraction suffixes that the byte-level pre-tokenizer groups with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Each distinct pre-token is looked up once per chunk, so larger chunks need fewer lookups overall.
_CHUNK_BYTES = 2**22
_MERGE_CACHE_SIZE = 2**18


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 512-token context."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with_counts = count_tokens(
        load(spark, data_dir, "documents"), load_verified_vocabulary(path)
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    over_limit = (F.col("n_tokens") > 512).alias("over_limit")
    return with_counts.select("doc_id", n_bytes, "n_tokens", over_limit)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, verified single-token byte sequences, and special tokens."""

    definition: str
    whole_tokens: tuple[bytes, ...]
    special_strings: tuple[str, ...]


def load_verified_vocabulary(path: str | Path) -> Vocabulary:
    """Load a ``tokenizers`` JSON file and find the vocabulary entries that encode to one token.

    Vocabulary membership is not sufficient, because the merge order can make an entry unreachable.
    Raises ``ValueError`` if the tokenizer is not plain byte-level BPE.
    """
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    model = Tokenizer.from_str(definition).model
    byte_decoder = {char: byte for byte, char in _bytes_to_unicode().items()}
    whole_tokens = tuple(
        bytes(byte_decoder[char] for char in entry)
        for entry in config["model"]["vocab"]
        if byte_decoder.keys() >= set(entry) and len(model.tokenize(entry)) == 1
    )
    special_tokens = tuple(token["content"] for token in config["added_tokens"])
    return Vocabulary(definition, whole_tokens, special_tokens)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text`` without added BOS or EOS tokens.

    Each special token in the text counts as one token. Null or empty text has zero tokens, and
    invalid UTF-8 is treated as replacement characters. The vocabulary is broadcast, and there is
    no shuffle.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_TokenCounter(broadcast_vocab.value).count, batches)

    counts = F.arrow_udf(count_batches, "long")(F.make_valid_utf8(text_or_empty()))
    return docs.withColumn("n_tokens", counts)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or model.get("dropout")
        )
        and not any(
            token[name]
            for token in config["added_tokens"]
            for name in unsupported_options
        )
    )


def _bytes_to_unicode() -> dict[int, str]:
    """Map bytes to vocabulary characters: Latin-1 if visible, otherwise U+0100 and up."""
    invisible_bytes = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    remapped = {byte: chr(256 + index) for index, byte in enumerate(invisible_bytes)}
    return {byte: remapped.get(byte, chr(byte)) for byte in range(256)}


class _TokenCounter:
    """Per-task token counter that caches character categories and recent BPE merge results."""

    def __init__(self, vocabulary: Vocabulary):
        tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._model = tokenizer.model
        self._splitter = tokenizer.pre_tokenizer
        self._whole_tokens = pa.array(vocabulary.whole_tokens, pa.large_binary())
        longest_first = sorted(vocabulary.special_strings, key=len, reverse=True)
        self._special = "|".join(map(re.escape, longest_first))
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        model = self._model
        byte_encoder = _bytes_to_unicode()
        self._merged_length = lru_cache(_MERGE_CACHE_SIZE)(
            lambda pre_token: len(
                model.tokenize(pre_token.decode("latin-1").translate(byte_encoder))
            )
        )

    def count(self, texts: pa.Array) -> pa.Array:
        if not self._special:
            return pa.array(self._count_ordinary(texts))
        parts = pc.split_pattern_regex(texts, self._special)
        offsets = parts.offsets.to_numpy()
        ordinary_counts = np.add.reduceat(
            self._count_ordinary(parts.flatten()), offsets[:-1]
        )
        return pa.array(ordinary_counts + np.diff(offsets) - 1)

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        return np.concatenate(
            [*map(self._count_chunk, Texts.of(texts).chunks(_CHUNK_BYTES))]
        )

    def _count_chunk(self, texts: Texts) -> np.ndarray:
        starts = np.flatnonzero(texts.begins_character())[
            self._begins_piece(texts.characters())
        ]
        pre_tokens = Texts(texts.values, np.append(starts, len(texts.values)))
        encoded = pre_tokens.to_arrow().dictionary_encode()
        needs_merging = pc.invert(pc.is_in(encoded.dictionary, self._whole_tokens))
        counts = np.ones(len(encoded.dictionary), np.int64)
        to_merge = encoded.dictionary.filter(needs_merging).to_numpy(
            zero_copy_only=False
        )
        counts[np.asarray(needs_merging)] = list(map(self._merged_length, to_merge))
        cumulative_counts = np.append(0, np.cumsum(counts[encoded.indices.to_numpy()]))
        return np.diff(cumulative_counts[np.searchsorted(starts, texts.bounds)])

    def _begins_piece(self, characters: Ragged) -> np.ndarray:
        """Return a boolean mask of the characters that start a pre-token.

        A pre-token is a contraction or a same-category run with an optional leading space.
        """
        code_points = characters.values
        categories = self._kinds_of(characters.values)
        is_start = np.zeros(len(code_points) + 1, bool)
        is_start[characters.bounds] = True
        is_last_space = (
            (categories[:-1] == _SPACE) & (categories[1:] != _SPACE) & ~is_start[1:-1]
        )
        is_start[1:-1] |= (categories[1:] != categories[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_start[:-2] |= is_last_space

        apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
        text_ends = characters.bounds[
            np.searchsorted(characters.bounds, apostrophes, "right")
        ]
        for suffix in _CONTRACTIONS:
            matches = apostrophes[apostrophes + len(suffix) < text_ends]
            for offset, char in enumerate(suffix, 1):
                matches = matches[code_points[matches + offset] == ord(char)]
            is_start[matches + 1] = False
            is_start[matches + len(suffix) + 1] = True
        return is_start[:-1]

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in np.unique(
            code_points[self._kinds.take(code_points) == _UNKNOWN]
        ):
            self._kinds[code_point] = self._probe(chr(code_point))
        return self._kinds.take(code_points)

    def _probe(self, character: str) -> int:
        """Classify a character via the tokenizer, whose Unicode tables may differ from Python's."""
        for category, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
            if len(self._splitter.pre_tokenize_str(example + character)) == 1:
                return category
        return _SPACE
