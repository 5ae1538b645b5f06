"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\r\x0b\x0c",
    "\x00",
    "x",
    "😀 é 中文 x",
    "﻿bom",
]


def words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of texts, using each text's index as ``doc_id``."""
    text_array = pa.array(list(texts), pa.string())
    table = pa.table(
        {"doc_id": pa.array(range(len(text_array)), pa.int64()), "text": text_array}
    )
    return spark.createDataFrame(table).repartition(3)


def read_texts(data_dir: str, table_name: str = "documents") -> list[str | None]:
    """Read a Parquet table's texts in ID order. IDs are assumed to be sequential from 0."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0])["text"].to_pylist()


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect values ordered by ``doc_id``: scalars for one column, tuples for several."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]
