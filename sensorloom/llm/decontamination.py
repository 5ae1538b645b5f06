"""Benchmark contamination detection with SimHash, using only built-in Spark functions."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm.arrays import slice_range, index_range, bind_once
from sensorloom.llm.tables import load, text_or_empty, with_lookup
from sensorloom.operators.skew import lookup_join
from sensorloom.sources.scratch import materialize, materialize_steps

SHINGLE_WORDS = 5

# Maps each sliding window size, in words, to its stride over a document.
STRIDES = {3: 1, 5: 1, 7: 2, 11: 3, 15: 4, 23: 6, 31: 8, 47: 12, 63: 16}

# Maximum index rows per broadcast. The rows are all numeric, about 60 MB in total.
INDEX_ROWS = 2**20

_N_BLOCKS, _BLOCK_BITS = 4, 16
_BLOCK_NUMBER_EXPR = f"shiftright(block, {_BLOCK_BITS}) % {_N_BLOCKS}"
_SHORT_WORD_BYTES = 3


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and highest similarity."""
    with_leaks = find_leaks(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return with_leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
        F.col("leaks.item_id").alias("item_ids"),
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    radius: int = 7,
    min_similarity: float = 0.75,
    index_rows: int = INDEX_ROWS,
) -> DataFrame:
    """Add ``leaks``: the ``benchmark`` rows (item_id, text) that occur in each document's ``text``.

    Words are case-insensitive runs of letters and digits. Each item uses the largest window size in
    ``STRIDES`` that guarantees a full window inside any copy of it, and all its windows are indexed
    by SimHash. Every document window within Hamming distance ``radius`` of an indexed window is
    found, so every verbatim copy is too. Edits can push all those windows outside the radius, so
    the item is also indexed at a size that fits between the edits of any copy that retains
    ``min_similarity`` of its shingles. A candidate is a leak if the surrounding passage contains at
    least ``min_similarity`` of the item's five-word shingles, weighted by inverse document frequency
    (IDF) across the items. Leaks are listed as (item_id, similarity, first_word), ordered by item.

    Texts and items that are null or shorter than five words never match. Items are deduplicated.
    Document windows are never shuffled. The documents are scanned twice, plus once for each
    additional ``index_rows`` index rows (by default, about 13,000 items of 40 words). They are
    shuffled only if the candidates are too large to broadcast.
    """

    def find_candidates() -> DataFrame:
        items = materialize(_prepare_benchmark_items(benchmark))
        sized_items = _with_item_window_sizes(
            _hash_words(items), radius, min_similarity
        )
        sizes = sorted(
            row.size for row in sized_items.select("size").distinct().collect()
        )
        sizes = sizes or [min(STRIDES)]
        texts = docs.select(
            F.xxhash64("text").alias("text_key"), _tokenize().alias("words")
        )
        text_windows = _windows(
            _explode_window_sizes(_hash_words(texts), sizes), sizes, "text_key"
        )
        item_windows = _windows(
            sized_items, sizes, "item_key", "radius"
        ).withColumnRenamed("at", "offset")
        matches = find_hamming_matches(
            text_windows, item_windows, F.col("radius"), index_rows
        )
        starts = F.collect_set(F.col("at") - F.col("offset")).alias("starts")
        match_starts = materialize(matches.groupBy("text_key", "item_key").agg(starts))
        candidates = F.collect_list(F.struct("item_id", "n_words", "weights", "starts"))
        with_weights = lookup_join(match_starts, _shingle_weights(items), ["item_key"])
        return with_weights.groupBy("text_key").agg(candidates.alias("candidates"))

    def verify(words: Column) -> Column:
        scored = F.transform(
            "leaks", lambda candidate: _best_passage_start(words, candidate)
        )
        return F.sort_array(
            F.filter(scored, lambda leak: leak.similarity >= min_similarity)
        )

    candidates = materialize_steps(docs.sparkSession, find_candidates)
    verified = F.when(
        F.col("leaks").isNotNull(), bind_once(_tokenize(), verify)
    ).otherwise(F.array())
    return with_lookup(docs, "leaks", F.xxhash64("text"), candidates).withColumn(
        "leaks", verified
    )


def find_hamming_matches(
    probes: DataFrame,
    indexed: DataFrame,
    radius: int | Column,
    index_rows: int = INDEX_ROWS,
) -> DataFrame:
    """Return all pairs of equal ``size`` whose ``fingerprint`` differs in at most ``radius`` bits.

    The radius may be a column of ``indexed``. Uses multi-index hashing (Norouzi, Punjani and Fleet,
    2012): among the four blocks of a matching pair, some block ``n`` (zero-based) differs in at most
    ``(radius - n) // 4`` bits, so one side of the join is expanded to all block values within that
    distance. The index is expanded if the result fits in ``index_rows``. Otherwise the probes are
    expanded and joined sequentially to index chunks of about that many rows. A pair is returned
    once per matching block.
    """
    entries = materialize(
        indexed.withColumn("radius", F.lit(radius))
        .withColumn("block", _explode_fingerprint_blocks())
        .where(f"{_BLOCK_NUMBER_EXPR} <= radius")
        .withColumnRenamed("fingerprint", "indexed_fingerprint")
        .drop("size")
    )
    n_entries, max_radius = entries.agg(
        F.count("*"), F.zeroifnull(F.max("radius"))
    ).first()
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_bits in range(max_radius // _N_BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), n_bits)
    ]

    def explode_bit_flips(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("flip", F.explode(F.lit(flip_masks)))
        return exploded.withColumn("block", F.expr("block ^ flip"))

    def join_index(df: DataFrame, index: DataFrame) -> DataFrame:
        joined = df.join(F.broadcast(index), "block").drop("flip")
        return joined.where("bit_count(fingerprint ^ indexed_fingerprint) <= radius")

    probes = probes.withColumn("block", _explode_fingerprint_blocks())
    expanded_index = explode_bit_flips(entries).where(
        f"{_N_BLOCKS} * bit_count(flip) + {_BLOCK_NUMBER_EXPR} <= radius"
    )
    if expanded_index.count() <= index_rows:
        return join_index(probes, expanded_index)
    n_chunks = math.ceil(n_entries / index_rows)
    chunks = (
        entries.where(f"pmod(xxhash64(*), {n_chunks}) = {n}") for n in range(n_chunks)
    )
    return reduce(
        DataFrame.union,
        (materialize(join_index(explode_bit_flips(probes), chunk)) for chunk in chunks),
    )


def with_simhash(windows: DataFrame, max_window_size: int) -> DataFrame:
    """Replace ``window``, an odd number of 64-bit hashes, with its bitwise majority ``fingerprint``.

    All 64 bit positions are counted in parallel by layers of full adders. Each adder reduces three
    votes of equal weight to a sum of that weight and a carry of twice that weight. The window is
    padded to length 2^k - 1 with equally many all-one and all-zero values, so the most significant
    bit of the count is the majority. All other columns must be integers.
    """
    other_columns = windows.drop("window").columns

    def project_votes(df: DataFrame, votes: list[tuple[int, str]]) -> DataFrame:
        # Spark codegen gives a projection its own method only if it uses each input twice, hence
        # the ``x | x``. A single method for all layers would be too large for the JVM to compile.
        vote_exprs = (f"{vote} AS vote_{n}" for n, (_, vote) in enumerate(votes))
        return df.selectExpr(
            *(f"{name} | {name} AS {name}" for name in other_columns), *vote_exprs
        )

    slots = range(2 ** max_window_size.bit_length() - 1)
    votes = [(1, f"coalesce(get(window, {slot}), {-(slot % 2)}L)") for slot in slots]
    while len(votes) > max_window_size.bit_length():
        windows, pending, adder_outputs = (
            project_votes(windows, votes),
            defaultdict(list),
            [],
        )
        for n, (weight, _) in enumerate(votes):
            pending[weight].append(f"vote_{n}")
            if len(pending[weight]) == 3:
                a, b, c = pending.pop(weight)
                sum_bits = f"{a} ^ {b} ^ {c}"
                carry_bits = f"({a} & {b}) | ({c} & ({a} | {b}))"
                adder_outputs += [(weight, sum_bits), (2 * weight, carry_bits)]
        votes = adder_outputs + [
            (weight, f"{x} | {x}") for weight in pending for x in pending[weight]
        ]
    return windows.selectExpr(*other_columns, f"{max(votes)[1]} AS fingerprint")


def _tokenize() -> Column:
    # Normalize to upper case so that letters such as ß also match their uppercase spelling.
    return F.regexp_extract_all(
        F.upper(text_or_empty()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _shingles(words: Column) -> Column:
    starts = index_range(F.lit(0), F.size(words) - SHINGLE_WORDS + 1)
    return F.transform(
        starts, lambda i: F.concat_ws(" ", slice_range(words, i, i + SHINGLE_WORDS))
    )


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Tokenize and deduplicate the items, dropping those shorter than one shingle."""
    return (
        benchmark.select("item_id", _tokenize().alias("words"))
        .distinct()
        .withColumn("item_key", F.xxhash64("item_id", "words"))
        .where(F.size("words") >= SHINGLE_WORDS)
    )


def _with_item_window_sizes(
    items: DataFrame, radius: int, min_similarity: float
) -> DataFrame:
    """Emit each item with a window ``size`` for a full copy and, if smaller, for an unedited segment.

    An edit removes at least four shingles, which limits the number of unedited segments in a leak
    and gives a lower bound on the longest. That segment matches exactly, so its ``radius`` is 0.
    """

    def window_config(n_words: Column, max_distance: int) -> Column:
        eligible_sizes = (
            F.when(n_words >= size + stride, size) for size, stride in STRIDES.items()
        )
        return F.struct(
            F.greatest(*eligible_sizes).alias("size"),
            F.lit(max_distance).alias("radius"),
        )

    n_shingles = F.size("words") - (SHINGLE_WORDS - 1)
    min_shared = F.ceil(F.round(n_shingles * min_similarity, 9))
    max_segments = F.floor((n_shingles - min_shared) / (SHINGLE_WORDS - 1)) + 1
    full_copy = window_config(F.size("words"), radius)
    segment = window_config(
        F.ceil(F.try_divide(min_shared, max_segments)) + SHINGLE_WORDS - 1, 0
    )
    configs = F.when(
        segment.size < full_copy.size, F.array(full_copy, segment)
    ).otherwise(F.array(full_copy))
    return items.select("*", F.inline(configs), F.lit(1).alias("stride"))


def _shingle_weights(items: DataFrame) -> DataFrame:
    """Compute each item's ``weights``: a map from its shingles to their IDF across the items."""
    shingle = F.explode(F.array_distinct(_shingles(F.col("words")))).alias("shingle")
    occurrences = items.select(
        "item_key", "item_id", F.size("words").alias("n_words"), shingle
    )
    idf = F.log1p(F.lit(items.count()) / F.count("*")).alias("weight")
    weighted = lookup_join(
        occurrences, occurrences.groupBy("shingle").agg(idf), ["shingle"]
    )
    entries = F.sort_array(F.collect_list(F.struct("shingle", "weight")))
    return weighted.groupBy("item_key", "item_id", "n_words").agg(
        F.map_from_entries(entries).alias("weights")
    )


def _hash_words(df: DataFrame) -> DataFrame:
    """Replace ``words`` with hashes used as SimHash features. No window includes the last hash.

    A short word is hashed together with the next word. Otherwise stop words would make the
    fingerprints of all windows in a language similar.
    """

    def hash_word(word: Column, i: Column) -> Column:
        is_short = F.octet_length(word) <= _SHORT_WORD_BYTES
        return F.when(is_short, F.xxhash64(word, F.get("words", i + 1))).otherwise(
            F.xxhash64(word)
        )

    return df.withColumn("words", F.transform("words", hash_word))


def _explode_window_sizes(texts: DataFrame, sizes: Sequence[int]) -> DataFrame:
    configs = (
        F.struct(F.lit(n).alias("size"), F.lit(STRIDES[n]).alias("stride"))
        for n in sizes
    )
    return texts.select("*", F.inline(F.array(*configs)))


def _windows(df: DataFrame, sizes: Sequence[int], *keys: str) -> DataFrame:
    """Compute the ``fingerprint`` of each window of ``size`` hashed ``words``, ``stride`` apart.

    The ``at`` column holds the start position of the window.
    """
    positions = F.expr(
        "IF(size(words) > size, sequence(0, size(words) - size - 1, stride), NULL)"
    )
    with_positions = df.withColumn("at", F.explode(positions))
    windows = with_positions.selectExpr(
        *keys, "size", "at", "slice(words, at + 1, size) AS window"
    )
    return with_simhash(windows, max(sizes))


def _explode_fingerprint_blocks() -> Column:
    """Emit one integer join key per fingerprint block, encoding its bits, index and window size."""
    blocks = (
        F.shiftright("fingerprint", block * _BLOCK_BITS).bitwiseAND(2**_BLOCK_BITS - 1)
        + F.shiftleft(F.col("size") * _N_BLOCKS + block, _BLOCK_BITS)
        for block in range(_N_BLOCKS)
    )
    return F.explode(F.array(*blocks))


def _best_passage_start(words: Column, candidate: Column) -> Column:
    """Score each candidate start and return the best match. A margin allows for inserted words."""
    margin = F.shiftright(candidate.n_words, 2)
    item_shingles = F.map_keys(candidate.weights)

    def sum_weights(shingles: Column) -> Column:
        return F.aggregate(
            shingles, F.lit(0.0), lambda acc, shingle: acc + candidate.weights[shingle]
        )

    def score_start(start: Column) -> Column:
        passage_start = F.greatest(start - margin, F.lit(0))
        passage_end = start + candidate.n_words + margin

        def score_passage(passage_shingles: Column) -> Column:
            shared = F.array_intersect(item_shingles, passage_shingles)
            first_shared = F.get(F.array_intersect(passage_shingles, item_shingles), 0)
            return F.struct(
                candidate.item_id.alias("item_id"),
                # Round so that floating-point error cannot push a tie just below the threshold.
                F.round(sum_weights(shared) / sum_weights(item_shingles), 12).alias(
                    "similarity"
                ),
                (
                    passage_start + F.array_position(passage_shingles, first_shared) - 1
                ).alias("first_word"),
            )

        return bind_once(
            bind_once(slice_range(words, passage_start, passage_end), _shingles),
            score_passage,
        )

    return F.array_max(F.transform(candidate.starts, score_start))
