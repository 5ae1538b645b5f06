"""Regex- and entropy-based secret detection and redaction using only built-in Spark functions."""

from __future__ import annotations

import operator
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm.arrays import (
    slice_range,
    bind_once,
    preceding_max_ends,
    prefix_scan,
)
from sensorloom.llm.tables import load, text_or_empty


@dataclass(frozen=True)
class Rule:
    """A regex rule that flags matches whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule for runs of ``alphabet`` characters.

    A run is flagged if any ``window`` of it has at least ``min_bits`` of entropy per character.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)

# Each threshold detects about 97% of random strings that are exactly one window long.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.1),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 24, 3.6),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 3.95
    ),
)

# Known false positives for entropy detection. Each pattern must match the entire candidate.
ALLOW_LIST = (
    "[0-9]+",  # numbers
    "[A-Z_/+-]+",  # uppercase words and constants
    "(?:[A-Z]?[a-z]{2,}+[0-9]{0,4}+|[_/+-][0-9]*+)++",  # words, identifiers and paths
    "[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUIDs
    "sha(?:1|256|384|512)-.*",  # integrity checksums
    "(?i:.*(?:example|placeholder|changeme|abcdefgh|0123456789).*)",  # placeholders and sequences
)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per rule, a hash of the rule spans, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    kinds = [rule.kind for rule in RULES]
    return find_secrets(load(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(serialize_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("secrets")).alias("spans"),
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``, the spans (kind, start, end) of credentials detected in ``text``.

    Each rule reports its leftmost non-overlapping matches. Each character class adds runs of its
    alphabet that contain a high-entropy window, unless they match the ``allow_list`` or are
    contained in another span. Rule matches are never suppressed. Offsets are zero-based,
    end-exclusive and measured in code points. Spans are sorted by start, then by the order of
    the rules and classes.

    Null or empty text yields no spans. Rows are processed independently, so there is no shuffle.
    """
    text = text_or_empty()
    matches_by_rule = [_rule_matches(text, rule) for rule in rules]
    kinds = [detector.kind for detector in (*rules, *classes)]
    ranked_spans = [
        _to_ranked_spans(matches, rank) for rank, matches in enumerate(matches_by_rule)
    ]
    if classes:
        ranked_spans.append(
            _high_entropy_matches(text, classes, allow_list, first_rank=len(rules))
        )

    def drop_contained_entropy_spans(spans: Column) -> Column:
        return bind_once(
            preceding_max_ends(spans),
            lambda max_ends: F.filter(
                spans, lambda s, i: (s.rank < len(rules)) | (s.end > max_ends[i])
            ),
        )

    def label_span(span: Column) -> Column:
        kind = F.lit(kinds)[span.rank]
        return F.struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    spans = bind_once(
        F.sort_array(F.concat(*ranked_spans)), drop_contained_entropy_spans
    )
    return docs.withColumn("secrets", F.transform(spans, label_span))


def redact_secrets(scanned_docs: DataFrame, marker: str = "[REDACTED]") -> DataFrame:
    """Replace the ``secrets`` spans in ``text`` with ``marker``, merging overlapping spans.

    Text without secrets, including null text, is left unchanged.
    """
    text, spans = F.col("text"), F.col("secrets")

    def redact_text(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(slice_range(characters, start, end), "")

        def redact_segment(span: Column, i: Column) -> Column:
            segment = F.concat(slice_text(max_ends[i], span.start), F.lit(marker))
            return F.when(span.start >= max_ends[i], segment)

        trailing_text = slice_text(max_ends[F.size(spans)], F.size(characters))
        return F.concat(
            F.array_join(F.transform(spans, redact_segment), ""), trailing_text
        )

    redacted = bind_once(
        F.split(text, ""),
        lambda characters: bind_once(
            preceding_max_ends(spans),
            lambda max_ends: redact_text(characters, max_ends),
        ),
    )
    return scanned_docs.withColumn(
        "text", F.when(F.size(spans) > 0, redacted).otherwise(text)
    )


def max_window_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a sliding ``window``.

    The entropy of a window is ``log2(window) - sum(n * log2(n)) / window`` over its character
    counts ``n``. Advancing the window changes two counts, so only two terms need updating.
    """

    def n_log_n(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)))

    def update_count(state: Column, code: Column, delta: int) -> Column:
        counts = F.transform(
            state.counts, lambda n, i: F.when(i == code, n + delta).otherwise(n)
        )
        term_sum = (
            state.terms
            + n_log_n(state.counts[code] + delta)
            - n_log_n(state.counts[code])
        )
        return F.struct(
            counts.alias("counts"), term_sum.alias("terms"), state.least.alias("least")
        )

    def find_min_term_sum(codes: Column) -> Column:
        def slide_window(state: Column, i: Column) -> Column:
            def update_min_and_evict(full_state: Column) -> Column:
                next_state = update_count(full_state, codes[i - window + 1], -1)
                return next_state.withField(
                    "least", F.least(full_state.least, full_state.terms)
                )

            extended = update_count(state, codes[i], 1)
            return F.when(
                i >= window - 1, bind_once(extended, update_min_and_evict)
            ).otherwise(extended)

        initial_state = F.struct(
            F.array_repeat(F.lit(0), len(alphabet)).alias("counts"),
            F.lit(0.0).alias("terms"),
            n_log_n(F.lit(window)).alias("least"),
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(codes) - 1), initial_state, slide_window
        ).least

    codes = F.transform(
        F.split(candidate, ""), lambda char: F.instr(F.lit(alphabet), char) - 1
    )
    return F.log2(F.lit(window)) - bind_once(codes, find_min_term_sum) / window


def _rule_matches(text: Column, rule: Rule) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match.text, rule.pattern, rule.group))
            >= rule.min_length
        )

    return F.filter(_find_matches(text, rule.pattern), meets_min_length)


def _high_entropy_matches(
    text: Column,
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    first_rank: int,
) -> Column:
    def find_secret_runs(char_class: CharacterClass) -> Column:
        def is_secret(run: Column) -> Column:
            is_allowed = run.text.rlike(rf"\A(?:{'|'.join(allow_list)})\z")
            return ~is_allowed & (
                max_window_entropy(run.text, char_class.alphabet, char_class.window)
                >= char_class.min_bits
            )

        return F.filter(
            _find_matches(text, _run_pattern(char_class.alphabet, char_class.window)),
            is_secret,
        )

    # Most texts contain no long runs, so prefilter with a single scan covering all classes.
    combined_alphabet = "".join(char_class.alphabet for char_class in classes)
    has_candidate = text.rlike(
        _run_pattern(
            combined_alphabet, min(char_class.window for char_class in classes)
        )
    )
    runs = (
        _to_ranked_spans(find_secret_runs(char_class), rank)
        for rank, char_class in enumerate(classes, first_rank)
    )
    return F.when(has_candidate, F.concat(*runs)).otherwise(F.array())


def _run_pattern(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(''.join(sorted(set(alphabet))))}]{{{min_length},}}"


def _find_matches(text: Column, pattern: str) -> Column:
    """Return all matches as (text, start, end), deriving offsets from gap and match lengths."""

    def to_span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        return F.struct(match.alias("text"), start.alias("start"), end.alias("end"))

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(matches, prefix_scan(lengths, operator.add), to_span)
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _to_ranked_spans(matches: Column, rank: int) -> Column:
    """Convert matches to span structs that sort by start, then by ``rank``."""
    rank_col = F.lit(rank).alias("rank")
    return F.transform(
        matches,
        lambda match: F.struct(
            match.start.alias("start"), rank_col, match.end.alias("end")
        ),
    )
