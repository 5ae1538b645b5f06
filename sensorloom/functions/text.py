"""String formatting and parsing for values in messages and files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StructField, TimestampType

from sensorloom.functions.clock import format_utc_timestamp


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches the regex. Unlike ``$``, reject a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_strictly(text: Column, pattern: str, data_type: DataType | str) -> Column:
    """Cast ``text`` to ``data_type`` if it fully matches the regex; otherwise return null."""
    return F.when(is_full_match(text, pattern), text.try_cast(data_type))


def normalize_label(col_name: str) -> Column:
    """Trim and lowercase a label, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(col_name)), F.lit(""))


def format_timestamp(name: str) -> Column:
    """Format a timestamp in UTC, trimming trailing zeros but keeping at least one decimal place."""
    return F.concat(
        format_utc_timestamp(name),
        F.expr(f"if(unix_micros({name}) % 1000000 = 0, '.0', '')"),
    )


def format_double(name: str) -> Column:
    """Format a double with the fewest digits that round-trip, e.g. ``12.5`` or ``5.0E-4``.

    Before Java 19, casting some very large or small numbers produces extra digits, such as
    ``1.9999999999999998E23`` for ``2.0E23``, so shorter representations are tried for those.
    """
    candidates = (
        "format_string('%.14E', x)",
        "format_string('%.15E', x)",
        r"regexp_replace(string(x), r'(\.\d{15})\d+', '$1')",
        "format_string('%.16E', x)",
    )
    exact = ", ".join(
        f"if(try_cast({candidate} AS double) = x, {candidate}, NULL)"
        for candidate in candidates
    )
    shortest = rf"regexp_replace(coalesce({exact}, string(x)), r'(\.\d+?)0*E\+?(-?)0*', '$1E$2')"
    # The lambda excludes this rare case from codegen. If inlined, a few such columns make the
    # generated method too large to JIT-compile, which slows down every row.
    reformatted = f"transform(array({name}), x -> {shortest})[0]"
    has_exponent = (
        f"abs({name}) NOT BETWEEN 0.01 AND 1e6 AND contains(string({name}), 'E')"
    )
    return F.expr(f"if({has_exponent}, {reformatted}, string({name}))")


def format_scalar(field: StructField) -> Column:
    """Format a column of any scalar type as a string, preserving nulls."""
    if isinstance(field.dataType, TimestampType):
        return format_timestamp(field.name)
    if isinstance(field.dataType, DoubleType):
        return format_double(field.name)
    return F.col(field.name).cast("string")
