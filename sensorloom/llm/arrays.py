"""Building blocks for expressions over arrays, from built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, not anew wherever a lambda mentions it."""
    return F.transform(F.array(value), lambda computed: use(computed))[0]


def index_range(start: Column, end: Column) -> Column:
    """The integers from ``start`` up to but without ``end``, which may be none."""
    return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array())


def slice_range(values: Column, start: Column, end: Column) -> Column:
    """The elements from ``start`` up to but without ``end``, from 0, as far as they exist."""
    inside = index_range(F.greatest(start, F.lit(0)), F.least(end, F.size(values)))
    return F.transform(inside, lambda index: values[index])


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it.

    The reach doubles with each pass, since appending to an array would take quadratic time.
    """

    def widen(partial: Column, exponent: Column) -> Column:
        reach = F.pow(2, exponent).cast("int")
        return F.transform(
            partial,
            lambda x, i: F.when(i >= reach, combine(partial[i - reach], x)).otherwise(
                x
            ),
        )

    def all_passes(known: Column) -> Column:
        passes = F.ceil(F.log2(F.size(known) + 1)).cast("int")
        return F.aggregate(index_range(F.lit(0), passes), known, widen)

    return bind_once(values, all_passes)


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def preceding_max_ends(spans: Column) -> Column:
    """For each span, and for one more, the greatest ``end`` of the spans before it, or 0."""
    ends = F.transform(spans, lambda each: each.end)
    return prefix_scan(F.concat(F.array(F.lit(0)), ends), F.greatest)


def merge_spans(spans: Column) -> Column:
    """The spans (start, end) in order, with those that overlap or touch made into one."""

    def merge(ordered: Column, reach: Column) -> Column:
        def from_first(firsts: Column) -> Column:
            def whole(first: Column, i: Column) -> Column:
                following = F.coalesce(F.get(firsts, i + 1), F.size(ordered))
                return span(ordered[first].start, reach[following])

            return F.transform(firsts, whole)

        every = index_range(F.lit(0), F.size(ordered))
        return bind_once(
            F.filter(every, lambda i: (i == 0) | (ordered[i].start > reach[i])),
            from_first,
        )

    return bind_once(
        F.sort_array(spans),
        lambda ordered: bind_once(
            preceding_max_ends(ordered), lambda reach: merge(ordered, reach)
        ),
    )
