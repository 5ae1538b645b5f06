"""Helpers for applying Arrow functions to groups of bounded size."""

from __future__ import annotations

import pyarrow as pa

_LARGE_TO_STANDARD_TYPES = {
    pa.large_string(): pa.string(),
    pa.large_binary(): pa.binary(),
}


def downcast_large_types(table: pa.Table) -> pa.Table:
    """Cast large string and binary columns to the standard Arrow types.

    ``applyInArrow`` only accepts standard types as output, even if the session passes in large ones.
    """
    fields = (
        field.with_type(_LARGE_TO_STANDARD_TYPES.get(field.type, field.type))
        for field in table.schema
    )
    return table.cast(pa.schema(fields))
