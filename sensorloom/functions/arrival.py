"""Message IDs and arrival ordering.

In a stored topic, ``seq`` is both the message ID and the arrival order. Kafka offsets are not
comparable across partitions, so for Kafka records ``seq`` encodes the offset and partition in a
reserved range. Messages in that range are ordered by broker timestamp first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PARTITION_BITS = 16
_FIRST_OFFSET_SEQ = -(2**63)
_END_OF_OFFSET_SEQS = -(2**62)

# Numeric sort key for arrival order. Requires the ``seq`` and ``written_at`` columns.
ARRIVAL_ORDER_EXPR = (
    f"IF(seq < {_END_OF_OFFSET_SEQS}, unix_micros(written_at) * {2**62}BD + seq, seq)"
)


def arrival() -> Column:
    return F.expr(ARRIVAL_ORDER_EXPR)


def seq_from_offset(partition: str, offset: str) -> Column:
    """Build a Kafka record's ``seq``, ordered by offset then partition. Requires offset < 2^46."""
    packed = F.shiftleft(offset, _PARTITION_BITS) + F.col(partition)
    return packed.bitwiseOR(_FIRST_OFFSET_SEQ)
