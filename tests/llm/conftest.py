from __future__ import annotations

import pytest

from sensorloom.operators.skew import BROADCAST_THRESHOLD_KEY


@pytest.fixture(scope="session")
def corpus(fleet) -> str:
    """Return the path to a 1,000-document corpus and its supporting tables.

    The corpus includes duplicates, low-quality text, secrets and benchmark leaks.
    """
    return fleet


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, set_option) -> None:
    """Run a test with broadcast joins, then with broadcasting disabled to force salted joins."""
    if request.param == "salted":
        set_option(BROADCAST_THRESHOLD_KEY, "-1")
        set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
