"""Shared fixtures for the corpus tests."""

import pytest

from loamflow.operators import joins
from tests.support import configured


@pytest.fixture
def nothing_fits(spark, monkeypatch):
    """Disable size-based broadcast joins to simulate a large corpus."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request):
    """Run the test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffled":
        request.getfixturevalue("nothing_fits")
