from __future__ import annotations

import pytest

from tests.odd_feed import write_edge_case_feed
from tests.support import (
    NO_BROADCAST_CONF,
    LARGE,
    SMALL,
    data_folder,
    session_settings,
    start_spark,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_spark(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def feeds(tmp_path_factory) -> dict[str, str]:
    """Map the name of each feed used in query tests to its directory."""
    edge_case_dir = tmp_path_factory.mktemp("odd_feed")
    write_edge_case_feed(edge_case_dir)
    return {"odd": str(edge_case_dir), "sample": data_folder("sf0.001")}


@pytest.fixture(params=[SMALL, LARGE])
def either_plan(request, spark):
    """Run a test with and without broadcast joins, covering the plans for small and large inputs."""
    with session_settings(spark, NO_BROADCAST_CONF if request.param == LARGE else {}):
        yield
