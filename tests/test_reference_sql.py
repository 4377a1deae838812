"""Each job against reference SQL run by DuckDB over the same tables."""

import pytest

from ridelog.operators import trips as trip_ops
from ridelog.plans import  trip_events
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import tables_dir
    return tables_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def test_idle_gaps_in_small_blocks_match_reference_sql(spark, folder, con):
    ev = trip_events.trip_event_ingest(spark, folder)
    got = trip_ops.driver_idle_gaps(ev, block_seconds=600)
    assert_same(got, con, trip_events.IDLE_GAPS_SQL)


def test_repeat_riders_in_small_blocks_match_reference_sql(spark, folder, con):
    ev = trip_events.trip_event_ingest(spark, folder)
    got = trip_ops.repeat_riders(ev, block_seconds=900)
    assert_same(got, con, trip_events.REPEAT_RIDERS_SQL)
