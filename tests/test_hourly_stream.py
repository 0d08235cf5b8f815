"""The hourly table under stopped and repeated batches; the readings are made up for the test."""

from datetime import datetime

import pytest

from ecotable.streaming import hourly


def readings(spark, rows):
    """Rows of (reading_id, station, hour, minute of arrival, pm25)."""
    return spark.createDataFrame(
        [(i, s, datetime(2020, 1, 31, h), datetime(2020, 2, 1, 0, m), pm, -5.0, 1.0, 1010.0, "NW", 2.0, 0, 0) for i, s, h, m, pm in rows],
        hourly.readings_schema())


def test_a_batch_counts_wholly_or_not_at_all(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "hourly")

    def held():
        return sorted((r["station_id"], r["obs_time"].hour, r["pm25"], r["revisions"]) for r in hourly.read_hourly(spark, table).collect())

    hourly.merge_batch(readings(spark, [(1, 7, 1, 1, 10.0), (2, 8, 1, 5, 20.0)]), 0, table, "s")
    before = held()
    assert before == [(7, 1, 10.0, 1), (8, 1, 20.0, 1)]
    second = readings(spark, [(3, 7, 1, 9, 11.0), (4, 8, 1, 2, 21.0), (5, 8, 2, 2, 30.0)])

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(hourly, "publish", stopped)
        with pytest.raises(RuntimeError):
            hourly.merge_batch(second, 1, table, "s")
    assert held() == before
    for _ in range(2):
        hourly.merge_batch(second, 1, table, "s")
        assert held() == [(7, 1, 11.0, 2), (8, 1, 20.0, 2), (8, 2, 30.0, 1)]
