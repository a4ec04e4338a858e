"""Tests for concurrent scratch table writes in a shared Spark session."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

from pyspark.sql import DataFrameWriter

from wattloom.llm.scratch import keep

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_concurrent_writes_restore_session_config(spark, monkeypatch):
    started_events = [Event(), Event()]
    release_events = [Event(), Event()]
    original_write = DataFrameWriter.parquet
    call_indices = iter(range(2))
    observed_settings = []

    def blocking_write(writer, *args, **kwargs):
        call_index = next(call_indices)
        started_events[call_index].set()
        assert release_events[call_index].wait(60)
        observed_settings.append(spark.conf.get(SHUFFLE_CLEANUP_KEY))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", blocking_write)
    with ThreadPoolExecutor(2) as pool:
        futures = []
        for event in started_events:
            futures.append(pool.submit(keep, spark.range(3), "numbers"))
            assert event.wait(60)
        for event, future in zip(release_events, futures):
            event.set()
            assert future.result().count() == 3
    assert (
        observed_settings == ["true", "true"]
        and spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
    )
