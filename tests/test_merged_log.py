"""Logs of endless streams: merged epochs, replays and crashes lose and repeat nothing."""

import os

from pyspark.sql import functions as F

from trisketch.functions.hashing import SketchSpec
from trisketch.sources.tables import ITEM_EVENTS_SCHEMA
from trisketch.streaming import sinks
from trisketch.streaming.ingest import ThresholdIngest
from trisketch.streaming.sinks import MergedLog
from trisketch.streaming.source import table_stream


def summed(rows):
    return rows.groupBy("item").agg(F.sum("n").alias("n"))


def totals(spark, log):
    return {r["item"]: r["n"] for r in summed(log.read(spark)).collect()}


def batch(spark, epoch):
    return spark.createDataFrame([(epoch % 4, 1), (-1, epoch)], "item bigint, n bigint").coalesce(1)


def expected(epochs):
    return {-1: sum(range(epochs))} | {i: len(range(i, epochs, 4)) for i in range(min(4, epochs))}


def test_old_epochs_are_merged(spark, scratch):
    log = MergedLog(f"{scratch}/log", "item bigint, n bigint", summed, at_once=3)
    assert log.read(spark).count() == 0
    for epoch in range(20):
        log(batch(spark, epoch), epoch)
        if epoch in (3, 9, 10):
            log(batch(spark, epoch), epoch)  # a replay after a restart
        if epoch % 3 == 0 or epoch == 19:
            assert totals(spark, log) == expected(epoch + 1)
    assert log.spans(spark) == [(0, 8), (9, 17), (18, 18), (19, 19)]
    assert len(os.listdir(f"{scratch}/log")) <= 7


def test_restart_in_the_middle_of_a_merge(spark, scratch):
    path = f"{scratch}/log"
    first = MergedLog(path, "item bigint, n bigint", summed, at_once=3)
    for epoch in range(3):
        first(batch(spark, epoch), epoch)
    # Made up for the test: a merge that was cut off after some of its rows.
    batch(spark, 99).write.parquet(f"{path}/epochs=0-2")
    os.remove(f"{path}/epochs=0-2/_SUCCESS")
    second = MergedLog(path, "item bigint, n bigint", summed, at_once=3)
    assert totals(spark, second) == expected(3)
    for epoch in range(3, 7):
        second(batch(spark, epoch), epoch)
    assert second.spans(spark) == [(0, 2), (3, 5), (6, 6)]
    assert totals(spark, second) == expected(7)
    assert {"epoch=0", "epoch=1", "epoch=2"} <= set(os.listdir(path))  # another run's folders aren't removed


def test_ingestion_with_merged_deltas(spark, scratch, monkeypatch):
    rows = "event_id bigint, received_at timestamp, feed string, item bigint"
    for i in range(7):
        spark.range(6).selectExpr(
            f"id + {6 * i} event_id", f"timestamp_seconds(1772438400 + {i} * 2 + id % 3) received_at", "'a' feed", "id % 5 item",
        ).to(spark.createDataFrame([], rows).schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")

    def run(name, **kw):
        ingest = ThresholdIngest(f"{scratch}/{name}", 20, 1, 3, SketchSpec.standard(8), **kw)
        while not ingest.run(table_stream(spark, f"{scratch}/in", ITEM_EVENTS_SCHEMA, max_files_per_trigger=1)):
            ingest = ThresholdIngest(f"{scratch}/{name}", 20, 1, 3, SketchSpec.standard(8), **kw)
        return ingest

    whole = run("whole")
    monkeypatch.setattr(sinks, "MERGED_AT_ONCE", 2)
    merged = run("merged", max_epochs=3)
    assert len(whole.log.spans(spark)) == 7 and len(merged.log.spans(spark)) < 5
    assert merged.counts(spark).collect() == whole.counts(spark).collect()
    assert sorted(merged.written_ledger(spark).collect()) == sorted(whole.written_ledger(spark).collect())
    assert sorted(merged.histogram(spark).collect()) == sorted(whole.histogram(spark).collect())
