import datetime as dt
import os
import random
import time

import pytest
from pyspark.sql import functions as F

from trisketch.functions.hashing import SketchSpec
from trisketch.operators import frequency as fq
from trisketch.sources.tables import ITEM_EVENTS_SCHEMA
from trisketch.streaming import running, source
from trisketch.streaming.ingest import ThresholdIngest, rows_before
from trisketch.streaming.source import table_stream

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)
SCHEMA = "event_id bigint, received_at timestamp, feed string, item bigint"


def write_files(spark, folder, batches):
    """One Parquet file per micro-batch, with increasing modification times."""
    eid = 0
    for i, rows in enumerate(batches):
        data = []
        for second, item in rows:
            data.append((eid, T0 + dt.timedelta(seconds=second, milliseconds=eid % 900), "feed-01", item))
            eid += 1
        spark.createDataFrame(data, SCHEMA).coalesce(1).write.parquet(f"{folder}/part={i:03d}")
        time.sleep(0.05)
    return folder


def stream_of(spark, folder):
    return table_stream(spark, f"{folder}/*", ITEM_EVENTS_SCHEMA, max_files_per_trigger=1).where("item IS NOT NULL")


def fixture_batches():
    # Three one-second batches [1,1,2,9], [3,1,2,1,7], [1,1]; the middle one arrives in two files
    # and a late row of second 0 arrives with the last file.
    return [
        [(0, 1), (0, 1), (0, 2)],
        [(1, 3), (1, 1), (0, 9)],
        [(1, 2), (1, 1), (1, 7)],
        [(2, 1), (2, 1)],
    ]


def tiny_spec():
    from trisketch.functions.hashing import PolyHash

    return SketchSpec(2, (PolyHash((1, 0)), PolyHash((0,))), (PolyHash((1,)), PolyHash((1, 0))))


def test_threshold_overshoot_and_skip(spark, scratch):
    files = write_files(spark, f"{scratch}/in", fixture_batches())
    ingest = ThresholdIngest(f"{scratch}/state", 6, 1, 4, tiny_spec(), lateness=None)
    assert ingest.run(stream_of(spark, files))
    counts = ingest.counts(spark).first()
    assert (counts["batches"], counts["n_total"], counts["n_in_range"]) == (2, 9, 7)
    assert dict(ingest.histogram(spark).collect()) == {1: 4, 2: 2, 3: 1}
    cells = {(r["j"], r["bucket"]): r["counter"] for r in ingest.sketch(spark).cells.collect()}
    assert cells == {(0, 0): 2, (0, 1): 5, (1, 0): 3}
    ledger = {r["batch_start"]: (r["rows_before"], r["admitted"]) for r in ingest.written_ledger(spark).collect()}
    assert ledger[T0] == (0, True) and ledger[T0 + dt.timedelta(seconds=2)] == (9, False)


def test_restart_gives_the_same_tables(spark, scratch):
    batches = [[(s, (s * 7 + k) % 30 + 1) for k in range(5)] for s in range(12)]
    files = write_files(spark, f"{scratch}/in", batches)
    whole = ThresholdIngest(f"{scratch}/whole", 25, 1, 20, SketchSpec.standard(8), lateness=None)
    assert whole.run(stream_of(spark, files))
    paused = ThresholdIngest(f"{scratch}/paused", 25, 1, 20, SketchSpec.standard(8), lateness=None, max_epochs=3)
    runs = 0
    while not paused.run(stream_of(spark, files)):
        runs += 1
    assert runs >= 2
    assert paused.counts(spark).collect() == whole.counts(spark).collect()
    assert sorted(paused.histogram(spark).collect()) == sorted(whole.histogram(spark).collect())
    assert sorted(paused.sketch(spark).cells.collect()) == sorted(whole.sketch(spark).cells.collect())


def test_replayed_partial_batch_is_not_double_counted(spark, scratch):
    files = write_files(spark, f"{scratch}/in", fixture_batches())

    class FailOnce(ThresholdIngest):
        failed = False

        def process(self, batch, epoch_id):
            if epoch_id == 1 and not FailOnce.failed:
                batch.limit(1).select("received_at").write.mode("overwrite").parquet(f"{self.deltas}/epoch={epoch_id}")
                FailOnce.failed = True
                raise RuntimeError("made-up crash in the middle of a batch's writes")
            super().process(batch, epoch_id)

    ingest = FailOnce(f"{scratch}/state", 6, 1, 4, tiny_spec(), lateness=None)
    with pytest.raises(Exception):
        ingest.run(stream_of(spark, files))
    assert ingest.run(stream_of(spark, files))
    counts = ingest.counts(spark).first()
    assert (counts["n_total"], counts["n_in_range"]) == (9, 7)
    assert dict(ingest.histogram(spark).collect()) == {1: 4, 2: 2, 3: 1}


def test_stream_ending_below_threshold_admits_everything(spark, scratch):
    files = write_files(spark, f"{scratch}/in", fixture_batches())
    ingest = ThresholdIngest(f"{scratch}/state", 1000, 1, 4, tiny_spec())
    assert ingest.run(stream_of(spark, files))
    assert ingest.counts(spark).first()["n_total"] == 11


def test_early_stop_after_lateness(spark, scratch):
    batches = [[(s, 1), (s, 2)] for s in range(0, 40, 2)]
    files = write_files(spark, f"{scratch}/in", batches)
    ingest = ThresholdIngest(f"{scratch}/state", 5, 1, 4, tiny_spec(), lateness=dt.timedelta(seconds=3))
    assert ingest.run(stream_of(spark, files))
    assert ingest.epochs < len(batches)
    assert ingest.counts(spark).first()["n_total"] == 6


def test_running_statistics_match_batch(spark, scratch):
    batches = [[(s, (s * 13 + k * 7) % 50 - 5) for k in range(9)] for s in range(6)] + [[]]
    files = write_files(spark, f"{scratch}/in", [b for b in batches if b])
    spec = SketchSpec.standard(16)
    out = f"{scratch}/out"
    for q in (running.streaming_count_sketch(stream_of(spark, files), spec, 1, 30, out),
              running.streaming_exact_frequencies(stream_of(spark, files), 1, 30, out),
              running.streaming_item_counts(stream_of(spark, files), 1, 30, out),
              running.streaming_distinct_items(stream_of(spark, files), 1, 30, out)):
        q.awaitTermination()
    items = spark.read.parquet(files).select("item")
    hist = fq.item_histogram(items, 1, 30)
    assert sorted(running.read_frequencies(spark, out).collect()) == sorted(fq.frequencies(hist).collect())
    assert running.read_item_counts(spark, out).collect() == fq.item_counts(hist).collect()
    assert running.read_distinct_items(spark, out, 1, 30).collect() == fq.distinct_items(hist, 1, 30).collect()
    batch_cells = {(r["j"], r["bucket"]): r["counter"]
                   for r in fq.sketch_of_frequencies(fq.frequencies(hist), spec).cells.collect() if r["counter"]}
    stream_cells = {(r["j"], r["bucket"]): r["counter"]
                    for r in running.read_sketch(spark, out, spec).cells.collect() if r["counter"]}
    assert stream_cells == batch_cells
    assert running.read_top_k(spark, out, 3).collect() == fq.top_k_items(fq.frequencies(hist), 3).collect()


def test_rows_before_across_blocks(spark):
    secs = [0, 1, 5, 3599, 3600, 3601, 7300]
    per = spark.createDataFrame([(T0 + dt.timedelta(seconds=s), i + 1) for i, s in enumerate(secs)],
                                "batch_start timestamp, n_rows bigint")
    got = {r["batch_start"]: r["rows_before"] for r in rows_before(per, block_seconds=3600).collect()}
    running_total = 0
    for i, s in enumerate(secs):
        assert got[T0 + dt.timedelta(seconds=s)] == running_total
        running_total += i + 1


def test_single_parquet_file_streams(spark, scratch):
    spark.createDataFrame([(1, T0, "f", 5)], SCHEMA).coalesce(1).write.parquet(f"{scratch}/t")
    part = [f for f in os.listdir(f"{scratch}/t") if f.endswith(".parquet")][0]
    stream = table_stream(spark, f"{scratch}/t/{part}", ITEM_EVENTS_SCHEMA)
    q = stream.writeStream.format("memory").queryName("one_file").trigger(availableNow=True) \
        .option("checkpointLocation", f"{scratch}/ck").start()
    q.awaitTermination()
    assert spark.sql("SELECT item FROM one_file").collect()[0]["item"] == 5


def test_old_snapshots_go(spark, scratch):
    files = write_files(spark, f"{scratch}/in", [[(s, s)] for s in range(7)])
    running.streaming_item_counts(stream_of(spark, files), 1, 30, scratch).awaitTermination()
    assert len([f for f in os.listdir(f"{scratch}/counts") if f.startswith("epoch=")]) == 2
    assert running.read_item_counts(spark, scratch).first()["n_total"] == 7


def test_large_tables_make_several_batches(spark, scratch, monkeypatch):
    files = write_files(spark, f"{scratch}/in", [[(s, s % 3)] for s in range(6)])
    monkeypatch.setattr(source, "MAX_BATCH_BYTES", 3000)
    query = running.streaming_exact_frequencies(table_stream(spark, f"{files}/*", ITEM_EVENTS_SCHEMA), 0, 3, scratch)
    query.awaitTermination()
    assert query.lastProgress["batchId"] >= 2
    assert dict(running.read_frequencies(spark, scratch).collect()) == {0: 2, 1: 2, 2: 2}


def test_nothing_read_yet(spark, scratch):
    os.mkdir(f"{scratch}/in")
    running.streaming_exact_frequencies(table_stream(spark, f"{scratch}/in", ITEM_EVENTS_SCHEMA), 0, 3, scratch).awaitTermination()
    assert running.read_frequencies(spark, scratch).count() == 0


def test_heavy_items_among_all_integers(spark, scratch):
    rng = random.Random(3)
    heavy = {-(2**63): 900, 2**63 - 1: 700, 0: 500, 17: 220, 18: 150}
    items = [i for i, n in heavy.items() for _ in range(n)] + [rng.getrandbits(64) - 2**63 for _ in range(40_000 - sum(heavy.values()))]
    rng.shuffle(items)
    for i in range(4):
        rows = [(0, T0, "f", item) for item in items[i::4]]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/part={i}")
    for _ in range(2):  # the second run starts from the checkpoint and finds nothing new
        running.streaming_heavy_items(stream_of(spark, f"{scratch}/in"), scratch, 222).awaitTermination()
    got = {r["item"]: r["est_freq"] for r in running.read_heavy_items(spark, scratch, 0.0045).collect()}
    assert set(got) == set(heavy) - {18}
    assert all(abs(n - heavy[i]) <= 40 for i, n in got.items())


def test_feed_recording_stopped_and_resumed(spark, scratch):
    rows = [(T0 + dt.timedelta(seconds=s % 50), s % 7, f"{s % 9}\r") for s in range(400)] + [(T0, 0, "bad\tline")]
    for i in range(7):
        os.makedirs(f"{scratch}/in/p{i}")
        with open(f"{scratch}/in/p{i}/0.txt", "w") as file:
            file.writelines(f"{int(at.replace(tzinfo=dt.timezone.utc).timestamp() * 1e6)}\t{line}\n" for at, part, line in rows if part == i)
    ingest = ThresholdIngest(f"{scratch}/state", 10**7, 1, 20, SketchSpec.standard(16), max_epochs=2, quarantine_bad=True)
    runs = 1
    while not ingest.run(source.feed_file_stream(spark, f"{scratch}/in", 1)):
        runs += 1
    items = spark.createDataFrame([(int(line),) for _, _, line in rows[:-1]], "item bigint")
    batch = fq.count_sketch(items, SketchSpec.standard(16), 1, 20).cells
    assert runs > 2 and sorted(ingest.sketch(spark).cells.collect()) == sorted(batch.collect())
    assert ingest.counts(spark).first()["batches"] == 50
    assert [r["line"] for r in spark.read.parquet(f"{scratch}/state/quarantine").collect()] == ["bad\tline"]
