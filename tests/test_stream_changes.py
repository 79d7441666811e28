"""Item jobs checked against plain Python over whole small tables."""

import datetime as dt
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from trisketch.functions.hashing import SketchSpec
from trisketch.functions.parsing import parse_edge_line, parse_item_line
from trisketch.operators import frequency as fq
from trisketch.operators.bursts import bursts
from trisketch.plans import frequency
from trisketch.sources.tables import ITEM_EVENTS_SCHEMA
from trisketch.streaming import jobs
from trisketch.streaming.ingest import ThresholdIngest
from trisketch.streaming.sinks import read_epoch_log
from trisketch.streaming.source import table_stream


def events(data_root):
    table = pd.read_parquet(f"{data_root}/sf0.001/item_events.parquet")
    return table[table.item.notna() & table.item.between(1, 20000)]


def test_heavy_hitter_episodes(spark, data_root):
    rows = events(data_root).drop_duplicates("event_id")
    windows = defaultdict(Counter)
    for at, item in zip(rows.received_at.dt.floor("5min"), rows.item):
        windows[at][int(item)] += 1
    want, open_runs = [], {}
    for at in sorted(windows):
        total = sum(windows[at].values())
        for item, n in windows[at].items():
            if n * 100 >= total:
                run = open_runs.get(item)
                if run is None or run[-1][0] + pd.Timedelta("5min") != at:
                    run = open_runs[item] = []
                    want.append((item, run))
                run.append((at, n))
    want = {(i, r[0][0].to_pydatetime().replace(tzinfo=None), len(r), sum(n for _, n in r), max(n for _, n in r)) for i, r in want}
    got = jobs.heavy_hitter_episodes(spark, f"{data_root}/sf0.001").toPandas()
    assert ((got.end_at - got.start_at).dt.total_seconds() == 300 * got.n_windows).all()
    assert {(r.item, r.start_at.to_pydatetime(), r.n_windows, r.freq, r.peak_freq) for r in got.itertuples()} == want


def plain_bursts(rows, pause, least):
    """Bursts of ``(key, second)`` rows by a walk through the sorted seconds."""
    times = defaultdict(list)
    for key, second in rows:
        times[key].append(second)
    found = set()
    for key, seconds in times.items():
        burst = []
        for second in [*sorted(seconds), float("inf")]:
            if burst and second - burst[-1] > pause:
                if len(burst) >= least:
                    found.add((*key, burst[0], burst[-1], len(burst), max(Counter(burst).values())))
                burst = []
            burst.append(second)
    return found


def burst_rows(found):
    return [tuple(r) for r in found.select(
        "feed", "item", F.unix_seconds("start_at"), F.unix_seconds("end_at"), "freq", "peak_freq").collect()]


@pytest.mark.parametrize("pause, least", [(60, 5), (600, 3)])
def test_feed_item_bursts(spark, data_root, pause, least):
    rows = pd.read_parquet(f"{data_root}/sf0.001/item_events.parquet").drop_duplicates("event_id")
    rows = rows[rows.item.notna()]
    seconds = (rows.received_at.dt.tz_localize(None) - pd.Timestamp(0)) // pd.Timedelta("1s")
    want = plain_bursts([((feed, int(item)), s) for feed, item, s in zip(rows.feed, rows.item, seconds)], pause, least)
    got = burst_rows(jobs.feed_item_bursts(spark, f"{data_root}/sf0.001", pause, least))
    assert len(got) == len(set(got)) > 0 and set(got) == want


def test_bursts_of_odd_events(spark):
    rows = [("a", 1, 10), ("a", 1, 15), ("a", 1, 15), ("a", 1, 21), ("a", 2, 12), (None, 1, 11), (None, 1, 12), ("a", 1, None)]
    events = spark.createDataFrame(rows, "feed string, item long, s long").withColumn("received_at", F.timestamp_seconds("s"))
    assert set(burst_rows(bursts(events, 5, 2))) == {("a", 1, 10, 15, 3, 2), (None, 1, 11, 12, 2, 1)}
    assert set(burst_rows(bursts(events, 0, 2))) == {("a", 1, 15, 15, 2, 2)}
    assert bursts(events.limit(0), 5, 1).count() == 0
    with pytest.raises(ValueError):
        bursts(events, -1, 1)


def test_hourly_change_items(spark, data_root):
    rows = events(data_root)
    hours = defaultdict(Counter)
    for at, item in zip(rows.received_at.dt.floor("h"), rows.item):
        hours[at][int(item)] += 1
    spec = frequency.standard_spec()
    every = fq.range_probes(spark, 1, 20000).select("item", *[
        c for j in range(3) for c in (spec.bucket(j, F.col("item")).alias(f"b{j}"), spec.sign(j, F.col("item")).alias(f"s{j}"))])
    places = {r["item"]: [(r[f"b{j}"], r[f"s{j}"]) for j in range(3)] for r in every.collect()}
    want = {}
    for at in hours:
        before = at - pd.Timedelta("1h")
        if before in hours:
            cells = Counter()
            for sign, hour in ((1, at), (-1, before)):
                for item, n in hours[hour].items():
                    for j, (bucket, s) in enumerate(places[item]):
                        cells[j, bucket] += sign * s * n
            change = {x: sorted(s * cells[j, b] for j, (b, s) in enumerate(p))[1] for x, p in places.items()}
            for rank, x in enumerate(sorted(change, key=lambda x: (-abs(change[x]), x))[:10], 1):
                want[at.to_pydatetime().replace(tzinfo=None), rank] = (x, change[x], hours[at][x] - hours[before][x])
    got = frequency.hourly_change_items(spark, f"{data_root}/sf0.001").toPandas()
    assert {(r.hour_start.to_pydatetime(), r.rank): (r.item, r.est_change, r.true_change) for r in got.itertuples()} == want


def test_rows_hours_late_count_in_their_own_second(spark, scratch):
    start = dt.datetime(2026, 3, 2, 8)
    seconds = [[0, 0], [1, 1], [2, 2], [7200, 7200], [0] * 5]
    for i, part in enumerate(seconds):
        rows = [(10 * i + k, start + dt.timedelta(seconds=s), "feed-01", 1) for k, s in enumerate(part)]
        spark.createDataFrame(rows, ITEM_EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    ingest = ThresholdIngest(f"{scratch}/state", 7, 1, 4, SketchSpec.standard(8))
    assert ingest.run(table_stream(spark, f"{scratch}/in", ITEM_EVENTS_SCHEMA, max_files_per_trigger=1))
    row = ingest.counts(spark).first()
    assert (row["batches"], row["n_total"]) == (1, 7)


def test_lines_with_a_line_feed_are_bad(spark):
    lines = spark.createDataFrame([("12\n",), ("1,2\n",), ("12",), ("1,2\r",)], "line string")
    assert [r["good"] for r in lines.select(*parse_item_line()).collect()] == [False, False, True, False]
    assert [r["good"] for r in lines.select(*parse_edge_line()).collect()] == [False, False, False, True]


def test_unreadable_log_raises(spark, scratch):
    assert read_epoch_log(spark, f"{scratch}/none", "item bigint").count() == 0
    with open(f"{scratch}/part-0.parquet", "wb") as file:
        file.write(b"not parquet, made up for the test")
    with pytest.raises(Exception):
        read_epoch_log(spark, scratch, "item bigint").count()
