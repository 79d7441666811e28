"""Streaming jobs over a folder of tables: each function takes ``(spark, folder)``.

Each job reads ``item_events`` or ``item_lines`` as a stream with a declared
schema, runs to the end of the available data (``availableNow``) with its
checkpoints and outputs in a fresh folder under ``spark.checkpoint.dir``, and
returns the written result as a DataFrame.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.functions.hashing import SketchSpec
from trisketch.operators import frequency as fq
from trisketch.operators.bursts import bursts
from trisketch.plans.frequency import LEFT, RIGHT, SKETCH_WIDTH, TOP_K, decoded_items
from trisketch.sources.items import parse_item_lines
from trisketch.sources.tables import ITEM_EVENTS_SCHEMA, ITEM_LINES_SCHEMA, read_table, table_path
from trisketch.streaming import running
from trisketch.streaming.ingest import ThresholdIngest
from trisketch.streaming.sinks import EpochLogSink, MergedLog, read_epoch_log, run_until_done
from trisketch.streaming.source import table_stream
from trisketch.workspace import run_dir

FEED_THRESHOLD = 10_000_000
"""Rows of a live feed after which its ingestion stops admitting batches."""

THRESHOLD_SHARE = 0.35
"""Share of the stream's rows after which threshold ingestion stops admitting batches."""


def check_sketch_params(depth: int, width: int, k: int, left: int, right: int) -> None:
    if depth < 1 or width < 1:
        raise ValueError(f"sketch depth D and width W must be at least 1, got D = {depth}, W = {width}")
    fq.check_top_k(k)
    fq.check_range(left, right)


def sketch_spec(depth: int = 3, width: int = SKETCH_WIDTH, seed: int = 0) -> SketchSpec:
    """The standard three-row sketch of the given width, or a seeded one of another depth."""
    return SketchSpec.standard(width) if depth == 3 else SketchSpec.seeded(depth, width, seed)


def item_event_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded items of ``item_events`` as a stream; undecoded (NULL) items are dropped."""
    stream = table_stream(spark, table_path(folder, "item_events"), ITEM_EVENTS_SCHEMA)
    return stream.where(F.col("item").isNotNull())


def item_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ``item_lines`` as a stream, each line parsed to ``good`` and ``item``."""
    return parse_item_lines(table_stream(spark, table_path(folder, "item_lines"), ITEM_LINES_SCHEMA))


def _run(*queries) -> None:
    for q in queries:
        run_until_done(q)


def streaming_count_sketch(spark: SparkSession, folder: str) -> DataFrame:
    """Count Sketch kept current over the decoded item stream; the final cells."""
    out = run_dir(spark, "streaming_count_sketch")
    _run(running.streaming_count_sketch(item_event_stream(spark, folder), SketchSpec.standard(SKETCH_WIDTH), LEFT, RIGHT, out))
    return running.read_sketch(spark, out, SketchSpec.standard(SKETCH_WIDTH)).cells


def streaming_exact_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact in-range histogram kept current over the decoded item stream."""
    out = run_dir(spark, "streaming_exact_frequencies")
    _run(running.streaming_exact_frequencies(item_event_stream(spark, folder), LEFT, RIGHT, out))
    return running.read_frequencies(spark, out)


def streaming_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Total and in-range stream lengths kept current."""
    out = run_dir(spark, "streaming_item_counts")
    _run(running.streaming_item_counts(item_event_stream(spark, folder), LEFT, RIGHT, out))
    return running.read_item_counts(spark, out)


def streaming_distinct_items(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct in-range items seen so far, kept current."""
    out = run_dir(spark, "streaming_distinct_items")
    _run(running.streaming_distinct_items(item_event_stream(spark, folder), LEFT, RIGHT, out))
    return running.read_distinct_items(spark, out, LEFT, RIGHT)


def streaming_top_k_items(spark: SparkSession, folder: str) -> DataFrame:
    """True top ten in-range items, from the running histogram."""
    out = run_dir(spark, "streaming_top_k_items")
    _run(running.streaming_exact_frequencies(item_event_stream(spark, folder), LEFT, RIGHT, out))
    return running.read_top_k(spark, out, TOP_K)


def streaming_f2(spark: SparkSession, folder: str) -> DataFrame:
    """Exact and sketch-estimated second moments, both from the running histogram."""
    out = run_dir(spark, "streaming_f2")
    _run(running.streaming_exact_frequencies(item_event_stream(spark, folder), LEFT, RIGHT, out))
    return running.read_f2(spark, out, SketchSpec.standard(SKETCH_WIDTH))


def _event_log(events: DataFrame, out: str, schema: str) -> DataFrame:
    """The rows of an event stream, written to a log and read back without redeliveries."""
    log = MergedLog(f"{out}/events", schema, lambda rows: rows.dropDuplicates(["event_id"]))
    _run(events.writeStream.outputMode("append").foreachBatch(log)
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    return log.merge(log.read(events.sparkSession))


def heavy_hitter_episodes(spark: SparkSession, folder: str, share: int = 1, minutes: int = 5) -> DataFrame:
    """Spells of successive windows in which an item makes up ``share`` percent or more of the in-range rows.

    The stream only logs the events; redeliveries are removed when the log is
    read.  So they and late rows may come at any time, and no state grows.
    """
    out = run_dir(spark, "heavy_hitter_episodes")
    length = F.expr(f"interval {minutes} minutes")
    events = item_event_stream(spark, folder).where(F.col("item").between(LEFT, RIGHT))
    rows = events.select("event_id", "item", F.window("received_at", f"{minutes} minutes")["start"].alias("start_at"))
    log = _event_log(rows, out, "event_id bigint, item bigint, start_at timestamp")
    per_item = log.groupBy("start_at", "item").agg(F.count("*").alias("freq"))
    totals = per_item.groupBy("start_at").agg(F.sum("freq").alias("total"))
    heavy = per_item.join(totals, "start_at").where(F.col("freq") * 100 >= F.col("total") * share)
    # In a run of successive windows, the window's number less its place in the item's order stays the same.
    place = F.row_number().over(Window.partitionBy("item").orderBy("start_at"))
    number = F.floor(F.unix_seconds("start_at") / (60 * minutes))
    return heavy.select("*", (number - place).alias("run")).groupBy("item", "run").agg(
        F.min("start_at").alias("start_at"), (F.max("start_at") + length).alias("end_at"),
        F.count("*").alias("n_windows"), F.sum("freq").alias("freq"), F.max("freq").alias("peak_freq"),
    ).drop("run")


def feed_item_bursts(spark: SparkSession, folder: str, pause: int = 30, least: int = 20) -> DataFrame:
    """Per feed, the bursts in which an item arrives ``least`` times or more, never more than ``pause`` seconds apart.

    They show feeds that repeat themselves and sudden interest in an item.  Late
    rows join the burst of their own time, as bursts are found in the log.
    """
    events = item_event_stream(spark, folder).select("event_id", "feed", "item", "received_at")
    log = _event_log(events, run_dir(spark, "feed_item_bursts"), "event_id bigint, feed string, item bigint, received_at timestamp")
    return bursts(log, pause, least)


def heavy_items_any_id(spark: SparkSession, folder: str, share: float = 0.0045) -> DataFrame:
    """Items that make up a ``share`` of the whole stream, sought among all 64-bit integers."""
    out = run_dir(spark, "heavy_items_any_id")
    _run(running.streaming_heavy_items(item_event_stream(spark, folder), out, most=math.ceil(1 / share)))
    return running.read_heavy_items(spark, out, share)


def streaming_item_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines parsed as they arrive; bad lines go to a quarantine and never stop the stream."""
    out = run_dir(spark, "streaming_item_line_quarantine")
    lines_sink, bad_sink = EpochLogSink(f"{out}/lines"), EpochLogSink(f"{out}/quarantine")

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        lines_sink(batch.select("line_id", "feed", "batch_start", "good", "item"), epoch_id)
        bad_sink(batch.where(~F.col("good")).select("line_id", "received_at", "feed", "line"), epoch_id)
        batch.unpersist()

    q = (item_line_stream(spark, folder).writeStream.foreachBatch(write)
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    _run(q)
    return read_epoch_log(spark, f"{out}/lines").drop("epoch")


def read_item_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Strict stream of integers from ``item_lines``; a bad line fails its batch and the job.

    The check is a filter that raises on a bad line, so the failing
    micro-batch commits nothing and no later batch runs.
    """
    out = run_dir(spark, "read_item_stream")
    stream = item_line_stream(spark, folder)
    bad = F.raise_error(F.concat(F.lit("bad item line: "), F.coalesce(F.col("line"), F.lit("NULL"))))
    strict = stream.where(F.when(F.col("good"), F.lit(True)).otherwise(bad.cast("boolean"))) \
        .select("line_id", "batch_start", "item")
    q = (strict.writeStream.foreachBatch(EpochLogSink(f"{out}/items"))
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    _run(q)
    return read_epoch_log(spark, f"{out}/items").drop("epoch")


# ---------------------------------------------------------------- threshold ingestion


def _event_ingest(spark: SparkSession, folder: str, name: str, spec: SketchSpec | None = None,
                  left: int = LEFT, right: int = RIGHT, **kw) -> tuple[ThresholdIngest, bool]:
    n = decoded_items(spark, folder).count()
    ingest = ThresholdIngest(run_dir(spark, name), math.ceil(THRESHOLD_SHARE * n), left, right,
                             spec or sketch_spec(), **kw)
    done = ingest.run(item_event_stream(spark, folder))
    return ingest, done


def ingest_until_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Admit whole one-second batches until 35% of the decoded items; the admitted totals."""
    ingest, _ = _event_ingest(spark, folder, "ingest_until_threshold")
    return ingest.counts(spark)


def threshold_batch_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Per one-second batch of the whole stream: size, in-range size, rows before it, admitted."""
    ingest, _ = _event_ingest(spark, folder, "threshold_batch_ledger", lateness=None)
    return ingest.written_ledger(spark)


def stream_frequency_report_job(spark: SparkSession, folder: str, depth: int = 3, width: int = SKETCH_WIDTH,
                                k: int = TOP_K, left: int = LEFT, right: int = RIGHT) -> DataFrame:
    """Threshold ingestion of the decoded stream into state tables, then the frequency report."""
    check_sketch_params(depth, width, k, left, right)
    ingest, _ = _event_ingest(spark, folder, "stream_frequency_report_job", sketch_spec(depth, width), left, right)
    return ingest.report(spark, k)


def count_sketch_stream_job(spark: SparkSession, folder: str, depth: int = 3, width: int = SKETCH_WIDTH,
                            k: int = TOP_K, left: int = LEFT, right: int = RIGHT) -> DataFrame:
    """Threshold ingestion of the raw lines: bad lines quarantined but counted, then the report."""
    check_sketch_params(depth, width, k, left, right)
    n = read_table(spark, folder, "item_lines").count()
    ingest = ThresholdIngest(run_dir(spark, "count_sketch_stream_job"), math.ceil(THRESHOLD_SHARE * n),
                             left, right, sketch_spec(depth, width), quarantine_bad=True)
    ingest.run(item_line_stream(spark, folder))
    return ingest.report(spark, k)


def feed_sketch_job(spark: SparkSession, lines: DataFrame, threshold: int = FEED_THRESHOLD, depth: int = 3, width: int = SKETCH_WIDTH,
                    k: int = TOP_K, left: int = LEFT, right: int = RIGHT) -> DataFrame:
    """Threshold ingestion of a live text feed in one-second batches, then the frequency report.

    ``lines`` is a stream from a socket or from a feed's recording.
    """
    check_sketch_params(depth, width, k, left, right)
    ingest = ThresholdIngest(run_dir(spark, "feed_sketch_job"), threshold, left, right, sketch_spec(depth, width), quarantine_bad=True)
    ingest.run(lines)
    return ingest.report(spark, k)
