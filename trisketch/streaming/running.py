"""Running statistics of an item stream, kept current by Structured Streaming.

Each function starts one streaming query over a stream with an ``item``
column and returns it.  Matching ``read_*`` functions give the current statistic
at any time, equal to the batch operator over the rows read so far, whatever
the micro-batch split.  They read Spark's checkpointed state store itself where
they can, so nothing else is written and Spark keeps the store compact.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trisketch.functions.hashing import SketchSpec
from trisketch.operators import frequency as fq
from trisketch.streaming.sinks import SnapshotSink, read_snapshot

TRACKED = 10_000
"""Items that the search for heavy items keeps counters for; their error is at most 0.03 % of the stream."""


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, sink: SnapshotSink | None = None) -> StreamingQuery:
    """Keep an aggregation current in the state store, or write each of its full results to a sink."""
    writer = df.writeStream.outputMode("complete").foreachBatch(sink) if sink else df.writeStream.outputMode("update").format("noop")
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def read_state(spark: SparkSession, checkpoint: str, schema: str) -> DataFrame:
    """Keys and values in the state store of a query, with the given names and types; empty before the first batch."""
    names = StructType.fromDDL(schema)
    try:
        state = spark.read.format("statestore").load(checkpoint)
    except PySparkException as error:
        if error.getCondition() != "STDS_COMMITTED_BATCH_UNAVAILABLE":
            raise
        return spark.createDataFrame([], names)
    columns = [F.col(f"{part}.`{c}`") for part in ("key", "value") for c in state.select(f"{part}.*").columns]
    return state.select(*[c.cast(field.dataType).alias(field.name) for c, field in zip(columns, names)])


def _in_range(stream: DataFrame, left: int, right: int) -> DataFrame:
    fq.check_range(left, right)
    return stream.where(F.col("item").between(left, right))


def streaming_count_sketch(stream: DataFrame, spec: SketchSpec, left: int, right: int, out: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep the Count Sketch of the in-range items current; state is at most ``D x W`` cells."""
    rows = _in_range(stream, left, right).select(fq.row_cells(spec, F.col("item")).alias("c"))
    cells = rows.select("c.j", "c.bucket", "c.sign").groupBy("j", "bucket").agg(F.sum("sign").alias("counter"))
    return _start(cells, f"{out}/_checkpoint/sketch", trigger)


def read_sketch(spark: SparkSession, out: str, spec: SketchSpec) -> fq.CountSketch:
    return fq.CountSketch(read_state(spark, f"{out}/_checkpoint/sketch", "j int, bucket int, counter bigint"), spec)


def streaming_exact_frequencies(stream: DataFrame, left: int, right: int, out: str,
                                trigger: dict | None = None) -> StreamingQuery:
    """Keep the exact in-range histogram current."""
    counts = _in_range(stream, left, right).groupBy("item").agg(F.count("*").alias("freq"))
    return _start(counts, f"{out}/_checkpoint/frequencies", trigger)


def read_frequencies(spark: SparkSession, out: str) -> DataFrame:
    return read_state(spark, f"{out}/_checkpoint/frequencies", "item bigint, freq bigint")


def streaming_item_counts(stream: DataFrame, left: int, right: int, out: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep the total and in-range lengths current: one row of global state."""
    fq.check_range(left, right)
    counts = stream.agg(
        F.count("*").cast("bigint").alias("n_total"),
        F.count_if(F.col("item").between(left, right)).cast("bigint").alias("n_in_range"),
    )
    return _start(counts, f"{out}/_checkpoint/counts", trigger, SnapshotSink(f"{out}/counts"))


def read_item_counts(spark: SparkSession, out: str) -> DataFrame:
    return read_snapshot(spark, f"{out}/counts")


def streaming_distinct_items(stream: DataFrame, left: int, right: int, out: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Keep the set of in-range items seen so far."""
    seen = _in_range(stream, left, right).select("item").dropDuplicates(["item"])
    return _start(seen, f"{out}/_checkpoint/distinct", trigger)


def read_distinct_items(spark: SparkSession, out: str, left: int, right: int) -> DataFrame:
    seen = read_state(spark, f"{out}/_checkpoint/distinct", "item bigint")
    return seen.agg(F.count("*").alias("n_distinct"), F.lit(right - left + 1).cast("bigint").alias("range_width"))


def streaming_heavy_items(stream: DataFrame, out: str, most: int, trigger: dict | None = None) -> StreamingQuery:
    """Keep up to ``most`` of the most frequent items current, whatever integers they are.

    The state is one frequent-items sketch of fixed size and the stream's length.
    """
    found = stream.agg(F.call_function("approx_top_k", F.col("item"), F.lit(most), F.lit(TRACKED)).alias("top"), F.count("item").alias("n_total"))
    return _start(found, f"{out}/_checkpoint/heavy", trigger, SnapshotSink(f"{out}/heavy"))


def read_heavy_items(spark: SparkSession, out: str, share: float) -> DataFrame:
    """``(item, est_freq, n_total)`` for the items estimated to make up a ``share`` of the stream or more."""
    found = read_snapshot(spark, f"{out}/heavy").select("n_total", F.explode("top").alias("t"))
    return found.select("t.item", F.col("t.count").alias("est_freq"), "n_total").where(F.col("est_freq") >= share * F.col("n_total"))


def read_top_k(spark: SparkSession, out: str, k: int) -> DataFrame:
    """The current true top-K items, from the running histogram."""
    return fq.top_k_items(read_frequencies(spark, out), k)


def read_f2(spark: SparkSession, out: str, spec: SketchSpec) -> DataFrame:
    """Current exact and sketch-estimated second moments, both from the same running histogram."""
    freqs = read_frequencies(spark, out)
    counts = freqs.agg(F.coalesce(F.sum("freq"), F.lit(0)).cast("bigint").alias("n_in_range"))
    exact = fq.exact_f2(freqs)
    est = fq.estimate_f2(fq.sketch_of_frequencies(freqs, spec), counts)
    return fq.side_by_side(exact, est).select("f2", "f2_norm", "f2_est", "f2_est_norm")
