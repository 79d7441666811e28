"""Threshold ingestion: admit whole one-second batches until the stream reaches a length.

A batch is every row whose receive time falls in one whole second, wherever
it arrives in the stream; batches are ordered by time.  A batch is admitted
when the rows of all earlier batches number fewer than the threshold, so the
batch that crosses it is admitted whole and every later batch is skipped.
The counts ledger, the histogram and the sketch are all derived from the same
admitted batches.

Protocol, one ``foreachBatch`` per micro-batch:

1. Aggregate the micro-batch per ``(second, item)``, folding every row
   without an in-range item into one NULL item per second, with the row count
   and the newest receive time, and write it as the epoch's delta, replacing
   any partial write of an earlier attempt of that epoch.  One table carries
   the rows and in-range rows per second and the histogram.  A restart replays
   uncommitted epochs with the same rows, so no batch is lost or counted
   twice.  The deltas of finished epochs are merged from time to time.
2. Derive the ledger from all deltas: rows per second and, by a two-level
   prefix sum, the rows before each second.  Admission follows.
3. Once the newest receive time is more than the allowed lateness past the
   crossing second, no late row can change the admitted set and the query is
   stopped from the caller's thread.  A drained source stops it too.  The
   driver keeps only two numbers per run, the rows seen and the newest
   receive time; the crossing second is computed from the deltas once the
   rows seen reach the threshold.  Late rows can only move the crossing
   earlier, so once the newest time has passed a computed crossing by the
   lateness, the admitted set is final.

Finally the ledger, histogram, sketch and counts tables are rewritten from
the deltas, which is idempotent, so a run interrupted there just repeats it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.functions.hashing import SketchSpec
from trisketch.operators import frequency as fq
from trisketch.sources.items import batch_second
from trisketch.streaming.sinks import MergedLog, run_until_done

PREFIX_BLOCK_SECONDS = 3600
"""Seconds per block of the two-level prefix sum over the ledger."""


def rows_before(per_second: DataFrame, value: str = "n_rows", block_seconds: int = PREFIX_BLOCK_SECONDS) -> DataFrame:
    """``per_second`` with ``rows_before``: the sum of ``value`` over all earlier seconds.

    A running sum split in two levels so no single task orders the whole
    ledger: block totals are summed in order (one row per block), and rows are
    summed in order within their block.
    """
    blk = F.floor(F.unix_seconds(F.col("batch_start")) / block_seconds).alias("_blk")
    keyed = per_second.select("*", blk)
    totals = keyed.groupBy("_blk").agg(F.sum(value).alias("_bt"))
    earlier_blocks = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_blk", F.coalesce(F.sum("_bt").over(earlier_blocks), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_blk").orderBy("batch_start").rowsBetween(Window.unboundedPreceding, -1)
    return (
        keyed.select("*", F.coalesce(F.sum(value).over(within), F.lit(0)).alias("_in"))
        .join(offsets, "_blk")
        .select(*per_second.columns, (F.col("_off") + F.col("_in")).cast("bigint").alias("rows_before"))
    )


def _merged_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("batch_start", "item").agg(F.sum("freq").alias("freq"), F.max("newest").alias("newest"))


@dataclass
class ThresholdIngest:
    """Ingestion state under ``out`` for one stream of ``(received_at, item)`` rows.

    Every row counts toward the stream length; ``item`` may be NULL for rows
    that are counted but carry no item (bad raw lines).  ``lateness`` is how
    far a row's receive time may lag the newest one already seen: a choice for
    endless streams, whose later rows are lost.  ``None``, the default, reads
    the stream to its end before deciding, so no row is too late.  ``max_epochs`` pauses the
    run after that many micro-batches, to be resumed from the checkpoint.
    """

    out: str
    threshold: int
    left: int
    right: int
    spec: SketchSpec
    lateness: dt.timedelta | None = None
    max_epochs: int | None = None
    quarantine_bad: bool = False
    epochs: int = field(default=0, init=False)
    settled: bool = field(default=False, init=False)
    rows_seen: int = field(default=0, init=False)
    newest: dt.datetime | None = field(default=None, init=False)
    crossing: dt.datetime | None = field(default=None, init=False)
    log: MergedLog = field(init=False, repr=False)

    def __post_init__(self) -> None:
        fq.check_range(self.left, self.right)
        if self.threshold < 0:
            raise ValueError("the threshold must not be negative")
        self.log = MergedLog(self.deltas, "batch_start timestamp, item bigint, freq bigint, newest timestamp", _merged_deltas)

    @property
    def deltas(self) -> str:
        """Folder of the deltas ``(batch_start, item, freq, newest)``, to be read through ``log``."""
        return f"{self.out}/deltas"

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        """Write this micro-batch's delta, then check whether the admitted set is settled."""
        spark = batch.sparkSession
        item = F.col("item")
        self.log(batch.groupBy(
            batch_second().alias("batch_start"),
            F.when(item.between(self.left, self.right), item).alias("item"),
        ).agg(F.count("*").alias("freq"), F.max("received_at").alias("newest")), epoch_id)
        if self.quarantine_bad:
            batch.where(~F.col("good")).drop("batch_start", "good", "item") \
                .write.mode("overwrite").parquet(f"{self.out}/quarantine/epoch={epoch_id}")
        if self.lateness is not None:
            seen = spark.read.parquet(f"{self.deltas}/epoch={epoch_id}").agg(F.sum("freq").alias("n"), F.max("newest").alias("t")).first()
            self._observe(seen["n"] or 0, seen["t"])
            self.settled = self._is_settled(spark)
        self.epochs += 1

    def _observe(self, n: int, newest: dt.datetime | None) -> None:
        self.rows_seen += n
        if newest is not None and (self.newest is None or newest > self.newest):
            self.newest = newest

    def _resume_totals(self, spark: SparkSession) -> None:
        """Rows seen and newest receive time of the epochs already written, after a restart."""
        self.rows_seen, self.newest, self.crossing = 0, None, None
        row = self.log.read(spark).agg(F.sum("freq").alias("n"), F.max("newest").alias("t")).first()
        self._observe(row["n"] or 0, row["t"])

    def _is_settled(self, spark: SparkSession) -> bool:
        if self.rows_seen < self.threshold or self.newest is None:
            return False
        if self.crossing is None:
            row = self.ledger(spark).where(
                (F.col("rows_before") < self.threshold) & (F.col("rows_before") + F.col("n_rows") >= self.threshold)
            ).agg(F.min("batch_start").alias("s")).first()
            self.crossing = row["s"]
            if self.crossing is None:
                return False
        return self.newest - self.lateness >= self.crossing + dt.timedelta(seconds=1)

    def ledger(self, spark: SparkSession) -> DataFrame:
        """Per second seen so far: ``batch_start, n_rows, n_in_range, rows_before, admitted``."""
        per = self.log.read(spark).groupBy("batch_start").agg(
            F.sum("freq").cast("bigint").alias("n_rows"),
            F.coalesce(F.sum(F.when(F.col("item").isNotNull(), F.col("freq"))), F.lit(0)).cast("bigint").alias("n_in_range"),
        )
        return rows_before(per).select(
            "batch_start", "n_rows", "n_in_range", "rows_before",
            (F.col("rows_before") < self.threshold).alias("admitted"),
        )

    def run(self, stream: DataFrame, trigger: dict | None = None) -> bool:
        """Run (or resume) the ingestion; returns True once it is finished and its tables written."""
        self.epochs = 0
        if self.lateness is not None:
            self._resume_totals(stream.sparkSession)
        query = (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.out}/_checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )
        paused = False

        def stop() -> bool:
            nonlocal paused
            if self.max_epochs is not None and self.epochs >= self.max_epochs and not self.settled:
                paused = True
            return self.settled or paused

        run_until_done(query, stop)
        if paused:
            return False
        self.finish(stream.sparkSession)
        return True

    def finish(self, spark: SparkSession) -> None:
        """Rewrite the ledger, histogram, sketch and counts tables from the deltas."""
        ledger = self.ledger(spark)
        ledger.write.mode("overwrite").parquet(f"{self.out}/ledger")
        ledger = spark.read.parquet(f"{self.out}/ledger")
        admitted = ledger.where("admitted").select("batch_start")
        hist = (
            self.log.read(spark)
            .where(F.col("item").isNotNull())
            .join(admitted, "batch_start", "left_semi")
            .groupBy("item")
            .agg(F.sum("freq").cast("bigint").alias("freq"))
        )
        hist.write.mode("overwrite").parquet(f"{self.out}/histogram")
        freqs = spark.read.parquet(f"{self.out}/histogram")
        fq.save_sketch(fq.sketch_of_frequencies(freqs, self.spec), f"{self.out}/sketch")
        ledger.where("admitted").agg(
            F.count("*").cast("bigint").alias("batches"),
            F.max("batch_start").alias("last_batch_start"),
            F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_total"),
            F.coalesce(F.sum("n_in_range"), F.lit(0)).cast("bigint").alias("n_in_range"),
        ).write.mode("overwrite").parquet(f"{self.out}/counts")

    # readers of the finished tables
    def counts(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.out}/counts")

    def histogram(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.out}/histogram")

    def sketch(self, spark: SparkSession) -> fq.CountSketch:
        return fq.load_sketch(spark, f"{self.out}/sketch")

    def written_ledger(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.out}/ledger")

    def report_histogram(self, spark: SparkSession) -> DataFrame:
        """The admitted histogram with a NULL-item row holding the out-of-range rows."""
        counts = self.counts(spark)
        rest = counts.select(F.lit(None).cast("bigint").alias("item"),
                             (F.col("n_total") - F.col("n_in_range")).cast("bigint").alias("freq"))
        return self.histogram(spark).unionByName(rest)

    def report(self, spark: SparkSession, k: int) -> DataFrame:
        """The frequency report over exactly the admitted batches."""
        return fq.frequency_report(self.report_histogram(spark), self.spec, self.left, self.right, k)
