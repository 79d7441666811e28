"""Frequency jobs over a folder of tables: each function takes ``(spark, folder)``.

``item_events`` is the decoded item stream (NULL items are rows that could not
be decoded and are ignored); ``item_lines`` is the raw stream, one text line
per item; ``events`` supplies a second, numeric stream.  The standard
parameters are the inclusive range ``[1, 20000]``, ``K = 10`` and the
three-row sketch of width 1024.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.functions.hashing import SketchSpec
from trisketch.functions.stats import median_of, ratio
from trisketch.operators import frequency as fq
from trisketch.sources import items as item_sources
from trisketch.sources.tables import read_table
from trisketch.workspace import run_dir, stored

LEFT, RIGHT = 1, 20000
"""Inclusive item range of the standard reports."""

TOP_K = 10
SKETCH_WIDTH = 1024


def standard_spec(width: int = SKETCH_WIDTH) -> SketchSpec:
    return SketchSpec.standard(width)


def decoded_items(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of ``item_events`` with a decoded (non-NULL) item."""
    return read_table(spark, folder, "item_events").where(F.col("item").isNotNull())


def _hist(spark: SparkSession, folder: str) -> DataFrame:
    return fq.item_histogram(decoded_items(spark, folder), LEFT, RIGHT)


def _sketch(spark: SparkSession, folder: str) -> fq.CountSketch:
    return fq.sketch_of_frequencies(fq.frequencies(_hist(spark, folder)), standard_spec())


def filter_range(spark: SparkSession, folder: str) -> DataFrame:
    """Stream rows whose item lies in the range, repeats kept."""
    return fq.filter_range(decoded_items(spark, folder), LEFT, RIGHT).select("event_id", "item")


def item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream length: all decoded items and the in-range ones."""
    return fq.item_counts(_hist(spark, folder))


def exact_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact histogram of the in-range items."""
    return fq.frequencies(_hist(spark, folder))


def distinct_items(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct in-range items that occur, beside the range width."""
    return fq.distinct_items(_hist(spark, folder), LEFT, RIGHT)


def exact_f2(spark: SparkSession, folder: str) -> DataFrame:
    """Exact second frequency moment, raw and over the squared in-range length."""
    return fq.exact_f2(_hist(spark, folder))


def top_k_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent in-range items."""
    return fq.top_k_items(fq.frequencies(_hist(spark, folder)), TOP_K)


def count_sketch(spark: SparkSession, folder: str) -> DataFrame:
    """Count Sketch cells of the in-range items with the standard spec."""
    return _sketch(spark, folder).cells


def merge_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """The saved sketches of all feeds, merged cell by cell into the sketch of the whole stream.

    The merge takes the spec that was saved with the sketches and refuses it if it isn't the standard one.
    """
    items = decoded_items(spark, folder)
    path = run_dir(spark, "merge_sketches")
    fq.save_sketch(fq.count_sketch(items, standard_spec(), LEFT, RIGHT, by=("feed",)), path)
    empty = fq.CountSketch(spark.createDataFrame([], "j int, bucket int, counter bigint"), standard_spec())
    return fq.merge_sketches(empty, fq.load_sketch(spark, path)).cells


def feed_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """One sketch per feed, saved with its spec so any set of feeds can be merged later."""
    items = decoded_items(spark, folder)
    per_feed = fq.count_sketch(items, standard_spec(), LEFT, RIGHT, by=("feed",))
    saved = fq.save_sketch(per_feed, run_dir(spark, "feed_sketches"))
    return saved.cells.select("feed", "j", "bucket", "counter")


def feed_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Every two feeds with the items they share and the product of their frequencies, exact and from their sketches."""
    freqs = decoded_items(spark, folder).where(F.col("item").between(LEFT, RIGHT)).groupBy("feed", "item").agg(F.count("*").alias("freq"))
    freqs = stored(freqs.where(F.col("feed").isNotNull()), "feed_frequencies")
    spec = standard_spec()
    sketches = stored(fq.sketch_of_frequencies(freqs, spec, ("feed",)).cells, "feed_sketches")

    def side(table: DataFrame, name: str, value: str) -> DataFrame:
        return table.withColumnsRenamed({"feed": f"feed_{name}", value: name}).withColumn(name, F.col(name).cast("decimal(19,0)"))

    def pairs(table: DataFrame, value: str, on: list[str]) -> DataFrame:
        both = side(table, "a", value).join(side(table, "b", value), on).where(F.col("feed_a") < F.col("feed_b"))
        return both.withColumn("product", F.col("a") * F.col("b"))

    exact = pairs(freqs, "freq", ["item"]).groupBy("feed_a", "feed_b").agg(F.count("*").alias("shared_items"), F.sum("product").alias("product"))
    rows = [F.coalesce(F.sum(F.when(F.col("j") == j, F.col("product"))), F.lit(0)).cast("decimal(38,0)") for j in range(spec.depth)]
    estimates = pairs(sketches, "counter", ["j", "bucket"]).groupBy("feed_a", "feed_b").agg(
        F.array_sort(F.array(*rows))[spec.depth // 2].alias("est_product"))
    moments = stored(freqs.groupBy("feed").agg(F.sum(F.col("freq").cast("double") * F.col("freq")).alias("f2")), "feed_moments")
    a, b = (moments.select(F.col("feed").alias(f"feed_{x}"), F.col("f2").alias(f"f2_{x}")) for x in "ab")
    feeds = a.join(b, F.col("feed_a") < F.col("feed_b"))  # one row of the result each
    none = F.lit(0).cast("decimal(38,0)")
    found = feeds.join(exact, ["feed_a", "feed_b"], "left").join(estimates, ["feed_a", "feed_b"], "left")
    product = F.coalesce("product", none)
    return found.select(
        "feed_a", "feed_b", F.coalesce("shared_items", F.lit(0)).alias("shared_items"), product.alias("product"),
        F.coalesce("est_product", none).alias("est_product"),
        F.least(F.lit(1.0), product.cast("double") / F.sqrt(F.col("f2_a") * F.col("f2_b"))).alias("similarity"))


def batch_sketch_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Per one-second batch, the sketch cells that batch adds."""
    items = decoded_items(spark, folder).withColumn("batch_start", item_sources.batch_second())
    return fq.count_sketch(items, standard_spec(), LEFT, RIGHT, by=("batch_start",)).cells


def estimate_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of every integer of the range, seen or not."""
    return fq.estimate_frequencies(_sketch(spark, folder), fq.range_probes(spark, LEFT, RIGHT))


def estimate_f2(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of the second moment, raw and normalised."""
    hist = _hist(spark, folder)
    sketch = fq.sketch_of_frequencies(fq.frequencies(hist), standard_spec())
    return fq.estimate_f2(sketch, fq.item_counts(hist))


def f2_estimate_error(spark: SparkSession, folder: str) -> DataFrame:
    """Exact and estimated second moment with the relative error of the estimate."""
    hist = _hist(spark, folder)
    sketch = fq.sketch_of_frequencies(fq.frequencies(hist), standard_spec())
    both = fq.side_by_side(fq.exact_f2(hist), fq.estimate_f2(sketch, fq.item_counts(hist)))
    rel = ratio(F.abs(F.col("f2_est") - F.col("f2")), F.nullif(F.col("f2"), F.lit(0)))
    return both.select("f2", "f2_est", "f2_norm", "f2_est_norm", rel.alias("rel_error"))


def top_k_error(spark: SparkSession, folder: str) -> DataFrame:
    """Mean relative error of the sketch over the true top ten items."""
    hist = _hist(spark, folder)
    freqs = fq.frequencies(hist)
    sketch = fq.sketch_of_frequencies(freqs, standard_spec())
    return fq.top_k_error(fq.top_k_items(freqs, TOP_K), sketch)


def top_k_estimated(spark: SparkSession, folder: str) -> DataFrame:
    """The ten integers of the range with the highest estimates, beside their true frequencies."""
    hist = _hist(spark, folder)
    freqs = fq.frequencies(hist)
    sketch = fq.sketch_of_frequencies(freqs, standard_spec())
    est = fq.estimate_frequencies(sketch, fq.range_probes(spark, LEFT, RIGHT))
    top = fq.top_k_items(est.withColumnRenamed("est_freq", "freq"), TOP_K).withColumnRenamed("freq", "est_freq")
    return top.join(freqs, "item", "left").select(
        "rank", "item", "est_freq", F.coalesce("freq", F.lit(0)).cast("bigint").alias("freq")
    )


def frequency_estimate_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Per in-range item that occurs: true and estimated frequency and their error."""
    hist = _hist(spark, folder)
    freqs = fq.frequencies(hist)
    sketch = fq.sketch_of_frequencies(freqs, standard_spec())
    est = fq.estimate_frequencies(sketch, freqs)
    err = F.abs(F.col("freq") - F.col("est_freq"))
    return est.select("item", "freq", "est_freq", err.cast("bigint").alias("abs_error"),
                      ratio(err, F.col("freq")).alias("rel_error"))


def frequency_report(spark: SparkSession, folder: str, left: int = LEFT, right: int = RIGHT,
                     k: int = TOP_K, depth: int = 3, width: int = SKETCH_WIDTH) -> DataFrame:
    """True and estimated top-K frequencies with the stream's summary figures."""
    spec = standard_spec(width) if depth == 3 else SketchSpec.seeded(depth, width, seed=0)
    hist = fq.item_histogram(decoded_items(spark, folder), left, right)
    return fq.frequency_report(hist, spec, left, right, k)


def probe_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """The sketch of ``item_events`` probed with the distinct in-range items of ``item_lines``."""
    hist = _hist(spark, folder)
    freqs = fq.frequencies(hist)
    sketch = fq.sketch_of_frequencies(freqs, standard_spec())
    lines = item_sources.parse_item_lines(read_table(spark, folder, "item_lines"))
    probes = lines.where(F.col("good") & F.col("item").between(LEFT, RIGHT)).select("item").distinct()
    est = fq.estimate_frequencies(sketch, probes)
    return est.join(freqs, "item", "left").select(
        "item", "est_freq", F.coalesce("freq", F.lit(0)).cast("bigint").alias("freq")
    )


def event_value_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency report over the floored event values in ``[5, 200]``, with a 32-wide sketch."""
    v = F.col("value")
    fits = v.isNotNull() & (v >= F.lit(-(2.0**63))) & (v < F.lit(2.0**63))
    items = read_table(spark, folder, "events").where(fits).select(F.floor(v).cast("bigint").alias("item"))
    return fq.frequency_report(fq.item_histogram(items, 5, 200), standard_spec(32), 5, 200, TOP_K)


# ---------------------------------------------------------------- raw item lines


def _quarantined_lines(spark: SparkSession, folder: str, job: str) -> DataFrame:
    lines = read_table(spark, folder, "item_lines")
    return item_sources.quarantine_item_lines(lines, run_dir(spark, job))


def quarantine_item_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line with its parsed item, bad lines also written to a quarantine."""
    q = _quarantined_lines(spark, folder, "quarantine_item_lines")
    return q.select("line_id", "feed", "batch_start", "good", "item")


def item_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: lines, good and bad lines, negative items, in-range lines and distinct in-range items."""
    parsed = item_sources.parse_item_lines(read_table(spark, folder, "item_lines"))
    in_range = F.col("good") & F.col("item").between(LEFT, RIGHT)
    return parsed.groupBy("feed").agg(
        F.count("*").alias("n_lines"),
        F.count_if("good").alias("n_good"),
        F.count_if(~F.col("good")).alias("n_bad"),
        F.count_if(F.col("good") & (F.col("item") < 0)).alias("n_negative"),
        F.count_if(in_range).alias("n_in_range"),
        F.count_distinct(F.when(in_range, F.col("item"))).alias("n_distinct"),
    )


def raw_line_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency report over the good raw lines; bad lines are quarantined and only counted."""
    q = _quarantined_lines(spark, folder, "raw_line_frequency_report")
    items = q.select(F.when(F.col("good"), F.col("item")).alias("item"))
    return fq.frequency_report(fq.item_histogram(items, LEFT, RIGHT), standard_spec(), LEFT, RIGHT, TOP_K)


def hourly_change_items(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """Per hour, the ``k`` items whose frequency changed most since the hour before, by the sketches' difference."""
    hour, spec = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 3600) * 3600), standard_spec()
    items = decoded_items(spark, folder).where(F.col("item").between(LEFT, RIGHT))
    freqs = items.groupBy(hour.alias("hour_start"), "item").agg(F.count("*").alias("freq"))
    # Each hour counts for itself and, with the opposite sign, for the hour after it.
    later = F.col("hour_start") + F.expr("interval 1 hour")
    signed = freqs.union(freqs.select(later, "item", -F.col("freq")))
    hours = freqs.select("hour_start").distinct()
    compared = hours.join(hours.select(later.alias("hour_start")), "hour_start", "left_semi")
    cells = fq.sketch_of_frequencies(signed, spec, ("hour_start",)).cells
    every = F.sequence(F.lit(LEFT).cast("bigint"), F.lit(RIGHT).cast("bigint"))
    probes = compared.select("hour_start", F.explode(every).alias("item"))
    looked_up = probes.select("hour_start", "item", fq.row_cells(spec, F.col("item")).alias("c")).select(
        "hour_start", "item", F.col("c.j").alias("j"), F.col("c.bucket").alias("bucket"), F.col("c.sign").alias("sign"))
    change = (F.col("sign") * F.coalesce("counter", F.lit(0))).cast("bigint")
    estimates = looked_up.join(cells, ["hour_start", "j", "bucket"], "left").groupBy("hour_start", "item").agg(
        median_of(F.collect_list(change), spec.depth).alias("est_change"))
    order = Window.partitionBy("hour_start").orderBy(F.abs("est_change").desc(), "item")
    top = estimates.select("hour_start", F.row_number().over(order).alias("rank"), "item", "est_change").where(F.col("rank") <= k)
    true = signed.groupBy("hour_start", "item").agg(F.sum("freq").alias("true_change"))
    return top.join(true, ["hour_start", "item"], "left").select(
        "hour_start", "rank", "item", "est_change", F.coalesce("true_change", F.lit(0)).alias("true_change"))
