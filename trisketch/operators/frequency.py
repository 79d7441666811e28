"""Frequency analytics over a table of integer items: exact statistics and Count Sketches.

Everything starts from one aggregation, :func:`item_histogram`: the exact
frequency of every in-range item plus one row (item NULL) counting the rows
that are outside the range.  Partial aggregation runs map-side, so a task
ships at most one row per distinct item it saw, however skewed the items are;
item counts, distinct counts, second moments, top-K and the Count Sketch are
then small aggregates of the histogram.  Reused within one plan, the
histogram's shuffle is computed once and shared.

A Count Sketch is a sparse table of cells ``(j, bucket, counter)`` with its
:class:`~trisketch.functions.hashing.SketchSpec`.  It is linear: the sketch of
a union is the cell-wise sum of the sketches, which is how sketches of feeds,
batches or partitions merge.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.functions.hashing import SketchSpec
from trisketch.functions.stats import median_of, ratio

BROADCAST_CELL_LIMIT = 4_000_000
"""Largest sketch, in cells, that probes broadcast instead of shuffling (about 100 MB)."""


def check_range(left: int, right: int) -> None:
    if left > right:
        raise ValueError(f"the range is empty: left = {left} is above right = {right}")


def check_top_k(k: int) -> None:
    if k < 1:
        raise ValueError(f"K must be at least 1, got {k}")


def filter_range(items: DataFrame, left: int, right: int, item: str = "item") -> DataFrame:
    """Rows whose item lies in ``[left, right]``, both ends included, repeats kept."""
    check_range(left, right)
    return items.where(F.col(item).between(left, right))


def item_histogram(items: DataFrame, left: int, right: int, item: str = "item", by: Sequence[str] = ()) -> DataFrame:
    """``(*by, item, freq)``: in-range frequencies, plus an ``item = NULL`` row for all other rows.

    Every input row is counted once; a row whose item is NULL or outside the
    range lands in the NULL row, so the frequencies sum to the stream length.
    Callers drop rows that should not count at all before calling.
    """
    check_range(left, right)
    x = F.col(item)
    key = F.when(x.between(left, right), x)
    return items.groupBy(*by, key.alias("item")).agg(F.count("*").alias("freq"))


def frequencies(hist: DataFrame) -> DataFrame:
    """Exact frequency ``(item, freq)`` of every in-range item that occurs."""
    return hist.where(F.col("item").isNotNull())


def item_counts(hist: DataFrame) -> DataFrame:
    """One row ``(n_total, n_in_range)``; 0 and 0 for an empty stream."""
    return hist.agg(
        F.coalesce(F.sum("freq"), F.lit(0)).cast("bigint").alias("n_total"),
        F.coalesce(F.sum(F.when(F.col("item").isNotNull(), F.col("freq"))), F.lit(0)).cast("bigint").alias("n_in_range"),
    )


def distinct_items(hist: DataFrame, left: int, right: int) -> DataFrame:
    """One row ``(n_distinct, range_width)``: in-range items that occur, beside the range width."""
    return hist.agg(
        F.count("item").cast("bigint").alias("n_distinct"),
        F.lit(right - left + 1).cast("bigint").alias("range_width"),
    )


def _square(c) -> F.Column:
    d = c.cast("decimal(38,0)")
    return d * d


def exact_f2(hist: DataFrame) -> DataFrame:
    """One row ``(f2, f2_norm)``: the sum of squared frequencies, and it over ``n^2``."""
    agg = hist.where(F.col("item").isNotNull()).agg(
        F.coalesce(F.sum(_square(F.col("freq"))), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("f2"),
        F.coalesce(F.sum("freq"), F.lit(0)).alias("n"),
    )
    return agg.select("f2", ratio(F.col("f2"), F.col("n").cast("double") ** 2).alias("f2_norm"))


def top_k_items(freqs: DataFrame, k: int) -> DataFrame:
    """``(rank, item, freq)``: the ``k`` most frequent items, ties to the smaller item.

    Planned as a per-task top-K merged on one task (``TakeOrderedAndProject``),
    so only ``k`` rows per task leave the executors.
    """
    check_top_k(k)
    top = freqs.orderBy(F.desc("freq"), F.asc("item")).limit(k)
    w = Window.orderBy(F.desc("freq"), F.asc("item"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "item", "freq")


# ---------------------------------------------------------------- Count Sketch


@dataclass(frozen=True)
class CountSketch:
    """Cells ``(*by, j, bucket, counter)`` of a Count Sketch with its spec; absent cells are 0."""

    cells: DataFrame
    spec: SketchSpec
    by: tuple[str, ...] = ()


def row_cells(spec: SketchSpec, x) -> F.Column:
    return F.explode(F.array(*[
        F.struct(F.lit(j).alias("j"), spec.bucket(j, x).alias("bucket"), spec.sign(j, x).alias("sign"))
        for j in range(spec.depth)
    ]))


def sketch_of_frequencies(freqs: DataFrame, spec: SketchSpec, by: Sequence[str] = (), weight: str = "freq") -> CountSketch:
    """Sketch of items given with their frequencies ``(*by, item, freq)``.

    Item ``x`` of frequency ``f`` adds ``f * sign_j(x)`` to cell
    ``(j, bucket_j(x))`` of every row ``j``.  Hashing each distinct item once
    instead of each row gives the same cells.
    """
    cells = (
        freqs.select(*by, F.col(weight).alias("w"), row_cells(spec, F.col("item")).alias("c"))
        .groupBy(*by, F.col("c.j").alias("j"), F.col("c.bucket").alias("bucket"))
        .agg(F.sum(F.col("w") * F.col("c.sign")).cast("bigint").alias("counter"))
    )
    return CountSketch(cells, spec, tuple(by))


def count_sketch(items: DataFrame, spec: SketchSpec, left: int, right: int, item: str = "item", by: Sequence[str] = ()) -> CountSketch:
    """Sketch of the in-range items of ``items`` (NULL items ignored), per ``by`` group."""
    hist = item_histogram(items.where(F.col(item).isNotNull()), left, right, item, by)
    return sketch_of_frequencies(frequencies(hist), spec, by)


def merge_sketches(*sketches: CountSketch, by: Sequence[str] = ()) -> CountSketch:
    """Cell-wise sum of sketches with equal specs, optionally still grouped by ``by``.

    Sketches of unequal specs estimate nothing together, so merging them is
    refused.  The merge is order-free.
    """
    if not sketches:
        raise ValueError("nothing to merge")
    spec = sketches[0].spec
    for s in sketches[1:]:
        if s.spec != spec:
            raise ValueError("cannot merge Count Sketches with different specs")
    cells = sketches[0].cells.select(*by, "j", "bucket", "counter")
    for s in sketches[1:]:
        cells = cells.unionByName(s.cells.select(*by, "j", "bucket", "counter"))
    merged = cells.groupBy(*by, "j", "bucket").agg(F.sum("counter").cast("bigint").alias("counter"))
    return CountSketch(merged, spec, tuple(by))


def _probe_joins(probes: DataFrame, sketch: CountSketch, item: str) -> tuple[DataFrame, list[F.Column]]:
    """``probes`` with one counter column per sketch row, looked up by cell.

    Cells are keyed ``j * W + bucket``, so all ``D`` lookups join the same
    table; when it is broadcast, the one broadcast is reused by every row.
    """
    spec = sketch.spec
    keyed = sketch.cells.select((F.col("j") * spec.width + F.col("bucket")).cast("bigint").alias("cell"), "counter")
    if spec.cells <= BROADCAST_CELL_LIMIT:
        keyed = F.broadcast(keyed)
    out = probes
    values = []
    for j in range(spec.depth):
        c = keyed.alias(f"_s{j}")
        key = (F.lit(j * spec.width) + spec.bucket(j, F.col(item))).cast("bigint")
        out = out.join(c, F.col(f"_s{j}.cell") == key, "left")
        counter = F.coalesce(F.col(f"_s{j}.counter"), F.lit(0)).cast("bigint")
        values.append(spec.sign(j, F.col(item)).cast("bigint") * counter)
    return out, values


def estimate_frequencies(sketch: CountSketch, probes: DataFrame, item: str = "item") -> DataFrame:
    """``probes`` with ``est_freq``: the median over rows of ``sign_j(x) * cell_j(x)``.

    Every probe gets an estimate, seen or not.  Each row of the sketch is at
    most ``W`` cells, so while the sketch is below
    :data:`BROADCAST_CELL_LIMIT` cells the lookups are broadcast hash joins in
    the probes' own stage, with no shuffle of the probes.
    """
    joined, values = _probe_joins(probes, sketch, item)
    est = median_of(F.array(*values), sketch.spec.depth)
    return joined.select(*[probes[c] for c in probes.columns], est.alias("est_freq"))


def range_probes(spark: SparkSession, left: int, right: int) -> DataFrame:
    """Every integer of ``[left, right]`` as ``item``."""
    check_range(left, right)
    return spark.range(left, right + 1).select(F.col("id").alias("item"))


def row_square_sums(sketch: CountSketch) -> DataFrame:
    """One row: ``f2_est``, the median over sketch rows of the sum of squared cells.

    A single global aggregation with one conditional sum per row ``j``;
    absent cells count as 0.
    """
    d = sketch.spec.depth
    sums = [
        F.coalesce(F.sum(F.when(F.col("j") == j, _square(F.col("counter")))), F.lit(0).cast("decimal(38,0)"))
        .cast("decimal(38,0)") for j in range(d)
    ]
    return sketch.cells.agg(median_of(F.array(*sums), d, integral=False).cast("decimal(38,0)").alias("f2_est"))


def estimate_f2(sketch: CountSketch, counts: DataFrame) -> DataFrame:
    """One row ``(f2_est, f2_est_norm)``: the sketch's second moment, and it over ``n^2``.

    ``counts`` supplies ``n_in_range``; the normalised estimate is NULL when
    it is 0.
    """
    both = side_by_side(row_square_sums(sketch), counts.select("n_in_range"))
    return both.select("f2_est", ratio(F.col("f2_est"), F.col("n_in_range").cast("double") ** 2).alias("f2_est_norm"))


def top_k_error(top: DataFrame, sketch: CountSketch) -> DataFrame:
    """One row ``(n_top, avg_rel_error)`` over the true top items: mean ``|f - est| / f``.

    Only the top items are probed.  The mean divides by the number of top
    items, and is NULL when there are none.
    """
    est = estimate_frequencies(sketch, top.select("item", "freq"))
    return est.agg(
        F.count("*").cast("int").alias("n_top"),
        F.avg(F.abs(F.col("freq") - F.col("est_freq")) / F.col("freq")).alias("avg_rel_error"),
    )


def side_by_side(*frames: DataFrame) -> DataFrame:
    """The columns of several one-row frames as one row, by union and aggregate (no join)."""
    cols = [c for f in frames for c in f.columns]
    types = {c: f.schema[c].dataType for f in frames for c in f.columns}
    u = None
    for f in frames:
        part = f.select(*[(F.col(c) if c in f.columns else F.lit(None).cast(types[c])).alias(c) for c in cols])
        u = part if u is None else u.unionByName(part)
    return u.agg(*[F.max(c).alias(c) for c in cols])


REPORT_COLUMNS = (
    "rank", "item", "freq", "est_freq", "n_total", "n_in_range", "n_distinct", "range_width",
    "f2_norm", "f2_est_norm", "n_top", "avg_rel_error",
)


def frequency_report(hist: DataFrame, spec: SketchSpec, left: int, right: int, k: int) -> DataFrame:
    """True and estimated top-K frequencies with the stream's summary figures, as one table.

    One row per top item; every row carries the summary.  With no in-range
    item the report is one row with the item columns NULL.  The summary and
    the top rows are combined by a union and a window over at most ``k + 1``
    rows, so nothing is joined to a Cartesian product.
    """
    check_range(left, right)
    check_top_k(k)
    freqs = frequencies(hist)
    sketch = sketch_of_frequencies(freqs, spec)
    in_range = F.col("item").isNotNull()
    stats = hist.agg(
        F.coalesce(F.sum("freq"), F.lit(0)).cast("bigint").alias("n_total"),
        F.coalesce(F.sum(F.when(in_range, F.col("freq"))), F.lit(0)).cast("bigint").alias("n_in_range"),
        F.count("item").cast("bigint").alias("n_distinct"),
        F.coalesce(F.sum(F.when(in_range, _square(F.col("freq")))), F.lit(0).cast("decimal(38,0)")).alias("f2"),
    )
    top_est = estimate_frequencies(sketch, top_k_items(freqs, k))
    err = top_est.agg(
        F.count("*").cast("int").alias("n_top"),
        F.avg(F.abs(F.col("freq") - F.col("est_freq")) / F.col("freq")).alias("avg_rel_error"),
    )
    n_sq = F.col("n_in_range").cast("double") ** 2
    summary = side_by_side(stats, row_square_sums(sketch), err).select(
        "n_total", "n_in_range", "n_distinct", F.lit(right - left + 1).cast("bigint").alias("range_width"),
        ratio(F.col("f2"), n_sq).alias("f2_norm"), ratio(F.col("f2_est"), n_sq).alias("f2_est_norm"),
        "n_top", "avg_rel_error",
    )
    summary_cols = [c for c in REPORT_COLUMNS if c not in ("rank", "item", "freq", "est_freq")]
    rows = top_est.select("rank", "item", "freq", "est_freq", *[F.lit(None).alias(c) for c in summary_cols])
    head = summary.select(*[F.lit(None).cast(t).alias(c) for c, t in
                            (("rank", "int"), ("item", "bigint"), ("freq", "bigint"), ("est_freq", "bigint"))],
                          *summary_cols)
    both = head.unionByName(rows.select(*[F.col(c).cast(head.schema[c].dataType).alias(c) for c in head.columns]))
    everything = Window.partitionBy()
    filled = both.select(
        "rank", "item", "freq", "est_freq",
        *[F.max(c).over(everything).alias(c) for c in summary_cols],
    )
    keep = F.col("rank").isNotNull() | (F.col("n_top") == 0)
    return filled.where(keep).select(*REPORT_COLUMNS)


def collapse(sketch: CountSketch) -> CountSketch:
    """One sketch from a sketch grouped by ``by``: the cell-wise sum over the groups."""
    cells = sketch.cells.groupBy("j", "bucket").agg(F.sum("counter").cast("bigint").alias("counter"))
    return CountSketch(cells, sketch.spec, ())


def save_sketch(sketch: CountSketch, path: str) -> CountSketch:
    """Write the cells to ``<path>/cells`` and the spec beside them in ``<path>/spec``.

    Returns the sketch over the written cells, with the same spec.
    """
    spark = sketch.cells.sparkSession
    sketch.cells.write.mode("overwrite").parquet(f"{path}/cells")
    spark.range(1).select(
        F.lit(sketch.spec.to_json()).alias("spec"),
        F.array(*[F.lit(b) for b in sketch.by]).cast("array<string>").alias("by"),
    ).write.mode("overwrite").parquet(f"{path}/spec")
    return CountSketch(spark.read.parquet(f"{path}/cells"), sketch.spec, sketch.by)


def load_sketch(spark: SparkSession, path: str) -> CountSketch:
    """A sketch written by :func:`save_sketch`, with its spec."""
    meta = spark.read.parquet(f"{path}/spec").first()
    return CountSketch(spark.read.parquet(f"{path}/cells"), SketchSpec.from_json(meta["spec"]), tuple(meta["by"]))
