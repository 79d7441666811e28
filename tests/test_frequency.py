import random

import pytest
from pyspark.sql import functions as F

from trisketch.functions.hashing import PolyHash, SketchSpec
from trisketch.operators import frequency as fq

# Small stream: admitted in-range items of the batches [1,1,2,9] and [3,1,2,1,7], range [1, 4].
ADMITTED = [1, 1, 2, 9, 3, 1, 2, 1, 7]


def tiny_spec():
    """Row 0: bucket x mod 2, sign +1.  Row 1: bucket 0, sign +1 for odd and -1 for even items."""
    return SketchSpec(2, (PolyHash((1, 0)), PolyHash((0,))), (PolyHash((1,)), PolyHash((1, 0))))


def items_df(spark, items):
    return spark.createDataFrame([(i,) for i in items], "item bigint")


def test_exact_statistics(spark):
    hist = fq.item_histogram(items_df(spark, ADMITTED), 1, 4)
    assert fq.item_counts(hist).first().asDict() == {"n_total": 9, "n_in_range": 7}
    assert dict(fq.frequencies(hist).collect()) == {1: 4, 2: 2, 3: 1}
    assert fq.distinct_items(hist, 1, 4).first().asDict() == {"n_distinct": 3, "range_width": 4}
    f2 = fq.exact_f2(hist).first()
    assert f2["f2"] == 21 and f2["f2_norm"] == pytest.approx(21 / 49)


def test_tiny_sketch_cells_and_estimates(spark):
    hist = fq.item_histogram(items_df(spark, ADMITTED), 1, 4)
    sketch = fq.sketch_of_frequencies(fq.frequencies(hist), tiny_spec())
    cells = {(r["j"], r["bucket"]): r["counter"] for r in sketch.cells.collect()}
    assert cells == {(0, 0): 2, (0, 1): 5, (1, 0): 3}
    est = dict(fq.estimate_frequencies(sketch, fq.range_probes(spark, 1, 4)).collect())
    assert est == {1: 4, 2: 0, 3: 4, 4: 0}
    f2 = fq.estimate_f2(sketch, fq.item_counts(hist)).first()
    assert f2["f2_est"] == 19 and f2["f2_est_norm"] == pytest.approx(19 / 49)


def test_top_k_error_divides_by_items_found(spark):
    hist = fq.item_histogram(items_df(spark, ADMITTED), 1, 4)
    freqs = fq.frequencies(hist)
    sketch = fq.sketch_of_frequencies(freqs, tiny_spec())
    two = fq.top_k_error(fq.top_k_items(freqs, 2), sketch).first()
    assert two["n_top"] == 2 and two["avg_rel_error"] == pytest.approx(0.5)
    five = fq.top_k_error(fq.top_k_items(freqs, 5), sketch).first()
    assert five["n_top"] == 3 and five["avg_rel_error"] == pytest.approx(4 / 3)


def test_top_k_ties_go_to_smaller_item(spark):
    freqs = spark.createDataFrame([(5, 3), (2, 3), (9, 3), (1, 1)], "item bigint, freq bigint")
    rows = fq.top_k_items(freqs, 2).collect()
    assert [(r["rank"], r["item"]) for r in rows] == [(1, 2), (2, 5)]


def test_report_with_empty_range_has_one_summary_row(spark):
    hist = fq.item_histogram(items_df(spark, [50, 60, None]), 1, 4)
    rows = fq.frequency_report(hist, SketchSpec.standard(16), 1, 4, 3).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["rank"] is None and r["item"] is None and r["n_total"] == 3 and r["n_in_range"] == 0
    assert r["n_top"] == 0 and r["f2_norm"] is None and r["f2_est_norm"] is None and r["avg_rel_error"] is None


def test_parameters_are_checked(spark):
    with pytest.raises(ValueError):
        fq.item_histogram(items_df(spark, [1]), 5, 4)
    with pytest.raises(ValueError):
        fq.top_k_items(items_df(spark, [1]).withColumn("freq", F.lit(1)), 0)
    with pytest.raises(ValueError):
        SketchSpec.seeded(0, 8, 1)
    with pytest.raises(ValueError):
        SketchSpec.standard(0)


def test_sketch_is_linear_and_merge_checks_specs(spark):
    rnd = random.Random(3)
    a = [rnd.choice([1, 2, 3, 1729, 40, 41]) for _ in range(500)]
    b = [rnd.randrange(1, 200) for _ in range(500)]
    spec = SketchSpec.seeded(4, 16, seed=1)
    sa = fq.count_sketch(items_df(spark, a), spec, 1, 5000)
    sb = fq.count_sketch(items_df(spark, b), spec, 1, 5000)
    whole = fq.count_sketch(items_df(spark, a + b), spec, 1, 5000)
    merged = {(r["j"], r["bucket"]): r["counter"] for r in fq.merge_sketches(sa, sb).cells.collect() if r["counter"]}
    want = {(r["j"], r["bucket"]): r["counter"] for r in whole.cells.collect() if r["counter"]}
    assert merged == want
    other = fq.count_sketch(items_df(spark, a), SketchSpec.seeded(4, 16, seed=2), 1, 5000)
    with pytest.raises(ValueError):
        fq.merge_sketches(sa, other)


def test_one_distinct_item_is_estimated_exactly(spark):
    sketch = fq.count_sketch(items_df(spark, [77] * 123), SketchSpec.seeded(5, 8, 4), 1, 100)
    est = fq.estimate_frequencies(sketch, items_df(spark, [77])).first()["est_freq"]
    assert est == 123


def test_sketch_accuracy_on_skewed_stream(spark):
    rnd = random.Random(12)
    items = [1729] * 3000 + [rnd.randrange(1, 5000) for _ in range(20000)]
    hist = fq.item_histogram(items_df(spark, items), 1, 5000)
    freqs = fq.frequencies(hist)
    spec = SketchSpec.seeded(5, 256, seed=5)
    sketch = fq.sketch_of_frequencies(freqs, spec)
    f2 = sum(r["freq"] ** 2 for r in freqs.collect())
    bound = 4 * (f2 / spec.width) ** 0.5
    est = fq.estimate_frequencies(sketch, freqs).collect()
    assert sum(abs(r["est_freq"] - r["freq"]) > bound for r in est) <= len(est) * 0.01
    f2_est = fq.estimate_f2(sketch, fq.item_counts(hist)).first()["f2_est"]
    assert abs(float(f2_est) - f2) <= 3 * (2 / spec.width) ** 0.5 * f2


def test_save_and_load_keeps_spec(spark, scratch):
    spec = SketchSpec.seeded(3, 32, 8)
    sketch = fq.count_sketch(spark.createDataFrame([("a", 1), ("b", 2), ("a", 2)], "feed string, item bigint"),
                             spec, 1, 10, by=("feed",))
    loaded = fq.save_sketch(sketch, f"{scratch}/sk")
    assert loaded.spec == spec and loaded.by == ("feed",)
    assert loaded.cells.count() == sketch.cells.count()
