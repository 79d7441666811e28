import pytest
from pyspark.sql import functions as F

from trisketch.llm.mixing import mix_sources, poisson, tempered_weights

SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize("mean", [0.0, 0.4, 3.0, 150.0])
def test_poisson_has_its_mean_and_variance(spark, mean):
    n = spark.range(20_000).select(poisson(F.lit(mean), F.lit(1), F.col("id")).alias("n"))
    row = n.agg(F.avg("n").alias("mean"), F.variance("n").alias("variance")).first()
    assert row["mean"] == pytest.approx(mean, abs=5 * (mean / 20_000) ** 0.5 + 1e-12)
    assert row["variance"] == pytest.approx(mean, rel=0.06)


def test_sources_get_their_shares(spark):
    rows = [(i, f"t{i}", "big" if i % 10 else "small") for i in range(5_000)] + [(9_000, None, "out"), (None, "", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), ("out", 0.0), ("unknown", 5.0)], "source string, weight double")
    mixed = mix_sources(docs, weights, total=4_000, copy="copy")
    sizes = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(sizes) == {"big", "small"}
    assert sizes["big"] == pytest.approx(2_000, abs=250) and sizes["small"] == pytest.approx(2_000, abs=250)
    again = mix_sources(docs, weights, total=4_000, copy="copy")
    assert sorted(mixed.collect()) == sorted(again.collect())
    ids = [r["doc_id"] for r in mixed.collect()]
    assert ids != sorted(ids)


def test_null_source_and_empty_table(spark):
    docs = spark.createDataFrame([(i, None, None) for i in range(300)], SCHEMA)
    assert mix_sources(docs, tempered_weights(docs)).columns == docs.columns
    assert 200 < mix_sources(docs, tempered_weights(docs)).count() < 400
    none = spark.createDataFrame([], SCHEMA)
    assert mix_sources(none, tempered_weights(none)).count() == 0
