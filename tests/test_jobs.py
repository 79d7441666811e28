"""Jobs whose results are open (seeded buckets) or errors, checked by their stated properties."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from trisketch.plans import frequency, graph
from trisketch.streaming import jobs as streaming


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_copurchase_graph(spark, small):
    row = graph.copurchase_triangles(spark, small).first()
    assert (row["n_edges"], row["n_vertices"], row["triangles"]) == (8899, 200, 125968)
    est = graph.copurchase_coloring_estimate(spark, small).first()
    assert (est["mono_edges"], est["estimate"]) == (2168, 118160)


def test_report_methods_and_bounds(spark, small):
    report = graph.triangle_report(spark, small).collect()
    exact = {r["graph_id"]: r["triangles"] for r in report if r["method"] == "exact"}
    counts = {r["graph_id"]: r["triangles"] for r in graph.count_triangles(spark, small).collect()}
    assert exact == counts
    for r in report:
        assert r["colors"] == 4
        if r["method"] == "edge_partition":
            t = exact[r["graph_id"]]
            assert r["triangles"] % 16 == 0 and 0 <= r["triangles"] <= 16 * t
            assert abs(r["triangles"] - t) <= 5 * math.sqrt(15 * t) + 16
    assert len(report) == 3 * len(exact)


def test_bucket_jobs_agree(spark, small):
    per = graph.edge_bucket_triangles(spark, small)
    sums = {r["graph_id"]: 16 * r["t"] for r in per.groupBy("graph_id").agg(F.sum("triangles").alias("t")).collect()}
    est = {r["graph_id"]: r["estimate"] for r in graph.approx_triangles_edge_partition(spark, small).collect()}
    assert sums == est
    edges = {r["graph_id"]: r["e"] for r in per.groupBy("graph_id").agg(F.sum("edges").alias("e")).collect()}
    canon = {r["graph_id"]: r["count"] for r in graph.canonical_edges(spark, small).groupBy("graph_id").count().collect()}
    assert edges == canon
    buckets = graph.random_edge_buckets(spark, small)
    assert buckets.count() == sum(canon.values())
    assert sorted(buckets.collect()) == sorted(graph.random_edge_buckets(spark, small).collect())


def test_estimate_error_rows(spark, small):
    rows = graph.triangle_estimate_error(spark, small).collect()
    for r in rows:
        if r["exact"]:
            assert r["rel_error"] == pytest.approx(abs(r["estimate"] - r["exact"]) / r["exact"])
        else:
            assert r["rel_error"] is None


def test_text_estimate_job(spark, small):
    rows = {r["graph_id"]: r for r in graph.triangle_estimate_job(spark, small).collect()}
    cluster = {r["graph_id"]: r for r in graph.triangle_cluster_job(spark, small).collect()}
    assert rows.keys() == cluster.keys()
    for gid, r in rows.items():
        assert r["coloring_estimate"] == cluster[gid]["approx_triangles"]
        assert r["n_edges"] == cluster[gid]["n_edges"] and r["n_lines"] == r["n_edges"] + r["n_bad"]
        t = cluster[gid]["exact_triangles"]
        assert abs(r["partition_estimate"] - t) <= 5 * math.sqrt(15 * t) + 16


def test_parameter_checks(spark, small):
    with pytest.raises(ValueError):
        graph.triangle_cluster_job(spark, small, modes=(2,))
    with pytest.raises(ValueError):
        graph.triangle_report(spark, small, runs=0)
    with pytest.raises(ValueError):
        graph.triangle_report(spark, small, colors=0)
    with pytest.raises(ValueError):
        frequency.frequency_report(spark, small, k=0)
    with pytest.raises(ValueError):
        frequency.frequency_report(spark, small, left=10, right=1)
    with pytest.raises(ValueError):
        streaming.stream_frequency_report_job(spark, small, width=0)


def test_strict_readers_fail_on_bad_lines(spark, small):
    with pytest.raises(Exception, match="bad edge-list line"):
        graph.read_edge_list(spark, small).collect()
    with pytest.raises(Exception, match="bad edge-list line"):
        graph.read_edge_list(spark, small).count()
    with pytest.raises(Exception, match="bad item line"):
        streaming.read_item_stream(spark, small)


def test_feed_sketches_merge_to_whole(spark, small):
    feeds = frequency.feed_sketches(spark, small)
    merged = {(r["j"], r["bucket"]): r["c"] for r in feeds.groupBy("j", "bucket").agg(F.sum("counter").alias("c")).collect()}
    whole = {(r["j"], r["bucket"]): r["counter"] for r in frequency.count_sketch(spark, small).collect()}
    assert {k: v for k, v in merged.items() if v} == {k: v for k, v in whole.items() if v}
