"""Physical plans: no Cartesian products or Python evaluation, and pushed-down scans."""

import pytest

from trisketch.plans import frequency, graph


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("job", [
    graph.count_triangles, graph.triangle_report, graph.color_count_sweep, graph.count_triangles_by_color_triple,
    graph.copurchase_triangles, graph.typed_edge_quality, frequency.frequency_report, frequency.estimate_frequencies,
    frequency.top_k_estimated, frequency.f2_estimate_error, frequency.event_value_frequency_report,
])
def test_no_cartesian_or_python(spark, data_root, job):
    text = plan_text(job(spark, f"{data_root}/sf0.001"))
    for node in FORBIDDEN:
        assert node not in text, node


def test_range_filter_and_columns_reach_the_scan(spark, data_root):
    df = frequency.filter_range(spark, f"{data_root}/sf0.001")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(item), GreaterThanOrEqual(item,1), LessThanOrEqual(item,20000)]" in text
    assert "ReadSchema: struct<event_id:bigint,item:bigint>" in text


def test_triangle_scan_reads_three_columns(spark, data_root):
    text = plan_text(graph.count_triangles(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<graph_id:bigint,src:bigint,dst:bigint>" in text


def test_triangle_kernel_builds_its_adjacency_once(spark, data_root):
    from trisketch.operators import graph as g
    from trisketch.operators import triangles as t
    from trisketch.sources.tables import read_table

    edges = g.canonical_edges(read_table(spark, f"{data_root}/sf0.001", "edge_list"))
    df = t.count_triangles(edges, checkpoint=False)
    df.collect()
    text = plan_text(df).split("== Initial Plan ==")[0]
    # Both sides of the self-join read one adjacency shuffle: one final aggregation is fed by a reused exchange.
    assert "ReusedExchange" in text
    assert text.count("ObjectHashAggregate") <= 3
