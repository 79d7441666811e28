import pytest

from trisketch.plans.graph import edge_file_triangles, run_colorings


def test_triangles_from_text_files(spark, scratch):
    # Graph 1 holds a complete graph of 5 vertices with repeats; graph 2 has no triangle. Bad lines are made up.
    rows = [(1, f"{a},{b}") for a in range(5) for b in range(5)] + [(1, "src,dst"), (1, ""), (2, "7,8\r"), (2, " 8 , 9 ,x")]
    spark.createDataFrame(rows, "graph_id long, line string").write.partitionBy("graph_id").text(f"{scratch}/files")
    got = {r["graph_id"]: r for r in edge_file_triangles(spark, f"{scratch}/files", colors=1, runs=7).collect()}
    assert {i: (r["n_edges"], r["coloring_estimate"], r["exact_triangles"]) for i, r in got.items()} == {1: (25, 10, 10), 2: (2, 0, 0)}


def test_any_number_of_runs():
    assert len({str(c) for c in run_colorings(3, 20)}) == 20
    assert run_colorings(3, 20)[:8] == run_colorings(3, 8)
    for colors, runs in ((0, 1), (1, 0)):
        with pytest.raises(ValueError):
            run_colorings(colors, runs)
