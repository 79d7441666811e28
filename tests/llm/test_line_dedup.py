from trisketch.llm.line_dedup import remove_boilerplate, widespread_lines

SCHEMA = "doc_id long, text string, source string, lines int"


def test_shared_lines_stay_in_one_document(spark):
    # 12 sites share "menu", 3 share "few"; texts are made up for the test.
    rows = [(i, f"own {i}\nmenu\n \nmenu\nfew" if i < 3 else f"own {i}\nmenu", f"s{i}", i) for i in range(12)]
    rows += [(20, "menu", "s1", 0), (21, None, "s1", 0), (22, "", None, 0), (None, "menu\nx", "s2", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = remove_boilerplate(docs, min_sites=10)
    assert out.columns == docs.columns and out.count() == len(rows)
    got = {r["doc_id"]: r["text"] for r in out.collect()}
    assert got[0] == "own 0\nmenu\n \nmenu\nfew"
    assert got[1] == "own 1\n \nfew" and got[11] == "own 11"
    assert (got[20], got[21], got[22], got[None]) == ("", None, "", "menu\nx")


def test_threshold_is_exact(spark):
    # Line n is on exactly n sites, each with repeats, and on one page without a site.
    rows = [(100 * n + s, f"s{s}", n) for n in range(6, 15) for s in range(n)] * 2 + [(9000 + n, None, n) for n in range(6, 15)]
    lines = spark.createDataFrame(rows, "doc_id long, site string, line long")
    found = {r["line"]: r["first"] for r in widespread_lines(lines, 10).collect()}
    assert found == {n: 100 * n for n in range(10, 15)}


def test_empty_table(spark):
    assert remove_boilerplate(spark.createDataFrame([], SCHEMA)).count() == 0
