"""Reference SQL (DuckDB) for the graph jobs, written independently of the Spark plans.

Triangles are listed by a plain three-way self-join of the canonical edges,
not by the adjacency-intersection kernel, so the two are independent checks
of each other.  Colours use the same affine formula with exact non-negative
remainders.
"""

from __future__ import annotations

from trisketch.plans.graph import COLORS, RUN_COEFFICIENTS, RUNS, SWEEP_COLORS


def _pmod(x: str, p: int) -> str:
    return f"((({x}) % {p} + {p}) % {p})"


def color_sql(u: str, a: int, b: int, colors: int, p: int = 8191) -> str:
    """``((a*(u mod p) + b) mod p) mod C`` in SQL."""
    return f"(({a} * {_pmod(u, p)} + {b}) % {p} % {colors})"


A0, B0 = RUN_COEFFICIENTS[0]

CANONICAL = """
    SELECT DISTINCT graph_id, least(src, dst) AS src, greatest(src, dst) AS dst
    FROM edge_list WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst"""

GRAPHS = "SELECT DISTINCT graph_id FROM edge_list"

TRIANGLE_LIST = """
    SELECT a.graph_id, a.src AS x, a.dst AS y, b.dst AS z
    FROM canon a
    JOIN canon b ON b.graph_id = a.graph_id AND b.src = a.dst
    JOIN canon c ON c.graph_id = a.graph_id AND c.src = a.src AND c.dst = b.dst"""

WITH_TRIANGLES = f"WITH canon AS ({CANONICAL}), graphs AS ({GRAPHS}), tri AS ({TRIANGLE_LIST})"

CANONICAL_EDGES = f"SELECT graph_id, src, dst FROM ({CANONICAL})"

EDGE_COUNT = """
SELECT graph_id, CAST(count(*) FILTER (WHERE src IS NOT NULL AND dst IS NOT NULL) AS BIGINT) AS n_edges
FROM edge_list GROUP BY graph_id"""

_ENDS = "SELECT graph_id, src AS id, dst AS nbr FROM canon UNION ALL SELECT graph_id, dst, src FROM canon"

VERTEX_DEGREES = f"""
WITH canon AS ({CANONICAL})
SELECT graph_id, id, CAST(count(*) AS BIGINT) AS degree FROM ({_ENDS}) GROUP BY graph_id, id"""

ADJACENCY_LISTS = f"""
WITH canon AS ({CANONICAL})
SELECT graph_id, id, list(nbr ORDER BY nbr) AS nbrs, CAST(count(*) AS BIGINT) AS degree
FROM ({_ENDS}) GROUP BY graph_id, id"""

COLOR_VERTICES = f"""
WITH canon AS ({CANONICAL})
SELECT DISTINCT graph_id, id, CAST({color_sql('id', A0, B0, COLORS)} AS INTEGER) AS color
FROM ({_ENDS})"""

MONOCHROMATIC_EDGES = f"""
WITH canon AS ({CANONICAL})
SELECT graph_id, CAST({color_sql('src', A0, B0, COLORS)} AS INTEGER) AS color, src, dst FROM canon
WHERE {color_sql('src', A0, B0, COLORS)} = {color_sql('dst', A0, B0, COLORS)}"""

_TRIPLE_COPIES = f"""
    SELECT graph_id, src, dst, list_sort([{color_sql('src', A0, B0, COLORS)}, {color_sql('dst', A0, B0, COLORS)}, i]) AS t
    FROM canon, range({COLORS}) r(i)"""

COLOR_TRIPLE_EDGES = f"""
WITH canon AS ({CANONICAL})
SELECT graph_id, CAST(t[1] AS INTEGER) AS c1, CAST(t[2] AS INTEGER) AS c2, CAST(t[3] AS INTEGER) AS c3, src, dst
FROM ({_TRIPLE_COPIES})"""

COLOR_TRIPLE_LOAD = f"""
WITH canon AS ({CANONICAL})
SELECT graph_id, CAST(t[1] AS INTEGER) AS c1, CAST(t[2] AS INTEGER) AS c2, CAST(t[3] AS INTEGER) AS c3,
       CAST(count(*) AS BIGINT) AS copies
FROM ({_TRIPLE_COPIES}) GROUP BY ALL"""

TYPED_EDGE_QUALITY = f"""
WITH canon AS ({CANONICAL}),
raw AS (
    SELECT graph_id, count(*) AS n_rows,
           count(*) FILTER (WHERE src IS NULL OR dst IS NULL) AS n_null_end,
           count(*) FILTER (WHERE src = dst) AS n_self_loops
    FROM edge_list GROUP BY graph_id),
uniq AS (SELECT graph_id, count(*) AS n FROM (SELECT DISTINCT * FROM edge_list) GROUP BY graph_id),
e AS (SELECT graph_id, count(*) AS n_edges FROM canon GROUP BY graph_id),
v AS (SELECT graph_id, count(DISTINCT id) AS n_vertices FROM ({_ENDS}) GROUP BY graph_id)
SELECT raw.graph_id, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_null_end AS BIGINT) AS n_null_end,
       CAST(n_self_loops AS BIGINT) AS n_self_loops, CAST(n_rows - uniq.n AS BIGINT) AS n_repeats,
       CAST(coalesce(n_edges, 0) AS BIGINT) AS n_edges, CAST(coalesce(n_vertices, 0) AS BIGINT) AS n_vertices
FROM raw JOIN uniq USING (graph_id) LEFT JOIN e USING (graph_id) LEFT JOIN v USING (graph_id)"""

COUNT_TRIANGLES = f"""
{WITH_TRIANGLES}
SELECT graphs.graph_id, CAST(count(tri.x) AS BIGINT) AS triangles
FROM graphs LEFT JOIN tri USING (graph_id) GROUP BY graphs.graph_id"""

EXACT_TRIANGLES = COUNT_TRIANGLES

_TRIPLES = ", ".join(f"({a}, {b}, {c})" for a in range(COLORS) for b in range(a, COLORS) for c in range(b, COLORS))

COUNT_TRIANGLES_BY_COLOR_TRIPLE = f"""
{WITH_TRIANGLES},
labelled AS (
    SELECT graph_id, list_sort([{color_sql('x', A0, B0, COLORS)}, {color_sql('y', A0, B0, COLORS)},
                                {color_sql('z', A0, B0, COLORS)}]) AS t FROM tri),
counts AS (SELECT graph_id, t[1] AS c1, t[2] AS c2, t[3] AS c3, count(*) AS n FROM labelled GROUP BY ALL),
triples AS (SELECT * FROM (VALUES {_TRIPLES}) v(c1, c2, c3))
SELECT graphs.graph_id, CAST(triples.c1 AS INTEGER) AS c1, CAST(triples.c2 AS INTEGER) AS c2,
       CAST(triples.c3 AS INTEGER) AS c3, CAST(coalesce(counts.n, 0) AS BIGINT) AS triangles
FROM graphs CROSS JOIN triples
LEFT JOIN counts ON counts.graph_id = graphs.graph_id AND counts.c1 = triples.c1
                AND counts.c2 = triples.c2 AND counts.c3 = triples.c3"""


def _runs_sql(colorings: list[tuple[int, int, int]]) -> str:
    """Per graph and run: mono_edges and estimate, for runs given as ``(a, b, colors)``."""
    parts = []
    for r, (a, b, c) in enumerate(colorings):
        mono_e = f"{color_sql('src', a, b, c)} = {color_sql('dst', a, b, c)}"
        mono_t = (f"{color_sql('x', a, b, c)} = {color_sql('y', a, b, c)} AND "
                  f"{color_sql('y', a, b, c)} = {color_sql('z', a, b, c)}")
        parts.append(f"""
    SELECT graphs.graph_id, {r} AS run, {c} AS colors,
           (SELECT count(*) FROM canon WHERE canon.graph_id = graphs.graph_id AND {mono_e}) AS mono_edges,
           (SELECT count(*) FROM tri WHERE tri.graph_id = graphs.graph_id AND {mono_t}) AS mono_triangles
    FROM graphs""")
    return " UNION ALL ".join(parts)


_RUNS = [(a, b, COLORS) for a, b in RUN_COEFFICIENTS[:RUNS]]

COLORING_RUN_ESTIMATES = f"""
{WITH_TRIANGLES}
SELECT graph_id, CAST(run AS INTEGER) AS run, CAST(mono_edges AS BIGINT) AS mono_edges,
       CAST(mono_triangles * colors * colors AS BIGINT) AS estimate
FROM ({_runs_sql(_RUNS)})"""

MEDIAN_TRIANGLE_ESTIMATE = f"""
WITH runs AS ({COLORING_RUN_ESTIMATES})
SELECT graph_id, CAST(list_sort(list(estimate))[3] AS BIGINT) AS estimate FROM runs GROUP BY graph_id"""

APPROX_TRIANGLES_NODE_COLORING = f"""
{WITH_TRIANGLES}
SELECT graph_id, CAST(mono_edges AS BIGINT) AS mono_edges, CAST(mono_triangles AS BIGINT) AS mono_triangles,
       CAST(mono_triangles * colors * colors AS BIGINT) AS estimate
FROM ({_runs_sql(_RUNS[:1])})"""

COLOR_COUNT_SWEEP = f"""
{WITH_TRIANGLES}
SELECT graph_id, CAST(colors AS INTEGER) AS colors, CAST(mono_edges AS BIGINT) AS mono_edges,
       CAST(mono_triangles * colors * colors AS BIGINT) AS estimate
FROM ({_runs_sql([(A0, B0, c) for c in SWEEP_COLORS])})"""

TRIANGLES_PER_COLOR = f"""
{WITH_TRIANGLES}
SELECT graphs.graph_id, CAST(k.color AS INTEGER) AS color,
       CAST((SELECT count(*) FROM canon WHERE canon.graph_id = graphs.graph_id
             AND {color_sql('src', A0, B0, COLORS)} = k.color AND {color_sql('dst', A0, B0, COLORS)} = k.color) AS BIGINT) AS edges,
       CAST((SELECT count(*) FROM tri WHERE tri.graph_id = graphs.graph_id AND {color_sql('x', A0, B0, COLORS)} = k.color
             AND {color_sql('y', A0, B0, COLORS)} = k.color AND {color_sql('z', A0, B0, COLORS)} = k.color) AS BIGINT) AS triangles
FROM graphs CROSS JOIN range({COLORS}) k(color)"""

_COPURCHASE = """
    SELECT DISTINCT a.l_partkey AS src, b.l_partkey AS dst
    FROM lineitem a JOIN lineitem b ON a.l_orderkey = b.l_orderkey AND a.l_partkey < b.l_partkey"""

_COPURCHASE_TRI = """
    SELECT a.src AS x, a.dst AS y, b.dst AS z FROM cp a JOIN cp b ON b.src = a.dst
    JOIN cp c ON c.src = a.src AND c.dst = b.dst"""

COPURCHASE_TRIANGLES = f"""
WITH cp AS ({_COPURCHASE})
SELECT CAST((SELECT count(*) FROM cp) AS BIGINT) AS n_edges,
       CAST((SELECT count(DISTINCT v) FROM (SELECT src AS v FROM cp UNION ALL SELECT dst FROM cp)) AS BIGINT) AS n_vertices,
       CAST((SELECT count(*) FROM ({_COPURCHASE_TRI})) AS BIGINT) AS triangles"""

COPURCHASE_COLORING_ESTIMATE = f"""
WITH cp AS ({_COPURCHASE})
SELECT CAST((SELECT count(*) FROM cp WHERE {color_sql('src', A0, B0, COLORS)} = {color_sql('dst', A0, B0, COLORS)}) AS BIGINT) AS mono_edges,
       CAST(16 * (SELECT count(*) FROM ({_COPURCHASE_TRI}) WHERE {color_sql('x', A0, B0, COLORS)} = {color_sql('y', A0, B0, COLORS)}
                  AND {color_sql('y', A0, B0, COLORS)} = {color_sql('z', A0, B0, COLORS)}) AS BIGINT) AS estimate"""


def int_field_sql(f: str) -> str:
    t = f"trim({f}, ' \t\r')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


_PARSED_EDGE_TEXT = f"""
    SELECT line_id, graph_id, path, line_no, line, len(string_split(line, ',')) AS n_fields,
           CASE WHEN len(string_split(line, ',')) >= 2 THEN {int_field_sql("string_split(line, ',')[1]")} END AS s,
           CASE WHEN len(string_split(line, ',')) >= 2 THEN {int_field_sql("string_split(line, ',')[2]")} END AS d
    FROM edge_text"""

_GOOD_EDGE_TEXT = f"""
    SELECT *, (s IS NOT NULL AND d IS NOT NULL) AS good FROM ({_PARSED_EDGE_TEXT})"""

QUARANTINE_EDGE_LINES = f"""
SELECT line_id, graph_id, path, line_no, good, CASE WHEN good THEN s END AS src, CASE WHEN good THEN d END AS dst
FROM ({_GOOD_EDGE_TEXT})"""

EDGE_LINE_QUALITY = f"""
WITH p AS ({_GOOD_EDGE_TEXT}),
canon AS (SELECT DISTINCT graph_id, least(s, d) AS src, greatest(s, d) AS dst FROM p WHERE good AND s <> d),
e AS (SELECT graph_id, count(*) AS n_edges FROM canon GROUP BY graph_id),
v AS (SELECT graph_id, count(DISTINCT id) AS n_vertices FROM ({_ENDS}) GROUP BY graph_id)
SELECT p.graph_id, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(*) FILTER (WHERE good) AS BIGINT) AS n_good,
       CAST(count(*) FILTER (WHERE NOT good) AS BIGINT) AS n_bad,
       CAST(count(*) FILTER (WHERE good AND n_fields > 2) AS BIGINT) AS n_extra,
       CAST(count(*) FILTER (WHERE good AND s = d) AS BIGINT) AS n_self_loops,
       CAST(coalesce(any_value(e.n_edges), 0) AS BIGINT) AS n_edges,
       CAST(coalesce(any_value(v.n_vertices), 0) AS BIGINT) AS n_vertices
FROM p LEFT JOIN e USING (graph_id) LEFT JOIN v USING (graph_id) GROUP BY p.graph_id"""

CATALOG_TRIANGLE_COUNTS = f"""
WITH p AS ({_GOOD_EDGE_TEXT}),
both_forms AS (
    SELECT e.graph_id, e.src, e.dst FROM edge_list e JOIN graph_sets g ON g.graph_id = e.graph_id AND g.form = 'table'
    UNION ALL
    SELECT p.graph_id, p.s, p.d FROM p JOIN graph_sets g ON g.graph_id = p.graph_id AND g.form = 'text' WHERE p.good),
canon AS (SELECT DISTINCT graph_id, least(src, dst) AS src, greatest(src, dst) AS dst FROM both_forms
          WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
tri AS ({TRIANGLE_LIST}),
e AS (SELECT graph_id, count(*) AS n FROM canon GROUP BY graph_id),
t AS (SELECT graph_id, count(*) AS n FROM tri GROUP BY graph_id)
SELECT g.graph_id, g.name, g.kind, g.form, CAST(coalesce(e.n, 0) AS BIGINT) AS n_edges,
       CAST(coalesce(t.n, 0) AS BIGINT) AS triangles
FROM graph_sets g LEFT JOIN e USING (graph_id) LEFT JOIN t USING (graph_id)"""

_TEXT_RUNS_HEAD = f"""
WITH p AS ({_GOOD_EDGE_TEXT}),
graphs AS (SELECT DISTINCT graph_id FROM edge_text),
canon AS (SELECT DISTINCT graph_id, least(s, d) AS src, greatest(s, d) AS dst FROM p WHERE good AND s <> d),
tri AS ({TRIANGLE_LIST}),
runs AS ({_runs_sql(_RUNS)}),
med AS (SELECT graph_id, list_sort(list(mono_triangles * colors * colors))[3] AS est FROM runs GROUP BY graph_id),
exact AS (SELECT graphs.graph_id, count(tri.x) AS n FROM graphs LEFT JOIN tri USING (graph_id) GROUP BY graphs.graph_id),
lines AS (SELECT graph_id, count(*) AS n_lines, count(*) FILTER (WHERE NOT good) AS n_bad,
                 count(*) FILTER (WHERE good) AS n_edges FROM p GROUP BY graph_id)"""

TRIANGLE_CLUSTER_JOB = f"""
{_TEXT_RUNS_HEAD}
SELECT lines.graph_id, CAST(n_edges AS BIGINT) AS n_edges, {COLORS} AS colors, {len(_RUNS)} AS repetitions,
       CAST(med.est AS BIGINT) AS approx_triangles, CAST(exact.n AS BIGINT) AS exact_triangles
FROM lines JOIN med USING (graph_id) JOIN exact USING (graph_id)"""

VERTEX_TRIANGLES = f"""
{WITH_TRIANGLES},
deg AS (SELECT graph_id, id, count(*) AS d FROM ({_ENDS}) GROUP BY graph_id, id),
per AS (SELECT graph_id, v AS id, count(*) AS n FROM (
    SELECT graph_id, x AS v FROM tri UNION ALL SELECT graph_id, y FROM tri UNION ALL SELECT graph_id, z FROM tri)
    GROUP BY graph_id, v)
SELECT deg.graph_id, deg.id, CAST(d AS BIGINT) AS degree, CAST(coalesce(n, 0) AS BIGINT) AS triangles,
       CASE WHEN d >= 2 THEN 2.0 * coalesce(n, 0) / (d * (d - 1)) END AS clustering
FROM deg LEFT JOIN per USING (graph_id, id)"""

GRAPH_TRANSITIVITY = f"""
{WITH_TRIANGLES},
deg AS (SELECT graph_id, id, count(*) AS d FROM ({_ENDS}) GROUP BY graph_id, id),
w AS (SELECT graph_id, sum(d * (d - 1) / 2) AS wedges FROM deg GROUP BY graph_id),
t AS (SELECT graph_id, count(*) AS n FROM tri GROUP BY graph_id)
SELECT graphs.graph_id, CAST(coalesce(t.n, 0) AS BIGINT) AS triangles, CAST(coalesce(w.wedges, 0) AS BIGINT) AS wedges,
       3.0 * coalesce(t.n, 0) / nullif(coalesce(w.wedges, 0), 0) AS transitivity
FROM graphs LEFT JOIN t USING (graph_id) LEFT JOIN w USING (graph_id)"""

DAILY_TRIANGLE_LEDGER = f"""
{WITH_TRIANGLES},
first AS (SELECT graph_id, least(src, dst) AS src, greatest(src, dst) AS dst,
                 CAST(timezone('UTC', min(loaded_at)) AS DATE) AS day
          FROM edge_list WHERE src <> dst GROUP BY ALL),
closed AS (SELECT graph_id, greatest(a.day, b.day, c.day) AS day, count(*) AS n
           FROM tri JOIN first a USING (graph_id) JOIN first b USING (graph_id) JOIN first c USING (graph_id)
           WHERE (a.src, a.dst) = (x, y) AND (b.src, b.dst) = (x, z) AND (c.src, c.dst) = (y, z) GROUP BY ALL),
days AS (SELECT graph_id, day, count(*) AS new_edges FROM first GROUP BY ALL)
SELECT graph_id, day AS load_date, new_edges, coalesce(n, 0) AS new_triangles,
       CAST(sum(new_edges) OVER w AS BIGINT) AS n_edges, CAST(sum(coalesce(n, 0)) OVER w AS BIGINT) AS triangles
FROM days LEFT JOIN closed USING (graph_id, day) WINDOW w AS (PARTITION BY graph_id ORDER BY day)"""

FOUR_CLIQUE_COUNTS = f"""
{WITH_TRIANGLES}, cliques AS (
    SELECT t.graph_id, count(*) AS n FROM tri t
    JOIN canon a ON a.graph_id = t.graph_id AND a.src = t.z
    JOIN canon b ON b.graph_id = t.graph_id AND b.src = t.y AND b.dst = a.dst
    JOIN canon c ON c.graph_id = t.graph_id AND c.src = t.x AND c.dst = a.dst
    GROUP BY t.graph_id)
SELECT graph_id, CAST(coalesce(n, 0) AS BIGINT) AS four_cliques FROM graphs LEFT JOIN cliques USING (graph_id)"""

SIMILAR_VERTICES = f"""
WITH canon AS ({CANONICAL}), ends AS ({_ENDS}),
degrees AS (SELECT graph_id, id, count(*) AS n FROM ends GROUP BY ALL),
pairs AS (
    SELECT x.graph_id, x.id AS a, y.id AS b, count(*) AS common
    FROM ends x JOIN ends y ON x.graph_id = y.graph_id AND x.nbr = y.nbr AND x.id < y.id GROUP BY ALL HAVING count(*) >= 3)
SELECT p.graph_id, a, b, CAST(common AS BIGINT) AS common, common / (da.n + db.n - common) AS similarity, e.src IS NOT NULL AS linked
FROM pairs p JOIN degrees da ON da.graph_id = p.graph_id AND da.id = a JOIN degrees db ON db.graph_id = p.graph_id AND db.id = b
LEFT JOIN canon e ON e.graph_id = p.graph_id AND e.src = a AND e.dst = b
WHERE common / (da.n + db.n - common) >= 0.5"""

GRAPH_SQL = {
    "four_clique_counts": FOUR_CLIQUE_COUNTS,
    "similar_vertices": SIMILAR_VERTICES,
    "daily_triangle_ledger": DAILY_TRIANGLE_LEDGER,
    "canonical_edges": CANONICAL_EDGES,
    "edge_count": EDGE_COUNT,
    "vertex_degrees": VERTEX_DEGREES,
    "adjacency_lists": ADJACENCY_LISTS,
    "color_vertices": COLOR_VERTICES,
    "monochromatic_edges": MONOCHROMATIC_EDGES,
    "color_triple_edges": COLOR_TRIPLE_EDGES,
    "color_triple_load": COLOR_TRIPLE_LOAD,
    "typed_edge_quality": TYPED_EDGE_QUALITY,
    "count_triangles": COUNT_TRIANGLES,
    "exact_triangles": EXACT_TRIANGLES,
    "count_triangles_by_color_triple": COUNT_TRIANGLES_BY_COLOR_TRIPLE,
    "coloring_run_estimates": COLORING_RUN_ESTIMATES,
    "median_triangle_estimate": MEDIAN_TRIANGLE_ESTIMATE,
    "approx_triangles_node_coloring": APPROX_TRIANGLES_NODE_COLORING,
    "color_count_sweep": COLOR_COUNT_SWEEP,
    "triangles_per_color": TRIANGLES_PER_COLOR,
    "copurchase_triangles": COPURCHASE_TRIANGLES,
    "copurchase_coloring_estimate": COPURCHASE_COLORING_ESTIMATE,
    "quarantine_edge_lines": QUARANTINE_EDGE_LINES,
    "edge_line_quality": EDGE_LINE_QUALITY,
    "catalog_triangle_counts": CATALOG_TRIANGLE_COUNTS,
    "triangle_cluster_job": TRIANGLE_CLUSTER_JOB,
    "vertex_triangles": VERTEX_TRIANGLES,
    "graph_transitivity": GRAPH_TRANSITIVITY,
}
