"""Graph jobs over a folder of tables: each function takes ``(spark, folder)``.

The tables are ``edge_list`` (typed edge rows, many graphs keyed by
``graph_id``), ``edge_text`` (raw lines of edge-list files), ``graph_sets``
(the catalogue of graphs) and, for the co-purchase graph, ``lineitem``.
Parameters are the library's standard ones below; each job is a thin
composition of the operators in :mod:`trisketch.operators`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.hashing import Coloring
from trisketch.functions.stats import ratio
from trisketch.operators.frequency import side_by_side
from trisketch.operators import graph as g
from trisketch.operators import clustering, communities, cores, ledger, neighbourhoods
from trisketch.operators import triangles as t
from trisketch.sources import edges as edge_sources
from trisketch.sources.tables import read_table
from trisketch.workspace import run_dir, stored

KEYS = ("graph_id",)

COLORS = 4
"""Colours of the node-colouring estimator and edge buckets of the partition estimator."""

RUNS = 5
"""Repetitions of the colouring estimator unless others are asked for."""

# Affine colouring coefficients (a, b) of the first runs, modulus 8191; further runs use seeded colourings.
RUN_COEFFICIENTS = (
    (1237, 4321), (2749, 17), (4099, 6007), (5381, 911), (7001, 3333), (3571, 2222), (6151, 5077), (463, 7129),
)

BUCKET_SEED = 7
"""Seed of the random edge buckets."""

SWEEP_COLORS = (1, 2, 4, 8)
"""Colour counts compared by the colour-count sweep."""


def base_coloring(colors: int = COLORS) -> Coloring:
    a, b = RUN_COEFFICIENTS[0]
    return Coloring.affine(colors, a, b)


def run_colorings(colors: int = COLORS, runs: int = RUNS) -> list[Coloring]:
    """Colourings of any number of runs; the same number always gives the same ones."""
    check_runs(runs)
    fixed = [Coloring.affine(colors, a, b) for a, b in RUN_COEFFICIENTS[:runs]]
    return fixed + [Coloring.seeded(colors, BUCKET_SEED, run) for run in range(len(fixed), runs)]


def check_runs(runs: int) -> None:
    if runs < 1:
        raise ValueError(f"the number of repetitions R must be at least 1, got {runs}")


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "edge_list")


def _graph_ids(raw: DataFrame) -> DataFrame:
    return raw.select(*KEYS).distinct()


def _canonical(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    raw = _edges(spark, folder)
    return g.canonical_edges(raw, KEYS), _graph_ids(raw)


# ---------------------------------------------------------------- preparation


def canonical_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Each graph of ``edge_list`` as a simple undirected graph ``(graph_id, src < dst)``."""
    return _canonical(spark, folder)[0]


def edge_count(spark: SparkSession, folder: str) -> DataFrame:
    """Edge rows with both ends present per graph, repeats and self-loops included."""
    return g.edge_count(_edges(spark, folder), KEYS)


def vertex_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Degree of every vertex of each simple graph, to find hubs."""
    return g.vertex_degrees(canonical_edges(spark, folder), KEYS)


def adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct neighbours and degree of every vertex of each simple graph."""
    return g.adjacency_lists(canonical_edges(spark, folder), KEYS)


def color_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Colour of every vertex by the standard affine hash into four colours."""
    return g.color_vertices(canonical_edges(spark, folder), base_coloring(), KEYS)


def monochromatic_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The node-colouring sample: edges whose ends share a colour, keyed by it."""
    return g.monochromatic_edges(canonical_edges(spark, folder), base_coloring(), KEYS)


def random_edge_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Every simple edge in one of four seeded uniform buckets."""
    return g.random_edge_buckets(canonical_edges(spark, folder), COLORS, BUCKET_SEED, KEYS)


def color_triple_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Replicated layout of the exact count: each edge copied to its four colour triples."""
    return g.color_triple_edges(canonical_edges(spark, folder), base_coloring(), KEYS)


def color_triple_load(spark: SparkSession, folder: str) -> DataFrame:
    """Edge copies per colour triple, to size C against worker memory."""
    return g.color_triple_load(canonical_edges(spark, folder), base_coloring(), KEYS)


def typed_edge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per graph: raw rows, NULL ends, self-loops, exact repeats, distinct edges and vertices.

    One aggregation over whole rows yields the raw counts and the repeats;
    the distinct edges and vertices come from the deduplicated rows.
    """
    raw = _edges(spark, folder)
    cols = ["graph_id", "src", "dst", "loaded_at", "source_file"]
    rows = raw.groupBy(*cols).agg(F.count("*").alias("c"))
    null_end = F.col("src").isNull() | F.col("dst").isNull()
    counts = rows.groupBy("graph_id").agg(
        F.sum("c").alias("n_rows"),
        F.coalesce(F.sum(F.when(null_end, F.col("c"))), F.lit(0)).alias("n_null_end"),
        F.coalesce(F.sum(F.when(~null_end & (F.col("src") == F.col("dst")), F.col("c"))), F.lit(0)).alias("n_self_loops"),
        (F.sum("c") - F.count("*")).alias("n_repeats"),
    )
    canon = g.canonical_edges(rows, KEYS)
    n_edges = canon.groupBy("graph_id").agg(F.count("*").alias("n_edges"))
    n_vertices = g.vertices(canon, KEYS).groupBy("graph_id").agg(F.count("*").alias("n_vertices"))
    out = t.with_zeros(counts, n_edges, KEYS, ["n_edges"])
    out = t.with_zeros(out, n_vertices, KEYS, ["n_vertices"])
    return out.select(*[F.col(c).cast("bigint") for c in
                        ["graph_id", "n_rows", "n_null_end", "n_self_loops", "n_repeats", "n_edges", "n_vertices"]])


# ---------------------------------------------------------------- exact counts


def count_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact triangles of every graph of ``edge_list``; graphs without triangles give 0."""
    canon, ids = _canonical(spark, folder)
    return t.with_zeros(ids, t.count_triangles(canon, KEYS), KEYS, ["triangles"])


def count_triangles_by_color_triple(spark: SparkSession, folder: str) -> DataFrame:
    """Per graph and each of the 20 colour triples, the triangles of those sorted colours."""
    canon, ids = _canonical(spark, folder)
    return t.count_triangles_by_color_triple(canon, base_coloring(), ids, KEYS)


def exact_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact triangles per graph, summed over colour triples."""
    canon, ids = _canonical(spark, folder)
    return t.with_zeros(ids, t.exact_triangles(canon, base_coloring(), KEYS), KEYS, ["triangles"])


def vertex_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Per graph and vertex: degree, triangles through it and its local clustering coefficient."""
    return t.vertex_triangles(canonical_edges(spark, folder), KEYS)


def graph_transitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Per graph: triangles, wedges and the global clustering coefficient ``3 T / wedges``."""
    canon, ids = _canonical(spark, folder)
    return t.transitivity(canon, ids, KEYS)


def clustering_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Per graph: the global clustering coefficient from sampled wedges and the range that it lies in."""
    canon, ids = _canonical(spark, folder)
    return clustering.clustering_estimate(stored(canon, "edges"), ids)


# ---------------------------------------------------------------- estimators


def approx_triangles_node_coloring(spark: SparkSession, folder: str) -> DataFrame:
    """Node-colouring estimate per graph with the standard colouring."""
    canon, ids = _canonical(spark, folder)
    return t.approx_triangles_node_coloring(canon, base_coloring(), ids, KEYS)


def approx_triangles_edge_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Edge-partition estimate per graph with four seeded buckets."""
    canon, ids = _canonical(spark, folder)
    return t.approx_triangles_edge_partition(canon, COLORS, BUCKET_SEED, ids, KEYS)


def coloring_run_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """The five node-colouring run estimates per graph, before the median."""
    canon, ids = _canonical(spark, folder)
    return t.node_coloring_runs(canon, run_colorings(), ids, KEYS).select(*KEYS, "run", "mono_edges", "estimate")


def median_triangle_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Median of the five node-colouring run estimates per graph."""
    canon, ids = _canonical(spark, folder)
    return t.median_triangle_estimate(canon, run_colorings(), ids, KEYS)


def triangles_per_color(spark: SparkSession, folder: str) -> DataFrame:
    """Per graph and colour, the edges and triangles of that colour's class."""
    canon, ids = _canonical(spark, folder)
    return t.triangles_per_color(canon, base_coloring(), ids, KEYS)


def edge_bucket_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Per graph and edge bucket, its edges and the triangles inside it."""
    canon, ids = _canonical(spark, folder)
    return t.edge_partition_buckets(canon, COLORS, BUCKET_SEED, ids, KEYS)


def color_count_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Node-colouring estimates per graph for 1, 2, 4 and 8 colours; 1 colour is exact."""
    canon, ids = _canonical(spark, folder)
    runs = t.node_coloring_runs(canon, [base_coloring(c) for c in SWEEP_COLORS], ids, KEYS)
    colors = F.element_at(F.array(*[F.lit(c) for c in SWEEP_COLORS]), F.col("run") + 1)
    return runs.select(*KEYS, colors.cast("int").alias("colors"), "mono_edges", "estimate")


# ---------------------------------------------------------------- reports


def _three_methods(canon: DataFrame, ids: DataFrame, colors: int, runs: int, seed: int) -> DataFrame:
    """``(graph_id, method, repetitions, triangles)`` for the three methods, from one kernel."""
    return t.triangle_methods(canon, ids, KEYS, exact=True, colorings=run_colorings(colors, runs),
                              buckets=colors, seed=seed)


def triangle_report(spark: SparkSession, folder: str, colors: int = COLORS, runs: int = 5) -> DataFrame:
    """Per graph, input size, parameters and the result of each method."""
    check_runs(runs)
    raw = _edges(spark, folder)
    canon, ids = g.canonical_edges(raw, KEYS), _graph_ids(raw)
    methods = _three_methods(canon, ids, colors, runs, BUCKET_SEED)
    n_edges = g.edge_count(raw, KEYS)
    return methods.join(n_edges, list(KEYS)).select(
        *KEYS, "method", "n_edges", F.lit(colors).alias("colors"), F.col("repetitions").cast("int"),
        F.col("triangles").cast("bigint"),
    )


def triangle_estimate_error(spark: SparkSession, folder: str) -> DataFrame:
    """Per graph, each estimator beside the exact count with its relative error."""
    canon, ids = _canonical(spark, folder)
    methods = _three_methods(canon, ids, COLORS, RUNS, BUCKET_SEED)
    est = methods.where(F.col("method") != "exact").select(*KEYS, "method", F.col("triangles").alias("estimate"))
    exact = methods.where(F.col("method") == "exact").select(*KEYS, F.col("triangles").alias("exact"))
    return est.join(exact, list(KEYS)).select(
        *KEYS, "method", "estimate", "exact",
        ratio(F.abs(F.col("estimate") - F.col("exact")), F.nullif(F.col("exact"), F.lit(0))).alias("rel_error"),
    )


# ---------------------------------------------------------------- text edge lists


def _quarantined_text(spark: SparkSession, folder: str, job: str) -> DataFrame:
    lines = read_table(spark, folder, "edge_text")
    return edge_sources.quarantine_edge_lines(lines, run_dir(spark, job))


def read_edge_list(spark: SparkSession, folder: str) -> DataFrame:
    """Strict read of ``edge_text`` into typed edges; any bad line fails the read."""
    return edge_sources.read_edge_list(read_table(spark, folder, "edge_text"))


def quarantine_edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient read of ``edge_text``: every line flagged good or bad, bad lines quarantined."""
    q = _quarantined_text(spark, folder, "quarantine_edge_lines")
    return q.select("line_id", "graph_id", "path", "line_no", "good", "src", "dst")


def edge_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per text graph: lines, good and bad lines, extra fields, self-loops, distinct edges and vertices."""
    lines = read_table(spark, folder, "edge_text")
    parsed = edge_sources.parse_edge_lines(lines)
    counts = parsed.groupBy("graph_id").agg(
        F.count("*").alias("n_lines"),
        F.count_if("good").alias("n_good"),
        F.count_if(~F.col("good")).alias("n_bad"),
        F.count_if("extra").alias("n_extra"),
        F.count_if(F.col("good") & (F.col("src") == F.col("dst"))).alias("n_self_loops"),
    )
    canon = g.canonical_edges(parsed.where("good"), KEYS)
    n_edges = canon.groupBy("graph_id").agg(F.count("*").alias("n_edges"))
    n_vertices = g.vertices(canon, KEYS).groupBy("graph_id").agg(F.count("*").alias("n_vertices"))
    out = t.with_zeros(counts, n_edges, KEYS, ["n_edges"])
    return t.with_zeros(out, n_vertices, KEYS, ["n_vertices"])


def triangle_estimate_job(spark: SparkSession, folder: str, colors: int = COLORS, runs: int = 5) -> DataFrame:
    """Whole estimation job over edge-list lines, per graph.

    Parses and quarantines the lines, then reports the line counts, the good
    edge rows, and the node-colouring (median of ``runs``) and edge-partition
    estimates.
    """
    check_runs(runs)
    colorings = run_colorings(colors, runs)
    q = _quarantined_text(spark, folder, "triangle_estimate_job")
    lines = q.groupBy("graph_id").agg(
        F.count("*").alias("n_lines"), F.count_if(~F.col("good")).alias("n_bad"),
        F.count_if("good").alias("n_edges"),
    )
    good = edge_sources.typed_edges(q)
    canon, ids = g.canonical_edges(good, KEYS), lines.select(*KEYS)
    methods = t.triangle_methods(canon, ids, KEYS, exact=False, colorings=colorings, buckets=colors, seed=BUCKET_SEED)
    est = methods.groupBy(*KEYS).agg(
        F.max(F.when(F.col("method") == "node_coloring", F.col("triangles"))).alias("coloring_estimate"),
        F.max(F.when(F.col("method") == "edge_partition", F.col("triangles"))).alias("partition_estimate"),
    )
    return lines.join(est, list(KEYS)).select(
        *KEYS, "n_lines", "n_bad", "n_edges", F.lit(colors).alias("colors"), F.lit(runs).alias("repetitions"),
        "coloring_estimate", "partition_estimate",
    )


def triangle_cluster_job(
    spark: SparkSession, folder: str, colors: int = COLORS, runs: int = 5, modes: Sequence[int] = (0, 1)
) -> DataFrame:
    """Whole cluster job over edge-list lines: median colouring estimate (mode 0), exact count (mode 1).

    A mode that is not requested leaves its column NULL.
    """
    check_runs(runs)
    if not modes or any(m not in (0, 1) for m in modes):
        raise ValueError(f"mode must be 0 (estimate) or 1 (exact), got {list(modes)}")
    colorings = run_colorings(colors, runs)
    q = _quarantined_text(spark, folder, "triangle_cluster_job")
    good = edge_sources.typed_edges(q)
    n_edges = q.groupBy("graph_id").agg(F.count_if("good").alias("n_edges"))
    canon, ids = g.canonical_edges(good, KEYS), n_edges.select(*KEYS)
    methods = t.triangle_methods(canon, ids, KEYS, exact=1 in modes, colorings=colorings if 0 in modes else ())
    est = methods.groupBy(*KEYS).agg(
        F.max(F.when(F.col("method") == "node_coloring", F.col("triangles"))).cast("bigint").alias("approx_triangles"),
        F.max(F.when(F.col("method") == "exact", F.col("triangles"))).cast("bigint").alias("exact_triangles"),
    )
    return n_edges.join(est, list(KEYS)).select(
        *KEYS, "n_edges", F.lit(colors).alias("colors"), F.lit(runs).alias("repetitions"),
        "approx_triangles", "exact_triangles",
    )


def edge_file_triangles(spark: SparkSession, files: str, colors: int = 3, runs: int = 8) -> DataFrame:
    """Triangles of graphs kept as text files of ``u,v`` lines in folders ``<files>/graph_id=<id>``.

    Bad lines are quarantined with the file they came from.  Returns per graph
    the good lines, the median colouring estimate and the exact count.
    """
    colorings = run_colorings(colors, runs)
    lines = spark.read.text(files).select(
        F.col("graph_id").cast("bigint"), F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
    q = edge_sources.quarantine_edge_lines(lines, run_dir(spark, "edge_file_triangles"), ("graph_id", "path"))
    n_edges = q.groupBy(*KEYS).agg(F.count_if("good").alias("n_edges"))
    canon = g.canonical_edges(edge_sources.typed_edges(q), KEYS)
    methods = t.triangle_methods(canon, n_edges.select(*KEYS), KEYS, exact=True, colorings=colorings)
    found = methods.groupBy(*KEYS).agg(*[
        F.max(F.when(F.col("method") == m, F.col("triangles"))).cast("bigint").alias(name)
        for m, name in (("node_coloring", "coloring_estimate"), ("exact", "exact_triangles"))
    ])
    return n_edges.join(found, list(KEYS)).select(
        *KEYS, "n_edges", F.lit(colors).alias("colors"), F.lit(runs).alias("repetitions"), "coloring_estimate", "exact_triangles")


def daily_triangle_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """New edges and the triangles that they close, per graph and load date, with running totals.

    The state is stored, so that :func:`trisketch.operators.ledger.add_load` can add later loads to it.
    """
    state = run_dir(spark, "daily_triangle_ledger")
    ledger.add_load(_edges(spark, folder), state)
    return ledger.read_ledger(spark, state)


def dense_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Connected parts of each graph in which every edge lies in six triangles or more."""
    return communities.dense_communities(canonical_edges(spark, folder))


def core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Core number of every vertex of each simple graph."""
    return cores.core_numbers(canonical_edges(spark, folder), KEYS)


def four_clique_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of four vertices that are all joined to each other, per graph."""
    canon, ids = _canonical(spark, folder)
    return t.count_four_cliques(canon, ids, KEYS)


def similar_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of vertices that share three neighbours or more, and at least half of all that either has."""
    return neighbourhoods.similar_vertices(canonical_edges(spark, folder))


def vertex_reach(spark: SparkSession, folder: str) -> DataFrame:
    """How many vertices each vertex reaches within one to four steps."""
    return neighbourhoods.vertex_reach(canonical_edges(spark, folder))


def _catalog(spark: SparkSession, folder: str, job: str) -> tuple[DataFrame, DataFrame]:
    """The catalogue and the simple graphs in it, from typed rows or text lines as their form says."""
    sets = read_table(spark, folder, "graph_sets").select("graph_id", "name", "kind", "form")
    table_ids = sets.where(F.col("form") == "table").select("graph_id")
    text_ids = sets.where(F.col("form") == "text").select("graph_id")
    typed = _edges(spark, folder).join(table_ids, "graph_id", "left_semi").select("graph_id", "src", "dst")
    q = _quarantined_text(spark, folder, job)
    text = edge_sources.typed_edges(q).join(text_ids, "graph_id", "left_semi").select("graph_id", "src", "dst")
    return sets, g.canonical_edges(typed.unionByName(text), KEYS)


def catalog_triangle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact triangles of every catalogued graph."""
    sets, canon = _catalog(spark, folder, "catalog_triangle_counts")
    n_edges = canon.groupBy("graph_id").agg(F.count("*").alias("n_edges"))
    out = t.with_zeros(sets, n_edges, KEYS, ["n_edges"])
    return t.with_zeros(out, t.count_triangles(canon, KEYS), KEYS, ["triangles"])


def graph_export_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every catalogued graph as text files of ``u,v`` lines, with its vertices numbered from 0.

    ``out`` gets the folders ``edges/graph_id=<id>`` with the text files and
    ``vertices`` with each number's original id.  Returns the edges as written.
    """
    out = out or run_dir(spark, "graph_export_job")
    canon = stored(_catalog(spark, folder, "graph_export_job")[1], "catalog_edges")
    g.number_vertices(canon, KEYS).write.parquet(f"{out}/vertices")
    numbers = spark.read.parquet(f"{out}/vertices")
    for end, name in (("src", "u"), ("dst", "v")):
        canon = canon.join(numbers.select(*KEYS, F.col("id").alias(end), F.col("number").alias(name)), [*KEYS, end])
    canon.select(*KEYS, F.concat_ws(",", "u", "v").alias("value")).write.partitionBy(*KEYS).text(f"{out}/edges")
    lines = spark.read.schema("value string, graph_id bigint").text(f"{out}/edges")
    ends = F.split("value", ",").cast("array<bigint>")
    return lines.select("graph_id", ends[0].alias("u"), ends[1].alias("v"))


# ---------------------------------------------------------------- co-purchase graph


def copurchase_edges(lineitem: DataFrame, coloring: Coloring | None = None) -> DataFrame:
    """Simple graph of parts joined when one order holds both: ``(src, dst)``, ``src < dst``.

    Order lines are deduplicated to ``(order, part)`` before the self-join, so
    repeated lines add no pairs; the join emits each pair of different parts
    of an order once and the final ``distinct`` merges pairs shared by orders.
    With a ``coloring`` only parts of the same colour are joined.
    """
    op = lineitem.where(F.col("l_partkey").isNotNull()).select(
        F.col("l_orderkey").alias("o"), F.col("l_partkey").alias("p")
    ).distinct()
    a, b = op.alias("a"), op.alias("b")
    together = F.col("a.o") == F.col("b.o")
    if coloring is not None:
        together &= coloring(F.col("a.p")) == coloring(F.col("b.p"))
    pairs = a.join(b, together & (F.col("a.p") < F.col("b.p")))
    return pairs.select(F.col("a.p").alias("src"), F.col("b.p").alias("dst")).distinct()


def _single_graph(edges: DataFrame) -> DataFrame:
    return edges.select(F.lit(0).cast("bigint").alias("graph_id"), "src", "dst")


def copurchase_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs, parts and exact triangles of the co-purchase graph of ``lineitem``."""
    edges = stored(copurchase_edges(read_table(spark, folder, "lineitem")), "copurchase_edges")
    tri = t.count_triangles(edges, ())
    stats = edges.agg(F.count("*").alias("n_edges"))
    n_vertices = g.vertices(_single_graph(edges), KEYS).agg(F.count("*").alias("n_vertices"))
    return side_by_side(stats, n_vertices, tri)


def copurchase_coloring_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Node-colouring estimate of the co-purchase graph with the standard colouring."""
    same_color = copurchase_edges(read_table(spark, folder, "lineitem"), base_coloring())
    edges = _single_graph(stored(same_color, "copurchase_edges"))
    ids = spark.range(1).select(F.lit(0).cast("bigint").alias("graph_id"))
    est = t.approx_triangles_node_coloring(edges, base_coloring(), ids, KEYS)
    return est.select("mono_edges", "estimate")
