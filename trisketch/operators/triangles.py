"""Triangle counting: exact counts, colour-triple counts and the two estimators.

The exact kernel orients every edge of a simple graph from its lower-ranked
to its higher-ranked end, ranking vertices by ``(degree, id)``.  Each vertex
then gathers its out-neighbours, sorted by rank; in this orientation every
out-neighbourhood has at most ``sqrt(2m)`` vertices, even around hubs whose
degree is a large share of the graph, and out-neighbourhoods above a fixed
limit are further split into hashed chunks.  For each oriented edge ``u -> w`` the
triangles through it are the out-neighbours of ``u`` ranked above ``w`` that
are also out-neighbours of ``w``: one ``array_intersect`` per edge.  Every
triangle is found exactly once, at its lowest-ranked vertex and its middle
vertex.  The pairs of a vertex's out-neighbours travel packed in arrays.  The
joins on vertices read tables stored in the shared folder, so Spark can split
the rows of a hub over several tasks.

All functions take canonical edges ``(*keys, src, dst)`` (see
:func:`trisketch.operators.graph.canonical_edges`) and count per key group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.functions.hashing import Coloring, edge_bucket
from trisketch.functions.stats import median_of
from trisketch.operators.graph import (
    GRAPH_KEYS,
    color_triple_edges,
    color_triples,
    expand_keys,
    random_edge_buckets,
    vertex_degrees,
)
from trisketch.workspace import stored


CHECKPOINT_SETTING = "trisketch.triangles.checkpoint"


def use_checkpoint(spark, checkpoint: bool | None) -> bool:
    """Whether to checkpoint the out-neighbourhoods: the argument, else the session setting (default on)."""
    if checkpoint is not None:
        return checkpoint
    return spark.conf.get(CHECKPOINT_SETTING, "true").lower() == "true"


def _all_present(cols: Sequence[str]) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _oriented(edges: DataFrame, keys: Sequence[str], store: bool) -> DataFrame:
    """``(*keys, u, w, d_w)``: each edge directed from lower to higher ``(degree, id)``.

    Rows with a NULL key or end cannot join and are dropped up front, so the
    degree count and the joins read the same filtered edges and Spark builds
    them once.  With ``store``, the degrees are read from files, which lets
    Spark split the edges of a hub over several tasks in the joins.
    """
    edges = edges.where(_all_present([*keys, "src", "dst"]))
    deg = vertex_degrees(edges, keys)
    deg = stored(deg, "vertex_degrees") if store else deg
    ds = deg.select(*keys, F.col("id").alias("src"), F.col("degree").alias("d_src"))
    dd = deg.select(*keys, F.col("id").alias("dst"), F.col("degree").alias("d_dst"))
    e = edges.join(ds, [*keys, "src"]).join(dd, [*keys, "dst"])
    src_first = (F.col("d_src") < F.col("d_dst")) | ((F.col("d_src") == F.col("d_dst")) & (F.col("src") < F.col("dst")))
    return e.select(
        *keys,
        F.when(src_first, F.col("src")).otherwise(F.col("dst")).alias("u"),
        F.when(src_first, F.col("dst")).otherwise(F.col("src")).alias("w"),
        F.when(src_first, F.col("d_dst")).otherwise(F.col("d_src")).alias("d_w"),
    )


MAX_OUT_NEIGHBOURS = 4_000
"""Longest out-neighbourhood array gathered on one row; longer ones are split into hashed chunks."""


def _neighbour_chunks(oriented: DataFrame, keys: Sequence[str], limit: int) -> int:
    """Chunks per out-neighbourhood so that no chunk much exceeds ``limit``: 1 unless a vertex is larger.

    An out-degree never exceeds the vertex's degree, and the largest degree is
    the largest ``d_w`` (the top-ranked vertex only receives edges), so a scan
    settles the usual case; out-degrees are counted only when a degree is
    above the limit.
    """
    if (oriented.agg(F.max("d_w")).first()[0] or 0) <= limit:
        return 1
    top = oriented.groupBy(*keys, "u").count().agg(F.max("count")).first()[0] or 0
    return max(1, -(-top // limit))


def triangle_probes(
    edges: DataFrame,
    keys: Sequence[str] = GRAPH_KEYS,
    checkpoint: bool | None = None,
    max_out_neighbours: int | None = None,
) -> DataFrame:
    """``(*keys, w, u, later, out_w)`` per oriented edge ``u -> w`` that can close a triangle.

    ``later`` holds the out-neighbours of ``u`` ranked above ``w`` and
    ``out_w`` those of ``w``; their intersection is the set of third vertices.

    The oriented edges are checkpointed: written once to
    ``spark.checkpoint.dir`` and read back, so the lineage is cut there and a
    lost executor re-reads them instead of recomputing degrees and joins.
    ``checkpoint=False``, or the session setting
    ``trisketch.triangles.checkpoint=false``, keeps the plan lazy instead.

    When a checkpoint is taken (or ``max_out_neighbours`` is given), the
    largest out-degree is measured.  If it exceeds ``max_out_neighbours``
    (default :data:`MAX_OUT_NEIGHBOURS`), every out-neighbourhood is split by
    a hash of the neighbour id into ``K`` chunks, and each probe pairs chunk
    ``c`` of ``u`` with chunk ``c`` of ``w``: a third vertex lies in exactly one
    chunk, so every triangle is still found once, and no gathered array or
    aggregation group grows past about the limit however large the graph.
    """
    store = use_checkpoint(edges.sparkSession, checkpoint)
    oriented = _oriented(edges, keys, store).where(_all_present([*keys, "u"]))
    chunks = 1
    if store:
        oriented = stored(oriented, "oriented_edges")
        chunks = _neighbour_chunks(oriented, keys, max_out_neighbours or MAX_OUT_NEIGHBOURS)
    elif max_out_neighbours is not None:
        chunks = _neighbour_chunks(oriented, keys, max_out_neighbours)
    if chunks > 1:
        return _chunked_probes(oriented, keys, chunks, store)
    # The adjacency feeds both sides of the self-join below.  Stating the
    # not-null filter that the join would otherwise infer for one side only
    # keeps both sides' plans identical, so Spark computes the adjacency once
    # and reuses its shuffle.
    adj = oriented.groupBy(*keys, "u").agg(
        F.array_sort(F.collect_list(F.struct("d_w", "w"))).alias("out")
    ).where(_all_present([*keys, "u"]))
    adj = stored(adj, "out_neighbours") if store else adj
    remaining = F.size("out") - F.col("pos") - 1
    probes = (
        adj.select(*keys, "u", "out", F.posexplode("out").alias("pos", "x"))
        .where(remaining > 0)
        .select(
            *keys,
            "u",
            F.col("x.w").alias("w"),
            F.transform(F.slice("out", F.col("pos") + 2, remaining), lambda s: s["w"]).alias("later"),
        )
    )
    # The probes repeat the neighbours of u for each w, which Spark's size estimate misses: never broadcast them.
    out_ids = adj.select(*keys, F.col("u").alias("w"), F.transform("out", lambda s: s["w"]).alias("out_w"))
    return probes.hint("merge").join(out_ids, [*keys, "w"])


def _chunked_probes(oriented: DataFrame, keys: Sequence[str], chunks: int, store: bool) -> DataFrame:
    """Probes over out-neighbourhoods split into ``chunks`` hashed parts (see :func:`triangle_probes`)."""
    chunk = F.pmod(F.xxhash64(F.col("w")), F.lit(chunks)).cast("int")
    parts = (
        oriented.select(*keys, "u", "w", "d_w", chunk.alias("c"))
        .groupBy(*keys, "u", "c")
        .agg(F.collect_list(F.struct("d_w", "w")).alias("part"))
        .where(_all_present([*keys, "u", "c"]))
    )
    parts = stored(parts, "neighbour_chunks") if store else parts

    def above(s):
        return (s["d_w"] > F.col("d_w")) | ((s["d_w"] == F.col("d_w")) & (s["w"] > F.col("w")))

    probes = (
        oriented.select(*keys, "u", "w", "d_w")
        .join(parts, [*keys, "u"])
        .select(*keys, "u", "w", "c", F.transform(F.filter("part", above), lambda s: s["w"]).alias("later"))
        .where(F.size("later") > 0)
    )
    out_ids = parts.select(*keys, F.col("u").alias("w"), "c", F.transform("part", lambda s: s["w"]).alias("out_w"))
    return probes.hint("merge").join(out_ids, [*keys, "w", "c"]).drop("c")


def list_triangles(
    edges: DataFrame, keys: Sequence[str] = GRAPH_KEYS, checkpoint: bool | None = None,
    max_out_neighbours: int | None = None,
) -> DataFrame:
    """Every triangle once, as ``(*keys, u, w, x)`` in increasing rank."""
    return triangle_probes(edges, keys, checkpoint, max_out_neighbours).select(
        *keys, "u", "w", F.explode(F.array_intersect("later", "out_w")).alias("x")
    )


def triangle_sums(
    edges: DataFrame, keys: Sequence[str] = GRAPH_KEYS, checkpoint: bool | None = None,
    max_out_neighbours: int | None = None,
) -> DataFrame:
    """``(*keys, triangles)`` for the key groups with at least one triangle."""
    found = F.size(F.array_intersect("later", "out_w"))
    return triangle_probes(edges, keys, checkpoint, max_out_neighbours).groupBy(*keys).agg(F.sum(found).cast("bigint").alias("triangles"))


def count_four_cliques(edges: DataFrame, groups: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """``(*keys, four_cliques)``: groups of four vertices that are all joined, for each key group in ``groups``.

    The triangles with one lowest-ranked vertex are the edges of a small graph
    among its neighbours.  A triangle in there makes a four-clique with it, so
    the second step is a triangle count again and splits hubs in the same way.
    """
    inner = list_triangles(edges, keys).select(
        *keys, F.col("u").alias("lowest"), F.least("w", "x").alias("src"), F.greatest("w", "x").alias("dst"))
    found = triangle_sums(stored(inner, "neighbour_graphs"), [*keys, "lowest"])
    return with_zeros(groups, found.groupBy(*keys).agg(F.sum("triangles").alias("four_cliques")), keys, ["four_cliques"])


def count_triangles(
    edges: DataFrame, keys: Sequence[str] = GRAPH_KEYS, checkpoint: bool | None = None,
    max_out_neighbours: int | None = None,
) -> DataFrame:
    """Exact triangle count ``(*keys, triangles)`` of each key group of a canonical graph.

    A group with edges but no triangle gives 0; with no key columns the
    result is one row, 0 for an empty graph.
    """
    if not keys:
        found = F.size(F.array_intersect("later", "out_w"))
        return triangle_probes(edges, keys, checkpoint, max_out_neighbours).agg(F.coalesce(F.sum(found), F.lit(0)).cast("bigint").alias("triangles"))
    groups = edges.select(*keys).distinct()
    return with_zeros(groups, triangle_sums(edges, keys, checkpoint, max_out_neighbours), keys, ["triangles"])


def with_zeros(grid: DataFrame, counts: DataFrame, on: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """``grid`` left-joined to ``counts``, missing counts set to 0."""
    joined = grid.join(counts, list(on), "left")
    return joined.select(*grid.columns, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in value_cols])


def triangles_by_color_triple(edges: DataFrame, coloring: Coloring, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """Triangles ``(*keys, c1, c2, c3, triangles)`` labelled by their sorted vertex colours.

    Each triangle falls in exactly one triple, so the counts of a group sum
    to its exact triangle count for any colouring.  Only triples with at
    least one triangle appear; see :func:`count_triangles_by_color_triple`.
    """
    tri = list_triangles(edges, keys)
    cols = F.array_sort(F.array(coloring(F.col("u")), coloring(F.col("w")), coloring(F.col("x"))))
    return (
        tri.select(*keys, cols[0].alias("c1"), cols[1].alias("c2"), cols[2].alias("c3"))
        .groupBy(*keys, "c1", "c2", "c3")
        .agg(F.count("*").alias("triangles"))
    )


def count_triangles_by_color_triple(
    edges: DataFrame, coloring: Coloring, groups: DataFrame, keys: Sequence[str] = GRAPH_KEYS
) -> DataFrame:
    """Per group of ``groups`` and every colour triple, the triangles of that triple, zeros included."""
    grid = groups.select(
        *keys,
        F.explode(F.array(*[F.struct(F.lit(a).alias("c1"), F.lit(b).alias("c2"), F.lit(c).alias("c3"))
                            for a, b, c in color_triples(coloring.colors)])).alias("t"),
    ).select(*keys, "t.c1", "t.c2", "t.c3")
    counts = triangles_by_color_triple(edges, coloring, keys)
    return with_zeros(grid, counts, [*keys, "c1", "c2", "c3"], ["triangles"])


def triangles_replicated(edges: DataFrame, coloring: Coloring, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """Colour-triple counts by the replicated layout: ``C`` copies of each edge.

    Each triple's subgraph receives every edge that can belong to one of its
    triangles; within it only triangles whose sorted colours equal the triple
    are counted, so each triangle is counted once overall.  It shuffles
    ``C * m`` edges, so :func:`triangles_by_color_triple` is the cheaper way to
    the same counts; this one bounds every subgraph to about ``6m / C^2``
    edges when that matters more.
    """
    tkeys = [*keys, "c1", "c2", "c3"]
    sub = color_triple_edges(edges, coloring, keys)
    tri = list_triangles(sub, tkeys)
    cols = F.array_sort(F.array(coloring(F.col("u")), coloring(F.col("w")), coloring(F.col("x"))))
    match = (cols[0] == F.col("c1")) & (cols[1] == F.col("c2")) & (cols[2] == F.col("c3"))
    return tri.where(match).groupBy(*tkeys).agg(F.count("*").alias("triangles"))


def exact_triangles(
    edges: DataFrame, coloring: Coloring | None = None, keys: Sequence[str] = GRAPH_KEYS, method: str = "label"
) -> DataFrame:
    """Exact triangle count ``(*keys, triangles)``, as a sum over colour triples when a colouring is given.

    ``method`` is ``"label"`` (each triangle labelled by its colours) or
    ``"replicate"`` (edges copied to colour-triple subgraphs).  The result
    never depends on the colouring.
    """
    if coloring is None:
        return count_triangles(edges, keys)
    if method == "label":
        per = triangles_by_color_triple(edges, coloring, keys)
    elif method == "replicate":
        per = triangles_replicated(edges, coloring, keys)
    else:
        raise ValueError(f"method must be 'label' or 'replicate', got {method!r}")
    groups = edges.select(*keys).distinct()
    sums = per.groupBy(*keys).agg(F.sum("triangles").alias("triangles"))
    return with_zeros(groups, sums, keys, ["triangles"])


def node_coloring_runs(
    edges: DataFrame, colorings: Sequence[Coloring], groups: DataFrame, keys: Sequence[str] = GRAPH_KEYS
) -> DataFrame:
    """Per group and run ``r``: ``mono_edges``, ``mono_triangles`` and ``estimate``.

    Run ``r`` keeps the edges whose ends share a colour under
    ``colorings[r]`` and counts the triangles inside each colour class;
    ``estimate = C^2 * mono_triangles``.  All runs go through one triangle
    kernel keyed by ``(run, color)``, so the edges are read once.  Every
    group of ``groups`` gets a row per run, zeros included.
    """
    runs = F.explode(F.array(*[
        F.struct(F.lit(r).alias("run"), c(F.col("src")).alias("cs"), c(F.col("dst")).alias("cd"))
        for r, c in enumerate(colorings)
    ])).alias("r")
    mono = (
        edges.select(*keys, "src", "dst", runs)
        .where(F.col("r.cs") == F.col("r.cd"))
        .select(*keys, F.col("r.run").alias("run"), F.col("r.cs").alias("color"), "src", "dst")
    )
    per_class = triangle_sums(mono, [*keys, "run", "color"])
    mono_edges = mono.groupBy(*keys, "run").agg(F.count("*").alias("mono_edges"))
    mono_tri = per_class.groupBy(*keys, "run").agg(F.sum("triangles").alias("mono_triangles"))
    grid = expand_keys(groups.select(*keys), "run", range(len(colorings)))
    scale = F.element_at(F.array(*[F.lit(c.colors * c.colors).cast("bigint") for c in colorings]), F.col("run") + 1)
    out = with_zeros(grid, mono_edges, [*keys, "run"], ["mono_edges"])
    out = out.join(mono_tri, [*keys, "run"], "left").select(
        *keys, "run", "mono_edges", F.coalesce("mono_triangles", F.lit(0)).cast("bigint").alias("mono_triangles")
    )
    return out.select("*", (F.col("mono_triangles") * scale).alias("estimate"))


def triangles_per_color(
    edges: DataFrame, coloring: Coloring, groups: DataFrame, keys: Sequence[str] = GRAPH_KEYS
) -> DataFrame:
    """Per group and colour: monochromatic ``edges`` and ``triangles``, zeros included."""
    cs, cd = coloring(F.col("src")), coloring(F.col("dst"))
    mono = edges.where(cs == cd).select(*keys, cs.alias("color"), "src", "dst")
    grid = expand_keys(groups.select(*keys), "color", range(coloring.colors))
    counts = mono.groupBy(*keys, "color").agg(F.count("*").alias("edges"))
    tri = triangle_sums(mono, [*keys, "color"])
    out = with_zeros(grid, counts, [*keys, "color"], ["edges"])
    return out.join(tri, [*keys, "color"], "left").select(
        *keys, "color", "edges", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )


def approx_triangles_node_coloring(
    edges: DataFrame, coloring: Coloring, groups: DataFrame, keys: Sequence[str] = GRAPH_KEYS
) -> DataFrame:
    """Node-colouring estimate ``(*keys, mono_edges, mono_triangles, estimate)`` with one colouring."""
    return node_coloring_runs(edges, [coloring], groups, keys).drop("run")


def median_triangle_estimate(
    edges: DataFrame, colorings: Sequence[Coloring], groups: DataFrame, keys: Sequence[str] = GRAPH_KEYS
) -> DataFrame:
    """Median over the colourings of the node-colouring estimate, truncated toward zero."""
    runs = node_coloring_runs(edges, colorings, groups, keys)
    return median_of_runs(runs, len(colorings), keys)


def median_of_runs(runs: DataFrame, n_runs: int, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """``(*keys, estimate)``: the exact median of the ``n_runs`` run estimates of each group."""
    return runs.groupBy(*keys).agg(median_of(F.collect_list("estimate"), n_runs).alias("estimate"))


def edge_partition_buckets(
    edges: DataFrame, buckets: int, seed: int, groups: DataFrame, keys: Sequence[str] = GRAPH_KEYS
) -> DataFrame:
    """Per group and bucket: its ``edges`` and the ``triangles`` whose three edges all fall in it."""
    b = random_edge_buckets(edges, buckets, seed, keys)
    grid = expand_keys(groups.select(*keys), "bucket", range(buckets))
    counts = b.groupBy(*keys, "bucket").agg(F.count("*").alias("edges"))
    tri = triangle_sums(b, [*keys, "bucket"])
    out = with_zeros(grid, counts, [*keys, "bucket"], ["edges"])
    return out.join(tri, [*keys, "bucket"], "left").select(
        *keys, "bucket", "edges", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )


def approx_triangles_edge_partition(
    edges: DataFrame, buckets: int, seed: int, groups: DataFrame, keys: Sequence[str] = GRAPH_KEYS
) -> DataFrame:
    """Edge-partition estimate ``(*keys, estimate)``: ``C^2`` times the triangles inside one bucket."""
    per = edge_partition_buckets(edges, buckets, seed, groups, keys)
    return per.groupBy(*keys).agg((F.sum("triangles") * F.lit(buckets * buckets)).cast("bigint").alias("estimate"))


EXACT, COLORING, PARTITION = 0, 1, 2
"""Kinds of subgraph counted together by :func:`triangle_methods`."""


def triangle_methods(
    edges: DataFrame,
    groups: DataFrame,
    keys: Sequence[str] = GRAPH_KEYS,
    exact: bool = True,
    colorings: Sequence[Coloring] = (),
    buckets: int | None = None,
    seed: int = 0,
    checkpoint: bool | None = None,
) -> DataFrame:
    """Exact count, median colouring estimate and edge-partition estimate, from one kernel.

    Every edge is tagged, in one ``explode``, with each subgraph it belongs
    to: the whole graph; for colouring ``r`` its colour class when both ends
    share a colour; its edge bucket.  One triangle kernel keyed by
    ``(*keys, kind, run, cls)`` counts them all, so the edges are shuffled
    through one set of stages instead of one per method.  Returns
    ``(*keys, method, repetitions, triangles)`` for each requested method
    and every group of ``groups``, zeros included.
    """
    tags = []
    if exact:
        tags.append(F.struct(F.lit(EXACT).alias("kind"), F.lit(0).alias("run"), F.lit(0).alias("cls")))
    for r, c in enumerate(colorings):
        cs, cd = c(F.col("src")), c(F.col("dst"))
        tags.append(F.when(cs == cd, F.struct(F.lit(COLORING).alias("kind"), F.lit(r).alias("run"), cs.alias("cls"))))
    if buckets is not None:
        b = edge_bucket(seed, buckets, *keys, "src", "dst")
        tags.append(F.struct(F.lit(PARTITION).alias("kind"), F.lit(0).alias("run"), b.alias("cls")))
    if not tags:
        raise ValueError("no method requested")
    tagged = (
        edges.select(*keys, "src", "dst", F.explode(F.array(*tags)).alias("t"))
        .where(F.col("t").isNotNull())
        .select(*keys, "t.kind", "t.run", "t.cls", "src", "dst")
    )
    sums = triangle_sums(tagged, [*keys, "kind", "run", "cls"], checkpoint).groupBy(*keys, "kind", "run").agg(
        F.sum("triangles").alias("triangles"))
    combos = ([(EXACT, 0)] if exact else []) + [(COLORING, r) for r in range(len(colorings))] + (
        [(PARTITION, 0)] if buckets is not None else [])
    grid = groups.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.lit(r).alias("run")) for k, r in combos])).alias("g")
    ).select(*keys, "g.kind", "g.run")
    per = with_zeros(grid, sums, [*keys, "kind", "run"], ["triangles"])
    # One aggregation per group computes every method, then the methods are
    # unpivoted into rows.  Filtering ``per`` by kind in separate branches would
    # let the optimizer push each filter into the kernel and run it per method.
    kind = F.col("kind")
    figures = []
    if exact:
        figures.append(F.struct(F.lit("exact").alias("method"), F.lit(1).alias("repetitions"),
                                F.sum(F.when(kind == EXACT, F.col("triangles"))).cast("bigint").alias("triangles")))
    if colorings:
        scales = F.element_at(F.array(*[F.lit(c.colors * c.colors).cast("bigint") for c in colorings]), F.col("run") + 1)
        estimates = F.collect_list(F.when(kind == COLORING, F.col("triangles") * scales))
        figures.append(F.struct(F.lit("node_coloring").alias("method"), F.lit(len(colorings)).alias("repetitions"),
                                median_of(estimates, len(colorings)).cast("bigint").alias("triangles")))
    if buckets is not None:
        figures.append(F.struct(F.lit("edge_partition").alias("method"), F.lit(1).alias("repetitions"),
                                (F.sum(F.when(kind == PARTITION, F.col("triangles"))) * F.lit(buckets * buckets))
                                .cast("bigint").alias("triangles")))
    per_group = per.groupBy(*keys).agg(F.array(*figures).alias("m"))
    return per_group.select(*keys, F.explode("m").alias("m")).select(*keys, "m.method", "m.repetitions", "m.triangles")


def vertex_triangles(edges: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """Per vertex: ``degree``, the ``triangles`` through it and its local clustering coefficient.

    Each listed triangle credits its three vertices; the credits are summed
    with map-side partial aggregation, so a task ships at most one row per
    vertex it saw.  ``clustering = 2 T / (d (d - 1))``, NULL below degree 2.
    """
    tri = list_triangles(edges, keys).select(*keys, F.explode(F.array("u", "w", "x")).alias("id"))
    per = tri.groupBy(*keys, "id").agg(F.count("*").alias("triangles"))
    deg = vertex_degrees(edges, keys)
    out = with_zeros(deg, per, [*keys, "id"], ["triangles"])
    pairs = F.col("degree") * (F.col("degree") - 1)
    return out.select(
        *keys, "id", "degree", "triangles",
        F.when(F.col("degree") >= 2, 2.0 * F.col("triangles") / pairs).alias("clustering"),
    )


def transitivity(edges: DataFrame, groups: DataFrame, keys: Sequence[str] = GRAPH_KEYS) -> DataFrame:
    """Per group: ``triangles``, ``wedges`` (paths of two edges) and ``3 T / wedges``.

    Wedges are ``sum d (d - 1) / 2`` over the vertex degrees; the ratio is the
    global clustering coefficient, NULL for a graph without wedges.
    """
    deg = vertex_degrees(edges, keys)
    pairs = F.col("degree").cast("decimal(19,0)") * (F.col("degree") - 1)
    halves = F.floor(pairs / 2).cast("decimal(37,0)")  # one factor is even
    wedges = deg.groupBy(*keys).agg(F.sum(halves).cast("bigint").alias("wedges"))
    out = with_zeros(groups.select(*keys), triangle_sums(edges, keys), keys, ["triangles"])
    out = with_zeros(out, wedges, keys, ["wedges"])
    return out.select(*keys, "triangles", "wedges",
                      F.try_divide(3.0 * F.col("triangles"), F.nullif(F.col("wedges"), F.lit(0))).alias("transitivity"))
