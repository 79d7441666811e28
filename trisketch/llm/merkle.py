"""Merkle manifests: one root digest for a dataset, and for every row the proof that it belongs to it.

The rows of each group, such as a source, are the leaves of a tree in a given
order; the groups' roots are the leaves of a tree on top.  A node is the digest
of up to ``FAN_OUT`` neighbours of the level below.  A row's proof holds its
siblings on every level up to the root.

Proofs grow by pointer jumping.  Each node starts with a pointer to its parent
and the siblings it meets there.  Joining the pointers with themselves doubles
the distance that each one spans and appends the siblings of the second half,
so a tree of any height takes few joins.  The leaves of one parent share its
pointer, and their own siblings are added last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trisketch.workspace import stored

FAN_OUT = 16
"""Most children of a node."""

PATH = "array<struct<left: string, right: string>>"
"""Siblings before and after a node on each level, as digests written one after the other."""

_TOP = -1


def digest(*values: Column) -> Column:
    """SHA-256 of values as hexadecimal text; each value goes in with its length, and null differs from any text."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to; it differs from the manifest's if the leaf has changed."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def siblings(path: Column) -> Column:
    """All siblings of a path as one text, level by level and from left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), "")


def _placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with ``pos``, the place in their ``tree``, and ``n``, the size of the tree.

    Trees become numbers that ascend with them.  The rows are sorted over all
    tasks and numbered within each one, so a large tree has no task of its own.
    """
    sorted_nodes = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    found = stored(sorted_nodes.select("*", F.monotonically_increasing_id().alias("at")), "merkle_order")
    found = found.withColumn("task", F.shiftright("at", 33))
    whole = Window.partitionBy("tree")
    before = F.sum("size").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    spans = found.groupBy("tree", "task").agg(F.count("*").alias("size"), F.min("at").alias("first")).select(
        F.col("tree").alias("name"), F.col("task").alias("part"), F.min("first").over(whole).alias("number"),
        F.sum("size").over(whole).alias("n"), (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
    found = found.join(stored(spans, "merkle_spans"), F.col("tree").eqNullSafe(F.col("name")) & (F.col("task") == F.col("part")))
    return found.select(F.col("number").alias("tree"), "n", (F.col("at") + F.col("shift")).alias("pos"), *[
        c for c in nodes.columns if c not in ("tree", *order)])


def _runs(nodes: DataFrame, height: int) -> DataFrame:
    """The parents of ``nodes (tree, n, pos, digest, ...)`` with their children; a tree of one node stays as it is."""
    child = F.struct("pos", "digest", *[c for c in nodes.columns if c not in ("tree", "n", "pos", "digest")])
    runs = nodes.groupBy("tree", "n", F.floor(F.col("pos") / FAN_OUT).alias("run")).agg(
        F.array_sort(F.collect_list(child), lambda a, b: (a["pos"] - b["pos"]).cast("int")).alias("children"))
    digests = F.transform("children", lambda c: c["digest"])
    return runs.select(
        "tree", F.ceil(F.col("n") / FAN_OUT).alias("n"), F.col("run").alias("pos"),
        F.when(F.col("n") == 1, digests[0]).otherwise(F.sha2(F.array_join(digests, ""), 256)).alias("digest"),
        F.struct(F.lit(height).alias("height"), "tree", "run").alias("node"), "children")


def _level(at: Column) -> Column:
    """The siblings of the child at this place among ``children``."""
    digests = F.transform("children", lambda c: c["digest"])
    return F.struct(
        F.array_join(F.slice(digests, F.lit(1), at), "").alias("left"),
        F.array_join(F.slice(digests, at + 2, F.size("children")), "").alias("right"))


def _raise(nodes: DataFrame, largest: int, height: int) -> tuple[DataFrame, list[DataFrame]]:
    """The roots of all trees, and the pointers ``(node, parent, path, digest)`` of every node below one."""
    roots, pointers = nodes.where("n = 1"), []
    while largest > 1:
        height += 1
        runs = stored(_runs(nodes.where("n > 1"), height), "merkle_level")
        children = runs.select(F.col("node").alias("parent"), F.posexplode("children").alias("at", "child"), "children")
        pointers.append(children.select("child.node", "parent", F.array(_level(F.col("at"))).alias("path"), "child.digest"))
        nodes, largest = runs.drop("children"), -(-largest // FAN_OUT)
        roots = roots.union(nodes.where("n = 1"))
    return roots, pointers


def _jump(pointers: DataFrame, levels: int, root) -> DataFrame:
    """``(node, path, subroot)``: the pointers after doubling their distance until all reach the root."""
    top = F.struct(*[F.lit(value).alias(name) for name, value in root.asDict().items()])
    for _ in range(max(0, levels - 1).bit_length()):
        ahead = pointers.select(
            F.col("node").alias("parent"), F.col("parent").alias("next"), F.col("path").alias("rest"), F.col("subroot").alias("above"))
        moved = pointers.where(F.col("parent") != top).join(ahead, "parent").select(
            "node", F.col("next").alias("parent"), F.concat("path", "rest").alias("path"), F.coalesce("subroot", "above").alias("subroot"))
        pointers = stored(moved.union(pointers.where(F.col("parent") == top)), "merkle_pointers")
    return pointers.select("node", "path", "subroot")


def merkle_proofs(rows: DataFrame, leaf: str = "leaf", group: str = "source", order: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``rows`` with the root of their group as ``subroot``, the ``root`` of all, and the ``path`` between.

    ``leaf`` names the column with a row's digest.  Groups are sorted by name,
    null first, and the rows of a group by ``order``; rows equal in it are
    sorted by their digests.  The only row of a group is the group's root; the
    only row of all is the root and has an empty path.  Repeated rows have
    places and proofs of their own.  Columns that are already named
    ``subroot``, ``root`` or ``path`` are replaced.
    """
    added = ("subroot", "root", "path")
    kept = [c for c in rows.columns if c not in added]
    keys = [F.col(f"`{c}`").alias(f"key{i}") for i, c in enumerate(order)]
    leaves = stored(rows.select(
        F.col(f"`{group}`").alias("tree"), *keys, F.col(f"`{leaf}`").alias("digest"), F.col(f"`{leaf}`").alias("last"),
        F.monotonically_increasing_id().alias("tie"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")), "merkle_leaves")
    leaves = stored(_placed(leaves, [*[f"key{i}" for i in range(len(order))], "last", "tie"]), "merkle_places")
    largest = leaves.agg(F.max("n")).first()[0] or 0
    runs = stored(_runs(leaves, 0), "merkle_runs")
    subroots, pointers = _raise(runs.drop("children"), -(-largest // FAN_OUT), 0)
    subroots = stored(_placed(subroots.select(
        F.lit(_TOP).cast("long").alias("tree"), F.col("tree").alias("key"), "digest", "node"), ["key"]).withColumn("tree", F.lit(_TOP).cast("long")),
        "merkle_subroots")
    groups = subroots.count()
    top, upper = _raise(subroots, groups, 0)
    found = top.select("node", "digest").first()
    root = found["digest"] if found else None
    links = [p.select("node", "parent", "path", F.lit(None).cast("string").alias("subroot")) for p in pointers]
    links += [p.select("node", "parent", "path", (F.col("digest") if i == 0 else F.lit(None).cast("string")).alias("subroot")) for i, p in enumerate(upper)]
    whole = runs.withColumns({"path": F.array().cast(PATH), "subroot": F.lit(None).cast("string")})
    if links:
        every = links[0]
        for link in links[1:]:
            every = every.union(link)
        whole = runs.join(_jump(stored(every, "merkle_pointers"), len(links), found["node"]), "node", "left")
    alone = F.col("digest") == F.col("child.digest")  # the only leaf of a group was not hashed again
    own = F.when(alone, F.array().cast(PATH)).otherwise(F.array(_level(F.col("at"))))
    return whole.select("*", F.posexplode("children").alias("at", "child")).select(
        *[F.col(f"child.row.`{c}`").alias(c) for c in kept], F.coalesce("subroot", F.lit(root)).alias("subroot"),
        F.lit(root).cast("string").alias("root"), F.concat(own, F.coalesce("path", F.array().cast(PATH))).alias("path"))
