"""A Merkle manifest of a dataset: one root digest, and a proof for every row that it belongs under it.

The rows of each owner are the leaves of a tree in which every three
neighbours form a parent; the trees' roots are the leaves of one more tree.
A node is labelled with the interval of leaf ranks that it covers. An
ancestor's interval contains those of its descendants, and the siblings of a
node are what its parent's interval holds beside its own. So ancestors are
found by containment and siblings by interval difference, without pointers.

Three levels are built at a time, from groups of at most 27 neighbours. The
owner and the rank of the group's first leaf form the key by which groups
join the nodes above them, so no owner's tree ever has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.operators.ranking import number_within_groups

FAN = 3  # children of a node
LEVELS = 3  # built in one pass
GROUP = FAN**LEVELS

_PATH = "array<struct<before:string,after:string>>"


def digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values with their length in bytes before each, so that no two rows read alike; NULL counts as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda x: x["digest"]), "")


def _parents(nodes: Column) -> Column:
    """The next level above sorted ``nodes``; the last parent may have fewer children."""

    def parent(first: Column) -> Column:
        run = F.slice(nodes, first, FAN)
        return F.struct(run[0]["lo"].alias("lo"), F.element_at(run, -1)["hi"].alias("hi"), F.sha2(_joined(run), 256).alias("digest"))

    return F.transform(F.sequence(F.lit(1), F.size(nodes), F.lit(FAN)), parent)


def _groups(leaves: DataFrame) -> list[DataFrame]:
    """All groups of neighbours, lowest levels first.

    ``leaves`` has ``owner``, ``lo`` (rank from 0) and ``digest``. A group has
    ``owner``, ``levels`` (its nodes by level, each with its interval) and
    ``top``, its highest node. The last groups hold the owners' roots.
    """
    sizes = leaves.groupBy("owner").agg((F.max("lo") + 1).alias("leaves")).checkpoint()
    longest = sizes.agg(F.max("leaves")).first()[0] or 0
    nodes = leaves.select("owner", "lo", (F.col("lo") + 1).alias("hi"), "digest")
    out, width = [], 1  # leaves under a full node
    while True:
        grouped = nodes.groupBy("owner", F.expr(f"lo div {width * GROUP}").alias("part")).agg(F.array_sort(F.collect_list(F.struct("lo", "hi", "digest"))).alias("l0"))
        for k in range(LEVELS):
            grouped = grouped.withColumn(f"l{k + 1}", _parents(F.col(f"l{k}")))
        # A tree ends at its root, so small owners have fewer levels.
        height = sum((F.col("leaves") > width * FAN**k).cast("int") for k in range(LEVELS))
        levels = F.slice(F.array(*[f"l{k}" for k in range(LEVELS + 1)]), 1, height + 1)
        grouped = grouped.join(sizes, "owner").select("owner", levels.alias("levels"))
        out.append(grouped.withColumn("top", F.element_at("levels", -1)[0]).checkpoint())
        width *= GROUP
        if longest <= width:
            return out
        nodes = out[-1].select("owner", "top.*")


def _siblings(levels: Column, lo: Column, hi: Column) -> Column:
    """For every level of a group, the digests beside the node that covers ``lo`` to ``hi``: what its parent's interval has before and after it."""

    def beside(parents: Column, k: Column) -> Column:
        parent = F.filter(parents, lambda p: (p["lo"] <= lo) & (hi <= p["hi"]))[0]
        before = F.filter(levels[k], lambda x: (x["lo"] >= parent["lo"]) & (x["hi"] <= lo))
        after = F.filter(levels[k], lambda x: (x["lo"] >= hi) & (x["hi"] <= parent["hi"]))
        return F.struct(_joined(before).alias("before"), _joined(after).alias("after"))

    return F.transform(F.slice(levels, 2, LEVELS), beside)


def _with_paths(groups: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest groups with ``path``, the siblings of every node from their top to the root.

    ``above`` has the ``path`` of each ``owner`` and may have more columns, which are kept.
    """
    more = [c for c in above.columns if c != "owner"]
    known = groups[-1].join(above, "owner")
    for lower in reversed(groups[:-1]):
        nodes = known.select("owner", "levels", *more, F.explode(F.col("levels")[0]).alias("node"))
        path = F.concat(_siblings(F.col("levels"), F.col("node.lo"), F.col("node.hi")), "path")
        nodes = nodes.select("owner", F.col("node.lo").alias("lo"), *[path.alias(c) if c == "path" else F.col(c) for c in more])
        known = lower.withColumn("lo", F.col("top.lo")).join(nodes, ["owner", "lo"]).drop("lo")
    return known


def _attach(leaves: DataFrame, groups: DataFrame) -> DataFrame:
    """``leaves`` with the full ``path`` of each, from the group whose interval contains it."""
    first = F.col("levels")[0][0]["lo"]
    near = groups.withColumn("part", F.expr(f"top.lo div {GROUP}")).withColumn("lowest", first)
    joined = leaves.withColumn("part", F.expr(f"lo div {GROUP}")).join(near, ["owner", "part"]).where("lowest <= lo and lo < top.hi")
    path = F.concat(_siblings(F.col("levels"), F.col("lo"), F.col("lo") + 1), "path")
    return joined.withColumn("path", path).drop("part", "levels", "top", "lowest")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def manifest(rows: DataFrame, leaf: Column, owner: Column, order: Column, keep: dict[str, Column] | None = None) -> DataFrame:
    """A leaf for every row, with its proof.

    Returns the columns in ``keep``, ``leaf``, ``subroot`` (of the row's
    owner), ``root`` and ``path``, the siblings' digests before and after
    each node from the leaf to the root; an only child has two empty texts
    there. An owner's leaves stand in the order of ``order``, NULL first,
    then of their digests, so repeated rows each get a leaf; owners stand in
    byte order, NULL first. Long values only enter the leaf's digest. An
    empty table has an empty manifest.
    """
    keep = keep or {}
    kept = [c.alias(f"keep_{name}") for name, c in keep.items()]
    # The prefix tells a NULL owner from a text and sorts it first.
    named = F.coalesce(F.concat(F.lit("="), owner.cast("string")), F.lit("-"))
    leaves = rows.select(named.alias("owner"), order.alias("place"), leaf.alias("digest"), *kept)
    leaves = number_within_groups(leaves, ["owner"], [F.col("place").asc_nulls_first(), F.col("digest").asc()], "lo", out_type="long")
    leaves = leaves.withColumn("lo", F.col("lo") - 1).drop("place")
    groups = _groups(leaves)

    tops = groups[-1].select(F.lit("").alias("owner"), F.col("owner").alias("name"), F.col("top.digest").alias("digest"))
    tops = number_within_groups(tops, ["owner"], [F.col("name").asc()], "lo", out_type="long").withColumn("lo", F.col("lo") - 1)
    upper = _groups(tops)
    start = upper[-1].select("owner", F.col("top.digest").alias("root"), F.array().cast(_PATH).alias("path"))
    owners = _attach(tops, _with_paths(upper, start)).select(F.col("name").alias("owner"), F.col("digest").alias("subroot"), "root", "path")

    found = _attach(leaves, _with_paths(groups, owners))
    return found.select(*[F.col(f"keep_{name}").alias(name) for name in keep], F.col("digest").alias("leaf"), "subroot", "root", "path")
