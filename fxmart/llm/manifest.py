"""A Merkle manifest of a dataset, checked by a recursive query.

Every document is a leaf.  The leaves of each source form a tree with three
children to a node, and the roots of these trees form one more tree, whose
root stands for the whole dataset.  The trees are built and stored in groups
of neighbours, several levels at a time; a recursive query climbs from each
group of leaves to the root, so that its steps handle groups, not leaves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxmart.llm.common import written

FANOUT = 3
#: Number of the tree over the roots of all sources.
TOP = -1

#: Levels that a group of neighbours covers, and the most nodes that it has.
LEVELS = 5
GROUP = FANOUT**LEVELS

CLIMB = """
WITH RECURSIVE climb (tree, group, parent_tree, parent_layer, parent_at, siblings) AS (
    SELECT tree, group, parent_tree, parent_layer, parent_at, CAST(array() AS array<struct<before: string, after: string>>) FROM {start}
    UNION ALL
    SELECT c.tree, c.group, w.parent_tree, w.parent_layer, w.parent_at, concat(c.siblings, w.siblings)
    FROM climb c JOIN {ways} w ON w.tree = c.parent_tree AND w.layer = c.parent_layer AND w.at = c.parent_at
)
SELECT tree, group, siblings AS above FROM climb WHERE parent_tree = {top} AND parent_layer = {layers}
"""


def hex_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def hashed(text: Column) -> Column:
    """SHA-256 in 32 bytes."""
    return F.unhex(F.sha2(text, 256))


def leaf_hash(row: dict[str, Column]) -> Column:
    """Hash of a row's values, each with its length before it, or ``-`` for null."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-")) for c in row.values()]
    return hashed(F.concat(*parts))


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``, the place of each row in its group from 0 on.

    Rows are first dealt by ranges, so that a group of any size is ordered by
    many tasks; only the number of rows in each range is summed up in order.
    """
    dealt = written(rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = dealt.groupBy(group, "_range").agg(F.count("*").alias("_n")).select(
        group, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base")
    )
    place = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order)) - 1
    return dealt.withColumn("_place", place).join(bases, [group, "_range"]).withColumn(name, F.col("_base") + F.col("_place")).drop("_range", "_place", "_base")


def next_level(nodes: Column) -> Column:
    """Hashes of all runs of up to three ``nodes``, an array of hashes as text."""
    return F.transform(F.sequence(F.lit(1), F.size(nodes), F.lit(FANOUT)), lambda k: F.sha2(F.array_join(F.slice(nodes, k, FANOUT), ""), 256))


def levels() -> Column:
    """The levels of a group from its members up to the one node above them; a tree ends at its first level of one node."""
    height = sum((F.col("nodes") > FANOUT**k).cast("int") for k in range(LEVELS))
    lowest = F.transform("members", lambda m: hex_text(m["hash"]))
    steps = F.slice(F.array(*map(F.lit, range(LEVELS))), F.lit(1), height)
    return F.aggregate(steps, F.array(lowest), lambda found, _: F.concat(found, F.array(next_level(F.element_at(found, -1)))))


def siblings(place: Column) -> Column:
    """The hashes ``before`` and ``after`` a member on each of its group's ``levels``, as text."""

    def beside(level: Column, k: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(FANOUT), k)).cast("int")
        earlier = at % FANOUT
        return F.struct(
            F.array_join(F.slice(level, at - earlier + 1, earlier), "").alias("before"),
            F.array_join(F.slice(level, at + 2, FANOUT - 1 - earlier), "").alias("after"),
        )

    return F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), beside)


def built(leaves: DataFrame, *more: str) -> tuple[list[DataFrame], DataFrame]:
    """The trees over ``leaves`` (``tree``, ``at``, ``hash``, ``nodes`` of the tree) in layers of groups, and the root of each tree.

    The nodes above the groups of one layer are the members of the next one.
    Members of the lowest layer keep the columns named in ``more``.
    """
    layers, roots, nodes = [], [], leaves
    while True:
        members = F.sort_array(F.collect_list(F.struct("at", "hash", *more))).alias("members")
        groups = written(nodes.groupBy("tree", F.floor(F.col("at") / GROUP).alias("group")).agg(members, F.max("nodes").alias("nodes")), "tree-groups")
        layers.append(groups)
        above = groups.select("tree", F.col("group").alias("at"), F.unhex(F.element_at(levels(), -1)[0]).alias("hash"), F.ceil(F.col("nodes") / GROUP).alias("nodes"))
        roots.append(above.where("nodes = 1").select("tree", "hash"))
        nodes, more = above.where("nodes > 1"), ()
        if nodes.isEmpty():
            return layers, written(reduce(DataFrame.union, roots), "tree-roots")


def linked(groups: DataFrame, layer: int) -> DataFrame:
    """Add the place of the node above each group; the root of a source is a member of the top tree."""
    last = (F.col("nodes") <= GROUP) & (F.col("tree") != TOP)
    return groups.withColumns({
        "parent_tree": F.when(last, TOP).otherwise(F.col("tree")),
        "parent_layer": F.when(last, 0).otherwise(layer + 1),
        "parent_at": F.when(last, F.col("tree")).otherwise(F.col("group")),
    })


def ways(groups: DataFrame, layer: int) -> DataFrame:
    """For each member of the groups the node above its group, and the siblings on the way there."""
    members = F.transform("members", lambda m, k: F.struct(m["at"].alias("at"), siblings(k).alias("siblings")))
    return linked(groups, layer).withColumn("levels", levels()).select(
        "tree", F.lit(layer).alias("layer"), "parent_tree", "parent_layer", "parent_at", F.inline(members)
    )


def checked_manifest(documents: DataFrame, altered: Column) -> DataFrame:
    """Build the manifest of ``documents``, and check it against altered texts.

    ``documents`` has ``doc_id``, ``source``, ``lang``, ``n_chars`` and
    ``text``; other columns are ignored, any value may be null, and every row
    is a leaf, repeated ones too.  ``altered`` is the text to check instead of
    the stored one; null stands for the stored text.  Leaves come in the
    order of ``doc_id`` (ties by their hash), sources in the order of their
    bytes, null first.  An empty table gives no rows.

    Returns for each row ``doc_id``, its ``leaf``, ``subroot`` (of the source),
    ``root``, ``proof`` (the siblings on its way to the root, in order),
    ``folded_root`` (the root that follows from the altered text and these
    siblings) and ``verified`` (whether that is the root).
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    values = {c: F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")}
    changed = F.when(altered.isNotNull(), leaf_hash(values | {"text": altered}))
    rows = documents.select("doc_id", key.alias("key"), leaf_hash(values).alias("hash"), changed.alias("changed"))
    leaves = written(numbered(rows, "key", ["doc_id", "hash"], "at"), "leaves")

    sizes = leaves.groupBy("key").agg((F.max("at") + 1).alias("nodes")).withColumn("all", F.lit(0))
    sources = written(numbered(sizes, "all", ["key"], "tree").select("key", "tree", "nodes"), "sources")
    leaves = written(leaves.join(sources, "key").drop("key"), "leaves")
    layers, subroots = built(leaves, "doc_id", "changed")
    n_sources = subroots.count()
    if not n_sources:
        return leaves.select("doc_id", *(F.lit("").alias(c) for c in ("leaf", "subroot", "root", "proof", "folded_root")), F.lit(True).alias("verified"))
    top = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("at"), "hash", F.lit(n_sources).cast("long").alias("nodes"))
    top_layers, root = built(top)
    root_text = F.lit(root.first()["hash"].hex())

    upper = [ways(groups, k) for k, groups in enumerate(layers) if k] + [ways(groups, k) for k, groups in enumerate(top_layers)]
    above = climbed(linked(layers[0], 0), written(reduce(DataFrame.union, upper), "ways"), len(top_layers))
    members = F.transform("members", lambda m, k: F.struct(
        m["doc_id"].alias("doc_id"), hex_text(m["hash"]).alias("leaf"), hex_text(F.coalesce(m["changed"], m["hash"])).alias("checked"), siblings(k).alias("within"),
    ))
    checked = layers[0].join(above.join(subroots.withColumnRenamed("hash", "subroot"), "tree"), ["tree", "group"]).withColumn("levels", levels()).select(
        "subroot", "above", F.inline(members)
    ).withColumn("way", F.concat("within", "above"))
    return checked.select(
        "doc_id", "leaf", hex_text(F.col("subroot")).alias("subroot"), root_text.alias("root"),
        F.array_join(F.transform("way", lambda s: F.concat(s["before"], s["after"])), "").alias("proof"),
        F.aggregate("way", F.col("checked"), lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256)).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def climbed(start: DataFrame, ways: DataFrame, layers: int) -> DataFrame:
    """The siblings ``above`` each group of ``start`` on its way to the root over the ``layers`` of the top tree, by a recursive query."""
    spark = start.sparkSession
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        return written(spark.sql(CLIMB, start=start, ways=ways, top=TOP, layers=layers), "climb")
    finally:
        spark.conf.set(limit, before)
