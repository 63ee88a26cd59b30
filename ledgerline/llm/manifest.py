"""A Merkle manifest of documents: one digest vouches for all texts, and each text can be checked alone.

Every document is a leaf. The leaves of each language form a tree in the order of ``doc_id``: eight
consecutive nodes at a time become one, until one is left. The languages' trees are joined to one root in the same way.

The levels are stored as rows that hold the digests of a node's children and link to its parent. To check a copy of the
texts, a recursive query climbs from the copies' digests to the root. At each node it puts what it has
in the child's place among the stored digests of its siblings. Leaves with one parent share their
way and climb as one row. Rows of high nodes, which many climb through, are stored once for
each block of leaves below them, so that no key of the climb's join has more than a block's rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.running import with_running_totals
from ledgerline.session import settings
from ledgerline.sources.scratch import scratch_folder

FAN = 8
BLOCK = FAN**5
#: The tree of all languages' roots.
TOP = -1
NO_LIMIT = {"spark.sql.cteRecursionRowLimit": "-1"}

CLIMB = """
with recursive climb (start, up, slot, block, folded, above, subroot) as (
  select node, up, slot, block, folded, cast('' as binary), subroot from {leaves}
  union all
  select start, nodes.up, nodes.slot, climb.block,
    transform(folded, own -> sha2(array_join(concat(slice(run, 1, climb.slot), array(own), slice(run, climb.slot + 2, {fan})), ''), 256)),
    concat(above, unhex(array_join(concat(slice(run, 1, climb.slot), slice(run, climb.slot + 2, {fan})), ''))),
    coalesce(climb.subroot, nodes.subroot)
  from climb join {nodes} nodes on climb.up = nodes.node and climb.block = nodes.block
)
select start, folded, above, subroot from climb where up is null
"""


def leaf_digest(text: Column) -> Column:
    """Digest of a document with the given text: SHA-256 of its id, source, language, length and text.

    Each value is preceded by its size in bytes; a null is a dash.
    """
    values = [F.col(name).cast("string") for name in ("doc_id", "source", "lang", "n_chars")] + [text]
    parts = [F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")) for value in values]
    return F.sha2(F.concat(*parts), 256)


def _name(tree, level, at) -> Column:
    return F.concat_ws(".", *[part if isinstance(part, Column) else F.lit(part) for part in (tree, level, at)])


def _level_above(nodes: DataFrame, level: int, trees: int) -> DataFrame:
    """The parents of the nodes in trees that still have several.

    Rows have the place ``at`` in their level, of ``size`` nodes, the digest, the first and last block of leaves
    below, the node's name and its parent's, and the children's digests in ``run``.
    """
    place = F.col("at")
    parents = (
        nodes.where("size > 1")
        .groupBy("tree", F.expr(f"at div {FAN}").alias("at"))
        .agg(
            F.array_sort(F.collect_list(F.struct("at", "digest")))["digest"].alias("run"),
            F.ceil(F.first("size") / FAN).alias("size"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        .withColumn("digest", F.sha2(F.array_join("run", ""), 256))
    )
    return _linked(parents.withColumn("node", _name(F.col("tree"), level, place)), level, trees)


def _linked(nodes: DataFrame, level: int, trees: int) -> DataFrame:
    """Add each node's place among its siblings and its parent's name, null at the root.

    The last node of a language's tree is a child in the tree of all languages.
    """
    last, language = F.col("size") == 1, F.col("tree") != TOP
    place = F.when(last & language, F.col("tree")).otherwise(F.col("at"))
    parent = F.when(~last, _name(F.col("tree"), level + 1, F.expr(f"at div {FAN}")))
    if trees > 1:
        parent = F.coalesce(parent, F.when(language, _name(TOP, 1, F.expr(f"tree div {FAN}"))))
    return nodes.withColumns(
        {"slot": (place % FAN).cast("int"), "up": parent, "subroot": F.when(last & language, F.col("digest"))}
    )


def place_leaves(leaves: DataFrame) -> DataFrame:
    """Add each leaf's tree, its place there, the tree's number of leaves and the leaf's block.

    Trees are numbered by language, null first. Leaves without an id come last, and equal ids are ordered by digest.
    """
    before = Window.orderBy(F.col("lang").asc_nulls_first())
    sizes = leaves.groupBy("lang").agg(F.count("*").alias("size"))  # one row for each language
    trees = sizes.select(
        F.col("lang").alias("of"),
        "size",
        (F.row_number().over(before) - 1).cast("long").alias("tree"),
        F.coalesce(F.sum(F.ceil(F.col("size") / BLOCK)).over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("blocks"),
    )
    placed = with_running_totals(leaves, "doc_id", {"at": F.lit(1)}, ["lang"], ["leaf"])
    joined = placed.join(trees, F.col("lang").eqNullSafe(F.col("of"))).withColumn("at", F.col("at") - 1)
    return joined.withColumn("block", F.expr(f"blocks + at div {BLOCK}")).drop("of", "blocks", "lang")


def store_levels(leaves: DataFrame, folder: str) -> tuple[DataFrame, str | None]:
    """Write the nodes above some placed leaves to ``folder``, level by level, and return them with the root's digest.

    A language with one document has no nodes of its own; its leaf is a child in the tree of all languages.
    """
    spark = leaves.sparkSession
    trees, largest = leaves.agg(F.max("tree") + 1, F.max("size")).first()
    if not trees:
        return None, None
    below = leaves.select("tree", "at", "size", F.col("leaf").alias("digest"), F.col("block").alias("low"), F.col("block").alias("high"))
    lone = below.where("size = 1")
    tables: list[DataFrame] = []

    def grow(nodes: DataFrame, size: int, name: str) -> None:
        level = 0
        while size > 1:
            level, size = level + 1, -(-size // FAN)
            path = f"{folder}/{name}-{level}"
            above = _level_above(nodes, level, trees)
            above.write.parquet(path)
            nodes = spark.read.schema(above.schema).parquet(path)
            tables.append(nodes)

    grow(below, largest, "level")
    roots = lone
    for table in tables:
        roots = roots.union(table.where("size = 1").select(lone.columns))
    subroots = roots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(trees).alias("size"), "digest", "low", "high")
    grow(subroots, trees, "top")
    nodes = tables[0] if tables else _level_above(below, 1, trees)
    for table in tables[1:]:
        nodes = nodes.union(table)
    (root,) = (nodes if tables else lone.withColumn("up", F.lit(None))).where("up is null").select("digest").first()
    return nodes, root


def climb_to_root(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Fold the digests ``received`` of placed leaves up to the root, through the stored nodes.

    Returns ``start``, the name of the leaves' parent, or of a leaf without siblings; ``folded``, the root that results from
    each of its leaves; ``above``, the bytes of all siblings that were met, from the bottom up; and ``subroot``.
    """
    spark, tag = leaves.sparkSession, uuid.uuid4().hex
    received = (
        leaves.where("size > 1")
        .groupBy(_name(F.col("tree"), 1, F.expr(f"at div {FAN}")).alias("of"))
        .agg(F.array_sort(F.collect_list(F.struct("at", "received")))["received"].alias("copies"), F.first("block").alias("block"))
    )
    fold = f"sha2(array_join(concat(slice(run, 1, i), array(own), slice(run, i + 2, {FAN})), ''), 256)"
    columns = ("node", "up", "slot", "block", "folded", "subroot")
    starts = nodes.join(received, F.col("node") == F.col("of")).withColumn("folded", F.expr(f"transform(copies, (own, i) -> {fold})"))
    trees = leaves.agg(F.max("tree") + 1).first()[0]
    lone = leaves.where("size = 1").withColumns({"digest": F.col("leaf"), "folded": F.array("received")})
    lone = _linked(lone.withColumn("node", _name(F.col("tree"), 0, F.col("at"))), 0, trees)
    views = {"leaves": f"leaves_{tag}", "nodes": f"nodes_{tag}"}
    starts.select(*columns).union(lone.select(*columns)).createOrReplaceTempView(views["leaves"])
    nodes.withColumn("block", F.explode(F.sequence("low", "high"))).createOrReplaceTempView(views["nodes"])
    try:
        with settings(spark, NO_LIMIT):
            return spark.sql(CLIMB.format(fan=FAN, **views)).checkpoint()
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


def verify_texts(documents: DataFrame, received: Column) -> DataFrame:
    """Build the manifest of ``documents`` and check a copy of each text, given as a column, against it.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``, one row per input row, repeated rows
    included. ``proof_sha256`` is the digest of all siblings on the way from the leaf to the root. ``folded_root``
    is the root that results from the copy, and ``verified`` tells whether it is the manifest's.
    Any column may be null; a null differs from an empty text.
    """
    hashed = documents.select("doc_id", "lang", leaf_digest(F.col("text")).alias("leaf"), leaf_digest(received).alias("received"))
    with scratch_folder(documents.sparkSession, "manifest") as folder:
        leaves = place_leaves(hashed.checkpoint()).checkpoint()
        nodes, root = store_levels(leaves, folder)
        if nodes is None:
            return leaves.selectExpr(
                "doc_id", "leaf", "leaf subroot", "leaf root", "leaf proof_sha256", "leaf folded_root", "true verified"
            )
        climbed = climb_to_root(leaves, nodes)
        runs = nodes.select("node", "run")
        ways = climbed.join(runs, F.col("start") == F.col("node"), "left").drop("node")
        home = F.when(F.col("size") == 1, _name(F.col("tree"), 0, F.col("at"))).otherwise(_name(F.col("tree"), 1, F.expr(f"at div {FAN}")))
        slot = F.when(F.col("size") == 1, 0).otherwise(F.col("at") % FAN).cast("int")
        siblings = f"coalesce(array_join(concat(slice(run, 1, place), slice(run, place + 2, {FAN})), ''), '')"
        return (
            leaves.withColumns({"home": home, "place": slot})
            .join(ways, F.col("home") == F.col("start"))
            .select(
                "doc_id", "leaf", "subroot", F.lit(root).alias("root"),
                F.expr(f"sha2(concat({siblings}, lower(hex(above))), 256)").alias("proof_sha256"),
                F.expr("folded[place]").alias("folded_root"),
            )
            .withColumn("verified", F.col("folded_root") == F.col("root"))
            .checkpoint()
        )
