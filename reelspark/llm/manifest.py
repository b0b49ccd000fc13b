"""A manifest that proves which rows a dataset holds: hash trees stored as digest-to-children records.

Every row is a leaf.  The leaves of each group (a language, say) ascend by id, and
runs of eight neighbours become one node until one is left; the groups' top nodes
then form one more tree, whose top is the digest of the whole dataset.  Only the
records ``digest -> children`` are stored, so equal subtrees are stored once.

To prove a leaf, a request descends from the top by the digits of the leaf's rank
in base eight, and collects the children it leaves aside.  Requests that share a
beginning of their path descend together, so a proof of every row costs little
more than reading the records.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.llm.common import documents, prepare, stored

#: Children of a node.
FANOUT = 8
#: The columns of a document that its leaf covers, in order.
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH = "array<struct<before: string, after: string>>"
_PART_BITS = 33  # monotonically_increasing_id counts rows in its low 33 bits


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 byte count, a colon and its text; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    cells = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*cells).cast("binary"), 256)


def _ranked(leaves: DataFrame, order: list[str], job: str) -> DataFrame:
    """Add ``rank``, the position within ``tree`` from 0, and ``width``, the tree's number of leaves.

    Rows are sorted across partitions, so a tree that holds most rows spreads over
    many of them; each partition's part of a tree starts where the ones before it end.
    """
    placed = stored(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("at", F.monotonically_increasing_id()), f"{job}/sorted")
    placed = placed.withColumn("part", F.shiftright("at", _PART_BITS))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("width")), f"{job}/starts")
    return (placed.join(starts, ["tree", "part"]).withColumn("rank", F.col("at") + F.col("shift"))
            .drop("at", "part", "shift"))


@dataclass
class Trees:
    """Hash trees side by side.

    ``tops`` has each tree's ``tree``, ``digest`` and ``height``; ``records[h]`` the
    ``(digest, children)`` of all nodes at height ``h + 1``.
    """

    tops: DataFrame
    records: list[DataFrame]


def grow(leaves: DataFrame, job: str) -> Trees:
    """Build one hash tree for each ``tree`` of ``leaves`` (tree, rank, width, digest)."""
    nodes = leaves.select("tree", "rank", "width", "digest")
    widest = nodes.agg(F.max("width")).first()[0] or 0
    tops, records = nodes.where("width = 1").select("tree", "digest", F.lit(0).alias("height")), []
    while widest > 1:
        runs = (nodes.where("width > 1").groupBy("tree", "width", F.expr(f"rank div {FANOUT}").alias("above"))
                .agg(F.array_sort(F.collect_list(F.struct("rank", "digest"))).alias("run")))
        nodes = stored(runs.select(
            "tree", F.col("above").alias("rank"), F.expr(f"(width + {FANOUT - 1}) div {FANOUT}").alias("width"),
            F.sha2(F.array_join("run.digest", "").cast("binary"), 256).alias("digest"),
            F.col("run.digest").alias("children")), f"{job}/height-{len(records) + 1}")
        records.append(nodes.select("digest", "children").dropDuplicates(["digest"]))
        tops = tops.union(nodes.where("width = 1").select("tree", "digest", F.lit(len(records))))
        widest = -(-widest // FANOUT)
    return Trees(tops, records)


def descend(trees: Trees, requests: DataFrame, above: DataFrame | None = None) -> DataFrame:
    """Add to each request ``(tree, rank, ...)`` its ``path`` and its tree's ``top``.

    ``path`` lists, from the leaf upwards, the digests before and after the node in
    its run, joined.  ``above`` gives paths ``(tree, path)`` that continue each
    tree's own, where the trees are part of a larger one.  All levels but the lowest,
    which has most rows, are stored, so no query spans more than one of them.
    """
    tops = trees.tops.withColumn("path", F.array().cast(_PATH)) if above is None else trees.tops.join(above, "tree")
    # Above a tree's top, and where no request leads, nothing is looked up.
    tops = stored(tops.select("tree", F.lit(0).cast("long").alias("rank"), "digest", "height",
                              F.reverse("path").alias("path"), F.col("digest").alias("top")), "manifest/starts")
    wanted = [requests]
    for _ in trees.records[1:]:
        wanted.append(stored(wanted[-1].select("tree", F.expr(f"rank div {FANOUT}").alias("rank")).distinct(), "manifest/wanted"))

    nodes = tops.where(F.col("height") == len(trees.records)).drop("height")
    for height in reversed(range(len(trees.records))):
        opened = nodes.withColumnRenamed("rank", "above").join(trees.records[height], "digest").drop("digest")
        chosen = wanted[height].withColumn("above", F.expr(f"rank div {FANOUT}")).join(opened, ["tree", "above"])
        digit = (F.col("rank") % FANOUT).cast("int")
        aside = F.struct(F.array_join(F.slice("children", F.lit(1), digit), "").alias("before"),
                         F.array_join(F.slice("children", digit + 2, F.lit(FANOUT)), "").alias("after"))
        below = chosen.withColumns({"digest": F.get("children", digit), "path": F.concat("path", F.array(aside))})
        short = tops.where(F.col("height") == height).drop("height")
        if height == 0:
            short = wanted[0].join(short, ["tree", "rank"])
        nodes = below.drop("above", "children").unionByName(short)
        if height:
            nodes = stored(nodes, "manifest/opened")
    if not trees.records:
        nodes = requests.join(nodes, ["tree", "rank"])
    return nodes.drop("digest").withColumn("path", F.reverse("path"))


def fold(leaf: Column, path: Column) -> Column:
    """The top digest that ``leaf`` and the siblings in ``path`` lead to."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]).cast("binary"), 256))


def siblings(path: Column) -> Column:
    """All digests of a path, from the leaf upwards and left to right, joined."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "")


def prove_rows(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Build the manifest of ``rows`` and prove each of them.

    ``leaf`` names the column with a row's digest; groups follow each other in the
    byte order of their name, null first, and rows within a group ascend by
    ``order``, null first, then by digest.  Adds ``subroot`` (the group's top),
    ``root`` (the dataset's) and ``path``.  Repeated rows are a leaf each.  An empty
    table gives an empty result.  Names of other columns don't matter.
    """
    prepare(rows.sparkSession)
    # The row as a whole travels in one column, so its names can't clash with ours.
    leaves = _ranked(rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("key"), F.col(leaf).alias("digest"), F.monotonically_increasing_id().alias("row"),
        F.struct("*").alias("data")), ["key", "digest", "row"], "manifest/leaves")
    groups = grow(leaves, "manifest/groups")
    tops = _ranked(groups.tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"), ["key"], "manifest/tops")
    whole = grow(tops, "manifest/whole")
    above = descend(whole, tops.select("tree", "rank", "key")).select(F.col("key").alias("tree"), "path", F.col("top").alias("root"))
    proven = descend(groups, leaves.select("tree", "rank", "data"), above.select("tree", "path"))
    root = whole.tops.select("digest").first()
    return proven.select("data.*", F.col("top").alias("subroot"), F.lit(root.digest if root else None).alias("root"), "path")


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Prove every document against the digest of the whole table, a third of them after tampering.

    Where three divides the checksum of the id, the text is lower-cased after the
    manifest was made; such a row must no longer lead to the root, unless it had no
    capital letter.  Null ids are not tampered with.
    """
    docs = documents(spark, root)
    cells = {c: F.col(c) for c in DOCUMENT_COLUMNS}
    lowered = cells | {"text": F.translate("text", ascii_uppercase, ascii_lowercase)}
    hit = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.lit(False))
    leaves = stored(docs.select("doc_id", "lang", row_digest(list(cells.values())).alias("leaf"),
                                F.when(hit, row_digest(list(lowered.values()))).alias("changed")), "manifest/digests")
    folded = fold(F.coalesce("changed", "leaf"), F.col("path"))
    return (prove_rows(leaves, "lang", "doc_id").select(
                "doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("path")).cast("binary"), 256).alias("proof_sha256"),
                folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
