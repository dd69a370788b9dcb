"""A Merkle tree over a table, and for each row the proof that ties it to the root.

Rows are leaves. Within a group they stand in order, and every eight neighbours have a node above
them whose digest covers theirs; a group ends in one digest. The groups' digests are the leaves of
one more such tree, which ends in the root.

A proof is the digests beside the row's path to the root. Every node starts with those of its own
level and a pointer to the node above. Joining the nodes with themselves doubles the distance: a
node takes over the pointer of the node that it points to, and its digests behind its own. So a
tree of d levels takes log2(d) joins. Neighbours share all but their first digests, so only the
nodes above the rows are joined, an eighth of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paysift.functions.shared import shared_folder
from paysift.llm.rows import table

#: Nodes under one node.
WIDTH = 8
#: Most nodes that are broadcast when nodes far below share few pointers.
MOST_BROADCAST = 10_000

#: Name of the tree over the groups. Groups' names are `-` for null, or `=` and the value.
TOP = ""


def digest(*parts: Column) -> Column:
    """SHA-256 of texts put together, in lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def sized(value: Column) -> Column:
    """A value with its size, so that neighbouring values can't be mixed up; null as `-`."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def hex_text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest gives together with the digests beside its path."""
    return F.aggregate(proof, leaf, lambda own, level: digest(hex_text(level["before"]), own, hex_text(level["after"])))


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """The rows with their `place` in the group by `order`, from 0, and the group's `size`.

    Ranges of rows are counted first, so no task sorts a whole group. The ranges are written to the
    shared folder, as dealing rows out twice could give others.
    """
    ranged = rows.repartitionByRange(group, *order).withColumn("range", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy(group, "range").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        group,
        "range",
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"),
        F.sum("rows").over(Window.partitionBy(group)).alias("size"),
    )
    inside = F.row_number().over(Window.partitionBy(group, "range").orderBy(*order))
    return (
        ranged.withColumn("place", inside - 1)
        .join(starts, [group, "range"])
        .withColumn("place", F.col("place") + F.col("start"))
        .drop("range", "start")
    )


def node_name(tree: Column, level: int, place: Column) -> Column:
    return F.concat_ws("/", F.lit(level), place, tree)


def runs_above(nodes: DataFrame, level: int) -> DataFrame:
    """The nodes above those of trees that still have several, with what lies below as `members`."""
    member = F.struct("place", "hash", "node", "row")
    above = F.floor(F.col("place") / WIDTH).alias("place")
    runs = nodes.where("size > 1").groupBy("tree", above).agg(
        F.first(F.ceil(F.col("size") / WIDTH)).alias("size"), F.array_sort(F.collect_list(member)).alias("members")
    )
    names = F.transform("members", lambda m: hex_text(m["hash"]))
    return runs.select(
        "tree", "place", "size", "members", F.unhex(digest(F.array_join(names, ""))).alias("hash"),
        node_name(F.col("tree"), level, F.col("place")).alias("node"),
    )


def beside(members: Column, place: Column) -> Column:
    """The digests before and after a member of a run."""
    hashes = F.transform(members, lambda m: m["hash"])

    def joined(part: Column) -> Column:
        return F.aggregate(part, F.lit(b""), lambda total, one: F.concat(total, one))

    return F.struct(
        joined(F.slice(hashes, 1, place)).alias("before"), joined(F.slice(hashes, place + 2, WIDTH)).alias("after")
    )


def built_tree(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels above the leaves, lowest first, and the last node of each tree."""
    levels, nodes, most = [], leaves, leaves.agg(F.max("size")).first()[0] or 0
    ends = [leaves.where("size = 1").select("tree", "hash", "node", "row")]
    none = F.lit(None).cast(leaves.schema["row"].dataType).alias("row")
    while most > 1:
        levels.append(runs_above(nodes, len(levels) + 1).checkpoint())
        nodes = levels[-1].select("tree", "place", "size", "hash", "node", none)
        ends.append(nodes.where("size = 1").select("tree", "hash", "node", "row"))
        most = -(-most // WIDTH)
    return levels, reduce(DataFrame.union, ends)


def pointers(levels: list[DataFrame]) -> list[DataFrame]:
    """From each node below the given levels: the node `above` it and the digests beside it."""
    return [
        runs.select(F.col("node").alias("above"), "members", F.posexplode("members").alias("at", "member")).select(
            F.col("member.node").alias("node"), "above", F.array(beside(F.col("members"), F.col("at"))).alias("proof")
        )
        for runs in levels
    ]


def jumped(nodes: DataFrame, levels: int) -> DataFrame:
    """The nodes, all pointing to the root. `height` is the number of levels below a node."""
    distance = 1
    while distance < levels:
        below, over = nodes.alias("below"), nodes.where(F.col("height") > distance)
        if over.count() <= MOST_BROADCAST:
            over = F.broadcast(over)
        over = over.alias("over")
        nodes = below.join(over, F.col("below.above") == F.col("over.node"), "left").select(
            "below.node",
            "below.height",
            F.coalesce("over.above", "below.above").alias("above"),
            F.concat("below.proof", F.coalesce("over.proof", F.array().cast(nodes.schema["proof"].dataType))).alias("proof"),
            F.coalesce("below.subroot", "over.subroot").alias("subroot"),
        ).checkpoint()
        distance *= 2
    return nodes


def prove_rows(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """The rows with `subroot`, `root` and `proof`, all digests in lowercase hex but those of the proof.

    `leaf` is the row's digest. Rows stand by `order` in their `group`, equal ones by digest, and
    groups by the bytes of their name; null comes first. Repeated rows are leaves of their own. A
    row without neighbours is its group's digest, and a group alone is the root. `proof` has the
    digests before and after the row's path on each level. An empty table gives no rows.
    """
    shared_folder(rows.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = numbered(
        rows.select(tree.alias("tree"), F.col(order).alias("order"), F.unhex(leaf).alias("hash"), F.struct(*rows.columns).alias("row")),
        "tree",
        ["order", "hash"],
    ).withColumn("node", node_name(F.col("tree"), 0, F.col("place"))).drop("order").checkpoint()
    levels, ends = built_tree(leaves)
    ends = ends.checkpoint()
    # `-` sorts before `=`, so rows without a group come first.
    tops = numbered(ends.select(F.lit(TOP).alias("top"), "tree", "hash", "node"), "top", ["tree"]).select(
        F.col("top").alias("tree"), "place", "size", "hash", "node", F.lit(None).cast("int").alias("row")
    )
    upper, last = built_tree(tops)
    root = last.select("hash").first()
    height = max(1, len(levels))
    nodes = [
        part.withColumn("height", F.lit(k))
        for k, part in [*enumerate(pointers(levels[1:]), 1), *enumerate(pointers(upper), height)]
    ]
    empty = "node string, above string, proof array<struct<before binary, after binary>>, height int"
    edges = reduce(DataFrame.union, nodes, rows.sparkSession.createDataFrame([], empty))
    edges = edges.join(ends.select("node", F.col("hash").alias("subroot")), "node", "left").checkpoint()
    paths = jumped(edges, len(levels) + len(upper)).select("node", F.col("proof").alias("path"), "subroot")

    # Runs of rows take their node's path; a row alone in its group has only its own.
    alone = F.array(F.struct(F.lit(0).cast("long").alias("place"), "hash", "node", "row"))
    runs = leaves.where("size = 1").select("node", alone.alias("members"), F.lit(True).alias("alone"))
    if levels:
        runs = runs.union(levels[0].select("node", "members", F.lit(False)))
    none = F.array().cast("array<struct<before binary, after binary>>")
    found = runs.join(paths, "node", "left").select(
        "alone", "path", "subroot", "members", F.posexplode("members").alias("at", "member")
    )
    own = F.when(F.col("alone"), none).otherwise(F.array(beside(F.col("members"), F.col("at"))))
    root_hash = F.lit(root and bytes(root["hash"])).cast("binary")
    return found.select(
        "member.row.*",
        hex_text(F.coalesce("subroot", root_hash)).alias("subroot"),
        hex_text(root_hash).alias("root"),
        F.concat(own, F.coalesce("path", none)).alias("proof"),
    )


def ascii_lower(text: str) -> Column:
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, letters, letters.lower())


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof, and whether it still holds after the texts of a third were lower-cased."""
    documents = table(spark, folder, "documents")
    values = [sized(F.col(name)) for name in ("doc_id", "source", "lang", "n_chars")]
    leaf, changed = (digest(*values, sized(text)) for text in (F.col("text"), ascii_lower("text")))
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = documents.select("doc_id", "lang", leaf.alias("leaf"), F.when(tampered, changed).otherwise(leaf).alias("now"))
    beside_path = F.transform("proof", lambda level: hex_text(F.concat(level["before"], level["after"])))
    return (
        prove_rows(leaves, "leaf", "lang", "doc_id")
        .withColumn("folded_root", folded(F.col("now"), F.col("proof")))
        .select(
            "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(beside_path, ""), 256).alias("proof_sha256"),
            "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
        )
    )
