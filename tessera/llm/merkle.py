"""A manifest that proves which records a dataset holds: one hash tree over all rows.

Every row is a leaf. The leaves of each language, in the order of their ids, form a tree whose nodes hash up to
``ARITY`` children each; the trees' tops, in the order of the languages, form a last tree with one root for the
whole dataset. A row's proof lists its siblings at every level. Whoever holds the root can check a row with its proof alone.

A level is one pass of window functions: the hashes up to ``ARITY - 1`` rows before and after a node are its siblings
where they lie in the same run, and the first child of each run gives the parent. Windows cover ``CHUNK`` rows, a whole number
of runs, so the largest language is spread over many tasks.

A null value counts as such, apart from an empty text. Rows with a null id come first, and rows that repeat an id are
ordered by their leaves. A language of one row is its own tree top. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize, new_work_path

ARITY = 8
CHUNK = ARITY**4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def record_hash(*values: Column) -> Column:
    """The hash of a row's values, each written as its length in bytes, a colon and itself, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``at``, their place in their tree from 0, and ``n``, the tree's number of leaves.

    Rows are sorted across partitions. One row for each partition and tree then tells where it starts.
    """
    spark = leaves.sparkSession
    ordered = materialize(
        leaves.repartitionByRange("tree", "key", "hash")
        .sortWithinPartitions("tree", "key", "hash")
        .withColumn("place", F.monotonically_increasing_id()),
        new_work_path(spark, "leaves"),
    )
    part = F.shiftright("place", 33)
    runs = ordered.groupBy("tree", part.alias("part")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(
        "tree", "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n")
    )
    return ordered.withColumn("part", part).join(starts, ["tree", "part"]).withColumn("at", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the joined hashes ``before`` and ``after`` each of them in its run."""
    run = Window.partitionBy("tree", F.floor(F.col("at") / CHUNK)).orderBy("at")
    slot = F.col("at") % ARITY
    # A run may be cut short by the end of its tree, where ``lead`` finds nothing.
    before = [F.when(slot >= k, F.lag("hash", k).over(run)) for k in range(ARITY - 1, 0, -1)]
    after = [F.when(slot + k < ARITY, F.lead("hash", k).over(run)) for k in range(1, ARITY)]
    return nodes.withColumns({"before": F.concat_ws("", *before), "after": F.concat_ws("", *after)})


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels of all trees from the leaves upwards, and the trees' tops.

    ``nodes`` has ``tree, at, n, hash``. A tree that has come down to one node waits for the others.
    """
    spark = nodes.sparkSession
    levels = []
    while not nodes.where("n > 1").isEmpty():
        level = materialize(_with_siblings(nodes), new_work_path(spark, "hash-level"))
        levels.append(level)
        parent = F.when(F.col("n") > 1, F.sha2(F.concat("hash", "after"), 256)).otherwise(F.col("hash"))
        nodes = level.where(F.col("at") % ARITY == 0).select(
            "tree",
            F.floor(F.col("at") / ARITY).alias("at"),
            F.ceil(F.col("n") / ARITY).alias("n"),
            parent.alias("hash"),
        )
    return levels, nodes


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest level with each node's proof; ``tops`` has the proofs of the trees' tops and columns for all their nodes."""
    step = F.when(F.col("n") > 1, F.array(F.struct("before", "after"))).otherwise(F.array())
    for level in reversed(levels):
        above = tops.withColumnsRenamed({"at": "above", "proof": "further"}).drop("hash", "n")
        tops = (
            level.withColumn("above", F.floor(F.col("at") / ARITY))
            .join(above, ["tree", "above"])
            .withColumn("proof", F.concat(step, "further"))
            .drop("above", "further", "before", "after")
        )
    return tops


def add_proofs(rows: DataFrame, leaf: str = "leaf", tree: str = "lang", order: str = "doc_id") -> DataFrame:
    """``rows`` with ``subroot`` (the top of the row's tree), ``root`` and ``proof``.

    ``proof`` has one entry for each level above the row: its siblings' hashes, joined, ``before`` and ``after`` it.
    """
    spark = rows.sparkSession
    # The mark keeps the null tree apart from all others, and first.
    name = F.coalesce(F.concat(F.lit("+"), F.col(tree).cast("string")), F.lit(""))
    leaves = _numbered(rows.select(name.alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("hash"), F.struct("*").alias("row")))
    levels, tops = _climb(leaves)
    tops = materialize(tops.select("tree", "hash"), new_work_path(spark, "tree-tops"))
    crown = _numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "hash"))
    upper, root = _climb(crown)
    none = F.array().cast("array<struct<before:string,after:string>>")
    over = root.select("tree", "at", F.col("hash").alias("root"), none.alias("proof"))
    whole = _descend(upper, over) if upper else crown.join(over.drop("at"), "tree")
    subroots = materialize(
        whole.select(F.col("key").alias("tree"), F.lit(0).cast("bigint").alias("at"), F.col("hash").alias("subroot"), "root", "proof"),
        new_work_path(spark, "subroots"),
    )
    placed = _descend(levels, subroots) if levels else leaves.join(subroots.drop("at"), "tree")
    return placed.select("row.*", "subroot", "root", "proof")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda acc, level: F.sha2(F.concat(level["before"], acc, level["after"]), 256))


def audit(docs: DataFrame, received: str = "received_text") -> DataFrame:
    """Checks a received copy of each document's text against the manifest of ``docs``.

    Returns ``doc_id``, its ``leaf``, the ``subroot`` of its language, the ``root``, a hash of its proof,
    the root that follows from the received text and whether this is the right one.
    """
    original = [F.col(c) for c in FIELDS]
    hashed = docs.select("doc_id", "lang", record_hash(*original).alias("leaf"), record_hash(*original[:-1], F.col(received)).alias("received_leaf"))
    proven = add_proofs(hashed)
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    return proven.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded_root(F.col("received_leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
