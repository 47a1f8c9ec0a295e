"""Near-duplicate texts: documents that share most of their word shingles.

Two documents are linked when their sets of word shingles have at least a given similarity
(intersection by union); by default shingles have three words and the similarity is 0.85. All such pairs are found
but for a chance of under one in a million for each:

1. Every distinct set gets a MinHash signature of 64 values of 16 bits. Two values agree with a
   probability equal to the similarity, which bounds the errors, the values in which linked sets differ: 25 for 0.85.
2. Multi-index Hamming join: the signature is cut into one chunk for every two errors, and one more. By the
   pigeonhole principle two signatures within the bound have a chunk with at most one error, and every chunk is indexed
   once without each of its values, so such a pair meets under some key. Sets that meet and are
   near enough form families.
3. Within a family, shingles are compared in full.

Large keys and families are cut into blocks, so no group has to fit into one task. Every block also gets the
group's first set. Only sets that their block does not connect with it are compared with the other blocks, so a
group of near copies costs in proportion to its size. Tasks return the trees they link, never all pairs. Equal
sets are compared once.

Texts without words have no shingles and are linked with nothing. A document of one or two words has one
shingle, the whole. Every row gives one row. Documents with a null id are linked like others; if a group
has no other, its id is null.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.shingles import POSITIONS, shingle_sets, signatures
from tessera.operators.joins import spread_join
from tessera.session import materialize, new_work_path, remove_work_path

SIMILARITY = 85
WIDTH = 3
# The chance that a linked pair has more errors than the bound allows.
_MISSED = 1e-6
# Sets of one key, and shingles of one family, in a block.
KEY_BLOCK = 1024
FAMILY_BLOCK = 500_000
# What a set costs in a family besides its shingles, in shingles.
_SET_COST = 500
# Bytes of text turned into shingles at once.
_TEXT_BYTES = 1 << 22


def most_errors(similarity: int) -> int:
    """How many values of their signatures two linked sets differ in at most, but for a chance of ``_MISSED``."""
    same, errors, rest = similarity / 100, -1, 1.0
    while rest > _MISSED:
        errors += 1
        rest -= math.comb(POSITIONS, errors) * (1 - same) ** errors * same ** (POSITIONS - errors)
    return errors


def _portions(texts: pa.Array) -> Iterator[slice]:
    """Runs of texts of about ``_TEXT_BYTES`` each; a longer text is a run of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(sizes) - 1).clip(0) // _TEXT_BYTES
    edges = [0, *(np.nonzero(np.diff(part))[0] + 1), len(texts)]
    return (slice(a, b) for a, b in zip(edges, edges[1:], strict=False) if b > a)


def _describe(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in _portions(batch["text"]):
            piece = batch.slice(run.start, run.stop - run.start)
            sets = shingle_sets(piece["text"], width)
            keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            signed = signatures(sets)
            yield pa.RecordBatch.from_arrays(
                [
                    piece["doc_id"],
                    piece["text_key"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array([s.tobytes() if k else None for s, k in zip(signed, keys, strict=True)], pa.binary()),
                ],
                names=["doc_id", "text_key", "n_shingles", "shingle_set", "signature"],
            )


def _signed(binary: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(binary.to_pylist()), dtype=np.uint16).reshape(-1, POSITIONS)


def _index(batches: Iterator[pa.RecordBatch], errors: int) -> Iterator[pa.RecordBatch]:
    """The keys of each signature: every chunk without each of its values."""
    chunks = np.array_split(np.arange(POSITIONS), errors // 2 + 1)
    rng = np.random.default_rng(1)
    factors = rng.integers(0, 2**64, (POSITIONS, POSITIONS), dtype=np.uint64) | np.uint64(1)
    used = np.zeros((POSITIONS, POSITIONS), dtype=np.uint64)
    for chunk in chunks:
        for left_out in chunk:
            for p in chunk[chunk != left_out]:
                used[p, left_out] = factors[p, left_out]
    salt = rng.integers(0, 2**64, POSITIONS, dtype=np.uint64)
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            piece = batch.slice(at, 4096)
            values = _signed(piece["signature"]).astype(np.uint64) + np.uint64(1)
            keys = np.tile(salt, (len(values), 1))
            for chunk in chunks:
                for p in chunk:
                    # Mixing between values makes the sum depend on each of them.
                    term = values[:, p, None] * used[p, chunk]
                    keys[:, chunk] += np.where(used[p, chunk] > 0, term ^ (term >> np.uint64(31)), np.uint64(0))
            yield pa.RecordBatch.from_arrays(
                [piece["node"], pa.ListArray.from_arrays(np.arange(0, keys.size + 1, POSITIONS, dtype=np.int32), pa.array(keys.view(np.int64).ravel()))],
                names=["node", "keys"],
            )


def _merge(tree: np.ndarray, x: int, y: int) -> None:
    """Joins the trees of rows ``x`` and ``y``; a tree is named by its smallest node."""
    low, high = sorted((tree[x], tree[y]))
    tree[tree == high] = low


def _trees(rows: pa.Table, tree: np.ndarray) -> pa.Table:
    """The tree that each root of ``rows`` is now part of: those that changed, and all of groups cut into blocks."""
    wanted = (tree != rows["root"].to_numpy()) | (rows["n_blocks"].to_numpy() > 1)
    return pa.table({"a": rows["root"], "b": pa.array(tree)} | {c: rows[c] for c in ("group", "n_blocks", "lead")}).filter(pa.array(wanted))


_TREE_TYPE = "a long, b long, group long, n_blocks int, lead long"


def _close(batches: Iterator[pa.RecordBatch], errors: int) -> Iterator[pa.RecordBatch]:
    """Joins signatures of one group that differ in few values. Rows come sorted by ``group, i, j, node``."""
    rest: pa.Table | None = None
    borders = ("group", "i", "j")

    def joined(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        change = np.any([np.diff(rows[c].to_numpy()) != 0 for c in borders], axis=0)
        begins = np.append(0, np.nonzero(change)[0] + 1)
        sizes = np.diff(np.append(begins, len(rows)))
        start, end = np.repeat(begins, sizes), np.repeat(begins + sizes, sizes)
        signed, side = _signed(rows["signature"].combine_chunks()), rows["side"].to_numpy()
        tree = rows["root"].to_numpy().copy()

        def near(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            parts = zip(*(np.array_split(rows, len(x) // 65536 + 1) for rows in (x, y)), strict=True)
            return np.concatenate([(signed[p] != signed[q]).sum(axis=1) <= errors for p, q in parts])

        # Most rows of a group are near its first one. What shares a tree is not compared again.
        place = np.arange(len(tree))
        with_first = place[(place > start) & (side == 0)]
        with_first = with_first[near(with_first, start[with_first])]
        tree[with_first] = tree[start[with_first]]
        lag, left = 1, place[end - place > 1]
        while len(left):
            x = left[(tree[left] != tree[left + lag]) & ((side[left] != side[left + lag]) | (side[left] + side[left + lag] == 0))]
            for row in x[near(x, x + lag)]:
                if tree[row] != tree[row + lag]:
                    _merge(tree[start[row] : end[row]], row - start[row], row + lag - start[row])
            lag += 1
            left = left[end[left] - left > lag]
        yield from _trees(rows, tree).to_batches()

    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = pa.concat_tables([rest, table]) if rest is not None else table
        if rest.num_rows:
            last = np.all([rest[c].to_numpy() == rest[c][-1].as_py() for c in borders], axis=0)
            whole = int(np.nonzero(~last)[0][-1]) + 1 if not last.all() else 0
            if whole:
                yield from joined(rest.slice(0, whole))
                rest = rest.slice(whole)
    if rest is not None and rest.num_rows:
        yield from joined(rest)


def _compare(width: int, similarity: int):
    most = most_errors(similarity)

    def links(family: pa.Table) -> pa.Table:
        """Joins the sets of one block of a family, or of two, whose similarity is high enough."""
        keys = np.stack([family["node"].to_numpy(), family["side"].to_numpy()])
        family = family.take(np.unique(keys, axis=1, return_index=True)[1])
        texts = family["text"].combine_chunks()
        sets = [s for run in _portions(texts) for s in shingle_sets(texts[run], width)]
        signed, sizes = signatures(sets), np.array([len(s) for s in sets])
        side, tree = family["side"].to_numpy(), family["root"].to_numpy().copy()
        for x in range(len(sets) - 1):
            others = np.arange(x + 1, len(sets))
            others = others[(tree[others] != tree[x]) & ((side[others] != side[x]) | (side[others] + side[x] == 0))]
            errors = (signed[others] != signed[x]).sum(axis=1)
            # The nearest first: most of the others are then joined already.
            for y in others[np.argsort(errors, kind="stable")][: (errors <= most).sum()]:
                if tree[x] != tree[y] and 100 * min(sizes[x], sizes[y]) >= similarity * max(sizes[x], sizes[y]):
                    small, large = (x, y) if sizes[x] < sizes[y] else (y, x)
                    at = np.searchsorted(sets[large], sets[small])
                    shared = (sets[large][np.minimum(at, sizes[large] - 1)] == sets[small]).sum()
                    if 100 * shared >= similarity * (sizes[x] + sizes[y] - shared):
                        _merge(tree, x, y)
        return _trees(family, tree)

    return links


def _connect(members: DataFrame, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Edges ``a, b`` that connect all nodes of a group which ``compare`` links.

    ``members`` has ``group, node``, the group's number of blocks ``n_blocks`` and its smallest node ``lead``.
    A group is cut into blocks that each also hold the lead. What its block connects with the
    lead is connected for good, so only the other nodes are then compared with the whole group, block
    by block. Groups of near copies thus cost in proportion to their size.
    """

    def own(n_blocks: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(n_blocks)).cast("int")

    def each(n_blocks: str) -> Column:
        return F.sequence(F.lit(0), F.col(n_blocks) - 1)

    def rows(of: DataFrame, n_blocks: Column, root: str, side: int, i: Column, j: Column) -> DataFrame:
        dealt = of.select(
            "group", n_blocks.alias("n_blocks"), "lead", "node", F.col(root).alias("root"), F.lit(side).alias("side"), i.alias("i"), j.alias("j")
        )
        return dealt.withColumn("i", F.explode("i")).withColumn("j", F.explode("j"))

    blocks = F.when(F.col("node") == F.col("lead"), each("n_blocks")).otherwise(F.array(own("n_blocks")))
    found = materialize(
        compare(rows(members, F.col("n_blocks"), "node", 0, blocks, F.array(F.lit(0)))), new_work_path(members.sparkSession, "trees")
    )
    edges = found.where("a <> b").select("a", "b")
    cut = found.where("n_blocks > 1").distinct().withColumnRenamed("a", "node")
    if cut.where("b <> lead").isEmpty():
        return edges
    apart = cut.groupBy("group").agg(F.count_if(F.col("b") != F.col("lead")).alias("n_apart"), F.count(F.lit(1)).alias("n")).where("n_apart > 0")
    whole = spread_join(cut, apart, ["group"]).withColumn("apart_blocks", F.ceil(F.col("n_blocks") * F.col("n_apart") / F.col("n")).cast("int"))
    one = F.lit(1)
    again = rows(whole.where("b <> lead"), one, "b", 1, F.array(own("apart_blocks")), each("n_blocks"))
    return edges.unionByName(
        compare(again.unionByName(rows(whole, one, "b", 2, each("apart_blocks"), F.array(own("n_blocks"))))).select("a", "b")
    )


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY, width: int = WIDTH) -> DataFrame:
    """One row per document: ``doc_id, text_key, n_shingles, group, component_id, kept``.

    ``component_id`` is the smallest id that links lead to. ``text_key`` is a hash of the text;
    ``group`` numbers the groups and is null for texts without words.
    """
    spark = docs.sparkSession
    keyed = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    id_type = keyed.schema["doc_id"].dataType.simpleString()
    described = materialize(
        keyed.mapInArrow(
            lambda batches: _describe(batches, width),
            f"doc_id {id_type}, text_key long, n_shingles long, shingle_set binary, signature binary",
        ),
        new_work_path(spark, "shingle-sets"),
    )
    sets = materialize(
        described.where("n_shingles > 0")
        .groupBy("shingle_set")
        .agg(
            F.min("doc_id").alias("least"),
            F.min("signature").alias("signature"),
            F.min("n_shingles").alias("n_shingles"),
            # One text stands for all that have this set.
            F.min(F.struct("text_key", "doc_id")).alias("example"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        new_work_path(spark, "distinct-sets"),
    )

    errors = most_errors(similarity)
    keys = sets.select("node", "signature").mapInArrow(lambda batches: _index(batches, errors), "node long, keys array<long>").select(
        "node", F.explode("keys").alias("group")
    )
    shared = keys.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("lead")).where("n > 1")

    def close(rows: DataFrame) -> DataFrame:
        return (
            rows.join(sets.select("node", "signature"), "node")
            .repartition("group", "i", "j")
            .sortWithinPartitions("group", "i", "j", "node")
            .mapInArrow(lambda batches: _close(batches, errors), _TREE_TYPE)
        )

    families = components(_connect(keys.join(shared, "group").withColumn("n_blocks", F.ceil(F.col("n") / KEY_BLOCK).cast("int")), close))

    members = families.withColumnRenamed("component", "group").join(sets.select("node", "n_shingles"), "node")
    sizes = members.groupBy("group").agg(
        F.ceil(F.sum(F.col("n_shingles") + _SET_COST) / FAMILY_BLOCK).cast("int").alias("n_blocks"), F.min("node").alias("lead")
    )

    # The texts to compare are looked up once among all documents, which sends every text over the network.
    texts_path = new_work_path(spark, "family-texts")
    examples = members.select("node").join(sets.select("node", F.col("example.text_key").alias("of_text"), F.col("example.doc_id").alias("of_id")), "node")
    texts = materialize(
        keyed.join(examples, F.col("of_id").eqNullSafe(F.col("doc_id")) & (F.col("of_text") == F.col("text_key"))).select("node", "text"), texts_path
    )

    def alike(rows: DataFrame) -> DataFrame:
        return (
            rows.join(texts, "node")
            .select("group", "n_blocks", "lead", "node", "root", "side", "i", "j", "text")
            .groupBy("group", "i", "j")
            .applyInArrow(_compare(width, similarity), _TREE_TYPE)
        )

    groups = components(_connect(spread_join(members, sizes, ["group"]), alike))
    remove_work_path(spark, texts_path)

    named = sets.select("node", "shingle_set", "least").join(groups, "node", "left").withColumn(
        "group", F.coalesce("component", "node")
    )
    least = named.groupBy("group").agg(F.min("least").alias("smallest"))
    of_set = spread_join(named, least, ["group"]).select("shingle_set", "group", "smallest")
    component = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id"))
    return spread_join(described.drop("signature"), of_set, ["shingle_set"], "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        "group",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, similarity: int = SIMILARITY, width: int = WIDTH) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id.

    Texts without words all stay.
    """
    found = near_duplicates(docs, similarity, width)
    kept = found.where("kept")
    chosen = (
        kept.where("group IS NOT NULL")
        .groupBy("group")
        .agg(F.min("text_key").alias("key"), F.first("component_id").alias("id"))
        .select("id", "key")
    )
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"))
    # Rows that repeat an id and a text are few; only those are sorted out.
    repeated = (
        kept.where("group IS NOT NULL").groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).count().where("count > 1")
    )
    same = (F.col("id").eqNullSafe(F.col("doc.doc_id"))) & (F.col("chosen.key") == F.col("docs.key"))
    picks = chosen.join(
        repeated.select(F.col("id").alias("r_id"), F.col("key").alias("r_key")),
        F.col("id").eqNullSafe(F.col("r_id")) & (F.col("key") == F.col("r_key")),
        "left",
    ).select("id", "key", F.col("r_key").isNotNull().alias("repeated"))
    matched = keyed.alias("docs").join(picks.alias("chosen"), same).select("doc", "id", F.col("docs.key").alias("key"), "repeated")
    once = matched.where("repeated").groupBy("id", "key").agg(F.first("doc").alias("doc"))
    wordless = keyed.where(~F.regexp_like(F.coalesce("doc.text", F.lit("")), F.lit(r"[^ \t-\r]")))
    rows = matched.where("NOT repeated").select("doc").unionByName(once.select("doc")).unionByName(wordless.select("doc"))
    return rows.select(*(F.col(f"doc.`{c}`").alias(c) for c in docs.columns))


def near_duplicate_digest(docs: DataFrame) -> DataFrame:
    """The sizes of the documents' shingle sets, their groups and which documents stay."""
    return near_duplicates(docs).select("doc_id", "n_shingles", "component_id", "kept")
