"""Near-duplicate vectors by cosine, exact over all pairs.

Vectors are dealt into blocks, and one task multiplies two blocks: a tile. Tiles receive int8 copies of the unit
vectors only. Each vector's rounding error is known exactly, so every product comes with a bound on how far the
true cosine can lie from it, and most pairs are decided by that bound. The vectors of the others are fetched in full
for a second pass, which computes just those pairs in double precision.

A tile returns one row per linked vector, its number of links and the smallest node it is
connected to there, never the pairs themselves. Equal vectors are multiplied once. The number of tiles
grows with the square of the number of distinct vectors.

Vectors that are null or zero, or hold a null or non-finite component, link with nothing, and so do
vectors of different lengths. Every row gives one row, repeated rows included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.operators.joins import spread_join
from tessera.session import materialize, new_work_path

THRESHOLD = 0.9
BLOCK = 8192
# Rows of a tile multiplied at once; bounds the memory of a product.
_STRIP = 512


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 values of unit vectors, their scales, and the length of each rounding error."""
    scale = np.abs(unit).max(axis=1) / 127
    values = np.rint(unit / scale[:, None])
    # A little is added for the rounding of these very computations.
    error = np.linalg.norm(unit - values * scale[:, None], axis=1) + 1e-9
    return values.astype(np.int8), scale, error


def _unit(lists: pa.Array, length: int) -> np.ndarray:
    vectors = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"])
        for length in lengths.unique().to_pylist():
            rows = batch.filter(pc.equal(lengths, length))
            values, scale, error = quantised(_unit(rows["embedding"], length))
            yield pa.RecordBatch.from_arrays(
                [
                    rows["node"],
                    rows["copies"],
                    pa.array(np.full(len(values), length, dtype=np.int32)),
                    pa.array([v.tobytes() for v in values], pa.binary()),
                    pa.array(scale),
                    pa.array(error),
                ],
                names=["node", "copies", "length", "int8s", "scale", "error"],
            )


def tile_pairs(left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...], same: bool, threshold: float):
    """Rows of the left and columns of the right block, which pairs of them surely link, and which may.

    A block is given by its int8 values, scales and errors. Rows and columns without a possible link are left out. If
    both blocks are the same, every pair comes once.
    """
    (qa, sa, ea), (qb, sb, eb) = left, right
    # Sums of whole numbers that a float holds exactly do not depend on their order.
    exact = np.float32 if qa.shape[1] * 127**2 < 2**24 else np.float64
    rows, columns = qa.astype(exact), qb.astype(exact).T
    rough = [s.astype(np.float32) for s in (sa, sb)]
    widest = ea.max() * (1 + eb.max()) + eb.max() + 1e-5
    for at in range(0, len(rows), _STRIP):
        first = at if same else 0
        product = rows[at : at + _STRIP] @ columns[:, first:]
        possible = product * rough[0][at : at + _STRIP, None] * rough[1][first:] >= threshold - widest
        if same:
            possible[:, : len(product)] &= ~np.tri(len(product), dtype=bool)
        i = np.nonzero(possible.any(axis=1))[0]
        if not len(i):
            continue
        j = np.nonzero(possible[i].any(axis=0))[0]
        possible, product = possible[np.ix_(i, j)], product[np.ix_(i, j)]
        i, j = i + at, j + first
        near = product.astype(np.float64) * sa[i, None] * sb[j]
        # |x.y - x'.y'| <= |x - x'| |y'| + |x| |y - y'|
        bound = ea[i, None] * (1 + eb[j]) + eb[j]
        sure = possible & (near - bound >= threshold)
        yield i, j, sure, possible & ~sure & (near + bound >= threshold)


def _tile(threshold: float, full: bool):
    """Links the pairs of a tile that int8 values decide or, with ``full`` vectors at hand, the others."""

    def links(tile: pa.Table) -> pa.Table:
        side, length = tile["side"].to_numpy(), tile["length"][0].as_py()
        node, copies = tile["node"].to_numpy(), tile["copies"].to_numpy()
        values = np.frombuffer(b"".join(tile["int8s"].to_pylist()), dtype=np.int8).reshape(-1, length)
        unit = _unit(tile["embedding"].combine_chunks(), length) if full else None
        same = not side.any()
        a = np.nonzero(side == 0)[0]
        b = a if same else np.nonzero(side == 1)[0]
        found, root, unsure = np.zeros(len(tile), dtype=np.int64), node.copy(), np.zeros(len(tile), dtype=bool)
        if len(a) and len(b):
            known = (values, tile["scale"].to_numpy(), tile["error"].to_numpy())
            for i, j, linked, rest in tile_pairs([k[a] for k in known], [k[b] for k in known], same, threshold):
                x, y = a[i], b[j]
                if full:
                    linked = np.zeros_like(rest)
                    p, q = np.nonzero(rest)
                    for part in np.array_split(np.arange(len(p)), len(p) // 65536 + 1):
                        cosine = np.einsum("ij,ij->i", unit[x[p[part]]], unit[y[q[part]]])
                        linked[p[part], q[part]] = cosine >= threshold
                else:
                    unsure[x[rest.any(axis=1)]] = unsure[y[rest.any(axis=0)]] = True
                found[x] += linked @ copies[y]
                found[y] += copies[x] @ linked
                # Only rows that still meet another root have something to join.
                for r in np.nonzero((linked & (root[x][:, None] != root[y])).any(axis=1))[0]:
                    met = np.unique(np.append(root[y][linked[r]], root[x[r]]))
                    if len(met) > 1:
                        root[np.isin(root, met)] = met[0]
        some = pa.array((found > 0) | unsure)
        place = {c: tile[c] for c in ("i", "j", "side")}
        return pa.table({"node": node, "links": found, "root": root, "unsure": unsure} | place).filter(some)

    return links


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD, block: int = BLOCK) -> DataFrame:
    """One row per vector with its number of links and the smallest id it is connected to.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of floats or doubles.
    """
    spark = vectors.sparkSession
    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    rows = vectors.select("vec_id", F.when((norm > 0) & (norm < float("inf")), F.col("embedding")).alias("embedding"))
    usable = rows.where(F.col("embedding").isNotNull())
    distinct = materialize(
        usable.groupBy("embedding")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least"))
        .withColumn("node", F.monotonically_increasing_id()),
        new_work_path(spark, "vectors"),
    )
    described = materialize(
        distinct.select("node", "copies", "embedding").mapInArrow(
            _describe, "node long, copies long, length int, int8s binary, scale double, error double"
        ),
        new_work_path(spark, "int8-vectors"),
    )
    blocks = -(-distinct.count() // block) or 1
    own, other = F.col("own"), F.col("other")
    dealt = (
        described.withColumn("own", F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .select("*", F.least(own, other).alias("i"), F.greatest(own, other).alias("j"), (own > other).cast("int").alias("side"))
        .drop("own", "other")
    )

    def multiplied(rows: DataFrame, full: bool) -> DataFrame:
        tiles = rows.groupBy("length", "i", "j")
        return materialize(
            tiles.applyInArrow(_tile(threshold, full), "node long, links long, root long, unsure boolean, i int, j int, side int"),
            new_work_path(spark, "vector-links"),
        )

    decided = multiplied(dealt, False)
    rest = decided.where("unsure").select("node", "i", "j", "side").join(described, "node").join(distinct.select("node", "embedding"), "node")
    found = decided.unionByName(multiplied(rest, True)).where("links > 0")
    names = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = names.join(distinct.select("node", "least"), "node")
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    linked = (
        found.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(spread_join(named, least, ["component"]).select("node", "component_id"), "node", "left")
    )
    # Copies of a vector link with each other and share the links of their node.
    by_vector = distinct.join(linked, "node", "left").select(
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "least").alias("component_id"),
    )
    component = F.coalesce("component_id", "vec_id")
    return spread_join(rows, by_vector, ["embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
