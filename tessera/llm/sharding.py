"""Dealing documents into shards of equal row counts that keep equal texts together.

Balanced label propagation: documents with equal texts are linked, and rounds of
Spark joins move them towards the shard that already holds most of their group, as far
as quotas allow. Groups that are still cut then, as when all shards are full from the start, are
laid end to end over the places they hold. Two shards may always exchange equal numbers; beyond that a shard
accepts as many as it has room for. Shard sizes therefore never leave the balance,
at most one row apart, while ever fewer links are cut. Documents without an equal
are dealt last and fill the shards up.

Equal texts are interchangeable, so the rounds work on counts, one row per group and
shard, however many copies a text has. A group larger than a shard fills whole
shards and leaves one partly filled.

Null texts count as empty and belong together. Every row gets a place, repeated rows
included. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.ranks import default_buckets, running_sums
from tessera.session import materialize, new_work_path

SHARDS = 24
# Rounds end earlier when nothing moves.
MAX_ROUNDS = 12
_ROW_HEADER = 8


def _targets(rows: int, shards: int) -> list[int]:
    """How many rows each shard holds in the end."""
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def _first_deal(groups: DataFrame, shards: int) -> DataFrame:
    """Deals the rows of all groups evenly: ``grp, shard, n``."""
    placed = running_sums(
        groups,
        [],
        F.pmod(F.xxhash64("grp"), F.lit(default_buckets(groups))),
        [F.col("grp")],
        F.col("m"),
        "at",
    )
    # Row i of a group goes to shard (at + i) modulo the number of shards.
    shard = F.explode(F.sequence(F.lit(0), F.least(F.col("m"), F.lit(shards)).cast("int") - 1))
    return placed.withColumn("i", shard).select(
        "grp",
        F.pmod(F.col("at") + F.col("i"), F.lit(shards)).cast("int").alias("shard"),
        F.floor((F.col("m") - 1 - F.col("i")) / shards + 1).cast("bigint").alias("n"),
    )


def _quotas(demand: dict[tuple[int, int], int], room: list[int]) -> dict[tuple[int, int], int]:
    """Rows that may move from one shard to another, by (from, to)."""
    allowed = {}
    for to in range(len(room)):
        wanted = {s: n for (s, t), n in demand.items() if t == to}
        left = room[to]
        for source, n in sorted(wanted.items(), key=lambda x: -x[1]):
            exchanged = min(n, demand.get((to, source), 0))
            extra = min(left, n - exchanged)
            left -= extra
            allowed[source, to] = exchanged + extra
    return allowed


def _lay_end_to_end(tally: DataFrame, targets: list[int]) -> DataFrame:
    """Places the groups that are cut but fit in one shard anew, so that each border cuts one at most."""
    spark = tally.sparkSession
    group = Window.partitionBy("grp")
    marked = tally.select(
        "*", F.sum("n").over(group).alias("m"), F.count(F.lit(1)).over(group).alias("parts")
    ).withColumn("again", (F.col("parts") > 1) & (F.col("m") <= max(targets)))
    marked = materialize(marked, new_work_path(spark, "shard-cuts"))
    cut = marked.where("again").select("grp", "m").distinct()
    if cut.isEmpty():
        return tally
    stay = marked.where("NOT again").select("grp", "shard", "n")
    loads = dict(stay.groupBy("shard").agg(F.sum("n")).collect())
    room = {s: n - loads.get(s, 0) for s, n in enumerate(targets)}
    bucket = F.pmod(F.xxhash64("grp"), F.lit(default_buckets(cut)))
    placed = running_sums(cut, [], bucket, [F.col("grp")], F.col("m"), "at")
    parts, start = [], 0
    # The emptiest shards first, which leaves the fewest borders.
    for s in sorted(room, key=lambda s: (-room[s], s)):
        end = start + room[s]
        held = F.least(F.col("at") + F.col("m"), F.lit(end)) - F.greatest(F.col("at"), F.lit(start))
        parts.append(F.struct(F.lit(s).alias("shard"), held.cast("bigint").alias("n")))
        start = end
    laid = placed.select("grp", F.inline(F.array(*parts))).where("n > 0")
    return materialize(stay.unionByName(laid), new_work_path(spark, "shard-tally"))


def propagate(tally: DataFrame, targets: list[int], max_rounds: int = MAX_ROUNDS) -> tuple[DataFrame, list[int]]:
    """Moves the rows of each group together; returns the new tally and the shards' loads.

    ``tally`` has ``grp, shard, n``. What reaches the driver is one number per pair of
    shards.
    """
    spark, shards = tally.sparkSession, len(targets)
    tally = materialize(tally, new_work_path(spark, "shard-tally"))
    for _ in range(max_rounds):
        loads = dict(tally.groupBy("shard").agg(F.sum("n")).collect())
        room = [targets[s] - loads.get(s, 0) for s in range(shards)]
        is_open = F.col("shard").isin([s for s in range(shards) if room[s] > 0])
        weight = F.struct("n", F.xxhash64("grp", "shard").alias("tie"), "shard")
        group = Window.partitionBy("grp")
        choices = tally.select(
            "grp",
            "shard",
            "n",
            weight.alias("own"),
            F.max(weight).over(group).alias("top"),
            F.max(F.when(is_open, weight)).over(group).alias("top_open"),
        )
        # The heaviest share of a group stays. Others join the heaviest that has
        # room, or else ask to change places with rows of the heaviest.
        goal = (
            F.when(F.col("own") == F.col("top"), F.col("shard"))
            .when(F.col("top_open") > F.col("own"), F.col("top_open.shard"))
            .otherwise(F.col("top.shard"))
        )
        wishes = choices.select("grp", "shard", "n", goal.alias("goal"))
        moving = wishes.where("goal <> shard").groupBy("shard", "goal").agg(F.sum("n")).collect()
        quotas = {k: n for k, n in _quotas({(s, t): n for s, t, n in moving}, room).items() if n > 0}
        if not quotas:
            break
        quota = F.create_map(*(F.lit(x) for (s, t), n in quotas.items() for x in (s * shards + t, n)))
        # Smaller shares first: they finish more groups.
        buckets = default_buckets(tally)
        band = F.least(F.col("n"), F.lit(15)) * buckets + F.pmod(F.xxhash64("grp"), F.lit(buckets))
        queue = running_sums(wishes.where("goal <> shard"), ["shard", "goal"], band, [F.col("n"), F.col("grp")], F.col("n"), "before")
        left = F.coalesce(quota[F.col("shard") * shards + F.col("goal")], F.lit(0)) - F.col("before")
        moved = F.greatest(F.lit(0), F.least(F.col("n"), left))
        parts = F.array(
            F.struct("shard", (F.col("n") - F.col("moved")).alias("n")),
            F.struct(F.col("goal").alias("shard"), F.col("moved").alias("n")),
        )
        tally = materialize(
            queue.withColumn("moved", moved.cast("bigint"))
            .select("grp", F.inline(parts))
            .where("n > 0")
            .unionByName(wishes.where("goal = shard").select("grp", "shard", "n"))
            .groupBy("grp", "shard")
            .agg(F.sum("n").alias("n")),
            new_work_path(spark, "shard-tally"),
        )
    tally = _lay_end_to_end(tally, targets)
    loads = dict(tally.groupBy("shard").agg(F.sum("n")).collect())
    return tally, [loads.get(s, 0) for s in range(shards)]


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document with its shard and its slot there, counted from 0."""
    spark = docs.sparkSession
    body = F.coalesce("text", F.lit(""))
    rows = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(body) + _ROW_HEADER).cast("bigint").alias("size"),
            F.crc32(body).alias("text_crc32"),
            F.concat_ws("-", F.xxhash64(body), F.crc32(body), F.octet_length(body)).alias("grp"),
            # Stored, so that it stays the same however often a task is repeated.
            F.monotonically_increasing_id().alias("row"),
        ),
        new_work_path(spark, "shard-rows"),
    )
    groups = rows.groupBy("grp").agg(F.count(F.lit(1)).alias("m")).where("m > 1")
    targets = _targets(rows.count(), shards)
    tally, loads = propagate(_first_deal(groups, shards), targets)

    one, bucket = F.lit(1).cast("bigint"), F.pmod(F.xxhash64("row"), F.lit(default_buckets(rows)))
    # At most one part for each shard.
    parts = tally.groupBy("grp").agg(F.sort_array(F.collect_list(F.struct("shard", "n"))).alias("parts"))
    ranked = materialize(
        running_sums(rows, ["grp"], bucket, [F.col("row")], one, "rank", parts), new_work_path(spark, "shard-ranks")
    )
    of_group = F.aggregate(
        "parts",
        F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(None).cast("int").alias("shard")),
        lambda acc, part: F.struct(
            (acc["end"] + part["n"]).alias("end"),
            F.coalesce(acc["shard"], F.when(F.col("rank") < acc["end"] + part["n"], part["shard"])).alias("shard"),
        ),
    )
    linked = ranked.where(F.col("parts").isNotNull()).withColumn("shard", of_group["shard"])
    single = running_sums(ranked.where(F.col("parts").isNull()), [], bucket, [F.col("row")], one, "place")
    shard, end = F.lit(None).cast("int"), sum(targets) - sum(loads)
    for s in reversed(range(shards)):
        # Single documents up to position ``end`` fill shard ``s`` or an earlier one.
        shard = F.when(F.col("place") < end, F.lit(s)).otherwise(shard)
        end -= targets[s] - loads[s]
    columns = ["doc_id", "size", "text_crc32", "row", "shard"]
    placed = linked.select(columns).unionByName(single.withColumn("shard", shard).select(columns))
    return running_sums(placed, ["shard"], bucket, [F.col("row")], one, "slot").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot")
    )


def shard_digest(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The shards with ``grown_shard``, which only laws that hash the key can fill."""
    return shard_documents(docs, shards).withColumn("grown_shard", F.lit(None).cast("int"))
