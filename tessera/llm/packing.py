"""Packing documents into token sequences: concatenate and cut.

The first pass turns every document into token ids, ended by ``END``, and notes each
document's offset within its partition. The partitions' totals, one row each, give the offset where
a partition starts in the whole corpus. The second pass cuts this one long row of tokens into
windows of ``WINDOW`` ids. A document that crosses a border becomes several pieces; only the last
sequence is short.

A null or empty text is the end id alone. Every row is packed, repeated rows
included. An empty table gives no pieces. Texts of any length are tokenized whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import new_work_path

WINDOW = 2048
END = 1
# How byte-level vocabularies cut texts before they look for tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# ``tiktoken`` overflows its stack on white-space runs of about a million characters.
_LONG_GAP = 100_000
_HAS_LONG_GAP = re.compile(rf"(?<!\s)\s{{{_LONG_GAP}}}")
# Documents turned into ids between two output batches.
_BATCH = 256


def _byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def load_encoder(tokenizer_file: str) -> Callable[[str], list[int]]:
    """An encoder for a byte-level BPE vocabulary in the JSON format of ``tokenizers``.

    ``tiktoken`` gives the same ids several times faster, since ids in such a vocabulary
    follow the order of the merges. Texts with a very long white-space run, which it cannot
    split, are left to ``tokenizers``. So are texts that hold an added token whose
    surroundings matter. Other added tokens, such as ``<|endoftext|>``, get their own id.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as f:
        file = json.load(f)
    model, added = file["model"], file.get("added_tokens") or []
    alphabet = _byte_alphabet()
    ranks = {
        bytes(alphabet[c] for c in token): i for token, i in model["vocab"].items() if all(c in alphabet for c in token)
    }
    for token in added:
        ranks.pop(token["content"].encode(), None)
    particular = [t["content"] for t in added if t["single_word"] or t["lstrip"] or t["rstrip"]]
    specials = {t["content"]: t["id"] for t in added}
    fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=specials)

    @cache
    def thorough() -> Tokenizer:
        return Tokenizer.from_file(tokenizer_file)

    def encode(text: str) -> list[int]:
        if (len(text) >= _LONG_GAP and _HAS_LONG_GAP.search(text)) or any(t in text for t in particular):
            return thorough().encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode


def _tokenized(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc, part, before, n_tokens, ids``: ids as little-endian unsigned 32-bit numbers."""
    out = docs.select("doc_id").schema.add("part", "integer").add("before", "long").add("n_tokens", "long").add("ids", "binary")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = load_encoder(tokenizer_file)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH):
                piece = batch.slice(at, _BATCH)
                ids = [np.array([*encoded(t or ""), END], dtype="<u4") for t in piece.column(1).to_pylist()]
                n = np.array([len(x) for x in ids], dtype=np.int64)
                ends = before + np.cumsum(n)
                before = int(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column(0),
                        pa.array(np.full(len(ids), part, dtype=np.int32)),
                        pa.array(ends - n),
                        pa.array(n),
                        pa.array([x.tobytes() for x in ids], pa.binary()),
                    ],
                    names=out.names,
                )

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(encode, out)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, window: int = WINDOW) -> DataFrame:
    """The pieces of all sequences.

    Returns ``doc_id``, ``doc_tokens``, ``start`` (where the piece starts in its document), ``length``,
    ``sequence_id``, ``offset`` (where it lies in its sequence) and ``ids``.
    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` and must be
    readable on every executor.
    """
    spark = docs.sparkSession
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_work_path(spark, "token-ids")
    _tokenized(docs, tokenizer_file).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)

    # One row for each task of the first pass.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        tokens.groupBy("part")
        .agg(F.sum("n_tokens").alias("total"))
        .select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("part_start"))
    )
    placed = tokens.join(F.broadcast(starts), "part").withColumn("at", F.col("part_start") + F.col("before"))

    def piece(sequence: Column) -> Column:
        start = F.greatest(F.lit(0), sequence * window - F.col("at"))
        end = F.least(F.col("n_tokens"), (sequence + 1) * window - F.col("at"))
        return F.struct(
            start.alias("start"),
            (end - start).alias("length"),
            sequence.alias("sequence_id"),
            (F.col("at") + start - sequence * window).alias("offset"),
            F.substring("ids", (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")).alias("ids"),
        )

    first, last = F.floor(F.col("at") / window), F.floor((F.col("at") + F.col("n_tokens") - 1) / window)
    return placed.select(
        "doc_id", F.col("n_tokens").alias("doc_tokens"), F.inline(F.transform(F.sequence(first, last), piece))
    )


def packed_sequences(docs: DataFrame, tokenizer_file: str | None = None, window: int = WINDOW) -> DataFrame:
    """One row per sequence: ``sequence_id``, its ``ids``, and the ids of its documents in order.

    Sequences are at most ``window`` tokens, so each group is small.
    """
    pieces = pack_documents(docs, tokenizer_file, window)
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    return grouped.select(
        "sequence_id",
        F.aggregate("parts", F.lit(b""), lambda acc, p: F.concat(acc, p["ids"])).alias("ids"),
        F.aggregate("parts", F.lit(0).cast("bigint"), lambda acc, p: acc + p["length"]).alias("n_tokens"),
        F.transform("parts", lambda p: p["doc_id"]).alias("doc_ids"),
    )


def packing_digest(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """The pieces with a checksum of their ids instead of the ids."""
    return pack_documents(docs, tokenizer_file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
