"""Token counts of documents without their token ids.

A byte-level tokenizer first splits a text into pre-tokens (words with the space before them, numbers, runs
of symbols) and then each of them into tokens. A corpus repeats many pre-tokens, so:

1. Documents are split in chunks of some megabytes. A chunk lists its distinct pre-tokens once, by hash slots, and
   for each document how often it holds which of them.
2. The chunks' lists meet by slot, where every distinct pre-token is tokenized once.
3. These counts are joined to the chunks, and each document adds up its own.

Only the lists and the packed frequencies are shuffled, never one row for each word. A pre-token occurs once in a chunk's
list, so the most frequent ones make no task large.

A null text counts as empty and has no tokens. Every row gives one row. Texts are split whole.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.packing import SPLIT, load_encoder
from tessera.llm.ranks import default_buckets
from tessera.session import new_work_path

LIMIT = 512
# Bytes of text in a chunk; a longer text is a chunk of its own.
_CHUNK_BYTES = 1 << 24
# Other characters include some that only newer versions of Unicode know as letters or numbers.
_LONG_KNOWN = re.compile(r"[\0-\u052F\u1E00-\u206F\u20A0-\u20BF\u3000-\u9FFF\uAC00-\uD7A3\U0001F300-\U0001FAFF]*")


def load_splitter(tokenizer_file: str) -> Callable[[str], list[str]]:
    """A function that gives a text's pre-tokens for a byte-level vocabulary in the JSON format of ``tokenizers``.

    Added tokens, such as ``<|endoftext|>``, are pre-tokens of their own. Where an added token also takes in its
    surroundings, a text that holds it is left in one piece.
    """
    import regex
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as f:
        file = json.load(f)
    kind = file["pre_tokenizer"] or {}
    if kind.get("type") != "ByteLevel" or kind.get("add_prefix_space") or not kind.get("use_regex", True) or file["normalizer"]:
        raise ValueError(f"{tokenizer_file} does not split texts as plain byte-level vocabularies do")
    added = sorted(file.get("added_tokens") or [], key=lambda t: -len(t["content"]))
    particular = [t["content"] for t in added if t["single_word"] or t["lstrip"] or t["rstrip"]]
    contents = [t["content"] for t in added]
    between = re.compile("(" + "|".join(map(re.escape, contents)) + ")") if added else None
    fast, own = regex.compile(SPLIT).findall, Tokenizer.from_file(tokenizer_file).pre_tokenizer

    def plain(text: str) -> list[str]:
        if _LONG_KNOWN.fullmatch(text):
            return fast(text)
        return [text[a:b] for _, (a, b) in own.pre_tokenize_str(text)]

    def split(text: str) -> list[str]:
        if not any(t in text for t in contents):
            return plain(text)
        if any(t in text for t in particular):
            return [text]
        return [p for i, part in enumerate(between.split(text)) for p in ([part] if i % 2 else plain(part))]

    return split


def _packed(values: np.ndarray) -> bytes:
    """Numbers below 2**32 as four runs of bytes, the lowest ones first. Small numbers then compress well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def _chunks(docs: DataFrame, tokenizer_file: str, slots: int) -> DataFrame:
    """One row for each chunk of documents.

    ``slots`` holds the distinct pre-tokens by slot, which gives them their places. ``docs`` has each document's number of
    different ones; ``places`` (as steps from one to the next) and ``times`` say which and how often, for one document after the other.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = load_splitter(tokenizer_file)
        number = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
            part = (np.cumsum(sizes) - 1).clip(0) // _CHUNK_BYTES
            for rows in np.split(np.arange(len(part)), np.nonzero(np.diff(part))[0] + 1):
                if len(rows):
                    yield chunk(next(number), batch.slice(rows[0], len(rows)), sizes[rows], split)

    def chunk(number: int, batch: pa.RecordBatch, sizes: np.ndarray, split: Callable[[str], list[str]]) -> pa.RecordBatch:
        seen: dict[str, int] = defaultdict(count().__next__)
        found, times = [], []
        for text in batch["text"]:
            frequencies = Counter(split(text.as_py() or ""))
            found.append(np.fromiter(map(seen.__getitem__, frequencies), np.int64, len(frequencies)))
            times.append(np.fromiter(frequencies.values(), np.int64, len(frequencies)))
        slot = np.fromiter((zlib.crc32(p.encode()) % slots for p in seen), np.int64, len(seen))
        order = np.argsort(slot, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        for i, pieces in enumerate(found):
            at = place[pieces]
            by_place = np.argsort(at)
            found[i], times[i] = np.diff(at[by_place], prepend=0), times[i][by_place]
        used, starts = np.unique(slot[order], return_index=True)
        pieces = pa.array(list(seen), pa.string()).take(pa.array(order))
        lists = pa.StructArray.from_arrays(
            [pa.array(used, pa.int32()), pa.ListArray.from_arrays(pa.array([*starts, len(order)], pa.int32()), pieces)], names=["slot", "pieces"]
        )
        counted = pa.StructArray.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array([len(f) for f in found], pa.int32())], names=["doc_id", "n_bytes", "n_pieces"]
        )
        return pa.RecordBatch.from_arrays(
            [
                pa.array([number]),
                pa.ListArray.from_arrays(pa.array([0, len(lists)], pa.int32()), lists),
                pa.ListArray.from_arrays(pa.array([0, len(counted)], pa.int32()), counted),
                pa.array([_packed(np.concatenate(found))], pa.binary()),
                pa.array([_packed(np.concatenate(times))], pa.binary()),
            ],
            names=["chunk", "slots", "docs", "places", "times"],
        )

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        listed,
        "chunk long, slots array<struct<slot:int,pieces:array<string>>>, "
        f"docs array<struct<doc_id:{id_type},n_bytes:long,n_pieces:int>>, places binary, times binary",
    )


def _tokenized(lists: DataFrame, tokenizer_file: str) -> DataFrame:
    """``chunk, slot, tokens``: the packed numbers of tokens of each list's pre-tokens."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer_file)
        current, known = None, {}
        for batch in batches:
            tokens = []
            for slot, pieces in zip(batch["slot"].to_pylist(), batch["pieces"], strict=True):
                if slot != current:
                    current, known = slot, {}
                n = []
                for piece in pieces.as_py():
                    if piece not in known:
                        known[piece] = len(encode(piece))
                    n.append(known[piece])
                tokens.append(_packed(np.array(n)))
            yield pa.RecordBatch.from_arrays([batch["chunk"], batch["slot"], pa.array(tokens, pa.binary())], names=["chunk", "slot", "tokens"])

    met = lists.repartition("slot").sortWithinPartitions("slot")
    return met.mapInArrow(counted, "chunk long, slot int, tokens binary")


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens``.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` and must be
    readable on every executor.
    """
    spark = docs.sparkSession
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_work_path(spark, "pre-tokens")
    _chunks(docs, tokenizer_file, default_buckets(docs)).write.option("compression", "zstd").parquet(path)
    chunks = spark.read.parquet(path)
    tokens = _tokenized(chunks.select("chunk", F.inline("slots")), tokenizer_file)
    by_chunk = tokens.groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("slot", "tokens"))).alias("tokens"))
    out = docs.select("doc_id").schema.add("n_bytes", "long").add("n_tokens", "long")

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, places, times, tokens in zip(*(batch[c] for c in ("docs", "places", "times", "tokens")), strict=True):
                n = np.concatenate([np.zeros(0, np.int64), *(_unpacked(t["tokens"]) for t in tokens.as_py() or [])])
                rows = docs.values
                sizes = rows.field("n_pieces").to_numpy()
                ends = np.cumsum(sizes)
                steps = _unpacked(places.as_py())
                at = np.cumsum(steps)
                # Steps start anew from place 0 with each document.
                some = sizes > 0
                first = (ends - sizes)[some]
                at -= np.repeat(at[first] - steps[first], sizes[some])
                total = np.append(0, np.cumsum(n[at] * _unpacked(times.as_py())))
                yield pa.RecordBatch.from_arrays(
                    [rows.field("doc_id"), rows.field("n_bytes"), pa.array(total[ends] - total[ends - sizes])], names=out.names
                )

    # A chunk of empty texts has no pre-tokens.
    return chunks.drop("slots").join(by_chunk, "chunk", "left").select("docs", "places", "times", "tokens").mapInArrow(summed, out)


def token_limit_digest(docs: DataFrame, limit: int = LIMIT) -> DataFrame:
    """The documents' sizes, and which of them have more than ``limit`` tokens."""
    return count_tokens(docs).withColumn("over_limit", F.col("n_tokens") > limit)
