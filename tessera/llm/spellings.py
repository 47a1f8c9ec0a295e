"""Spelling variants: words that differ by one letter, grouped under the most frequent form.

Two words of the vocabulary are near if one inserted, deleted or replaced character turns one into the other.

1. The vocabulary goes into Bloom filters, one for each word length, cut into blocks of 512 bits. They are sent to every task;
   a larger vocabulary takes several passes with filters of at most ``FILTER_BYTES`` together.
2. Every word's possible edits are looked up in the filter of their length. Shortening a word finds the
   neighbours that are shorter, so longer ones need no lookups of their own, and of two letters that may replace each other
   only the larger is tried. An edit's hash follows from its word's in one step, whatever the length.
3. The few edits that a filter holds are joined to the vocabulary, which removes the wrong ones.

Null texts have no words. Repeated rows count each time. An empty table gives no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize, new_work_path

LEAST_LETTERS = 5
LEAST_COUNT = 3
FILTER_BYTES = 32 << 20

LETTERS = r"[A-Za-zÀ-ÿ]+"
# The characters of a word once A-Z are lower-cased.
_ALPHABET = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words of this length and longer share one filter.
_LONGEST = 64
_WORDS_PER_BLOCK = 20
_PROBES = 8
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = np.uint64(pow(_BASE, -1, 2**64))
# Words of one length that are edited at once, in characters.
_STEP = 1 << 18


def letter_runs(text: Column) -> Column:
    """The runs of letters of a text, with A-Z in lower case; a null text has none."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), F.lit(LETTERS), F.lit(0))


def vocabulary(docs: DataFrame) -> DataFrame:
    """``word, n``: the words of all texts that are long and frequent enough."""
    words = docs.select(F.explode(letter_runs(F.col("text"))).alias("word")).where(F.length("word") >= LEAST_LETTERS)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_COUNT)


def _mix(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xA5CB9243F1C6B3F5)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(32))


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of one length at a time: their places in the list and their code points as a matrix."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        same = np.nonzero(lengths == length)[0]
        for places in np.array_split(same, len(same) * length // _STEP + 1):
            if len(places):
                letters = np.array([words[i] for i in places], dtype=f"U{length}")
                yield places, letters.view(np.uint32).reshape(len(places), length).astype(np.uint64)


def _powers(n: int) -> np.ndarray:
    powers = np.full(n, _BASE, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


class _Filters:
    """Where each length's words lie in one row of 512-bit blocks."""

    def __init__(self, words_by_length: dict[int, int], passes: int):
        blocks = np.zeros(_LONGEST + 1, dtype=np.int64)
        for length, n in words_by_length.items():
            blocks[length] = n // (_WORDS_PER_BLOCK * passes) + 1
        self.blocks, self.passes = blocks, passes
        self.first = np.cumsum(blocks) - blocks

    def place(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The pass and the block of words of one length."""
        shard = min(length, _LONGEST)
        mixed = _mix(hashes)
        block = self.first[shard] + ((mixed >> np.uint64(32)) % np.uint64(max(self.blocks[shard], 1))).astype(np.int64)
        return (mixed & np.uint64(0xFFFFFFFF)) % np.uint64(self.passes), block

    @staticmethod
    def bits(hashes: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """One of the bits that stand for a word in its block: a place among 8 numbers and a mask."""
        bit = _mix(hashes + np.uint64(probe + 1)) >> np.uint64(55)
        return (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63))

    def holds(self, table: np.ndarray, turn: int, hashes: np.ndarray, length: int) -> np.ndarray:
        """The places of the hashes that the filter of ``length`` seems to hold."""
        if not self.blocks[min(length, _LONGEST)]:
            return np.zeros(0, dtype=np.int64)
        shard, block = self.place(hashes, length)
        left = np.nonzero(shard == turn)[0]
        for probe in range(_PROBES):
            at, mask = self.bits(hashes[left], probe)
            left = left[(table[block[left] * 8 + at] & mask) != 0]
        return left


def _segments(words: DataFrame, filters: _Filters) -> DataFrame:
    """``turn, segment, bits``: the filters of every pass in pieces of 4096 blocks."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch["word"].to_pylist()):
                hashes = (_mix(letters) * _powers(letters.shape[1])).sum(axis=1, dtype=np.uint64)
                turn, block = filters.place(hashes, letters.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(turn.astype(np.int32)), pa.array((block >> 12).astype(np.int32)), pa.array(block), pa.array(hashes.view(np.int64))],
                    names=["turn", "segment", "block", "hash"],
                )

    def filled(rows: pa.Table) -> pa.Table:
        table, hashes = np.zeros(4096 * 8, dtype=np.uint64), rows["hash"].to_numpy().view(np.uint64)
        for probe in range(_PROBES):
            at, mask = filters.bits(hashes, probe)
            np.bitwise_or.at(table, (rows["block"].to_numpy() & 4095) * 8 + at, mask)
        return pa.table({"turn": rows["turn"][:1], "segment": rows["segment"][:1], "bits": pa.array([table.tobytes()], pa.binary())})

    return (
        words.select("word")
        .mapInArrow(placed, "turn int, segment int, block long, hash long")
        .groupBy("turn", "segment")
        .applyInArrow(filled, "turn int, segment int, bits binary")
    )


def _edits(words: list[str], filters: _Filters, table: np.ndarray, turn: int) -> Iterator[tuple[int, str]]:
    """The place of a word and an edit of it, for all edits that the filters seem to hold."""
    for places, letters in _by_length(words):
        m, length = letters.shape
        powers, mixed = _powers(length), _mix(letters)
        terms = mixed * powers
        whole = terms.sum(axis=1, dtype=np.uint64)[:, None]
        upto = np.cumsum(terms, axis=1, dtype=np.uint64)
        shorter = upto - terms + (whole - upto) * _BASE_INVERSE
        # Removing either of two equal neighbours gives the same word.
        first = np.ones((m, length), dtype=bool)
        first[:, 1:] = letters[:, 1:] != letters[:, :-1]
        row, at = np.nonzero(first)
        for k in filters.holds(table, turn, shorter[row, at], length - 1):
            word = words[places[row[k]]]
            yield places[row[k]], word[: at[k]] + word[at[k] + 1 :]
        for letter in _ALPHABET:
            row, at = np.nonzero(letters < letter)
            changed = whole[row, 0] + (_mix(np.array([letter], dtype=np.uint64)) - mixed[row, at]) * powers[at]
            for k in filters.holds(table, turn, changed, length):
                word = words[places[row[k]]]
                yield places[row[k]], word[: at[k]] + chr(letter) + word[at[k] + 1 :]


def near_words(words: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """``word, n, near, near_n`` for every two near words of ``words`` (distinct ``word``, and ``n``), in both directions."""
    spark = words.sparkSession
    lengths = words.groupBy(F.least(F.length("word"), F.lit(_LONGEST)).alias("length")).count()
    sizes = {r["length"]: r["count"] for r in lengths.collect()}  # at most _LONGEST rows
    passes = 64 * sum(sizes.values()) // (_WORDS_PER_BLOCK * filter_bytes) + 1
    filters = _Filters(sizes, passes)
    segments = materialize(_segments(words, filters), new_work_path(spark, "word-filters"))
    found = None
    for turn in range(passes):
        table = np.zeros((int(filters.blocks.sum()) // 4096 + 1) * 4096 * 8, dtype=np.uint64)
        for r in segments.where(F.col("turn") == turn).toLocalIterator():
            table[r["segment"] * 4096 * 8 :][: 4096 * 8] = np.frombuffer(r["bits"], dtype=np.uint64)
        shared = spark.sparkContext.broadcast(table)

        def probed(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                edits = list(_edits(batch["word"].to_pylist(), filters, shared.value, turn))
                rows = batch.take(pa.array([i for i, _ in edits], pa.int64()))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([e for _, e in edits], pa.string())], names=["word", "n", "near"])

        edits = words.select("word", "n").mapInArrow(probed, "word string, n long, near string")
        found = edits if found is None else found.unionByName(edits)
    pairs = found.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    one, other = F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(one, other)))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms of words lead in the end. ``forms`` has ``word, form``.

    Each round doubles the length of the way; counts at least double with each form, so ways are short.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = materialize(roots.join(further, "root", "left"), new_work_path(forms.sparkSession, "word-roots"))
        roots = step.select("word", F.coalesce("further", "root").alias("root"))
        if step.where("further IS NOT NULL").isEmpty():
            return roots


def group_spellings(docs: DataFrame) -> DataFrame:
    """One row per word: ``word, form, root, n, n_near, form_n``.

    ``form`` is the word's most frequent near word (of equals, the first), if it occurs at least twice as
    often. ``root`` is where forms lead in the end.
    """
    words = materialize(vocabulary(docs), new_work_path(docs.sparkSession, "vocabulary"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= 2 * F.col("n")
    formed = materialize(
        words.join(near, "word", "left").select(
            "word",
            F.when(common, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(common, -F.col("best.less")).alias("form_n"),
        ),
        new_work_path(docs.sparkSession, "word-forms"),
    )
    roots = _roots(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
