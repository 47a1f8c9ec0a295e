"""The manifest, token counts and spelling variants against plain Python, on rows made up here and on small tables."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest

from tessera.llm import merkle, spellings, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `at` string, `hash` string, tree string, piece string, word string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Made-up texts: nulls, repeats, long runs, end markers, letters of other scripts and newer versions of Unicode.
TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "it's 12 o'clock!!  We'll see\n\n  you <|endoftext|>!",
    "<|endoftext|><|endoftext|> <|endoftext",
    "ab" * 40_000,
    "x" + " " * 100_000 + "y",
    "Ünïcode Größe straße ÉCOLE école ecole écoles ՘հայ \U0002b73a ไทย 中文 \U0001f600",
    "separate separate separate seperate seperate seperate separated separated separated seperat",
    "colour colour colour colour colour colour color color color colours colours colours",
]


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    rows = [(i, t, [None, "en", "de", "fr-x"][i * i % 4], None if i % 3 else f"s{i % 5}", None if i % 7 == 0 else i, "a", "b", "c", "d", "e") for i, t in enumerate(TEXTS * 9)]
    docs = spark.createDataFrame([*rows, (None, "no id", "en", None, 1, *"abcde"), rows[3], rows[3]], SCHEMA).repartition(3)
    return [docs, spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")), docs.limit(0)]


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def climb(nodes):
    """All levels of a tree from its leaves."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def way(levels, at):
    """The siblings before and after each node from a leaf to the top."""
    for level in levels[:-1]:
        run = at // 8 * 8
        yield "".join(level[run:at]), "".join(level[at + 1 : run + 8])
        at //= 8


def test_manifest(spark, tables, monkeypatch):
    for chunk in (merkle.CHUNK, 8):
        monkeypatch.setattr(merkle, "CHUNK", chunk)
        for df in tables:
            trees = defaultdict(list)
            for r in df.selectExpr("doc_id", "source", "lang", "n_chars", "text").collect():
                leaf = digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r))
                trees[r["lang"]].append((r["doc_id"] is not None, r["doc_id"] or 0, leaf))
            names = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
            built = {x: climb([leaf for *_, leaf in sorted(trees[x])]) for x in names}
            crown = climb([built[x][-1][0] for x in names]) if names else None
            want = Counter()
            for place, x in enumerate(names):
                for at, (known, i, leaf) in enumerate(sorted(trees[x])):
                    proof = [*way(built[x], at), *way(crown, place)]
                    want[i if known else None, leaf, built[x][-1][0], crown[-1][0], digest(*(s for pair in proof for s in pair))] += 1
            found = merkle.audit(df.selectExpr("*", "CASE WHEN doc_id % 2 = 0 THEN concat(text, '.') ELSE text END AS received_text")).collect()
            # Rows that repeat an id and a leaf share their places.
            assert Counter((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in found) == want
            texts = {r["doc_id"]: r["text"] for r in df.collect()}
            assert all(r["verified"] == (r["doc_id"] is None or r["doc_id"] % 2 == 1 or texts[r["doc_id"]] is None) for r in found)
            assert all((r["folded_root"] == r["root"]) == r["verified"] for r in found)


def test_token_counts(spark, tables, monkeypatch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for size in (token_counts._CHUNK_BYTES, 1000):
        monkeypatch.setattr(token_counts, "_CHUNK_BYTES", size)
        for df in tables:
            texts = [(r["doc_id"], r["text"] or "") for r in df.select("doc_id", "text").collect()]
            tokens = [len(e.ids) for e in tokenizer.encode_batch([t for _, t in texts], add_special_tokens=False)]
            want = Counter((i, len(t.encode()), n, n > 512) for (i, t), n in zip(texts, tokens, strict=True))
            assert Counter(map(tuple, token_counts.token_limit_digest(df).collect())) == want


def splits_like_the_tokenizer(characters):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    split, own = token_counts.load_splitter(file), Tokenizer.from_file(file).pre_tokenizer
    for c in characters:
        text = f"a{c}1{c}!{c} {c}"
        assert split(text) == [text[a:b] for _, (a, b) in own.pre_tokenize_str(text)], hex(ord(c))


def test_splits_of_rare_characters():
    splits_like_the_tokenizer(map(chr, [*range(0x3100), *range(0x9F00, 0xAC10), *range(0xD700, 0xD800), *range(0x1F2F0, 0x1FB10)]))


def near(a, b):
    """Whether one inserted, deleted or replaced character turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def groups(texts):
    runs = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)))
    n = {w: k for w, k in runs.items() if len(w) >= 5 and k >= 3}
    holders = defaultdict(set)
    for w in n:
        for i in range(min(len(w), 100)):
            holders[w[:i] + w[i + 1 :]].add(w)
        holders[w].add(w)
    close = {w: set() for w in n}
    for held in holders.values():
        for a in held:
            close[a] |= {b for b in held if near(a, b)}
    form = {}
    for w, others in close.items():
        best = min(others, key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, n[w], len(close[w]), n.get(form[w])


def test_spellings(spark, tables, monkeypatch):
    for df in tables:
        want = Counter(groups([r["text"] for r in df.select("text").collect()]))
        assert Counter(map(tuple, spellings.group_spellings(df).collect())) == want


def test_small_filters_take_several_passes(spark, tables):
    words = spellings.vocabulary(tables[1]).cache()
    whole = Counter(map(tuple, spellings.near_words(words).collect()))
    assert whole and Counter(map(tuple, spellings.near_words(words, filter_bytes=words.count()).collect())) == whole
