"""The whole corpus pipeline on made-up documents, stage by stage."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from tessera.session import materialize, new_work_path
from tessera.sources.files import path_exists


@pytest.fixture(scope="module")
def folder(spark):
    rng = np.random.default_rng(7)
    words = [f"{a}{b}{c}" for a in "bdfg" for b in "aeiou" for c in "lmnr"]

    def text(n=60):
        return " ".join(rng.choice(words, n))

    # Texts of random words: copies, a near copy, an insult, a null, and a made-up password.
    texts = [text() for _ in range(40)]
    texts += [texts[0], texts[0] + " end", text() + " you are an idiot", None, text() + " password=own12345 " + text(5)]
    docs = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    root = new_work_path(spark, "pipeline-test")
    materialize(spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long"), f"{root}/documents.parquet")
    materialize(spark.createDataFrame([(0, 0), (42, 1)], "doc_id long, toxic int"), f"{root}/labels.parquet")
    return root


def test_every_stage_does_its_work(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder), new_work_path(spark, "pipeline-test"))
        seen[name] = docs
        assert name == "packing" or docs.columns == columns
    ids = {name: sorted(r[0] for r in df.select("doc_id").distinct().collect()) for name, df in seen.items() if name != "packing"}
    assert ids["toxicity"] == [i for i in range(45) if i != 42]
    assert ids["near duplicates"] == [i for i in range(45) if i not in (40, 41, 42)]
    hidden = seen["secrets"].where("doc_id = 44").first()["text"]
    assert "password=[SECRET] " in hidden and ids["secrets"] == ids["near duplicates"]
    # The mix shares all words by weight, up to three times a source's own.
    assert set(ids["mixing"]) <= set(ids["secrets"]) and seen["mixing"].count() > 20
    packed = seen["packing"].collect()
    assert sorted(r["sequence_id"] for r in packed) == list(range(len(packed)))
    assert all(r["n_tokens"] == 2048 == len(r["ids"]) // 4 for r in packed if r["sequence_id"] < len(packed) - 1)
    assert {i for r in packed for i in r["doc_ids"]} == set(ids["mixing"])


def test_run_leaves_only_its_result(spark, folder, monkeypatch):
    inner = []

    def first(spark, docs, root):
        inner.append(new_work_path(spark, "pipeline-test-step"))
        return materialize(docs.where("doc_id < 3"), inner[0])

    def second(spark, docs, root):
        inner.append(docs.inputFiles()[0])
        return docs.select("doc_id")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", first), ("second", second)])
    assert sorted(r[0] for r in corpus_pipeline.run(spark, folder).collect()) == [0, 1, 2]
    assert not any(path_exists(spark, path) for path in inner)
