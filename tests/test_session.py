"""Session helpers: work folders, typed copies, concurrent actions and
columns evaluated once per row."""

from __future__ import annotations

import os

import pytest
from helpers import plan_text, rows
from pyspark.sql import functions as F

from tessera.functions.text import computed_once
from tessera.session import materialize, new_work_path, passing_work, remove_work_path, run_concurrently, shared_root


def test_work_paths_are_new_and_under_the_shared_folder(spark):
    a, b = new_work_path(spark, "x"), new_work_path(spark, "x")
    assert a != b and a.startswith(shared_root(spark))


def test_materialize_then_remove(spark):
    path = new_work_path(spark, "typed")
    df = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, s string")
    copy = materialize(df, path)
    assert rows(copy) == rows(df)
    assert "FileScan parquet" in plan_text(copy)
    with pytest.raises(Exception):
        materialize(df, path)
    remove_work_path(spark, path)
    assert not os.path.exists(path.removeprefix("file:"))


def test_passing_work_goes_and_the_result_stays(spark):
    def exists(path):
        return os.path.exists(path.removeprefix("file:"))

    result, inner = new_work_path(spark, "result"), []
    with passing_work(spark):
        inner.append(new_work_path(spark, "step"))
        step = materialize(spark.range(5).toDF("n"), inner[0])
        with passing_work(spark):
            inner.append(new_work_path(spark, "nested"))
            materialize(step, inner[1])
        assert exists(inner[0]) and not exists(inner[1])
        kept = materialize(step.where("n > 2"), result)
    assert rows(kept) == [(3,), (4,)] and not exists(inner[0])

    with pytest.raises(ValueError), passing_work(spark):
        inner.append(new_work_path(spark, "failed"))
        materialize(spark.range(1).toDF("n"), inner[2])
        raise ValueError("made-up failure for the test")
    assert not exists(inner[2])
    later = new_work_path(spark, "later")
    materialize(spark.range(1).toDF("n"), later)
    assert exists(later)


def test_run_concurrently_returns_every_result_and_raises_a_failure(spark):
    got = run_concurrently({str(i): (lambda i=i: spark.range(i * 10).count()) for i in range(6)}, 3)
    assert got == {str(i): i * 10 for i in range(6)}

    def boom():
        raise ValueError("made-up failure for the test")

    with pytest.raises(ValueError):
        run_concurrently({"ok": lambda: 1, "bad": boom}, 2)


def test_computed_once_keeps_filters_above_the_computation(spark):
    df = spark.createDataFrame([("a1",), ("b",), ("c22",)], "v string")
    digits = F.regexp_extract("v", "[0-9]+", 0)
    out = computed_once(df, {"d": digits}, keep=["v"]).where(F.col("d") != "")
    assert rows(out) == [("a1", "1"), ("c22", "22")]
    plan = plan_text(out)
    # The regex appears once, below the generator, and not in the filter.
    assert plan.count("regexp_extract") == 1
