"""Session settings and shared working folders.

Jobs that must store intermediate or final tables write them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never under a
machine-local temporary folder, so that any executor can read them back and a
lost executor does not lose them.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# The work paths handed out inside the innermost passing_work block.
_PASSING: ContextVar[list[str] | None] = ContextVar("passing", default=None)

# Settings the jobs are tuned for. AQE coalesces small shuffle partitions,
# splits skewed join partitions and turns joins into broadcasts when a side
# proves small at run time. The running word count keeps one state row per
# word ever seen, so its state lives in RocksDB on local disk rather than in
# executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A table partitioned by day has well over a thousand folders. Listing
    # them runs as a Spark job with one task per folder unless capped; a cap
    # keeps each listing task busy with a few dozen folders. Raise it with
    # the number of partitions and executors.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the recommended settings, for local runs and tests.

    On a cluster, size ``shuffle_partitions`` so that one partition holds a
    few hundred megabytes of shuffled data.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName("tessera")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    shared_root(spark)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    When a local session names none, a fresh temporary folder is made and
    registered as the checkpoint folder. A cluster session must name one:
    a folder on the driver's disk is invisible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        root = tempfile.mkdtemp(prefix="tessera-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under the shared checkpoint folder."""
    path = f"{shared_root(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"
    passing = _PASSING.get()
    if passing is not None:
        passing.append(path)
    return path


@contextmanager
def passing_work(spark: SparkSession) -> Iterator[None]:
    """Deletes the work folders made inside the block when it ends, also after a failure.

    Jobs return tables that still read their work folders. Store the result inside the block, under a path
    taken before it, and only the result stays. Folders made from other threads are left alone.
    """
    made: list[str] = []
    token = _PASSING.set(made)
    try:
        yield
    finally:
        _PASSING.reset(token)
        for path in made:
            remove_work_path(spark, path)


def unique_name(prefix: str) -> str:
    """A catalog identifier that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and read it back.

    Later steps then read only the columns they need from a typed table
    instead of re-running the plan (re-parsing text, for instance), and
    their lineage starts at the stored files, which survive lost executors.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def store_apart(df: DataFrame, flag: str, path: str) -> DataFrame:
    """Like :func:`materialize`, with the rows of each value of column ``flag`` in a folder of their own."""
    df.write.mode("errorifexists").partitionBy(flag).parquet(path)
    # The schema is given, since a table without rows has no file that holds it.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def remove_work_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created under the shared work folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def run_concurrently(actions: dict[str, Callable[[], T]], max_parallel: int = 4) -> dict[str, T]:
    """Run independent Spark actions from ``max_parallel`` threads at once.

    Each action submits its own jobs; the scheduler interleaves their tasks,
    so small jobs do not leave executors idle while they wait for each
    other. Returns each action's result by name; the first failure is
    raised after all actions have ended.
    """
    if max_parallel <= 1 or len(actions) <= 1:
        return {name: action() for name, action in actions.items()}
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        futures = {name: pool.submit(action) for name, action in actions.items()}
        wait(list(futures.values()))
    return {name: future.result() for name, future in futures.items()}
