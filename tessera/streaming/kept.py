"""A stored table that micro-batches keep up to date while its storage stays compact.

New rows first go to one of a few places for recent batches. When these are used up, the recent rows are merged
into the main rows, section by section, and the places are written over. Sections without new rows stay as they
are, so a table by day costs what its new days cost, however many old ones it has. A read merges the main rows with at most ``every`` batches.

Main rows lie on one of two sides. A merge writes the new version of a section to its other side, and the catalog,
written last, then names that side. A run that ends midway thus leaves the former version in use, and a repeated batch takes
its own place again: each batch counts exactly once. The table's folder must be on storage shared by all executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.files import path_exists

_CATALOG = "section string, side int, upto long"


class KeptTable:
    """``merge`` turns rows of the table into fewer; merging merged rows must give the same as merging all at once.

    It keeps at least one row of each section that has any. ``section`` is an expression over the rows, text with few values
    in any one batch; rows that ``merge`` brings together must agree in it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        section: Column | None = None,
        every: int = 8,
    ):
        self.spark, self.path, self.schema, self.merge, self.every = spark, path, schema, merge, every
        self.section = F.lit("all") if section is None else section
        # The last batch in the main rows, each section's side, and the catalog that says so.
        self.upto, self.sides, self.turn = -1, {}, 1
        for turn in (0, 1):
            rows = self._stored(f"catalog/turn={turn}", _CATALOG)
            found = rows.collect() if rows is not None else []
            if found and found[0]["upto"] > self.upto:
                self.upto, self.turn = found[0]["upto"], turn
                self.sides = {r["section"]: r["side"] for r in found if r["section"] is not None}

    def _stored(self, place: str, schema: str) -> DataFrame | None:
        whole = path_exists(self.spark, f"{self.path}/{place}/_SUCCESS")
        return self.spark.read.schema(schema).parquet(f"{self.path}/{place}") if whole else None

    def _recent(self) -> list[DataFrame]:
        """The rows of all batches that the main rows lack."""
        places = (self._stored(f"recent/place={i}", f"{self.schema}, batch long") for i in range(self.every))
        return [rows.where(F.col("batch") > self.upto).drop("batch") for rows in places if rows is not None]

    def _main(self, sections: dict[str, int]) -> list[DataFrame]:
        """The current main rows of ``sections``, whose sides are given."""
        found = []
        for side in (0, 1):
            names = [s for s, at in sections.items() if at == side]
            if names:
                rows = self.spark.read.schema(f"{self.schema}, section string").parquet(f"{self.path}/main/side={side}")
                found.append(rows.where(F.col("section").isin(names)).drop("section"))
        return found

    def _merged(self, parts: list[DataFrame]) -> DataFrame:
        rows = self.spark.createDataFrame([], self.schema)
        for part in parts:
            rows = rows.unionByName(part)
        return self.merge(rows)

    def _fold(self, upto: int) -> None:
        """Merges the recent batches, the last of which is ``upto``, into the main rows."""
        recent = self._merged(self._recent()).withColumn("section", self.section)
        touched = [r["section"] for r in recent.select("section").distinct().collect()]
        sides = {s: 1 - self.sides.get(s, 1) for s in touched}
        for side in (0, 1):
            names = [s for s in touched if sides[s] == side]
            if names:
                former = self._main({s: self.sides[s] for s in names if s in self.sides})
                rows = self._merged([*former, recent.where(F.col("section").isin(names)).drop("section")])
                self._write(rows.withColumn("section", self.section), f"main/side={side}", "section", "dynamic")
        # Catalogs take turns too, so that one is always whole.
        self.sides, self.upto, self.turn = self.sides | sides, upto, 1 - self.turn
        entries = [(None, None, upto), *((s, side, upto) for s, side in self.sides.items())]
        catalog = self.spark.createDataFrame(entries, _CATALOG).coalesce(1)
        catalog.write.mode("overwrite").parquet(f"{self.path}/catalog/turn={self.turn}")

    def _write(self, rows: DataFrame, place: str, by: str, mode: str) -> None:
        rows.write.partitionBy(by).option("partitionOverwriteMode", mode).mode("overwrite").parquet(f"{self.path}/{place}")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Adds the rows of a micro-batch; adding the same batch again changes nothing."""
        if batch_id - self.upto > self.every:
            self._fold(batch_id - 1)
        self._write(self.merge(batch).withColumn("batch", F.lit(batch_id).cast("bigint")), f"recent/place={batch_id % self.every}", "batch", "static")

    def read(self) -> DataFrame:
        """The table as of the last batch."""
        return self._merged([*self._main(self.sides), *self._recent()])

    def follow(self, stream: DataFrame, checkpoint: str) -> None:
        """Adds what has arrived in ``stream`` since the last run with this ``checkpoint``, then stops."""
        writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
        writer.foreachBatch(self.add).start().awaitTermination()
