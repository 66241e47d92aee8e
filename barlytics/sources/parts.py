"""Keyed tables in parts, of which an upsert writes only those that its batch touches.

A ticker's rows are all in one part, chosen by a hash of the ticker. Each upsert
adds one folder, ``version=N``, with a folder ``part=K`` for every touched part,
and a part is read from the newest complete version that has it. A version is
complete once its ``_SUCCESS`` marker exists, so a write that was stopped changes
nothing. A single writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlytics.schemas import TICKER
from barlytics.sources.store import VERSION_PREFIX, _fs, _versions

PARTS = 64
PART_PREFIX = "part="


class PartedTable:
    """The table below ``root``; ``parts`` must stay the same over its life.

    Of rows with one key, the one with the highest ``latest`` wins, or else the
    one that was written last.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str], latest: str | None = None, parts: int = PARTS):
        self.spark, self.root, self.keys, self.latest, self.parts = spark, root.rstrip("/"), list(keys), latest, parts
        self.schema = T.StructType([T.StructField(f.name, f.dataType) for f in schema])

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(TICKER), F.lit(self.parts)).cast("int").alias("part")

    def newest(self) -> dict[int, str]:
        """The folder that each part is read from."""
        found: dict[int, str] = {}
        for _, path, complete in reversed(_versions(self.spark, self.root)):
            if complete:
                fs, folder = _fs(self.spark, path)
                names = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()]
                for name in names:
                    found.setdefault(int(name.removeprefix(PART_PREFIX)), f"{path}/{name}")
        return found

    def read(self, parts: Sequence[int] | None = None) -> DataFrame:
        """The table's rows, or those of some parts."""
        paths = [path for part, path in self.newest().items() if parts is None or part in parts]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def upsert(self, batch: DataFrame) -> list[int]:
        """Replace or add the rows of ``batch``, which has one per key unless ``latest`` is set; returns the parts that were written."""
        placed = batch.select(*self.schema.names, self._part())
        touched = sorted(r.part for r in placed.select("part").distinct().collect())
        if not touched:
            return []
        values = [c for c in self.schema.names if c not in self.keys]
        stored = self.read(touched).select("*", self._part(), F.lit(0).alias("_new"))
        rows = stored.unionByName(placed.withColumn("_new", F.lit(1))).repartition("part")
        merged = rows.groupBy("part", *self.keys).agg(F.max_by(F.struct(*values), self.latest or "_new").alias("_row")).select("part", *self.keys, "_row.*")
        versions = _versions(self.spark, self.root)
        number = versions[-1][0] + 1 if versions else 1
        merged.sortWithinPartitions("part", *self.keys).write.partitionBy("part").parquet(f"{self.root}/{VERSION_PREFIX}{number:06d}")
        return touched
