"""Apply landed vendor bars to the price store as a stream.

Landings arrive as files, in any grouping and order. Each micro-batch is
reduced to its best row per (ticker, date), the highest seq, and written to
a change log under its own batch id. Replaying a batch after a failure
rewrites the same folder, and the stream's checkpoint records which batches
are done, so a restart resumes without losing or doubling a row.

After the stream, new batches are folded into a state that holds the best
landed row per key with its seq and batch. Per key the highest seq wins,
whatever batch it came in, so a late row with a lower seq never replaces a
newer one, and duplicates have no effect. Batches that the state knows are
not read again. The state is then merged into the initial store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlytics import schemas
from barlytics.schemas import PRICE_KEY
from barlytics.sources.store import latest_version, merge_by_key, write_version
from barlytics.sources.vendor import clean_vendor_rows, latest_landing


CHANGE_SCHEMA = T.StructType([*schemas.PRICES.fields, T.StructField("seq", T.LongType()), T.StructField("batch_id", T.LongType())])


class LandingStream:
    """Change log, checkpoint, folded state and store versions of one streaming ingest, under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.changes = f"{self.root}/changes"
        self.checkpoint = f"{self.root}/checkpoint"
        self.state = f"{self.root}/state"
        self.store = f"{self.root}/store"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Reduce one micro-batch and write it under its batch id, replacing any earlier attempt."""
        reduced = latest_landing(clean_vendor_rows(batch), keep_seq=True)
        reduced.write.mode("overwrite").parquet(f"{self.changes}/batch_id={batch_id}")

    def run(self, landings: DataFrame, available_now: bool = True):
        """Start the stream over ``landings`` (a streaming DataFrame) and return the query."""
        writer = landings.writeStream.foreachBatch(self.write_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        query = writer.start()
        return query

    def fold_changes(self, spark: SparkSession) -> DataFrame | None:
        """Fold the batches written since the last call into the state and return it; None if nothing ever landed.

        The state's highest batch is the last one known to be folded. If all rows
        of later batches lost, those are read once more, which changes nothing.
        """
        jvm = spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.changes)
        if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
            return None
        rows = spark.read.schema(CHANGE_SCHEMA).parquet(self.changes)
        known = latest_version(spark, self.state)
        if known:
            state = spark.read.schema(CHANGE_SCHEMA).parquet(known)
            folded = state.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
            rows = state.unionByName(rows.where(F.col("batch_id") > folded))
        best = latest_landing(rows, keep_seq=True, also=("batch_id",))
        return spark.read.schema(CHANGE_SCHEMA).parquet(write_version(best, self.state, sort_by=PRICE_KEY))

    def compact(self, initial: DataFrame) -> DataFrame:
        """Merge everything landed so far into ``initial``, write the store's next version, read it back."""
        spark = initial.sparkSession
        best = self.fold_changes(spark)
        merged = initial if best is None else merge_by_key(initial, best, PRICE_KEY)
        path = write_version(merged, self.store, sort_by=PRICE_KEY)
        return spark.read.schema(initial.schema).parquet(path)


def _stream_path(spark: SparkSession, path: str) -> str:
    """A file stream reads folders; a single landed file is read through a glob matching only it."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        head, name = path.rstrip("/").rsplit("/", 1)
        return f"{head}/{name[:-1]}[{name[-1]}]"
    return path


def read_landings(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed vendor files at ``path`` (a folder tree or one file) as a stream, with the declared schema."""
    reader = spark.readStream.schema(schemas.VENDOR_BARS).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_path(spark, path))


def stream_ingest(initial: DataFrame, landings: DataFrame, root: str) -> DataFrame:
    """Run the stream over everything landed so far, then compact it into a new store version."""
    stream = LandingStream(root)
    query = stream.run(landings, available_now=True)
    query.awaitTermination()
    return stream.compact(initial)
