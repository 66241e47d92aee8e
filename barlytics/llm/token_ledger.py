"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Every committed batch adds two small sets of rows below the ledger's folder:

- ``entries``: per changed document what it counted before (negative) and counts now;
- ``deltas``: those entries summed by source, language and tokenizer.

Totals are the sum of all deltas, so no text is counted twice. A batch becomes
visible through one row in ``commits``. A batch that is sent again, or that
failed before that row, changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm.tables import read_table
from barlytics.llm.tokens import VOCABULARY, default_folder, shared_tokens
from barlytics.session import run_folder

GROUP = ["source", "lang", "tokenizer"]
MEASURES = ["docs", "tokens"]
ENTRIES = "doc_id long, source string, lang string, tokenizer string, docs long, tokens long"
DELTAS = "source string, lang string, tokenizer string, docs long, tokens long"
COMMITS = "batch string, attempt string"


def count_tokens(docs: DataFrame, vocabulary: str = VOCABULARY, folder: str | None = None) -> DataFrame:
    """One entry per document with the number of its text's tokens; null and empty texts count 0."""
    folder = folder or default_folder()

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = shared_tokens(folder, vocabulary)
        for frame in frames:
            frame["tokens"] = [len(tokens.encode(t)) // 4 for t in frame["text"]]
            yield frame.drop(columns="text")

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", F.lit(vocabulary).alias("tokenizer"), F.lit(1).cast("long").alias("docs"), "text")
    return rows.mapInPandas(count, ENTRIES)


class TokenLedger:
    """A ledger below ``root``, a folder shared by all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> TokenLedger:
        """Start an empty ledger in a new folder."""
        ledger = cls(spark, root)
        for name, schema in (("commits", COMMITS), ("entries", ENTRIES + ", attempt string"), ("deltas", DELTAS + ", attempt string")):
            spark.createDataFrame([], schema).write.parquet(f"{root}/{name}")
        return ledger

    def _committed(self, name: str, schema: str) -> DataFrame:
        """Rows of the attempts that count: the first one in order for each batch."""
        attempts = self.spark.read.schema(COMMITS).parquet(f"{self.root}/commits").groupBy("batch").agg(F.min("attempt").alias("attempt"))
        rows = self.spark.read.schema(schema + ", attempt string").parquet(f"{self.root}/{name}")
        return rows.join(attempts.select("attempt"), "attempt", "left_semi").drop("attempt")

    def _standing(self, ids: DataFrame) -> DataFrame:
        """What the given documents count at present."""
        rows = self._committed("entries", ENTRIES).join(ids, "doc_id", "left_semi")
        return rows.groupBy("doc_id", *GROUP).agg(*(F.sum(m).alias(m) for m in MEASURES)).where("docs != 0")

    def commit(self, batch: str, upserts: DataFrame | None = None, deletes: DataFrame | None = None, vocabulary: str = VOCABULARY) -> bool:
        """Apply a batch once: replace the documents in ``upserts``, remove those in ``deletes`` (doc_id).

        Returns whether the batch was new. Of several rows with one doc_id, the
        one with the most tokens counts; rows without a doc_id count each, and can't
        be replaced. A document in both is removed and then counted anew. Counts
        by another vocabulary stand beside each other until they are deleted.
        """
        if self.spark.read.schema(COMMITS).parquet(f"{self.root}/commits").where(F.col("batch") == batch).count():
            return False
        attempt = uuid.uuid4().hex
        first = not self.spark.read.schema(COMMITS).parquet(f"{self.root}/commits").take(1)
        changes = []
        if upserts is not None:
            counted = count_tokens(upserts, vocabulary)
            known = counted.where("doc_id is not null")
            newest = known.groupBy("doc_id").agg(F.max(F.struct("tokens", "source", "lang", "tokenizer", "docs")).alias("row"))
            changes.append(newest.select("doc_id", *(f"row.{c}" for c in GROUP + MEASURES)))
            changes.append(upserts_without_id(upserts, vocabulary))
        if not first:
            ids = [d.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(v).alias("vocabulary")) for d, v in ((upserts, vocabulary), (deletes, None)) if d is not None]
            touched = ids[0] if len(ids) == 1 else ids[0].union(ids[1])
            standing = self._standing(touched.select("doc_id")).join(touched.distinct(), "doc_id")
            replaced = standing.where("vocabulary is null or vocabulary = tokenizer").drop("vocabulary").distinct()
            changes.append(replaced.select("doc_id", *GROUP, *((-F.col(m)).alias(m) for m in MEASURES)))
        if changes:
            rows = changes[0]
            for more in changes[1:]:
                rows = rows.unionByName(more)
            rows.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{self.root}/entries")
            written = self.spark.read.schema(ENTRIES + ", attempt string").parquet(f"{self.root}/entries").where(F.col("attempt") == attempt)
            deltas = written.groupBy(*GROUP, "attempt").agg(*(F.sum(m).alias(m) for m in MEASURES))
            deltas.select(*GROUP, *MEASURES, "attempt").coalesce(1).write.mode("append").parquet(f"{self.root}/deltas")
        self.spark.createDataFrame([(batch, attempt)], COMMITS).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer; groups that became empty are left out."""
        sums = self._committed("deltas", DELTAS).groupBy(*GROUP).agg(*(F.sum(m).alias(m) for m in MEASURES))
        return sums.where("docs != 0 or tokens != 0")


def upserts_without_id(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Entries of the rows that have no doc_id."""
    return count_tokens(docs.where("doc_id is null"), vocabulary)


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole ``documents`` table into a new ledger as one batch, and return its totals."""
    ledger = TokenLedger.create(spark, run_folder(spark, "token-ledger"))
    ledger.commit("documents", read_table(spark, folder, "documents"))
    return ledger.totals()
