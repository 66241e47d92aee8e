"""Toxicity of whole texts: a recurrent network reads every overlapping window, and the worst one counts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm import recurrent, words
from barlytics.llm.tables import read_table

#: The network is fitted on at most this many labelled texts of each class, chosen by a hash of
#: their id, and only on texts of up to so many characters. Scoring has no such limits.
SAMPLE_PER_CLASS = 1200
SAMPLE_CHARS = 20_000


def held_out() -> Column:
    """Whether a document's label is kept from training: a fifth of all, by a checksum of the id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame) -> recurrent.Parameters | float:
    """Fit the network on the labelled documents that are not held out.

    Without examples of both classes there is nothing to learn; the score is
    then one constant: 1 if all examples are toxic, else 0.
    """
    usable = labels.where(~held_out()).where("toxic in (0, 1)").select("doc_id", "toxic")
    chosen = None
    for value in (0, 1):
        part = usable.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS)
        chosen = part if chosen is None else chosen.union(part)
    texts = docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS)
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text").toPandas()
    rows = rows.sort_values(["doc_id", "toxic", "text"], ignore_index=True)
    rows = rows[rows["text"].str.contains(r"[^\W_]")]
    if rows["toxic"].nunique() < 2:
        return float(len(rows) > 0 and rows["toxic"].iloc[0])
    return recurrent.fit([t.encode("utf-8", "surrogatepass") for t in rows["text"]], rows["toxic"].to_numpy())


def score(model: recurrent.Parameters | float, text: str = "text") -> Column:
    """Probability that a text is toxic: the highest over its windows; 0 without any word."""
    if isinstance(model, float):
        return F.lit(model)

    @F.pandas_udf("double")
    def worst_window(column: pd.Series) -> pd.Series:
        out = np.zeros(len(column))
        for first, texts in words.blocks(column.tolist()):
            windows = recurrent.windows(texts)
            chance = 1 / (1 + np.exp(-recurrent.logits(model, windows).astype(np.float64)))
            np.maximum.at(out, first + windows.text, chance)
        return pd.Series(out)

    return worst_window(text)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.5 on).

    Null, empty and wordless texts score 0. Repeated rows score alike. A null
    doc_id counts as an empty one. Labels other than 0 and 1 are ignored.
    """
    docs = read_table(spark, folder, "documents")
    model = train(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the network does not call toxic, with all their columns."""
    return docs.where(score(train(docs, labels)) < 0.5)
