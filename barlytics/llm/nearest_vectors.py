"""Approximate nearest neighbours: a pruned graph per shard of the vectors, searched by beam for blocks of queries."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barlytics.llm import vector_graph
from barlytics.llm.tables import read_table, written
from barlytics.session import run_folder

#: Different vectors in one graph, and queries that search it together.
SHARD, QUERY_BLOCK = 8192, 2048
#: Nodes that a query keeps in view; more find more of the true neighbours.
QUERY_BEAM = 192
SHARDS = "size int, shard int, heads binary, vectors binary, edges binary, entry int"
FOUND = "query_id long, head long, score double"


def usable(vector: str = "embedding") -> Column:
    """Whether a vector takes part: not null, not all zero, and every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(data, np.float32).reshape(-1, size)


def _index_shard(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values("head")
    vectors = np.stack(frame["embedding"].tolist()).astype(np.float32)
    edges, entry = vector_graph.build(vectors)
    row = (vectors.shape[1], frame["shard"].iloc[0], frame["head"].to_numpy(np.int64).tobytes(), vectors.tobytes(), edges.astype(np.int32).tobytes(), entry)
    return pd.DataFrame([row], columns=[c.split()[0] for c in SHARDS.split(", ")])


def _query_block(frame: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(frame["embedding"].tolist()).astype(np.float32)
    ids = frame["vec_id"].to_numpy(np.int64)
    return pd.DataFrame({"size": [vectors.shape[1]], "block": [frame["block"].iloc[0]], "ids": [ids.tobytes()], "points": [vectors.tobytes()]})


def _search_shard(frame: pd.DataFrame, k: int) -> pd.DataFrame:
    out = []
    for row in frame.itertuples():
        vectors, points = _matrix(row.vectors, row.size), _matrix(row.points, row.size)
        heads, ids = np.frombuffer(row.heads, np.int64), np.frombuffer(row.ids, np.int64)
        edges = np.frombuffer(row.edges, np.int32).reshape(len(heads), -1)
        found, _ = vector_graph.search(vectors, edges, row.entry, points, max(QUERY_BEAM, 2 * k))
        exact = vectors[found].astype(np.float64) - points[:, None].astype(np.float64)
        score = np.where(found >= 0, np.sqrt((exact * exact).sum(axis=2)), np.inf)
        best = np.argsort(score, axis=1, kind="stable")[:, : k + 1]
        at = np.arange(len(points))[:, None]
        use = np.isfinite(score[at, best])
        out.append(pd.DataFrame({"query_id": np.broadcast_to(ids[:, None], best.shape)[use], "head": heads[found[at, best]][use], "score": score[at, best][use]}))
    return pd.concat(out)


def nearest(spark: SparkSession, vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors of each query by Euclidean distance.

    ``queries`` is a condition on ``vectors`` (vec_id, embedding). Returns
    query_id, rank from 1, vec_id and score; equal distances go to the smaller
    vec_id. Vectors that are null, zero or hold null or infinite components take
    no part, nor do rows without a vec_id; vectors of another length are never
    near. Equal vectors are indexed once, with the smallest ids that an answer
    can need. A repeated vec_id stands for each of its different vectors.
    """
    folder = run_folder(spark, "nearest")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where(usable() & F.col("vec_id").isNotNull()).distinct()
    # -0.0 and 0.0 are one value.
    rows = rows.withColumn("same", F.transform("embedding", lambda x: x + F.lit(0.0).cast("float")))
    key = F.md5(F.array_join("same", ","))
    by_key = Window.partitionBy("key").orderBy("vec_id")
    firsts = rows.select(key.alias("key"), "vec_id").distinct().withColumn("n", F.row_number().over(by_key)).where(F.col("n") <= k + 1)
    copies = written(spark, firsts.groupBy("key").agg(F.min("vec_id").alias("head"), F.collect_list("vec_id").alias("ids")), f"{folder}/copies")
    heads = rows.withColumn("key", key).join(copies.select("key", F.col("head").alias("vec_id")), ["key", "vec_id"]).dropDuplicates(["key"])

    shards = max(1, -(-copies.count() // SHARD))
    sharded = heads.select(F.hash("key").alias("head_hash"), "key", "embedding").withColumn("shard", F.pmod("head_hash", F.lit(shards)))
    numbered = sharded.select(F.size("embedding").alias("size"), "shard", F.xxhash64("key").alias("head"), "embedding")
    index = written(spark, numbered.groupBy("size", "shard").applyInPandas(_index_shard, SHARDS), f"{folder}/index")

    asked = written(spark, rows.where("asks").select("vec_id", "embedding", F.size("embedding").alias("size")), f"{folder}/queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = asked.withColumn("block", F.pmod(F.hash("vec_id"), F.lit(blocks)))
    grouped = asked.groupBy("size", "block").applyInPandas(_query_block, "size int, block int, ids binary, points binary")
    tasks = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(grouped, ["size", "block"])
    found = tasks.groupBy("size", "shard", "block").applyInPandas(lambda frame: _search_shard(frame, k), FOUND)

    named = found.join(copies.select(F.xxhash64("key").alias("head"), "ids"), "head").select("query_id", "score", F.explode("ids").alias("vec_id"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    others = named.where("query_id != vec_id").groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return others.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth row of the ``embeddings`` table, among all rows."""
    return nearest(spark, read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
