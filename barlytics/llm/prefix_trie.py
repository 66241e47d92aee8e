"""The tree of shared beginnings of conversations: which turns need to be read once for many.

1. Turns become short digests, and each block of BLOCK turns gets a digest of
   everything up to its end. Conversations are grouped by these block digests.
2. Where all conversations of a group go on with the same block, that block's
   turns are shared by all of them. Only where they part are its turns looked at
   one by one.

A node belongs to its smallest conversation. The nodes of one conversation then
form the last part of its path, so what lies below a node is the sum over its
members, and no tree has to be walked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.functions.segments import Total, running_totals
from barlytics.llm.tables import written
from barlytics.session import run_folder

#: Turns of one block.
BLOCK = 8
#: Turn numbers that one task puts in order, so that a conversation can be of any length.
SEGMENT = 4096

#: A prefix is known by its number of turns and two 64-bit digests.
NODE = ["depth", "a", "b"]
PARENT = ["parent_depth", "parent_a", "parent_b"]
EMPTY = hashlib.sha256().hexdigest()


def _xor(x: Column, y: Column) -> Column:
    return x.bitwiseXOR(y)


def _blocks(spark: SparkSession, turns: DataFrame, folder: str) -> DataFrame:
    """Per conversation and block: its turns, each with the digests of the conversation up to it, and those before the block.

    A prefix's digest joins the digests of its turns together with their places.
    """
    text = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    short = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.floor(F.col("turn") / SEGMENT), F.lit(-(1 << 62))).alias("segment"),
        *(F.xxhash64(F.lit(seed), *text).alias(name) for seed, name in enumerate("ab")),
        F.length(text[1]).cast("long").alias("chars"),
    )
    short = written(spark, short, f"{folder}/turns")
    order = [F.asc_nulls_first("turn"), "a", "b"]
    placed = running_totals(short, "conv_id", "segment", order, [Total("depth", F.lit(1).cast("long"), F.sum, lambda x, y: x + y)])
    digests = [F.xxhash64("depth", name).alias(name) for name in "ab"]
    grouped = (
        placed.select("conv_id", F.floor((F.col("depth") - 1) / BLOCK).alias("block"), F.struct("depth", *digests, "chars").alias("turn"))
        .groupBy("conv_id", "block")
        .agg(F.array_sort(F.collect_list("turn")).alias("turns"))
        .withColumn("segment", F.floor(F.col("block") / SEGMENT))
        .select("*", *(F.aggregate(f"turns.{n}", F.lit(0).cast("long"), _xor).alias(f"own_{n}") for n in "ab"))
    )
    grouped = written(spark, grouped, f"{folder}/blocks")
    ends = running_totals(grouped, "conv_id", "segment", ["block"], [Total(f"end_{n}", F.col(f"own_{n}"), F.bit_xor, _xor) for n in "ab"])
    before = [_xor(F.col(f"end_{n}"), F.col(f"own_{n}")).alias(f"start_{n}") for n in "ab"]
    upto = lambda i, n: F.aggregate(F.slice(f"turns.{n}", 1, i), F.col(f"start_{n}"), _xor)
    path = F.transform(
        "turns",
        lambda t, i: F.struct(
            t["depth"].alias("depth"), upto(i + 1, "a").alias("a"), upto(i + 1, "b").alias("b"),
            (t["depth"] - 1).alias("parent_depth"), upto(i, "a").alias("parent_a"), upto(i, "b").alias("parent_b"),
            t["chars"].alias("chars"),
        ),
    )
    return ends.select("*", *before).select("conv_id", "block", "start_a", "start_b", "end_a", "end_b", path.alias("path"))


def _by_node(blocks: DataFrame, forks: DataFrame, totals: list[Column]) -> DataFrame:
    """Totals over the conversations that pass through each node.

    In blocks of ``forks`` every turn is grouped anew; the others are grouped
    whole, as all their turns have the same conversations.
    """
    start, names = ["block", "start_a", "start_b"], [*NODE, *PARENT, "chars"]
    apart = blocks.join(forks, start, "left_semi").select("*", F.explode("path").alias("turn"))
    apart = apart.groupBy(*(F.col(f"turn.{n}").alias(n) for n in names)).agg(*totals)
    whole = blocks.join(forks, start, "left_anti").groupBy(*start, "end_a", "end_b").agg(F.min_by("path", "conv_id").alias("path"), *totals)
    whole = whole.select(F.explode("path").alias("turn"), *(c for c in whole.columns if c not in (*start, "end_a", "end_b", "path")))
    return apart.unionByName(whole.select("turn.*", *whole.columns[1:]))


def _id_digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the comma-joined ids of each node; rows come sorted by node and id, and only the open digest is held."""
    key, digest = None, hashlib.sha256()
    columns = [*NODE, "ends_sha256"]
    for frame in frames:
        ids, nodes = frame["conv_id"].astype(str).tolist(), frame[NODE].to_numpy()
        bounds = [0, *(np.flatnonzero((nodes[1:] != nodes[:-1]).any(axis=1)) + 1).tolist(), len(ids)]
        done = []
        for start, stop in zip(bounds[:-1], bounds[1:]):
            node = nodes[start].tolist()
            if node == key:
                digest.update(b",")
            else:
                if key is not None:
                    done.append((*key, digest.hexdigest()))
                key, digest = node, hashlib.sha256()
            digest.update(",".join(ids[start:stop]).encode())
        yield pd.DataFrame(done, columns=columns)
    if key is not None:
        yield pd.DataFrame([(*key, digest.hexdigest())], columns=columns)


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All distinct beginnings of conversations, from ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) may name more of them, which have no turns.
    Returns a row per node: conv_id (its smallest member), depth (turns from the
    start; 0 for the root, which all share), parent_conv_id, n_convs (members),
    n_children, n_leaves (childless nodes in its subtree, itself included),
    saved_tokens (characters of text not read again in its subtree: every node's
    last text, for all members but one) and ends_sha256 (digest of the comma-joined ids
    of members without further turns).

    Turns are ordered by number, missing ones first and equal ones by a digest
    of role and text; null roles and texts are read as empty. Repeated rows are
    turns of their own, rows without a conv_id are left out, and no
    conversations give no rows. Other columns are ignored.
    """
    folder = run_folder(spark, "prefix-trie")
    blocks = written(spark, _blocks(spark, turns, folder), f"{folder}/paths")
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    last = F.max_by(F.struct(F.element_at("path", -1).getField("depth").alias("depth"), F.col("end_a").alias("a"), F.col("end_b").alias("b")), "block")
    ends = (
        ids.where("conv_id is not null")
        .select(F.col("conv_id").cast("long").alias("conv_id"))
        .distinct()
        .join(blocks.groupBy("conv_id").agg(last.alias("last")), "conv_id", "left")
        .select("conv_id", *(F.coalesce(f"last.{n}", F.lit(0)).cast("long").alias(n) for n in NODE))
    )
    ends = written(spark, ends, f"{folder}/ends")

    groups = blocks.select("block", "start_a", "start_b", "end_a", "end_b").distinct()
    forks = groups.groupBy("block", "start_a", "start_b").count().where("count > 1").drop("count")
    forks = written(spark, forks, f"{folder}/forks")

    none = F.lit(None).cast("long")
    root = [F.lit(0).cast("long").alias(n) for n in NODE] + [none.alias(n) for n in PARENT] + [F.lit(0).cast("long").alias("chars")]
    members = [F.count("*").alias("n_convs"), F.min("conv_id").alias("owner")]
    nodes = _by_node(blocks, forks, members).unionByName(ends.agg(*members).where("n_convs > 0").select(*root, "n_convs", "owner"))
    nodes = written(spark, nodes, f"{folder}/nodes")
    children = nodes.where("depth > 0").groupBy(*(F.col(p).alias(n) for p, n in zip(PARENT, NODE))).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
    saved = ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")
    nodes = written(spark, nodes.select("*", saved, F.floor(F.col("depth") / SEGMENT).alias("segment")), f"{folder}/sized")

    owned = nodes.groupBy(F.col("owner").alias("conv_id")).agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = [F.sum("saved").alias("saved_below"), F.sum("leaves").alias("n_leaves")]
    passed = _by_node(blocks.join(owned, "conv_id"), forks, below).select(*NODE, "saved_below", "n_leaves")
    passed = passed.unionByName(owned.agg(*below).where("n_leaves > 0").select(*root[:3], "saved_below", "n_leaves"))
    # The owner's nodes above this one are no part of its subtree.
    above = running_totals(nodes, "owner", "segment", ["depth"], [Total("above", F.col("saved"), F.sum, lambda x, y: x + y)], own_row=False)

    digests = ends.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").mapInPandas(_id_digests, "depth long, a long, b long, ends_sha256 string")
    parents = nodes.select(*(F.col(n).alias(p) for n, p in zip(NODE, PARENT)), F.col("owner").alias("parent_conv_id"))
    return (
        above.join(passed, NODE)
        .join(digests, NODE, "left")
        .join(parents, PARENT, "left")
        .select(
            F.col("owner").alias("conv_id"),
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            (F.col("saved_below") - F.coalesce("above", F.lit(0))).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(EMPTY)).alias("ends_sha256"),
        )
    )
