"""Near-duplicate documents by MinHash: banded minima propose pairs, full word sets decide.

1. Every text becomes a set of word shingles and a signature of many universal
   hash minima. Texts with equal sets fall into one class and go on as one.
2. Bands of the signature are hashed into buckets. Each member of a bucket is
   checked against the bucket's smallest member: first by signature, then on the
   full sets. Connected components join what was linked.
3. Buckets that still hold several components are searched for links between
   members other than the smallest, block by block within tasks. Only members
   that share one of their rarest shingles are compared, which loses no link.
   Only links are written, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm import words
from barlytics.llm.components import connected_components
from barlytics.llm.tables import broadcast_if_small, read_table, written
from barlytics.session import run_folder

BANDS = 40
ROWS = 5
#: Pairs whose signatures agree on less than this much below the threshold are dropped unseen:
#: over 6 standard deviations of the estimate at 0.8.
SIGNATURE_SLACK = 0.18
#: Shingles of one block in the comparison of a whole bucket (8 bytes each).
BLOCK_SHINGLES = 1_000_000

SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, signature array<int>"


def _coefficients(count: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20)
    return rng.integers(0, 1 << 31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1), rng.integers(0, 1 << 32, count, dtype=np.uint32)


def _sketches(frames: Iterator[pd.DataFrame], k: int, with_sets: bool) -> Iterator[pd.DataFrame]:
    scale, shift = _coefficients(BANDS * ROWS)
    for frame in frames:
        ids = frame["doc_id"]
        for first, texts in words.blocks(frame["text"].tolist()):
            hashes, starts = words.shingles(words.word_table(texts), k)
            sets = [np.unique(hashes[a:b]) for a, b in zip(starts[:-1], starts[1:])]
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            signature = np.zeros((len(sets), BANDS * ROWS), np.uint32)
            if len(full):
                together = np.concatenate(sets)
                begin = (np.cumsum(sizes) - sizes)[full]
                short = (together >> np.uint64(32)).astype(np.uint32)
                work = np.empty_like(short)
                for i in range(BANDS * ROWS):
                    np.multiply(short, scale[i], out=work)
                    np.add(work, shift[i], out=work)
                    signature[full, i] = np.minimum.reduceat(work, begin)
            out = pd.DataFrame(
                {
                    "doc_id": ids.iloc[first : first + len(texts)].to_numpy(),
                    "n_shingles": sizes,
                    "set_a": [s.sum(dtype=np.uint64).astype(np.int64) for s in sets],
                    "set_b": [words.mix(s).sum(dtype=np.uint64).astype(np.int64) for s in sets],
                    "signature": list(signature.view(np.int32)),
                }
            )
            if with_sets:
                out["shingles"] = [s.view(np.int64) for s in sets]
            yield out


def sketch(docs: DataFrame, k: int, with_sets: bool = False) -> DataFrame:
    """Per document with an id: size and fingerprints of its shingle set, and its signature."""
    schema = SKETCH + (", shingles array<long>" if with_sets else "")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    return rows.mapInPandas(lambda frames: _sketches(frames, k, with_sets), schema)


def _agreement(a: str, b: str) -> Column:
    same = F.zip_with(a, b, lambda x, y: F.when(x == y, 1).otherwise(0))
    return F.aggregate(same, F.lit(0), lambda total, x: total + x)


def _prefix_sizes(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many of its rarest shingles a set has to compare: two sets that are linked share one of them."""
    return sizes + (-percent * sizes) // 100 + 1


def _bucket_links(frame: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between different components among the rows of one pair of blocks of a bucket.

    Shingles are ordered by how many members have them. Linked sets overlap by so
    much that they share one of the first in that order, so each member outside
    the largest component is compared only with members that share one of these.
    """
    frame = frame.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
    ids, sizes = frame["doc_id"].to_numpy(), frame["n_shingles"].to_numpy()
    component = np.unique(frame["component"].to_numpy(), return_inverse=True)[1]
    out: list[tuple[int, int]] = []
    if component.max(initial=0) > 0:
        universe, codes, counts = np.unique(np.concatenate(frame["shingles"].tolist()), return_inverse=True, return_counts=True)
        rank = np.empty(len(universe), np.int32)
        rank[np.argsort(counts, kind="stable")] = np.arange(len(universe), dtype=np.int32)
        codes = rank[codes]
        begin = np.cumsum(sizes) - sizes
        for a, n in zip(begin, sizes):
            codes[a : a + n].sort()
        member = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        prefix = _prefix_sizes(sizes, percent)
        rare = np.arange(len(codes)) - begin[member] < prefix[member]
        by_shingle = np.argsort(codes[rare], kind="stable")
        holders = member[rare][by_shingle]
        bounds = np.searchsorted(codes[rare][by_shingle], np.arange(len(universe) + 1))
        marked = np.zeros(len(universe), bool)
        for i in np.flatnonzero(component != np.bincount(component).argmax()):
            own = codes[begin[i] : begin[i] + sizes[i]]
            near = np.unique(np.concatenate([holders[bounds[c] : bounds[c + 1]] for c in own[: prefix[i]]]))
            near = near[component[near] != component[i]]
            if not len(near):
                continue
            marked[own] = True
            shared = np.array([np.count_nonzero(marked[codes[begin[j] : begin[j] + sizes[j]]]) for j in near])
            marked[own] = False
            near = near[100 * shared >= percent * (sizes[near] + sizes[i] - shared)]
            others, at = np.unique(component[near], return_index=True)
            out.extend((int(ids[i]), int(ids[j])) for j in near[at])
            component[np.isin(component, others)] = component[i]
    return pd.DataFrame(out, columns=["a", "b"], dtype="int64")


def near_duplicates(spark: SparkSession, docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of k-word shingles overlap by ``percent`` or more of their union.

    Returns a row per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links, itself included) and kept (whether it
    is that document). Words are split at ASCII white space, with A-Z read as
    a-z. A text with fewer than k words has its whole word sequence as one
    shingle. Null, empty and blank texts have no shingles, link with nothing
    and are kept, as are rows without a doc_id, whose component_id is null.
    Repeated rows share their component. Other columns of ``docs`` are ignored.
    """
    folder = run_folder(spark, "near-duplicates")
    sketches = written(spark, sketch(docs, k), f"{folder}/sketches")
    filled = sketches.where("n_shingles > 0")
    classes = filled.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    heads = filled.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    band = F.explode(
        F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.slice("signature", i * ROWS + 1, F.lit(ROWS))))
    )
    members = heads.select("doc_id", "n_shingles", band.alias("bucket"))
    buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("members"), F.min("doc_id").alias("smallest"))
        .where("members > 1")
        .select("bucket", "smallest")
    )
    members = written(spark, members.join(buckets, "bucket"), f"{folder}/members")

    near_ids = written(spark, members.select("doc_id").distinct(), f"{folder}/near-ids")
    near_docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        broadcast_if_small(near_ids, near_ids.count()), "doc_id", "left_semi"
    )
    sets = written(spark, sketch(near_docs, k, with_sets=True).select("doc_id", "n_shingles", "signature", "shingles"), f"{folder}/sets")

    proposed = members.where("doc_id != smallest").select("doc_id", "smallest").distinct()
    other = sets.select(F.col("doc_id").alias("smallest"), F.col("n_shingles").alias("n"), F.col("signature").alias("s"), F.col("shingles").alias("t"))
    shared = F.size(F.array_intersect("shingles", "t"))
    links = (
        proposed.join(sets, "doc_id")
        .join(other, "smallest")
        .where(_agreement("signature", "s") >= F.lit(BANDS * ROWS * (percent / 100 - SIGNATURE_SLACK)))
        .where(100 * shared >= percent * (F.col("n_shingles") + F.col("n") - shared))
        .select(F.col("doc_id").alias("a"), F.col("smallest").alias("b"))
    )
    links = written(spark, links, f"{folder}/links")
    found = connected_components(spark, links, f"{folder}/first")

    placed = members.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    open_buckets = (
        placed.groupBy("bucket")
        .agg(
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.sum("n_shingles").alias("shingles"),
            F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("same_members"),
        )
        .where("low < high")
        # Bands often gather the very same documents; one such bucket is enough.
        .groupBy("same_members", "shingles")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    pairs = (
        placed.join(open_buckets, "bucket")
        .withColumn("own", block)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bucket", F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j"), "doc_id", "component")
    )
    rest = (
        pairs.join(sets.select("doc_id", "n_shingles", "shingles"), "doc_id")
        .groupBy("bucket", "i", "j")
        .applyInPandas(lambda frame: _bucket_links(frame, percent), "a long, b long")
    )
    all_links = found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(rest)
    final = connected_components(spark, all_links, f"{folder}/second")

    named = classes.join(final.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "first_id").alias("component_id")
    )
    with_id = sketches.join(named, ["set_a", "set_b", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    without_id = sketch(docs.where("doc_id is null").select(F.lit(0).alias("doc_id"), "text"), k).select(
        F.lit(None).cast("long").alias("doc_id"), "n_shingles", F.lit(None).cast("long").alias("component_id")
    )
    return with_id.union(without_id).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each group of near duplicates, with all columns of ``docs``.

    Rows that repeat both doc_id and text count once. Where one doc_id has
    several texts, each text is judged by itself. Rows without a doc_id stay.
    """
    folder = run_folder(spark, "distinct-texts")
    ids = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = written(spark, ids, f"{folder}/repeated")
    n_repeated = repeated.count()
    keyed = docs.withColumn("_row_key", F.col("doc_id").cast("long"))
    if n_repeated:
        repeated = broadcast_if_small(repeated, n_repeated)
        versions = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
        versions = written(spark, versions.withColumn("_row_key", F.xxhash64("doc_id", "text")), f"{folder}/versions")
        keyed = keyed.join(repeated, "doc_id", "left_anti").unionByName(versions)
    groups = near_duplicates(spark, keyed.select(F.col("_row_key").alias("doc_id"), "text"), k, percent)
    dropped = written(spark, groups.where("not kept").select(F.col("doc_id").alias("_row_key")), f"{folder}/dropped")
    return keyed.join(broadcast_if_small(dropped, dropped.count()), "_row_key", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table by shingles of two words."""
    return near_duplicates(spark, read_table(spark, folder, "documents"), k=2)
