"""Benchmark passages in documents, also with other numbers, names and units put in.

Texts are read as templates: numbers, units after a number, and capitalised
words inside sentences become typed slots. Windows of template words are
hash-joined between documents and benchmark. Matches are aligned, and a run
counts only if equal slot values of the item stay equal in the document.
Word-for-word copies are also found by the hash of the whole item, as short
items and those made of numbers have few template windows or none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm import words
from barlytics.llm.tables import broadcast_if_small, read_table, written
from barlytics.session import run_folder

WINDOW = 5
#: Words of a window that must not be slots; a capitalised first word counts as one of them.
LITERALS = 3
#: An item is found if this share of its windows is, or a run of so many words.
COVERAGE = 0.8
RUN_WORDS = 13
#: Up to so many benchmark windows are sent to all tasks (8 bytes each), which then pass on only
#: windows that will match; a larger benchmark is joined with all windows. Whole items are sent
#: in portions of this size, with a pass over the documents for each.
SENT_WINDOWS = 2_000_000

UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometers kilometres "
    "g kg mg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons "
    "ml l liter liters litre litres gallon gallons cup cups "
    "s sec min h hr second seconds minute minutes hour hours day days week weeks month months year years "
    "percent degrees dollars euros cents usd eur kmh mph"
).split()
_UNIT_HASHES = np.sort(words.word_table([" ".join(UNITS).encode()], words.ALPHANUMERIC).hash)
_NUMBER, _UNIT, _NAME = (np.uint64(n) for n in (1, 2, 3))
_STOPS = words.byte_classes(b".!?:\n\"")

WINDOWS = "id long, position int, window long, slots array<long>"
WHOLES = "id long, words int, head long, whole long"


def _templates(texts: list[bytes]) -> tuple[words.WordTable, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of the texts, their hashes with slots replaced, which are slots, names, and capitalised sentence openers."""
    table = words.word_table(texts, words.ALPHANUMERIC)
    lead = table.buffer[table.start]
    second = table.buffer[np.minimum(table.start + 1, len(table.buffer) - 1)]
    number = (lead >= 48) & (lead <= 57)
    after_number = np.append(False, number[:-1])
    at = np.minimum(np.searchsorted(_UNIT_HASHES, table.hash), len(_UNIT_HASHES) - 1)
    unit = after_number & (_UNIT_HASHES[at] == table.hash)
    stops = np.cumsum(_STOPS[table.buffer])
    opens = np.append(True, stops[table.start[1:]] > stops[table.end[:-1] - 1])[: len(lead)]
    opens[table.first[:-1][table.counts() > 0]] = True
    capital = (lead >= 65) & (lead <= 90) | (lead == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    name = capital & ~opens & ~number & ~unit
    hashes = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], table.hash)
    return table, hashes, number | unit | name, name, capital & opens & ~number & ~unit


def _windows(frames: Iterator[pd.DataFrame], wanted: np.ndarray | None) -> Iterator[pd.DataFrame]:
    for frame in frames:
        ids = frame["id"].to_numpy()
        for first, texts in words.blocks(frame["text"].tolist()):
            table, hashes, slot, name, opener = _templates(texts)
            original, table.hash = table.hash, hashes
            found, starts = words.shingles(table, WINDOW)
            text = np.repeat(np.arange(len(texts)), np.diff(starts))
            position = np.arange(len(found)) - starts[text]
            begin = table.first[text] + position
            # What precedes a copy decides whether its first word opens a sentence, so openers are read as names too.
            again = np.flatnonzero((table.counts()[text] >= WINDOW) & opener[begin])
            named = words.mix(np.full(len(again), WINDOW, np.uint64) + _NAME)
            for j in range(1, WINDOW):
                named = words.mix(named + hashes[begin[again] + j])
            opening = np.arange(len(found) + len(again)) >= len(found)
            found = np.append(found, named)
            text, position, begin = (np.append(x, x[again]) for x in (text, position, begin))
            literals = np.append(0, np.cumsum(~slot))
            stop = np.minimum(begin + WINDOW, len(slot))
            use = (table.counts()[text] >= WINDOW) & (literals[stop] - literals[begin] + name[begin] >= LITERALS)
            if wanted is not None:
                use &= wanted[np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)] == found
            use = np.flatnonzero(use)
            inside = begin[use][:, None] + np.arange(WINDOW)
            values = original.view(np.int64)
            yield pd.DataFrame(
                {
                    "id": ids[first + text[use]],
                    "position": position[use].astype(np.int32),
                    "window": found[use].view(np.int64),
                    "slots": pd.Series([np.append(np.zeros(o, np.int64), values[i[slot[i]]]) for i, o in zip(inside, opening[use].astype(int))], dtype=object),
                }
            )


def template_windows(texts: DataFrame, id_column: str, wanted: np.ndarray | None = None) -> DataFrame:
    """Template windows of each text: hash, position, and the values in its slots (0 for an opener read as a name)."""
    rows = texts.select(F.col(id_column).cast("long").alias("id"), "text").where("id is not null")
    return rows.mapInPandas(lambda frames: _windows(frames, wanted), WINDOWS)


def _head_words(count: np.ndarray) -> np.ndarray:
    """The largest power of two up to each count, so that few lengths have to be looked up."""
    return 1 << (np.frexp(count)[1].astype(np.int64) - 1)


def _wholes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        ids = frame["id"].to_numpy()
        for first, texts in words.blocks(frame["text"].tolist()):
            table = words.word_table(texts, words.ALPHANUMERIC)
            sums, text = words.running_sums(table), np.flatnonzero(table.counts())
            at, count = table.first[text], table.counts()[text]
            head, whole = (words.run_hashes(sums, at, n).view(np.int64) for n in (_head_words(count), count))
            yield pd.DataFrame({"id": ids[first + text], "words": count.astype(np.int32), "head": head, "whole": whole})


def _copies(frames: Iterator[pd.DataFrame], keys: pd.DataFrame) -> Iterator[pd.DataFrame]:
    wholes = np.unique(keys["whole"].to_numpy())
    heads = keys[["head", "words"]].drop_duplicates().sort_values("head")
    size = _head_words(heads["words"].to_numpy())
    levels = [(n, heads["head"].to_numpy()[size == n], heads["words"].to_numpy()[size == n]) for n in np.unique(size)]
    for frame in frames:
        ids = frame["id"].to_numpy()
        for first, texts in words.blocks(frame["text"].tolist()):
            table = words.word_table(texts, words.ALPHANUMERIC)
            sums, text = words.running_sums(table), table.text_of_word()
            left = table.first[text + 1] - np.arange(len(text))
            for n, head, count in levels:
                at = np.flatnonzero(left >= n)
                found = words.run_hashes(sums, at, n).view(np.int64)
                low = np.searchsorted(head, found)
                hit = np.flatnonzero(head[np.minimum(low, len(head) - 1)] == found)
                at, low, lengths = at[hit], low[hit], np.searchsorted(head, found[hit], "right") - low[hit]
                # One head can begin items of several lengths.
                place = np.arange(lengths.sum()) + np.repeat(low - (np.cumsum(lengths) - lengths), lengths)
                at, total = np.repeat(at, lengths), count[place]
                at, total = at[left[at] >= total], total[left[at] >= total]
                whole = words.run_hashes(sums, at, total).view(np.int64)
                known = wholes[np.minimum(np.searchsorted(wholes, whole), len(wholes) - 1)] == whole
                yield pd.DataFrame({"id": ids[first + text[at[known]]], "whole": whole[known]}).drop_duplicates()


def copied_items(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, folder: str) -> DataFrame:
    """Pairs of a document and an item whose whole word sequence it holds, in any case: doc_id, item_id and the item's words."""
    texts = lambda table, key: table.select(F.col(key).cast("long").alias("id"), "text").where("id is not null")
    items = written(spark, texts(benchmark, "item_id").mapInPandas(_wholes, WHOLES).distinct(), f"{folder}/wholes")
    keys = items.select("words", "head", "whole").distinct()
    count = keys.count()
    portions = -(-count // SENT_WINDOWS)
    found = spark.createDataFrame([], "id long, whole long")
    for i in range(portions):
        sent = keys.where(F.pmod("whole", F.lit(portions)) == i).toPandas()
        found = found.union(texts(docs, "doc_id").mapInPandas(lambda frames, sent=sent: _copies(frames, sent), "id long, whole long"))
    items = broadcast_if_small(items.select(F.col("id").alias("item_id"), "words", "whole"), count)
    return found.withColumnRenamed("id", "doc_id").join(items, "whole").select("doc_id", "item_id", "words")


def _longest_run(places: str) -> Column:
    """Words of the longest stretch that matching windows cover without a gap; ``places`` rise."""
    state = lambda first, last, best: F.struct(first.alias("first"), last.alias("last"), best.alias("best"))
    never = F.lit(-2 * WINDOW)

    def add(s: Column, place: Column) -> Column:
        first = F.when(place <= s["last"] + WINDOW, s["first"]).otherwise(place)
        return state(first, place, F.greatest(s["best"], place - first + WINDOW))

    return F.aggregate(places, state(never, never, F.lit(0)), add, lambda s: s["best"])


def contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns doc_id, item_id, windows_found, windows (of the item) and
    longest_run (words). A word-for-word copy counts for items of any length;
    one that has no windows gives 0 of 0. Texts without words, null ones
    included, match nothing, and neither do rows without an id. Repeated rows of
    either table change nothing, and other columns are ignored.
    """
    folder = run_folder(spark, "decontamination")
    items = template_windows(benchmark, "item_id").dropDuplicates(["id", "position", "window"])
    items = written(spark, items, f"{folder}/items")
    hashes = items.select("window").distinct()
    count = hashes.count()
    if not count:
        wanted = np.zeros(1, np.uint64)
    else:
        wanted = np.sort(hashes.toPandas()["window"].to_numpy().view(np.uint64)) if count <= SENT_WINDOWS else None
    hits = written(spark, template_windows(docs, "doc_id", wanted), f"{folder}/hits")
    matches = hits.select(F.col("id").alias("doc_id"), "position", "window", F.col("slots").alias("values")).join(
        items.select(F.col("id").alias("item_id"), F.col("position").alias("place"), "window", "slots"), "window"
    )
    runs = (
        matches.groupBy("doc_id", "item_id", (F.col("position") - F.col("place")).alias("shift"))
        .agg(
            F.array_distinct(F.flatten(F.collect_list(F.filter(F.arrays_zip("slots", "values"), lambda p: (p["slots"] != 0) & (p["values"] != 0))))).alias("pairs"),
            F.array_sort(F.collect_set("place")).alias("places"),
        )
        .where(F.size("pairs") == F.size(F.array_distinct(F.col("pairs.slots"))))
        .withColumn("longest_run", _longest_run("places"))
    )
    sizes = items.groupBy(F.col("id").alias("item_id")).agg(F.count_distinct("position").alias("windows"))
    copies = copied_items(spark, docs, benchmark, folder).select("doc_id", "item_id", F.array().cast("array<int>").alias("places"), "words", F.lit(True))
    return (
        runs.select("doc_id", "item_id", "places", "longest_run", F.lit(False).alias("copied"))
        .union(copies)
        .groupBy("doc_id", "item_id")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("windows_found"),
            F.max("longest_run").alias("longest_run"),
            F.max("copied").alias("copied"),
        )
        .join(sizes, "item_id", "left")
        .where(F.col("copied") | (F.col("windows_found") >= COVERAGE * F.col("windows")) | (F.col("longest_run") >= RUN_WORDS))
        .select("doc_id", "item_id", "windows_found", F.coalesce("windows", F.lit(0)).alias("windows"), "longest_run")
    )


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the whole ``documents`` table."""
    return contaminated(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def without_benchmark(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    found = contaminated(spark, docs, benchmark).select("doc_id").distinct()
    found = written(spark, found, f"{run_folder(spark, 'contaminated')}/ids")
    return docs.join(broadcast_if_small(found, found.count()), "doc_id", "left_anti").select(docs.columns)
