"""Licence notices in text, found by diagonal voting.

All runs of three words of every text are joined with those of the templates.
Matches of one copy lie on a diagonal: the distance between the place in the
text and the place in the template stays the same. Counts per diagonal show
whole phrases; neighbouring diagonals together show copies with words put in or
left out or changed, which have to cover enough of the template's words. Where
several notices fit the same words, the closest one counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barlytics.llm.tables import read_table

GRAM = 3
#: Phrases that count only word for word.
PHRASES = (("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc"))
#: Usual notices, which may be altered.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl-2", "licensed under the gnu general public license version 2"),
    ("gpl", "it under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by", "licensed under a creative commons attribution 3 0 unported license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 3 0 unported license"),
)
#: Diagonals at most so many words apart belong to one copy.
DRIFT = 3
#: Share of a notice's words that a copy's runs must cover. One changed word costs a notice of nine words up to three.
COVERAGE = 0.65
#: Copies whose middles are at most so many words apart stand on the same words.
SAME_PLACE = 4
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str = "text") -> Column:
    """Words of a text in lower case: digits, a-z and all non-ASCII characters."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def grams(words: str) -> Column:
    """Hashes of all runs of GRAM words."""
    last = F.size(words) - GRAM
    run = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(GRAM))))
    return F.when(last >= 0, run)


def _templates(spark: SparkSession, phrases: Sequence[tuple[str, str]], notices: Sequence[tuple[str, str]]) -> DataFrame:
    rows = [(i, label, text, i < len(phrases)) for i, (label, text) in enumerate([*phrases, *notices])]
    table = spark.createDataFrame(rows, "template int, label string, text string, exact boolean").withColumn("w", F.split("text", " "))
    return table.select("template", "label", "exact", F.size("w").alias("size"), F.posexplode(grams("w")).alias("place", "gram"))


def scan_licenses(spark: SparkSession, docs: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """Licence labels of every document.

    Returns per row of ``docs``: doc_id, n_words, n_base (places of whole
    phrases), first_word and last_word (their smallest and largest start),
    base_labels, labels (those of altered notices too) and score (the largest
    share of any template that was found). Null and empty texts have no words
    and labels, and a score of 0. Repeated rows get equal results. Phrases need
    three words at least.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), words().alias("w"))
    # The templates are the constants above, or a caller's short list.
    hits = texts.select("doc_id", "version", F.posexplode(grams("w")).alias("position", "gram")).join(F.broadcast(_templates(spark, phrases, notices)), "gram")
    diagonals = hits.groupBy("doc_id", "version", "template", "label", "exact", "size", (F.col("position") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places")
    )
    copy = Window.partitionBy("doc_id", "version", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -(1 << 30)).over(copy) > DRIFT)
    covered = F.transform("places", lambda p: F.sequence(p, p + GRAM - 1))
    merged = (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("copy", F.sum("apart").over(copy))
        .groupBy("doc_id", "version", "label", "exact", "size", "template", "copy")
        .agg(
            F.min("diagonal").alias("start"),
            (F.max("diagonal") - F.min("diagonal")).alias("shift"),
            F.floor((F.min(F.col("diagonal") + F.array_min("places")) + F.max(F.col("diagonal") + F.array_max("places"))) / 2).alias("middle"),
            F.size(F.array_distinct(F.flatten(F.flatten(F.collect_list(covered))))).alias("found"),
        )
        .withColumn("share", F.col("found") / F.col("size"))
        .withColumn("closeness", F.when(~F.col("exact") & (F.col("share") >= COVERAGE), 2 * F.col("found") - F.col("size") - F.col("shift")))
    )
    same_words = Window.partitionBy("doc_id", "version").orderBy("middle").rangeBetween(-SAME_PLACE, SAME_PLACE)
    merged = merged.withColumn("closest", F.max("closeness").over(same_words))
    whole = F.col("exact") & (F.col("share") == 1)
    valid = whole | F.coalesce(F.col("closeness") == F.col("closest"), F.lit(False))
    by_doc = merged.groupBy("doc_id", "version").agg(
        F.count_if(whole).alias("n_base"),
        F.min(F.when(whole, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(whole, F.col("start"))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(whole, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set(F.when(valid, F.col("label")))), ",").alias("labels"),
        F.max("share").alias("score"),
    )
    sizes = texts.select("doc_id", "version", F.size("w").cast("long").alias("n_words")).alias("d")
    return sizes.join(by_doc.alias("f"), F.expr("d.doc_id <=> f.doc_id and d.version = f.version"), "left").select(
        "d.doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of the whole ``documents`` table."""
    return scan_licenses(spark, read_table(spark, folder, "documents"))
