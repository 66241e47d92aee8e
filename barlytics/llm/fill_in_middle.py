"""Documents rearranged so that a model learns to fill a gap: the middle is moved behind prefix and suffix.

Texts may be cut between any two characters, or only before words or lines. A
wavelet matrix over the classes of a block's bytes counts those places; the two
places drawn for a text are found by bisection on the counts.

    psm: <P>prefix<S>suffix<M>middle      spm: <S>suffix<P>prefix<M>middle
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm import words
from barlytics.llm.tables import read_table
from barlytics.llm.wavelet import WaveletMatrix

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = f"{PREFIX}|{SUFFIX}|{MIDDLE}"

#: Classes of bytes, and after which of them each kind of unit begins.
_INNER, _CHARACTER, _WORD, _LINE = range(4)
UNITS = {"characters": (_CHARACTER, _WORD, _LINE), "words": (_WORD, _LINE), "lines": (_LINE,)}


def _classes(buffer: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """What begins at each byte of the joined texts: a line, a word, another character, or none."""
    before = np.append(np.uint8(10), buffer)[:-1]
    out = np.where((buffer & 0xC0) == 0x80, _INNER, _CHARACTER).astype(np.uint8)
    out[words.NOT_SPACE[buffer] & ~words.NOT_SPACE[before]] = _WORD
    out[before == 10] = _LINE
    out[starts[starts < len(buffer)]] = _LINE
    return out


def cut(texts: list[bytes], first: np.ndarray, second: np.ndarray, unit: str = "characters") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two cuts of each text, in bytes, and its number of units.

    Of n units, ``first`` and ``second`` modulo n + 1 are left of the two cuts,
    the smaller one first.
    """
    stop = np.cumsum([len(t) for t in texts])
    start = stop - [len(t) for t in texts]
    matrix = WaveletMatrix(_classes(np.frombuffer(b"".join(texts), np.uint8), start), bits=2)
    kinds = UNITS[unit]
    before = matrix.count(kinds, start)
    n = matrix.count(kinds, stop) - before
    a, b = first % (n + 1), second % (n + 1)
    places = [np.where(k < n, matrix.locate(kinds, before + k), stop) - start for k in (np.minimum(a, b), np.maximum(a, b))]
    return places[0], places[1], n


def _parts(text: Column, first: Column, second: Column, unit: str) -> Column:
    """Prefix, middle and suffix of a text by two draws."""

    @F.pandas_udf("prefix string, middle string, suffix string")
    def parts(column: pd.Series, one: pd.Series, two: pd.Series) -> pd.DataFrame:
        out = []
        one, two = one.to_numpy(np.int64), two.to_numpy(np.int64)
        for at, texts in words.blocks(column.tolist()):
            here = slice(at, at + len(texts))
            left, right, _ = cut(texts, one[here], two[here], unit)
            decoded = lambda data: data.decode("utf-8", "surrogatepass")
            out += [(decoded(t[:a]), decoded(t[a:b]), decoded(t[b:])) for t, a, b in zip(texts, left.tolist(), right.tolist())]
        return pd.DataFrame(out, columns=["prefix", "middle", "suffix"], dtype=object)

    return parts(text, first, second)


def fill_in_middle(docs: DataFrame, unit: str = "characters", percent: int = 90, suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """Rearrange ``percent`` of the documents, of them ``suffix_first_percent`` with the suffix in front.

    Returns per row of ``docs``: doc_id, form (plain, psm or spm), output,
    prefix_chars and middle_chars (null for plain). Texts that hold one of the
    marks stay plain, as do empty ones; null counts as empty. All choices come
    from a digest of seed and doc_id, so repeated rows and repeated runs agree;
    rows without a doc_id share one draw. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *(draw(i).alias(f"draw_{i}") for i in range(4)))
    marked = F.greatest(*(F.contains("text", F.lit(m)) for m in (PREFIX, SUFFIX, MIDDLE)))
    plain = (F.col("text") == "") | marked | (F.col("draw_2") % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("draw_3") % 100 < suffix_first_percent, "spm").otherwise("psm")
    part = _parts(F.col("text"), F.col("draw_0"), F.col("draw_1"), unit)
    rows = texts.select("doc_id", "text", form.alias("form"), part.alias("part"))
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), "part.prefix", F.lit(SUFFIX), "part.suffix", F.lit(MIDDLE), "part.middle"))
        .otherwise(F.concat(F.lit(SUFFIX), "part.suffix", F.lit(PREFIX), "part.prefix", F.lit(MIDDLE), "part.middle"))
    )
    size = lambda name: F.when(F.col("form") != "plain", F.length(f"part.{name}").cast("long"))
    return rows.select("doc_id", "form", output.alias("output"), size("prefix").alias("prefix_chars"), size("middle").alias("middle_chars"))


def restored(form: str = "form", output: str = "output") -> Column:
    """The original text, from a rearranged one and its form."""
    part = lambda i: F.get(F.split(output, MARKS), F.lit(i))
    return (
        F.when(F.col(form) == "plain", F.col(output))
        .when(F.col(form) == "psm", F.concat(part(1), part(3), part(2)))
        .otherwise(F.concat(part(2), part(3), part(1)))
    )


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange the whole ``documents`` table; digests stand for the output and for the text read back from it."""
    done = fill_in_middle(read_table(spark, folder, "documents"))
    back = restored()
    return done.select(
        "doc_id",
        F.length(back).cast("long").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(back, 256).alias("restored_sha256"),
    )
