"""Secrets in text: known forms by pattern, and random strings by how badly they compress into tokens.

Ordinary words, even invented ones, reach several characters per token of a
byte-pair vocabulary. Keys and passwords hardly pass one. Digests and
identifiers made of such words are told apart before that test. Where words
surround a key, as in paths, its part of the run is tested by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm.tables import read_table
from barlytics.llm.tokens import default_folder, rank_encoding

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Runs that may be random, or hold a random part, are at least so long.
LEAST = 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST},}}")
#: Hexadecimal digests of the usual lengths (MD5 to SHA-512) and UUIDs.
DIGEST = re.compile(r"([0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128})|[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
#: Words, numbers and their joins, as in paths, slugs and names in code.
IDENTIFIER = re.compile(r"(?:(?>[A-Z]?[a-z]{2,})|(?>[A-Z]{2,}(?![a-z]))|[A-Za-z](?=[+/_=-]|$)|[0-9]+(?=[+/_=-]|$)|[+/_=-])+")
#: Parts of a run between separators; a digest or UUID is one part.
PART = re.compile(rf"(?<![A-Za-z0-9])(?:{DIGEST.pattern})(?![A-Za-z0-9])|[A-Za-z0-9]+")
#: Words in a name such as ``readHTTPHeader``.
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
#: Parts of up to so many characters can look like words by chance, and don't divide a random string.
CHANCE = 4
#: At most so many characters per token mark a random string.
CHARS_PER_TOKEN = 2.0

KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind string, start int, end int>>"
MASK = "[SECRET]"


def _dense(run: str, folder: str) -> bool:
    """Whether the run, or LEAST characters in a row of it, take too many tokens for words."""
    encoding = rank_encoding(folder)
    sizes = [len(piece) for piece in encoding.decode_tokens_bytes(encoding.encode_ordinary(run))]
    if len(run) <= CHARS_PER_TOKEN * len(sizes):
        return True
    first = size = 0
    for last, more in enumerate(sizes):
        size += more
        while size - sizes[first] >= LEAST:
            size -= sizes[first]
            first += 1
        if LEAST <= size <= CHARS_PER_TOKEN * (last + 1 - first):
            return True
    return False


@lru_cache(maxsize=100_000)
def _wordlike(part: str, folder: str) -> bool:
    """Whether a part is a digest, a number, or words that the vocabulary covers well."""
    if DIGEST.fullmatch(part):
        return True
    if not IDENTIFIER.fullmatch(part):
        return False
    counts = [(len(w), len(rank_encoding(folder).encode_ordinary(w))) for w in WORD.findall(part)]
    return all(tokens == 1 or size > CHARS_PER_TOKEN * tokens for size, tokens in counts)


def _random_spans(run: str, folder: str) -> list[tuple[int, int]]:
    """Where a run is random: all of it, or neighbouring parts between words."""
    if DIGEST.fullmatch(run):
        return []
    if not IDENTIFIER.fullmatch(run) and len(run) <= CHARS_PER_TOKEN * len(rank_encoding(folder).encode_ordinary(run)):
        return [(0, len(run))]
    groups: list[list[int]] = []
    joined = False
    for m in PART.finditer(run):
        size = m.end() - m.start()
        if _wordlike(m[0], folder):
            joined = joined and size <= CHANCE
        elif joined:
            groups[-1] = [groups[-1][0], m.end(), groups[-1][2] + size]
        else:
            groups.append([m.start(), m.end(), size])
            joined = True
    return [(a, b) for a, b, odd in groups if b - a >= LEAST and 2 * odd > b - a and _dense(run[a:b], folder)]


def _between(runs: Iterable[re.Match], known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """What is left of the runs without the known spans; both come in order."""
    at = 0
    for run in runs:
        start = run.start()
        while at < len(known) and known[at][1] <= start:
            at += 1
        i = at
        while i < len(known) and known[i][0] < run.end():
            yield start, known[i][0]
            start = max(start, known[i][1])
            i += 1
        at = max(at, i - 1)
        yield start, run.end()


def find_secrets(text: str | None, folder: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind; a null text has none."""
    if not text:
        return []
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known: list[tuple[int, int]] = []
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if known and start <= known[-1][1]:
            known[-1] = (known[-1][0], max(end, known[-1][1]))
        else:
            known.append((start, end))
    for start, end in _between(CANDIDATE.finditer(text), known):
        if end - start >= LEAST:
            spans += [("random", start + a, start + b) for a, b in _random_spans(text[start:end], folder)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: str = "text", folder: str | None = None) -> Column:
    """All secrets of a text column as an array of kind, start and end (in characters, end exclusive)."""
    folder = folder or default_folder()

    @F.pandas_udf(SPANS)
    def spans(column: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t, folder)] for t in column])

    return spans(text)


def redacted(text: str = "text", folder: str | None = None) -> Column:
    """The text with each secret, or run of overlapping ones, replaced by MASK; null stays null."""
    folder = folder or default_folder()

    @F.pandas_udf("string")
    def redact(column: pd.Series) -> pd.Series:
        out = []
        for text in column:
            parts, at = [], 0
            for _, start, end in find_secrets(text, folder):
                if start >= at:
                    parts += [text[at:start], MASK]
                at = max(at, end)
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pd.Series(out, dtype=object)

    return redact(text)


def secrets_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, and the spans as text with a digest of the patterned ones.

    Null and empty texts have none: counts of 0 and an empty ``spans``. Every
    row gives a row, repeated ones too.
    """
    found = read_table(spark, folder, "documents").select("doc_id", secret_spans().alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(joined(F.filter("found", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        joined("found").alias("spans"),
    )
