"""Pack documents into training sequences of bounded length, in order and with little padding.

Each task strings its documents' token ids together and chooses where sequences
end by dynamic programming over document ends and sentence ends. The cost is
padding plus a penalty for cutting a document, and for cutting a sentence. A
queue of falling costs yields the best start for each end in constant time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm.tables import read_table
from barlytics.llm.tokens import default_folder, shared_tokens

LENGTH = 2048
END = 1
#: Cost of a cut, in tokens of padding: between sentences of a document, and inside a sentence.
SENTENCE_CUT, WORD_CUT = 4, 12
#: Cost of a sequence of its own, so that short ones are made only where they save much padding.
SEQUENCE = 512
#: Stretches without a sentence end may be cut at every so many tokens.
STRETCH = 64
#: Tokens that are cut together; the open sequence at their end goes on into the next block.
BLOCK = 1 << 19

PIECES = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


def padding(length: int) -> int:
    """Sequences are padded to the full length, unless theirs is a power of two."""
    return 0 if length & (length - 1) == 0 else LENGTH - length


def cuts(at: np.ndarray, penalty: np.ndarray) -> list[int]:
    """The cheapest ends of sequences: a choice of the positions ``at``, which rise from 0 by at most LENGTH.

    The last position is always an end.
    """
    partners: dict[int, list[int]] = {}
    size = 1
    while size < LENGTH:
        near = np.searchsorted(at, at - size)
        for j in np.flatnonzero((at >= size) & (at[near] == at - size)).tolist():
            partners.setdefault(j, []).append(int(near[j]))
        size *= 2
    position, extra = at.tolist(), penalty.tolist()
    cost, start = [0] * len(position), [0] * len(position)
    best: deque[tuple[int, int]] = deque([(0, 0)])
    for j in range(1, len(position)):
        here = position[j]
        while position[best[0][1]] < here - LENGTH:
            best.popleft()
        value, i = best[0]
        value += LENGTH - here
        for k in partners.get(j, ()):
            if cost[k] < value:
                value, i = cost[k], k
        cost[j], start[j] = value + extra[j] + SEQUENCE, i
        key = cost[j] + here
        while best and best[-1][0] >= key:
            best.pop()
        best.append((key, j))
    ends = [len(position) - 1]
    while start[ends[-1]]:
        ends.append(start[ends[-1]])
    return [position[j] for j in reversed(ends)]


def _places(ids: np.ndarray, doc_ends: np.ndarray, sentence_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sequences may end, and what each such cut costs."""
    ends = np.flatnonzero(sentence_end[ids]) + 1
    known = np.union1d(np.append(ends, [0, len(ids)]), doc_ends)
    gaps = np.diff(known)
    extra = [np.arange(known[i] + STRETCH, known[i + 1], STRETCH) for i in np.flatnonzero(gaps > 4 * STRETCH)]
    at = np.union1d(known, np.concatenate(extra)) if extra else known
    penalty = np.full(len(at), WORD_CUT)
    penalty[np.searchsorted(at, ends)] = SENTENCE_CUT
    penalty[np.searchsorted(at, doc_ends)] = 0
    return at, penalty


def _tail(length: int) -> list[int]:
    """Ends of the last sequences of a task: whole, or as powers of two where that costs less than padding."""
    bits = [1 << b for b in range(LENGTH.bit_length(), -1, -1) if length >> b & 1]
    if (WORD_CUT + SEQUENCE) * (len(bits) - 1) < padding(length):
        return np.cumsum(bits).tolist()
    return [length] if length else []


def _pieces(waiting: list[tuple], sentence_end: np.ndarray, sequence: int, last: bool) -> tuple[pd.DataFrame, list[tuple]]:
    """Rows of the sequences cut from the waiting documents, and what stays open; nothing does at the last call."""
    docs, before, totals, parts = zip(*waiting)
    ids = np.concatenate(parts)
    doc_ends = np.cumsum([len(p) for p in parts])
    ends = cuts(*_places(ids, doc_ends, sentence_end))
    opened = ends[-2] if len(ends) > 1 else 0
    ends = np.array(ends[:-1] + ([opened + e for e in _tail(len(ids) - opened)] if last else []), np.int64)
    done = ends[-1] if len(ends) else 0
    bounds = np.union1d(np.append(ends, 0), doc_ends[doc_ends < done])
    begin, stop = bounds[:-1], bounds[1:]
    doc = np.searchsorted(doc_ends, begin, "right")
    number = np.searchsorted(ends, begin, "right")
    within = np.array(before) - np.append(0, doc_ends[:-1])
    rows = pd.DataFrame(
        {
            "doc_id": pd.array([docs[d] for d in doc], "Int64"),
            "start": begin + within[doc],
            "length": stop - begin,
            "tokens": [ids[a:b].tobytes() for a, b in zip(begin, stop)],
            "doc_tokens": np.array(totals)[doc],
            "sequence_id": sequence + number,
            "offset": begin - np.append(0, ends)[number],
        }
    )
    rest = []
    for i in range(int(np.searchsorted(doc_ends, done, "right")), len(parts)):
        skip = max(0, int(done - (doc_ends[i] - len(parts[i]))))
        rest.append((docs[i], before[i] + skip, totals[i], parts[i][skip:]))
    return rows, rest


def _packed(frames: Iterator[pd.DataFrame], folder: str) -> Iterator[pd.DataFrame]:
    tokens = shared_tokens(folder)
    texts = tokens.ranks.decode_tokens_bytes(list(range(tokens.ranks.n_vocab - 1)))
    sentence_end = np.zeros(1 << 17, bool)
    sentence_end[: len(texts)] = [t[-1:] in (b".", b"!", b"?") or b"\n" in t for t in texts]
    sequence = TaskContext.get().partitionId() << 32
    end = np.array([END], "<u4").tobytes()
    waiting: list[tuple] = []
    size = 0
    for frame in frames:
        for doc, text in zip(frame["doc_id"].tolist(), frame["text"].tolist()):
            ids = np.frombuffer(tokens.encode(text) + end, "<u4")
            waiting.append((None if pd.isna(doc) else int(doc), 0, len(ids), ids))
            size += len(ids)
            if size >= BLOCK:
                rows, waiting = _pieces(waiting, sentence_end, sequence, last=False)
                sequence += rows["sequence_id"].nunique()
                size = sum(len(w[3]) for w in waiting)
                yield rows
    if waiting:
        yield _pieces(waiting, sentence_end, sequence, last=True)[0]


def pack(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Pack all texts into sequences of at most LENGTH tokens; ``folder`` holds the vocabulary files.

    A document's tokens are its text's ids and one END; a null or empty text has
    only that. Returns a row per piece of a document: doc_id, start (the
    document's tokens before the piece), length, tokens (little-endian unsigned
    32-bit ids), doc_tokens, sequence_id and offset in that sequence. Documents
    keep their order within each partition of ``docs``, which should come from a
    stored table so that a repeated task gives the same sequences. Repeated rows
    are packed as often as they occur; other columns are ignored.
    """
    folder = folder or default_folder()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInPandas(lambda frames: _packed(frames, folder), PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole ``documents`` table; each piece with a checksum in place of its tokens."""
    return pack(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
