"""Chat turns as marked training text that can be read back exactly.

    [INST]user text[/INST]<s>assistant text</s>[TURN]role[ROLE]any other text[/TURN]

Control strings inside texts get a backslash after their first character, so
that a reader never takes them for marks; backslashes that stand there already
gain one more, so that nothing is lost. Such turns are parsed again and compared.
Losses are taken on what stands between <s> and </s>.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CONTROL = r"(/?(?:s>|INST\]|TURN\])|ROLE\])"
_PLAIN = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(r"\[INST\](?P<user>.*?)\[/INST\]|<s>(?P<assistant>.*?)</s>|\[TURN\](?P<role>.*?)\[ROLE\](?P<other>.*?)\[/TURN\]", re.DOTALL)

SUMMARY = "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn; fails on anything that isn't a row of whole turns."""
    turns, at = [], 0
    while at < len(formatted):
        m = _TURN.match(formatted, at)
        if not m:
            raise ValueError(f"no turn at character {at}")
        role = m.lastgroup if m.lastgroup != "other" else unescape(m["role"])
        turns.append((role, unescape(m[m.lastgroup])))
        at = m.end()
    return turns


def render(role: str, text: str) -> str:
    """One turn as formatted text that parses into exactly this role and text."""

    def marked(role_body: str, body: str) -> str:
        if role == "user":
            return f"[INST]{body}[/INST]"
        if role == "assistant":
            return f"<s>{body}</s>"
        return f"[TURN]{role_body}[ROLE]{body}[/TURN]"

    out = marked(role, text)
    if not _PLAIN.search(role + "\n" + text):
        return out
    out = marked(escape(role), escape(text))
    if parse(out) != [(role, text)]:
        raise ValueError("a turn can't be read back")
    return out


def format_turns(conversations: DataFrame) -> DataFrame:
    """Each turn of ``conversations`` with its formatted text, in the column ``formatted``.

    A conversation's training text is its turns' texts put together by turn;
    equal or missing turn numbers are ordered by role and text, missing ones
    first. Null texts and roles are read as empty. Repeated rows are turns of
    their own.
    """

    @F.pandas_udf("string")
    def formatted(role: pd.Series, text: pd.Series) -> pd.Series:
        return pd.Series([render(r, t) for r, t in zip(role, text)], dtype=object)

    filled = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    return conversations.select("conv_id", "turn", *filled).withColumn("formatted", formatted("role", "text"))


def _summaries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Parse formatted text back, in order, keeping only running digests of the open conversation."""
    current: object = frames  # matches no conversation
    state: list = []
    out: list[tuple] = []
    for frame in frames:
        for conv, formatted in zip(frame["conv_id"], frame["formatted"]):
            if conv != current or not state:
                if state:
                    out.append(_closed(current, state))
                current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in parse(formatted):
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                if role == "assistant":
                    state[2] += len(text)
                    state[3].update(text.encode("utf-8", "surrogatepass"))
            state[4] += len(formatted)
        yield pd.DataFrame(out, columns=[c.split()[0] for c in SUMMARY.split(", ")])
        out = []
    if state:
        yield pd.DataFrame([_closed(current, state)], columns=[c.split()[0] for c in SUMMARY.split(", ")])


def _closed(conv: object, state: list) -> tuple:
    turns, all_text, loss, loss_text, size = state
    return conv, turns, all_text.hexdigest(), loss, loss_text.hexdigest(), size


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted turns of each conversation say: counts and digests of all and of learned text.

    A digest needs a conversation's turns one after the other, so they stream
    through one task in order; only the digest's state is held.
    """
    ordered = (
        formatted.select(F.col("conv_id").cast("string").alias("conv_id"), "turn", "role", "text", "formatted")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "formatted")
    )
    kind = formatted.schema["conv_id"].dataType
    return ordered.mapInPandas(_summaries, SUMMARY).withColumn("conv_id", F.col("conv_id").cast(kind))
