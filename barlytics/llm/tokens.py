"""Token ids of whole texts by a byte-level BPE vocabulary, remembered per fragment.

The vocabulary's split pattern never joins characters across the start of a
word, so a text's ids are those of its space-led fragments put together. Most
fragments occur again and again; their ids are kept as bytes.
"""

from __future__ import annotations

import base64
import json
import os
import re
from functools import cached_property, lru_cache

import numpy as np

VOCABULARY = "byte_bpe_50k"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FRAGMENT = re.compile(r" ?\S+|\s+(?!\S)|\s+")
#: Characters that Python counts as white space and the split pattern doesn't.
OTHER_SPACE = re.compile("[\x1c-\x1f]")
#: Fragments remembered by each Python worker, some 100 bytes each.
REMEMBERED = 400_000


def default_folder() -> str:
    return os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=2)
def rank_encoding(folder: str, vocabulary: str = VOCABULARY):
    """The vocabulary's rank file as an encoder of ordinary text."""
    import tiktoken

    with open(os.path.join(folder, f"{vocabulary}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(vocabulary, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _added_tokens(path: str) -> list[str]:
    """Texts that the tokenizer takes as one token each, before it splits anything."""
    with open(path, encoding="utf-8") as lines:
        text = lines.read()
    start = text.index("[", text.index('"added_tokens"'))
    return [token["content"] for token in json.JSONDecoder().raw_decode(text, start)[0]]


class Tokens(dict):
    """Maps a fragment to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, folder: str, vocabulary: str = VOCABULARY):
        self.ranks = rank_encoding(folder, vocabulary)
        self.path = os.path.join(folder, f"{vocabulary}.json")
        self.special = _added_tokens(self.path)

    @cached_property
    def whole(self):
        """The vocabulary's own tokenizer, which takes some 60 MB and is rarely needed."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def __missing__(self, fragment: str) -> bytes:
        ids = np.array(self.ranks.encode_ordinary(fragment), "<u4").tobytes()
        if len(self) < REMEMBERED and len(fragment) < 64:
            self[fragment] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a text, as the vocabulary's own tokenizer gives them without adding any; null is empty."""
        if not text:
            return b""
        if OTHER_SPACE.search(text) or any(s in text for s in self.special):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, FRAGMENT.findall(text)))


@lru_cache(maxsize=1)
def shared_tokens(folder: str, vocabulary: str = VOCABULARY) -> Tokens:
    """One memory of fragments per Python worker."""
    return Tokens(folder, vocabulary)
