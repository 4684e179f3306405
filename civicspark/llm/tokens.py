"""Byte-level BPE token ids, read from a public vocabulary file of ranks."""

from __future__ import annotations

import base64
import re
from array import array
from functools import lru_cache

import numpy as np
import tiktoken

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_CACHED = 200_000


class _Chunks(dict):
    """Ids, as bytes, of a space followed by the key. Emptied when full."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= MAX_CACHED:
            self.clear()
        ids = self[chunk] = array("I", self._encode(" " + chunk)).tobytes()
        return ids


class Encoder:
    """Encodes whole texts. Strings of special tokens are ordinary text.

    Texts repeat words, so ids are looked up per space-separated chunk. A
    chunk's ids do not depend on its neighbours unless white space follows a
    space; texts where it does are encoded in one piece.
    """

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._chunks = _Chunks(self._encode)
        self._spaces = re.compile(r" (\s|$)")
        self.byte_lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self.byte_lengths[rank] = len(token)

    def ids(self, text: str) -> np.ndarray:
        if self._spaces.search(text):
            return np.array(self._encode(text), dtype="<u4")
        first, *rest = text.split(" ")
        head = array("I", self._encode(first)).tobytes()
        return np.frombuffer(head + b"".join(map(self._chunks.__getitem__, rest)), dtype="<u4")


@lru_cache(maxsize=1)
def encoder(ranks_path: str) -> Encoder:
    """One encoder per Python worker."""
    return Encoder(ranks_path)
