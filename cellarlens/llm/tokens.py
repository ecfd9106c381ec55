"""Fast encoding of whole texts with a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: How the vocabulary's tokenizer cuts a text before it merges bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Entries of the word cache; it is emptied when full, so a worker's memory stays bounded.
_CACHE_SIZE = 150_000


def _byte_of_symbol() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others as symbols from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _WordCache(dict):
    """Ids of a word with a space before it, as little-endian 32-bit numbers.

    Words that touch further white space are None: there the cut depends on their neighbours.
    """

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes | None:
        ids = None
        if word and not word[0].isspace() and not word[-1].isspace():
            ids = self._encode(" " + word)
        if len(word) <= 40:
            if len(self) >= _CACHE_SIZE:
                self.clear()
            self[word] = ids
        return ids


class Encoder:
    """Encodes texts to the ids that the vocabulary's own tokenizer gives, adding no special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = _byte_of_symbol()
        ranks = {bytes(byte[c] for c in token): rank
                 for token, rank in spec["model"]["vocab"].items() if token not in special}
        self._bpe = tiktoken.Encoding("corpus", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._words = _WordCache(self._plain)
        self._added = {content: np.array([i], "<u4").tobytes() for content, i in special.items()}
        longest_first = sorted(map(re.escape, special), key=len, reverse=True)
        self._cut = re.compile(f"({'|'.join(longest_first)})") if special else None

    def _plain(self, text: str) -> bytes:
        return np.array(self._bpe.encode_ordinary(text), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit numbers.

        An added token of the vocabulary that is written out in the text gets its own id.
        """
        if not self._cut or not self._cut.search(text):
            return self.encode_plain(text)
        return b"".join(self._added[part] if i % 2 else self.encode_plain(part)
                        for i, part in enumerate(self._cut.split(text)))

    def encode_plain(self, text: str) -> bytes:
        """As ``encode``, but added tokens in the text are ordinary characters."""
        first, *rest = text.split(" ")
        if first and not first[-1].isspace():
            try:
                return self._plain(first) + b"".join(map(self._words.__getitem__, rest))
            except TypeError:  # a word that touches further white space
                pass
        return self._plain(text)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and vocabulary file."""
    return Encoder(path)
