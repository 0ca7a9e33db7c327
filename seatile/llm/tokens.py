"""Token ids of a byte-level BPE tokenizer file, at corpus speed.

The ids are those of ``Tokenizer.encode(text, add_special_tokens=False)`` of the tokenizers library. The
merging itself is left to tiktoken, which does it several times faster from the same vocabulary.
"""

from __future__ import annotations

import json
from array import array
from functools import cache

import numpy as np

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_names() -> dict[str, int]:
    """The characters that stand for single bytes in the vocabulary of a byte-level tokenizer file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Encoder:
    """Text to its ids as little-endian 16-bit values (32-bit for vocabularies beyond 65,536)."""

    def __init__(self, path: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [t["content"] for t in spec["added_tokens"]]
        names = _byte_names()
        ranks = {
            bytes(names[c] for c in token): rank
            for token, rank in spec["model"]["vocab"].items() if token not in self.special
        }
        self.type = np.dtype("<u2") if len(spec["model"]["vocab"]) <= 1 << 16 else np.dtype("<u4")
        self._exact = Tokenizer.from_file(path)
        self._fast = tiktoken.Encoding("fast", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; none for null. Special tokens written in the text keep their own ids."""
        if not text:
            return b""
        if any(t in text for t in self.special):
            ids = self._exact.encode(text, add_special_tokens=False).ids
        else:
            ids = self._fast.encode_ordinary(text)
        return array(self.type.char, ids).tobytes()


@cache
def encoder(path: str) -> Encoder:
    """One encoder per tokenizer file and process."""
    return Encoder(path)
