"""Token ids of whole texts from a byte-level BPE tokenizer file.

A single space before a visible character always starts a new token group in
this kind of tokenizer, so a text's ids are those of its space-led pieces,
one after another. Pieces repeat far more than texts do, so each is encoded
once per worker. New pieces in Latin script go through tiktoken, which reads
the same vocabulary and splits short strings much faster; all others, and
texts that hold a special string, go through the tokenizer itself.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

_PIECE_STARTS = re.compile(r" (?=\S)")
_SPACE_BEFORE_SPACE = re.compile(r" (?:\s|$)")
_BEYOND_LATIN = re.compile("[^\x00-\x1b\x20-\x84\x86-\u024f]")
_GROUPS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable stand-in of each byte in a byte-level vocabulary, mapped back to the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids, special strings handled as the tokenizer does by default."""

    def __init__(self, path: str, max_pieces: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        letters = byte_letters()
        ranks = {bytes(map(letters.__getitem__, token)): rank
                 for token, rank in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        self.latin = tiktoken.Encoding("latin", pat_str=_GROUPS, mergeable_ranks=ranks, special_tokens={})
        self.max_pieces = max_pieces
        self.after_space = _Pieces(self)

    def encode(self, text: str) -> bytes:
        """The ids of a text as raw bytes, four per token."""
        if any(s in text for s in self.specials):
            return self.ids(text)
        if len(self.after_space) > self.max_pieces:
            self.after_space = _Pieces(self)
        first, *rest = _PIECE_STARTS.split(text) if _SPACE_BEFORE_SPACE.search(text) else text.split(" ")
        return self.ids(first) + b"".join(map(self.after_space.__getitem__, rest))

    def ids(self, text: str) -> bytes:
        if _BEYOND_LATIN.search(text) or any(s in text for s in self.specials):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self.latin.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)


class _Pieces(dict):
    """Ids of pieces that follow a space, the space included; encoded on first use."""

    def __init__(self, owner: ByteTokenizer):
        super().__init__()
        self.owner = owner

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self.owner.ids(" " + piece)
        return ids


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)
