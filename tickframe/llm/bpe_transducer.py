"""Token counts by a finite-state transducer compiled from a BPE vocabulary.

Byte-pair encoding of a word can be read left to right: the tokens of a
prefix are those of a shorter prefix plus one last token that fits behind
them. What has to be remembered is finite (the positions from which a longer
token may still grow, with the token before each), so the encoder is a
deterministic transducer over bytes. Every transition carries the change in
the number of tokens. States are compiled on first use and shared by all
words, as in a lazy DFA.

Texts are cut into chunks. White space brings the transducer back to its
start, so what a chunk does to any entry state is given by its first and last
partial words and the count between them. A word longer than a chunk is cut
too; each part of it maps the state before it to the state after it and the
tokens between. Both kinds of maps are composed pairwise, level by level.
"""

from __future__ import annotations

import json
import math
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.byte_tokens import byte_letters

CHUNK_CHARS = 65_536
# White space as the vocabulary's normalizer sees it; str.split() also splits at U+001C to U+001F.
_SPACES = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")
_ODD_SEPARATORS = re.compile("[\\x1c-\\x1f]")
_WORD_END = "</w>"
# Capitals newer than Python's Unicode tables, with their lower case.
_NEW_CAPITALS = (("\ua7cb", "\u0264"), ("\ua7dc", "\u019b"))


class _State(dict):
    """One state: symbol -> (next state, change in token count); transitions appear on first use."""

    __slots__ = ("owner", "window", "marks")
    __hash__ = object.__hash__
    __eq__ = object.__eq__

    def __missing__(self, symbol: str) -> tuple[_State, int]:
        move = self[symbol] = self.owner.transition(self, symbol)
        return move


class _PartMap(dict):
    """What a part of a word does: entry state -> (exit state, change in token count), worked out for the states that occur."""

    def __init__(self, move: Callable[[_State], tuple[_State, int]]):
        super().__init__()
        self.move = move

    def __missing__(self, entry: _State) -> tuple[_State, int]:
        result = self[entry] = self.move(entry)
        return result

    def then(self, second: _PartMap) -> _PartMap:
        def move(entry: _State) -> tuple[_State, int]:
            middle, first_change = self[entry]
            end, change = second[middle]
            return end, first_change + change

        return _PartMap(move)


class BpeTransducer:
    """Counts the tokens of words for a byte-level BPE vocabulary with word-end symbols.

    A word is a string of bytes as characters 0 to 255, its last byte raised
    by 256 to mark the end. ``max_states`` and ``max_words`` bound memory:
    beyond them, ``trim`` drops what was compiled, to be built again as needed.
    """

    def __init__(self, path: str, max_states: int = 200_000, max_words: int = 1_000_000):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()

        def symbols(token: str) -> str:
            ends = token.endswith(_WORD_END)
            word = "".join(chr(letters[c]) for c in (token[: -len(_WORD_END)] if ends else token))
            return word[:-1] + chr(ord(word[-1]) + 256) if ends else word

        self.merges: dict[tuple[str, str], int] = {}
        self.parts: dict[str, tuple[str, str]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = map(symbols, pair if isinstance(pair, list) else pair.split(" "))
            self.merges[left, right] = rank
            self.parts.setdefault(left + right, (left, right))
        self.tokens = {chr(b) for b in range(512)}
        for token, (left, right) in self.parts.items():  # merges are listed after those they build on
            if left in self.tokens and right in self.tokens and self._first_merge_across(left, right) == self.merges[left, right]:
                self.tokens.add(token)
        self.beginnings = {token[:i] for token in self.tokens for i in range(1, len(token))}
        self.specials = [t["content"] for t in spec["added_tokens"]]
        self._special = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")") if self.specials else None
        self._pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.max_states, self.max_words = max_states, max_words
        self.fits = lru_cache(maxsize=1_000_000)(lambda left, right: self._first_merge_across(left, right) is None)
        self.states: dict[tuple, _State] = {}
        self.start = self._state("", ((0, "", 0),))
        self.words = _WordCounts(self)

    def trim(self) -> None:
        if len(self.words) > self.max_words:
            self.words = _WordCounts(self)
        self._trim_states()

    def _trim_states(self) -> None:
        if len(self.states) > self.max_states:
            self.states = {}
            self.start = self._state("", ((0, "", 0),))

    def _edge(self, token: str, side: int) -> Iterator[tuple[str, float]]:
        """Symbols that stand at one edge while ``token`` is built, each with the merge rank that ends it."""
        until = math.inf
        while True:
            yield token, until
            if token not in self.parts:
                return
            until = self.merges[self.parts[token]]
            token = self.parts[token][side]

    def _first_merge_across(self, left: str, right: str) -> int | None:
        """Rank of the first merge that would join the two tokens' symbols across their boundary."""
        first = None
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                rank = self.merges.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until and (first is None or rank < first):
                    first = rank
        return first

    def _state(self, window: str, marks: tuple) -> _State:
        state = self.states.get((window, marks))
        if state is None:
            state = self.states[window, marks] = _State()
            state.owner, state.window, state.marks = self, window, marks
        return state

    def transition(self, state: _State, symbol: str) -> tuple[_State, int]:
        """A mark is (offset in the window, token ending there, tokens up to there less tokens so far)."""
        window = state.window + symbol
        last, change = next((window[at:], ahead + 1) for at, before, ahead in state.marks
                            if window[at:] in self.tokens and (not before or self.fits(before, window[at:])))
        kept = [(at, before, ahead - change) for at, before, ahead in state.marks if window[at:] in self.beginnings]
        kept.append((len(window), last, 0))
        cut = kept[0][0]
        return self._state(window[cut:], tuple((at - cut, before, ahead) for at, before, ahead in kept)), change

    def _run(self, state: _State, symbols: str) -> tuple[_State, int]:
        total = 0
        for symbol in symbols:
            state, change = state[symbol]
            total += change
        return state, total

    def count_word(self, word: str) -> int:
        data = word.encode("utf-8", "surrogatepass")
        symbols = data[:-1].decode("latin-1") + chr(data[-1] + 256)
        if len(symbols) <= CHUNK_CHARS:
            return self._run(self.start, symbols)[1]

        def part(own: str) -> _PartMap:
            def move(entry: _State) -> tuple[_State, int]:
                self._trim_states()
                return self._run(entry, own)

            return _PartMap(move)

        maps = [part(symbols[i : i + CHUNK_CHARS]) for i in range(0, len(symbols), CHUNK_CHARS)]
        while len(maps) > 1:
            maps = [maps[i].then(maps[i + 1]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return maps[0][self.start][1]

    def count_text(self, text: str) -> int:
        """Tokens of one text; a special token's own string counts as one token."""
        if not self._special or not any(s in text for s in self.specials):
            return self._count_plain(text)
        return sum(1 if i % 2 else self._count_plain(part) for i, part in enumerate(self._special.split(text)))

    def _count_plain(self, text: str) -> int:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()  # no special final sigma
        if not text.isascii():
            for capital, small in _NEW_CAPITALS:
                text = text.replace(capital, small)
        maps = [self._chunk_map(text[i : i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS)]
        while len(maps) > 1:
            maps = [self._compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        head, body, tail = maps[0] if maps else ("", 0, None)
        return body + sum(self.words[w] for w in (head, tail) if w)

    def _chunk_map(self, chunk: str) -> tuple[str, int, str | None]:
        """(part before the first white space, tokens between, part after the last); the last is None without white space."""
        if _ODD_SEPARATORS.search(chunk):
            head, *inner = _SPACES.split(chunk)
        else:
            inner = chunk.split()
            head = inner.pop(0) if inner and not _SPACES.match(chunk) else ""
            if _SPACES.match(chunk, len(chunk) - 1):
                inner.append("")
            elif not inner and len(head) < len(chunk):
                inner.append("")
        if not inner:
            return head, 0, None
        tail = inner.pop()
        return head, sum(map(self.words.__getitem__, inner)), tail

    def _compose(self, first: tuple, second: tuple) -> tuple[str, int, str | None]:
        (head, body, tail), (next_head, next_body, next_tail) = first, second
        if tail is None:
            return head + next_head, next_body, next_tail
        if next_tail is None:
            return head, body, tail + next_head
        return head, body + self.words[tail + next_head] + next_body, next_tail


class _WordCounts(dict):
    """Token counts of strings without white space, run through the transducer on first use."""

    def __init__(self, owner: BpeTransducer):
        super().__init__({"": 0})
        self.owner = owner

    def __missing__(self, word: str) -> int:
        pieces = [word] if word.isascii() and word.isalpha() else self.owner._pieces.findall(word)
        total = sum(map(self.owner.count_word, pieces))
        if len(word) <= CHUNK_CHARS:
            self[word] = total
        return total


@lru_cache(maxsize=2)
def load_transducer(path: str) -> BpeTransducer:
    return BpeTransducer(path)


def token_counts(docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Size of every document in bytes and tokens: ``(id, n_bytes, n_tokens, over_limit)``.

    A null text counts as empty, with 0 tokens. Repeated rows each give a
    row; other columns of ``docs`` are ignored. ``tokenizer_path`` must be
    readable on every executor.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load_transducer(tokenizer_path)
        for batch in batches:
            texts = ["" if t is None else t for t in batch["text"]]
            n_tokens = np.fromiter(map(bpe.count_text, texts), np.int64, len(texts))
            yield pd.DataFrame({"id": batch["id"], "n_bytes": batch["n_bytes"], "n_tokens": n_tokens})
            bpe.trim()

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"))
    counted = rows.mapInPandas(count, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > max_tokens).alias("over_limit"))
