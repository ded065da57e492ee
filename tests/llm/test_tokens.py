"""Token counts and ids against the tokenizer libraries."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickframe.llm import bpe_transducer
from tickframe.llm.byte_tokens import ByteTokenizer

ODD = ["", " ", "\n a ", "a" * 3000, "ab" * 2000, "it's i'll 's x'S 've", "a  <|endoftext|> b <|endoftext|>", "<|startoftext|><|ENDOFTEXT|>",
       "ΑΣ Σ", "é Å", "x\x1cy\x85z", "漢字かな 한국어", "١٢٣ ½", " 　 ", "😀".encode("utf-16", "surrogatepass").decode("utf-16")]


def _random_texts(n):
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz" * 2 + "      \n\n\t'.,!12éßñ\x1c　\xa0"
    return ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(n)]


@pytest.mark.parametrize("chunk", [65_536, 7, 1])
def test_transducer_counts_like_the_library(tokenizer_file, sample_texts, monkeypatch, chunk):
    monkeypatch.setattr(bpe_transducer, "CHUNK_CHARS", chunk)
    path = tokenizer_file("word_bpe_49k.json")
    texts = ODD + _random_texts(3000) + sample_texts[:150]
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [bpe_transducer.load_transducer(path).count_text(t) for t in texts] == expected


def test_a_long_word_takes_bounded_memory(tokenizer_file):
    """Random letters without white space, made up for the test, lead to ever new states."""
    path = tokenizer_file("word_bpe_49k.json")
    word = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=300_000))
    transducer = bpe_transducer.BpeTransducer(path, max_states=20_000)
    assert transducer.count_text(word) == len(Tokenizer.from_file(path).encode(word, add_special_tokens=False).ids)
    assert len(transducer.states) <= 20_000 + bpe_transducer.CHUNK_CHARS


def test_ids_equal_the_library(tokenizer_file, sample_texts):
    path = tokenizer_file("byte_bpe_50k.json")
    texts = ODD + _random_texts(3000) + sample_texts[:150]
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(b, "<u4").tolist() for b in map(ByteTokenizer(path).encode, texts)] == expected


def test_counts_of_odd_rows(make_docs, tokenizer_file):
    docs = make_docs([(1, None), (2, ""), (3, "é"), (3, "é"), (None, "word " * 3000)])
    rows = bpe_transducer.token_counts(docs, tokenizer_file("word_bpe_49k.json")).collect()
    assert sorted(map(tuple, rows), key=str) == [(1, 0, 0, False), (2, 0, 0, False), (3, 2, 1, False), (3, 2, 1, False), (None, 15000, 3000, True)]
    assert bpe_transducer.token_counts(docs.limit(0), tokenizer_file("word_bpe_49k.json")).count() == 0
