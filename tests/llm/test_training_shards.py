import numpy as np
import pytest

from tickframe.llm import training_shards as S
from tickframe.llm.byte_tokens import ByteTokenizer
from tickframe.session import scratch_path


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permutation_is_one_to_one_and_keyed(size):
    out = S.permute(np.arange(size), size, key=1)
    assert sorted(out) == list(range(size))
    if size == 1000:
        assert (out != S.permute(np.arange(size), size, key=2)).mean() > 0.9
        assert abs(np.corrcoef(np.arange(size), out)[0, 1]) < 0.15


def test_shards_hold_every_token_once(spark, make_docs, tokenizer_file):
    texts = [None, "", "one two three", "x " * 700, "one two three"] * 5
    path, stored = tokenizer_file("byte_bpe_50k.json"), scratch_path(spark, "stored")
    make_docs([(i, t) for i, t in enumerate(texts)]).repartition(3).write.parquet(stored)
    target = scratch_path(spark, "shards")
    S.write_training_shards(spark.read.parquet(stored), target, path, sequence_tokens=64, shard_sequences=10)
    rows = S.read_training_shards(spark, target, 64).orderBy("slot").collect()
    assert [r["slot"] for r in rows] == list(range(len(rows)))
    assert [r["shard"] for r in rows] == sorted(r["shard"] for r in rows) and rows[-1]["shard"] > 0
    assert all(len(r["tokens"]) == r["n_tokens"] <= 64 for r in rows) and sum(r["n_tokens"] < 64 for r in rows) <= 3
    found = sorted(t for r in rows for t in r["tokens"])
    encoded = [ByteTokenizer(path).encode(t or "") for t in texts[:5]] * 5
    assert found == sorted([t for e in encoded for t in np.frombuffer(e, "<u4").tolist()] + [50256] * len(texts))


def test_reading_goes_on_at_any_slot(spark, make_docs, tokenizer_file):
    stored, target = scratch_path(spark, "stored"), scratch_path(spark, "shards")
    make_docs([(i, f"text {i} " * 40) for i in range(60)]).write.parquet(stored)
    S.write_training_shards(spark.read.parquet(stored), target, tokenizer_file("byte_bpe_50k.json"), sequence_tokens=64, shard_sequences=10)
    rows = S.read_training_shards(spark, target, 64).orderBy("slot").collect()
    assert rows[-1]["shard"] > 1
    for first in (1, len(rows) // 2, len(rows) - 1, len(rows)):
        assert S.read_training_shards(spark, target, 64, first_slot=first).orderBy("slot").collect() == rows[first:]


def test_no_documents(spark, make_docs, tokenizer_file):
    target = scratch_path(spark, "shards")
    S.write_training_shards(make_docs([]), target, tokenizer_file("byte_bpe_50k.json"))
    assert S.read_training_shards(spark, target).count() == 0
