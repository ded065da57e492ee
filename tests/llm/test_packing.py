import random
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np

from tickframe.llm import packing
from tickframe.llm.byte_tokens import ByteTokenizer


def _fewest(items, room):
    """Exact number of bins for a few items, by trying every placement."""

    @lru_cache(maxsize=None)
    def place(i, bins):
        if i == len(items):
            return len(bins)
        options = [place(i + 1, tuple(sorted(bins + (room - items[i],))))]
        options += [place(i + 1, tuple(sorted(bins[:j] + (b - items[i],) + bins[j + 1 :]))) for j, b in enumerate(bins) if b >= items[i]]
        return min(options)

    return place(0, ())


def test_small_packings_are_as_good_as_any():
    rng, extra = random.Random(3), 0
    for _ in range(150):
        items = sorted((rng.randint(1, 20) for _ in range(9)), reverse=True)
        plan = packing.plan_bins(Counter(items), 20)
        assert sum((Counter({x: content.count(x) * n for x in content}) for content, n in plan), Counter()) == Counter(items)
        assert all(sum(content) <= 20 for content, _ in plan)
        extra += sum(n for _, n in plan) - _fewest(tuple(items), 20)
    assert extra == 0


def test_exact_pairs_do_not_hide_other_fillings():
    for n in (1, 7, 1000):
        items = {808: n, 620: 2 * n, 714: 4 * n, 400: 2 * n, 440: n}
        plan = packing.plan_bins(items, 2048)
        assert sum(times for _, times in plan) == 3 * n
        assert sum((Counter({x: content.count(x) * times for x in content}) for content, times in plan), Counter()) == Counter(items)


def test_sequences_cut_into_pieces_are_found_again():
    rng = random.Random(5)
    for n, parts, least in ((200, 3, 520), (2000, 3, 520), (2000, 4, 300)):
        items = Counter()
        for _ in range(n):
            cuts = sorted(rng.randint(0, 2048 - parts * least) for _ in range(parts - 1))
            items.update(b - a + least for a, b in zip([0, *cuts], [*cuts, 2048 - parts * least]))
        plan = packing.plan_bins(items, 2048)
        assert sum((Counter({x: content.count(x) * times for x in content}) for content, times in plan), Counter()) == items
        assert all(sum(content) <= 2048 for content, _ in plan)
        assert sum(times for _, times in plan) <= n * 1.001


def test_a_packing_above_the_bound_is_reported(caplog):
    packing.plan_bins({5: 4}, 10)
    assert not caplog.records
    packing.plan_bins({4: 5}, 10)  # two in each, though the volume would fit two bins
    assert "uses 3 sequences; the lower bound is 2" in caplog.text


def test_bound_never_exceeds_the_fewest_bins():
    rng = random.Random(4)
    for _ in range(150):
        items = tuple(sorted((rng.randint(1, 12) for _ in range(8)), reverse=True))
        assert packing.least_bins(np.bincount(items, minlength=13)) <= _fewest(items, 12)


def test_every_token_has_its_place(make_docs, tokenizer_file):
    path = tokenizer_file("byte_bpe_50k.json")
    texts = {1: None, 2: "", 3: "a b c " * 90, 4: "word", 5: "many words " * 31, 6: "q" * 500}
    docs = make_docs([*texts.items(), (4, "word")])
    rows = packing.pack_documents(docs, path, capacity=64).collect()
    ids = {i: e + b"\0\0\0\0" for i, e in zip(texts, map(ByteTokenizer(path).encode, [t or "" for t in texts.values()]))}
    sequences = defaultdict(list)
    for r in rows:
        part = ids[r["doc_id"]][4 * r["start"] : 4 * (r["start"] + r["length"])]
        assert zlib.crc32(part) == r["ids_crc32"] and len(part) == 4 * r["length"]
        assert r["piece"] == 0 or r["length"] == 64
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = [0, *(a + n for a, n in sorted(places))]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    total = sum(len(e) for e in ids.values()) // 4 + 2
    assert sum(r["length"] for r in rows) == total and len(sequences) == -(-total // 64)
    assert packing.pack_documents(docs.limit(0), path).count() == 0
