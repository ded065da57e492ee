import pytest

from tickframe.llm.source_mix import mix_sources


def _targets(sizes, weights=(5, 2, 1)):
    """Share by weight, stop at three times the size, share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), float(sum(sizes.values()))
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if 3 * sizes[s] < weight[s] * unit}
        if not full:
            return target | {s: weight[s] * unit for s in open_}
        target |= {s: 3 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        open_ -= full
    return target


def test_targets_and_words_taken(make_docs):
    rows = [(i, "w " * (i % 37), "abcdefg"[min(i % 20, 6)]) for i in range(3000)] + [(4000 + i, "x y z", None) for i in range(50)] + [(5000, None, "empty")]
    found = mix_sources(make_docs(rows)).collect()
    assert len(found) == len(rows)
    sizes = {s: sum(r["size"] for r in found if r["source"] == s) for s in {r["source"] for r in found}}
    assert sizes[None] == 100
    targets = _targets(sizes)
    for source, size in sizes.items():
        own = [r for r in found if r["source"] == source]
        assert {r["source_size"] for r in own} == {size}
        assert own[0]["target"] == pytest.approx(targets[source])
        assert abs(sum(r["taken"] for r in own) - targets[source]) <= 3 * max(r["size"] for r in own)
        assert all(0 <= r["taken"] <= 3 * r["size"] for r in own)
    assert sorted(map(str, mix_sources(make_docs(rows)).collect())) == sorted(map(str, found))


def test_no_words_and_no_documents(make_docs):
    assert [r["taken"] for r in mix_sources(make_docs([(1, None), (1, None), (2, " ")])).collect()] == [0, 0, 0]
    assert mix_sources(make_docs([])).count() == 0
