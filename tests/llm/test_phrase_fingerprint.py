import hashlib
import random

from tickframe.llm import phrase_fingerprint as P


def test_each_document_is_compared_with_the_next(spark, make_docs):
    rng = random.Random(4)
    texts = {i * 7 - 20: "".join(rng.choice("abcd é") for _ in range(rng.randint(0, 400))) for i in range(40)}
    texts[500] = None
    rows = {r["doc_id"]: r for r in P.edit_likeness(make_docs(texts.items()).repartition(3)).collect()}
    ids = sorted(texts)
    assert sorted(rows) == ids
    for i, following in zip(ids, ids[1:] + ids[:1]):
        text, other = texts[i] or "", texts[following] or ""
        cut = len(text) // 2
        edited = text[: len(text) - cut] + other[:cut]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i]["fingerprint"] == P.fingerprint(text).tobytes().hex()
        assert rows[i]["edited_fingerprint"] == P.fingerprint(edited).tobytes().hex()
        assert rows[i]["near_next"] == P.likeness(P.fingerprint(text), P.fingerprint(other))


def test_likeness_follows_shared_text(sample_texts):
    long = [t for t in sample_texts if len(t) > 2000][:40]
    for a, b in zip(long, long[1:]):
        half = a[: len(a) // 2] + b[: len(a) // 2]
        assert P.likeness(P.fingerprint(a), P.fingerprint(a)) == 1
        assert P.likeness(P.fingerprint(a), P.fingerprint(half)) > P.likeness(P.fingerprint(a), P.fingerprint(b)) or a[:500] == b[:500]


def test_repeated_single_and_no_documents(make_docs):
    rows = P.edit_likeness(make_docs([(1, "aa"), (1, "bb"), (1, "bb"), (2, "cc")])).collect()
    assert sorted(r["edited_sha256"] for r in rows) == sorted(hashlib.sha256(t).hexdigest() for t in (b"ab", b"bb", b"bc", b"ca"))
    assert P.edit_likeness(make_docs([(1, "abc")])).first()["near_next"] == 1
    assert P.edit_likeness(make_docs([])).count() == 0
