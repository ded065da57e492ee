import hashlib
import random
import re

import pytest

from tickframe.llm.decontamination import Passages, build_index, contamination, exact_matches, near_matches

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(docs, items, window):
    """Each document's row, by sliding every window over every text."""
    windows = {}
    for item, text in items:
        own = words(text)
        for at in range(max(1, len(own) - window + 1) if own else 0):
            windows.setdefault(tuple(own[at : at + window]), set()).add(item)
    sizes = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for size in sizes:
            for at in range(len(own) - size + 1):
                if items_here := windows.get(tuple(own[at : at + size])):
                    hit.update(range(at, at + size))
                    found |= items_here
        ids = sorted(str(i) for i in found if i is not None)
        out.append((doc, len(own), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit)))
    return out


@pytest.fixture(scope="module")
def make_items(spark):
    return lambda rows: spark.createDataFrame(rows, "item_id long, text string")


def check(documents, benchmark, docs, items, window):
    got = [tuple(r) for r in contamination(documents, benchmark, window).collect()]
    order = lambda row: (row[0] is None, row)
    assert sorted(got, key=order) == sorted(expected(docs, items, window), key=order)


def test_matches_brute_force_on_random_texts(spark, make_docs, make_items):
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choices(["a", "B", "ñ", "Ñ", "c3", "dd"], [9, 3, 2, 1, 1, 1], k=n))
    items = [(i, text(draw.choice([1, 2, 5, 9, 14]))) for i in range(30)]
    docs = [(i, text(draw.choice([0, 1, 3, 40, 200]))) for i in range(60)]
    for window in (4, 6):
        check(make_docs(docs), make_items(items), docs, items, window)


def test_odd_rows(spark, make_docs, make_items):
    passage = "One two three, four five six seven eight nine ten eleven twelve."
    items = [(1, passage), (1, passage), (12, passage.upper()), (None, "alone here"), (3, None), (4, " -!"), (5, "Ünder"), (6, "under")]
    docs = [(1, "x " + passage * 3), (1, "another text"), (None, "so alone here we are"), (None, passage), (4, None), (5, ""), (6, "ÜNDER ünder Ünder under"),
            (7, "w " * 60_000 + passage), (8, "one two three four five six seven eight nine"), (9, passage), (9, passage)]
    check(make_docs(docs), make_items(items), docs, items, 10)
    check(make_docs(docs), make_items([]), docs, [], 10)
    assert contamination(make_docs([]), make_items(items)).count() == 0


def test_given_documents_match_brute_force(spark, sf_dir):
    tables = [spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark")]
    docs, items = ([tuple(r) for r in df.select(df.columns[0], "text").collect()] for df in tables)
    check(*tables, docs, items, 10)


def test_near_matches_find_reordered_and_interrupted_passages(spark, make_docs, make_items):
    docs = [(0, "z z red green blue gold z"), (1, "gold blue z red green"), (2, "red green z z z blue gold"), (3, "red red red green blue"), (4, "gold red blue z green z red")]
    passages = Passages(make_items([(1, "red green blue gold")]))
    index = build_index(make_docs(docs), passages.terms)
    ids = index.where("place = 0").select("doc", "doc_id")
    near = near_matches(index, passages, window_words=4, within=5).join(ids, "doc")
    assert sorted(r["doc_id"] for r in near.collect()) == [0, 1, 4]
    assert [r["doc_id"] for r in exact_matches(index, passages, 4).join(ids, "doc").collect()] == [0]
