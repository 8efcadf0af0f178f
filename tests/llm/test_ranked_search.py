"""Ranked search against a plain ranking of every document, on small made-up rows."""

import math
import random
import re
from collections import Counter

import pytest

from carepanel.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def ranking(docs, items, k):
    """Every document scored for every item."""
    counts = {i: Counter(terms(text)) for i, text, *_ in docs}
    sizes = {i: c.total() for i, c in counts.items()}
    n, total = sum(size > 0 for size in sizes.values()), sum(sizes.values())
    frequency = Counter(term for c in counts.values() for term in c)
    found = []
    for item in {i for i, *_ in items}:
        asked = {term for i, text, *_ in items if i == item for term in terms(text)}
        scores = []
        for doc_id, held in counts.items():
            m = 100 - 50 + 50 * sizes[doc_id] * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 20 * m)) for t in asked & held.keys())
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["É", "été", "x1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(draw.choices(words, weights, k=draw.randrange(1, 90))), "mine") for i in range(400)]
    docs += [(1000 + i, docs[7][1].upper(), "mine") for i in range(90)]  # many copies: ties
    docs += [(2000, None, "mine"), (2001, "", "mine"), (2002, "... !", "mine"), (2003, "w1_w2-É;w3\x7fw3 " * 3000, "mine")]
    items = [(i, " ".join(draw.choices(words, k=6)), "mine") for i in range(20)] + [(20, None, "mine"), (21, "absent", "mine"), (22, "w0 w0 W1", "mine"), (22, "w5", "mine"), (23, docs[7][1], "mine")]
    return docs, items


@pytest.mark.parametrize("sizes", [(8192, 16384, 20_000), (100, 150, 30)], ids=["one tree", "many trees"])
def test_best_documents_match_a_full_ranking(spark, rows, sizes, monkeypatch):
    for name, value in zip(("TREE_DOCS", "TASK_DOCS", "FIRST_DOCS"), sizes, strict=True):
        monkeypatch.setattr(ranked_search, name, value)
    monkeypatch.setattr(ranked_search, "ITEM_BLOCK", 15)
    docs = spark.createDataFrame(rows[0], "doc_id long, text string, score string").repartition(3)
    items = spark.createDataFrame(rows[1], "item_id long, text string, rank string")
    found = ranked_search.ranked_documents(docs, items, 12)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(ranking(*rows, 12))


def test_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows[0][:5], "doc_id long, text string, score string")
    items = spark.createDataFrame(rows[1][:5], "item_id long, text string, rank string")
    assert ranked_search.ranked_documents(docs.limit(0), items).count() == 0
    assert ranked_search.ranked_documents(docs, items.limit(0)).count() == 0
