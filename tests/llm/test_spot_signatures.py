"""Fingerprints against a plain reading of their definition, on small made-up rows."""

import re

import pytest
from pyspark.sql import functions as F

from carepanel.llm import spot_signatures
from carepanel.llm.spot_signatures import ANCHORS, CHAIN, COMMON

SCHEMA = "doc_id long, text string, found string, n_chars string"


def chains(text):
    """The chains of a text, word by word."""
    words = [w for w in re.sub(r"[\W_]+", " ", text.lower()).split() if w in ANCHORS or w not in COMMON]
    found = set()
    for at in range(len(words)):
        if words[at] in ANCHORS or (at and words[at - 1] not in ANCHORS):
            continue
        chain, spot = [], at
        while spot < len(words) and len(chain) < CHAIN:
            anchored = False
            while spot < len(words) and words[spot] in ANCHORS:
                anchored, spot = True, spot + 1
            if spot < len(words):
                chain.append(("*" if anchored else "") + words[spot])
                spot += 1
        found.add(tuple(chain))
    return found or {text and " ".join(re.sub(r"[\W_]+", " ", text.lower()).split())}


def similarity(one, other):
    return len(one & other) / len(one | other)


@pytest.fixture(scope="module")
def rows():
    story = "The quick fox is a friend of the lazy dog, and the dog was happy. Le chat est sur la table noire! "
    texts = [None, "", "the", "???", "É", "one two", story, story * 40, story.upper(), story[:60] + "but a new end is written here for the reader",
             "word " * 5000, "the " * 5000, "Die Katze ist müde und das Haus " * 3, story]
    return [(3 * i, t, "mine", "mine") for i, t in enumerate(texts)]


def test_fingerprints_match_their_definition(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = {r.doc_id: r for r in spot_signatures.with_signatures(docs, "text", "chains").collect()}
    assert found[0].chains is None and found[3].found == "mine" and len(found) == len(rows)
    sets = {i: chains(t) for i, t, *_ in rows if t is not None}
    assert {i: len(found[i].chains) for i in sets} == {i: len(s) for i, s in sets.items()}
    likeness = spot_signatures.likeness(F.col("a"), F.col("b"), 0.0)
    pairs = spark.createDataFrame([(i, j, found[i].chains, found[j].chains) for i in sets for j in sets], "i long, j long, a array<int>, b array<int>")
    for r in pairs.select("i", "j", likeness.alias("near")).collect():
        assert r.near == pytest.approx(similarity(sets[r.i], sets[r.j]))


def test_sets_of_very_different_length_are_not_alike(spark):
    row = spark.range(1).select(F.array(F.lit(1)).alias("a"), F.sequence(F.lit(1), F.lit(50)).alias("b")).select(
        spot_signatures.likeness(F.col("a"), F.col("b")), spot_signatures.likeness(F.col("a"), F.col("b"), 0.01)).first()
    assert tuple(row) == (0.0, 0.02)
