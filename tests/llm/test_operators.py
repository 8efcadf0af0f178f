"""Training-data operators on small made-up rows, against brute force, exact round trips and held-out accuracy.

The rows include nulls, empty and repeated texts, repeated rows and extra columns whose names the operators use themselves.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from carepanel.llm import (
    exact_dedup, language_id, language_model, near_dedup, piece_encoding, quality_classifier, sharding, source_mixing,
    substring_dedup, vector_search,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, digest string, kept string, row string"


def sentences(seed, count, vocabulary="alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()):
    draw = random.Random(seed)
    return " ".join(draw.choice(vocabulary) + str(draw.randrange(40)) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    long = sentences(1, 3000)
    near = sentences(2, 200).split()
    texts = [None, "", "  \t\n", "one", "One", "a b c d", long, long, sentences(3, 120), "x " * 400,
             " ".join(near), " ".join([*near[:50], "edited", *near[51:]]), " ".join(near[60:130]) + " " + sentences(4, 90),
             "É▁   tabs\tand  gaps ", "x " * 400 + "end"]
    return [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", "mine", "mine", "mine") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def same_length(text):
    from pyspark.sql import functions as F
    return F.length(text).cast("string")


@pytest.mark.parametrize("digest", [exact_dedup.sha256, same_length], ids=["sha256", "colliding"])
def test_exact_copies(spark, docs, rows, digest):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_groups(spark, docs, digest).collect()}
    assert found == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}


def test_copies_dropped_with_all_columns_kept(spark, docs, empty):
    kept = exact_dedup.drop_copies(spark, docs.unionAll(docs))
    assert kept.columns == docs.columns and kept.filter("doc_id in (0, 6)").count() == 0 and kept.filter("doc_id = 7").count() == 2
    assert exact_dedup.drop_copies(spark, empty).count() == 0


def test_near_copies_match_brute_force(spark, docs, rows, empty):
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_groups(spark, docs).collect()}
    assert found == {i: (len(s), root[i]) for i, s in sets.items()}
    assert near_dedup.drop_near_copies(spark, docs).columns == docs.columns
    assert near_dedup.near_groups(spark, empty).count() == 0


@pytest.mark.parametrize("crowded", [substring_dedup.CROWDED, 1])
@pytest.mark.parametrize("colliding", [False, True])
def test_repeated_passages_match_brute_force(spark, docs, rows, empty, crowded, colliding, monkeypatch):
    if colliding:  # only the words can tell passages apart
        def few_digests(spark_passages):
            return lambda batches: (b.set_column(5, "digest", pa.array([0] * b.num_rows, pa.int64())) for b in spark_passages(batches))
        monkeypatch.setattr(substring_dedup, "_passages", few_digests(substring_dedup._passages))
    words = {i: WORD.findall(t or "") for i, t, *_ in rows}
    seen, expected = set(), {}
    for i in sorted(words):
        windows = [tuple(words[i][k:k + 50]) for k in range(len(words[i]) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        expected[i] = (len(words[i]), len(gone), " ".join(w for k, w in enumerate(words[i]) if k not in gone))
        seen.update(windows)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substring_dedup.remove_repeated(spark, docs, True, crowded).collect()}
    assert found == expected
    assert substring_dedup.remove_repeated(spark, empty).count() == 0


def test_long_text_of_repeats_takes_few_rows():
    text = "x " * 300_000 + "a b c " * 50_000 + "end"
    anchors = next(substring_dedup._document_anchors(iter([pa.record_batch({"doc_id": [1], "text_key": [1], "text": [text]})])))["anchor"].to_pylist()
    batch = pa.record_batch({"doc_id": [1], "text_key": [1], "text": [text], "anchors": [anchors], "crowded": [anchors]})
    found = [r for b in substring_dedup._passages(iter([batch])) for r in b.to_pylist()]
    assert len(found) < 120 and {len(r["passage"].split(" ")) for r in found} == {50}
    assert min(r["start"] for r in found) == 0 and max(r["start"] + r["size"] for r in found) == 450_001


def test_mix_meets_targets(spark, empty):
    draw = random.Random(5)
    data = [(i, "w " * draw.randrange(0, 60), None, draw.choice(["a", "a", "a", "a", "b", "c", None]), "", "", "") for i in range(800)]
    docs = spark.createDataFrame(data, SCHEMA)
    found = source_mixing.taken_words(spark, docs).collect()
    source = {d[0]: d[3] for d in data}
    total, target = sum(r.size for r in found), {}
    for name in {source[r.doc_id] for r in found}:
        own = [r for r in found if source[r.doc_id] == name]
        target[name] = own[0].target
        assert own[0].source_size == sum(r.size for r in own) and own[0].target <= 2 * own[0].source_size + 1e-6
        assert abs(sum(r.taken for r in own) - own[0].target) <= 60 and all(r.taken in (0, r.size, 2 * r.size) for r in own)
    assert math.isclose(sum(target.values()), 1.5 * total)
    mixed = source_mixing.mixed_documents(spark, docs)
    assert mixed.columns == docs.columns and source_mixing.taken_words(spark, empty).count() == 0
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in found)


def test_shards_fit(spark, docs, rows, empty):
    copies = docs.unionAll(docs.filter("doc_id = 8")).unionAll(docs.filter("doc_id = 8"))
    found = sharding.assign_shards(spark, copies, 2000).collect()
    sizes = Counter()
    for r in found:
        sizes[r.shard] += r.n_bytes
    assert len(found) == len(rows) + 2 and all(sizes[r.shard] == r.shard_bytes and (r.shard_bytes <= 2000 or r.shard_docs == 1) for r in found)
    assert sharding.assign_shards(spark, empty).count() == 0


def test_pieces_match_the_library(docs, rows, empty):
    path = piece_encoding.default_model()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {r.doc_id: (r.ids, r.decoded, r.ids_sha256) for r in piece_encoding.encode_documents(docs, path, with_ids=True).collect()}
    for doc_id, text, *_ in rows:
        ids = model.encode(text or "")
        assert found[doc_id] == (ids, model.decode(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
    assert piece_encoding.encode_documents(empty, path).count() == 0


def test_interpolated_scores(spark, docs, rows, empty):
    found = {r.doc_id: r for r in language_model.score_texts(spark, docs).collect()}
    tokens = {i: [*WORD.findall("".join(c.lower() if c.isascii() else c for c in t or "")), None] for i, t, *_ in rows}
    counts = Counter(w for i, t in tokens.items() if not found[i].held_out for w in t)
    total = sum(counts.values())
    for i, t in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in t)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(t), sum(w in counts for w in t), total)
        assert math.isclose(found[i].base_score, base, rel_tol=1e-9) and found[i].score < 0
    assert language_model.score_texts(spark, empty).count() == 0


def test_mixture_is_a_distribution():
    weights = language_model.learn_weights(np.array([0, 3, 3]), np.array([0.0, 0.5, 0.0]), np.array([0.1, 0.1, 0.2]), np.array([5, 7, 2]), 1e-3)
    assert np.allclose(weights.sum(axis=1), 1) and weights[0, 0] == 0 and weights[3, 0] > 0


def test_vector_search_matches_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = {i: draw.normal(size=10).round(1).tolist() for i in range(400)} | {3: None, 50: [float("nan")] * 10, 7: [None] * 10, 8: [], 9: [float("inf")] * 10}
    vectors |= {i: vectors[100] for i in range(101, 130)}
    df = spark.createDataFrame([*vectors.items(), (100, vectors[100])], "vec_id long, embedding array<double>")
    usable = {i: np.floor(np.array(v) * 256).astype(int) for i, v in vectors.items() if i not in (3, 50, 7, 8, 9)}
    expected = []
    for q in (i for i in usable if i % 50 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, vector_search.nearest(df).collect())) == sorted(expected)
    assert vector_search.nearest(df.limit(0)).count() == 0


def test_vector_search_scores_components_of_any_size(spark):
    vectors = {50: [1.0, 1.0], 100: [-3e9, 1e12], 1: [600_000.0, 1.0], 2: [599_999.5, 2.0], 3: [5.0, 5.0], 4: [1e300, 0.0], 5: [-1e300, 0.0], 6: [2e8, -2e8], 7: [1e15, -1e15]}
    edge = 2**63 - 2**10
    whole = {i: [math.floor(max(min(c * 256, edge), -edge)) for c in v] for i, v in vectors.items()}
    expected = []
    for q in (50, 100):
        scores = {i: max(min(sum(a * b for a, b in zip(whole[q], v)), 2**63 - 1), 1 - 2**63) for i, v in whole.items() if i != q}
        expected += [(q, n, i, scores[i]) for n, i in enumerate(sorted(scores, key=lambda i: (-scores[i], i))[:5], 1)]
    df = spark.createDataFrame([*vectors.items()], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, vector_search.nearest(df).collect())) == sorted(expected)


def fold(doc_id, divisor):
    return zlib.crc32(str(doc_id).encode()) % divisor


def test_quality_and_language_on_held_out_documents(spark, empty):
    english, german = "the cat sat with that old hat and then went".split(), "der hund und die katze liegen auf dem alten stuhl".split()
    draw = random.Random(9)
    data, labels = [], []
    for i in range(900):
        words = [draw.choice(english if i % 2 else german) for _ in range(60)]
        good = i % 5 != 0
        data.append((i, " ".join(words) if good else " | ".join(w.upper() + "!!" for w in words), "en" if i % 2 else "de", "s", "", "", ""))
        labels.append((i, int(good), 0))
    docs = spark.createDataFrame([*data, (1000, None, None, None, "", "", ""), (1001, "123 !!", "en", "s", "", "", "")], SCHEMA).coalesce(1)
    marked = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    model = quality_classifier.fit_quality(docs, marked)
    scores = {r.row.doc_id: r.quality_score for r in quality_classifier.score_quality(docs, model).collect()}
    held_out = [(i, good) for i, good, _ in labels if fold(i, 3) == 1]
    for label in (0, 1):
        assert np.mean([(scores[i] >= 0.5) == bool(good) for i, good in held_out if good == label]) > 0.95
    assert scores[1000] == 0
    without_bad = quality_classifier.fit_quality(docs, marked.where("quality = 1"))
    assert np.array_equal(model.weights, without_bad.weights)
    assert quality_classifier.good_documents(docs, marked).columns == docs.columns
    assert quality_classifier.fit_quality(docs, marked.limit(0)) is None and quality_classifier.good_documents(empty, marked).count() == 0
    found = {r.doc_id: r.lang_pred for r in language_id.identify(docs, language_id.fit_languages(docs)).collect()}
    assert np.mean([found[d[0]] == d[2] for d in data if fold(d[0], 4) == 2]) > 0.97 and found[1000] == found[1001] == "und"
    assert language_id.identify(empty, language_id.fit_languages(empty)).count() == 0


@pytest.mark.parametrize("share", [0.3, 0.6, 0.9])
def test_share_of_good_texts_is_estimated_without_bad_ones(share):
    draw = np.random.default_rng(4)
    good, bad = draw.normal(3, 1, 6000), draw.normal(-3, 1, 4000)
    count = int(2000 * share)
    unlabelled = np.concatenate([good[:count], bad[: 2000 - count]])
    assert abs(quality_classifier.good_share(good[3000:], unlabelled) - share) < 0.03
