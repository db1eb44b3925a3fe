"""Searches over vectors and words against plain versions, on small rows that the tests make up."""

import collections
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketbars.llm import hard_negatives, prefix_forest, spelling

#: ``id``, ``block`` and ``rank`` are names that the operators use themselves.
SCHEMA = "vec_id long, embedding array<float>, label int, id string, block string, rank string"


def vector_rows(seed, count, width=12):
    """Clustered vectors with exact copies, in the tables' form."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((6, width))
    rows = centres[rng.integers(0, 6, count)] + 0.4 * rng.standard_normal((count, width))
    rows[count // 2:count // 2 + 20] = rows[0]  # ties
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    return [(i, [float(np.float32(x)) for x in v], int(rng.integers(0, 3))) for i, v in enumerate(rows)]


@pytest.fixture(scope="module")
def vectors(spark):
    rows = vector_rows(5, 400)
    odd = [(None, rows[1][1], 1), (1000, None, 1), (1100, [None] * 12, 1), (1200, [float("nan")] * 12, 1), (1300, [float("inf")] * 12, 0),
           (1400, [0.0] * 12, None), (1500, [0.0] * 12, 2), rows[0], rows[7]]
    frame = spark.createDataFrame([(*r, "x", "y", "z") for r in rows + odd], SCHEMA)
    return rows, frame


def test_hard_negatives_equal_a_full_search(vectors):
    rows, frame = vectors
    rows = rows + [(1500, [0.0] * 12, 2)]
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in rows}
    label = {i: l for i, _, l in rows}
    want = []
    for a in [i for i in whole if i % 25 == 0]:
        score = {i: int(whole[i] @ whole[a]) for i in whole}
        best = sorted(whole, key=lambda i: (-score[i], i))
        for p in [i for i in best if i != a and label[i] == label[a]][:5]:
            inside = [i for i in best if label[i] != label[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            want += [(a, p, r + 1, i, score[p], score[i]) for r, i in enumerate(inside[:10])]
    found = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 25 == 0, shard_rows=150, block_anchors=5)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_bounds_spare_rows_where_anchors_are_close():
    rng = np.random.default_rng(3)
    base = np.floor(200 * rng.standard_normal((1, 16)))
    anchors = base + rng.integers(-1, 2, (40, 16))
    order, parent, distance = hard_negatives.spanning_tree(anchors)
    assert sorted(order) == list(range(40)) and parent[0] == -1 and (parent[1:] < np.arange(1, 40)).all()
    gaps = np.linalg.norm(anchors[order][1:] - anchors[order][parent[1:]], axis=1)
    assert np.allclose(distance[1:], gaps, atol=1e-3) and gaps.max() < 8


def test_neighbours_equal_a_full_search(vectors):
    rows, frame = vectors
    ids = np.array([r[0] for r in rows])
    units = np.array([r[1] for r in rows])
    units /= np.linalg.norm(units, axis=1)[:, None]
    found = collections.defaultdict(list)
    for r in prefix_forest.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, shard_rows=150, block_queries=7).collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    assert set(found) == {i for i in range(400) if i % 20 == 0}
    hits = 0
    for i, got in found.items():
        score = (units * units[i]).sum(axis=1)
        best = [j for j in np.lexsort((ids, -score.round(12))) if j != i][:5]
        got.sort()
        assert [g[0] for g in got] == [1, 2, 3, 4, 5] and np.allclose([g[2] for g in got], [score[g[1]] for g in got])
        hits += len({g[1] for g in got} & set(best))
    assert hits >= 0.9 * 5 * len(found)
    # a query among exact copies finds those with the smallest ids
    assert [g[1] for g in found[0]] == [200, 201, 202, 203, 204]


def test_few_and_no_vectors(spark, vectors):
    frame = vectors[1]
    three = frame.where("vec_id in (20, 21, 22)")
    assert len(prefix_forest.nearest_neighbours(three, F.col("vec_id") == 20).collect()) == 2
    for none in (frame.limit(0), frame.where("embedding is null")):
        assert not prefix_forest.nearest_neighbours(none, F.lit(True)).collect()
        assert not hard_negatives.mine_hard_negatives(none, F.lit(True)).collect()


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_equal_a_comparison_of_all_words(spark):
    rng = np.random.default_rng(9)
    stems = ["river", "stone", "Überzug", "crème", "walking", "aaaaa", "straße", "river×s", "tiny"]
    words = []
    for _ in range(3000):
        word = stems[rng.integers(0, len(stems)) if rng.random() < 0.5 else 0]
        while rng.random() < 0.4:  # made-up typing errors
            at = int(rng.integers(0, len(word)))
            word = word[:at] + "aeé"[rng.integers(0, 3)] * int(rng.integers(0, 2)) + word[at + int(rng.integers(0, 2)):]
        words.append(word or "x")
    texts = [" ".join(words[:1000]), ", ".join(words[1000:2500]), "日本".join(words[2500:]), None, "", "x" * 50_000]
    docs = spark.createDataFrame([(t, 1, "k") for t in texts + texts[:1]], "text string, n long, word string")
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    count = collections.Counter(w.translate(low) for t in texts + texts[:1] for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    count = {w: n for w, n in count.items() if n >= 3 and len(w) >= 5}
    near = {w: sorted((x for x in count if one_edit(w, x)), key=lambda x: (-count[x], x)) for w in count}
    form = {w: near[w][0] if near[w] and count[near[w][0]] >= 2 * n else None for w, n in count.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    found = spelling.group_variants(docs).collect()
    assert len(count) > 50 and any(form[f] for f in form.values() if f)
    assert sorted(map(tuple, found), key=lambda r: r[0]) == [
        (w, form[w], root(w), count[w], len(near[w]), count.get(form[w])) for w in sorted(count)]


def test_no_words(spark):
    assert not spelling.group_variants(spark.createDataFrame([(None,), ("",), ("a b 1 2",)], "text string")).collect()
