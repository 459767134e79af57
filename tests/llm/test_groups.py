"""Spelling variants, conversation trees and vector search against plain versions.

All rows are made up for these tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from smokesignal.llm import conversation_tree, nearest_vectors, spelling_variants
from smokesignal.llm.borders import common_prefix


@pytest.fixture()
def many_ranges(spark):
    """Small tables spread over many ranges, so that prefixes cross their borders."""
    keys = {
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {key: spark.conf.get(key) for key in keys}
    for key, value in keys.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_common_prefix():
    pairs = [("", ""), ("", "a"), ("abc", "abd"), ("abc", "abc"), ("x", "y"), ("ab", "abcd")]
    assert [common_prefix(a, b) for a, b in pairs] == [0, 0, 2, 3, 0, 2]
    assert common_prefix("a" * 999 + "b", "a" * 2000) == 999


def plain_variants(counts: dict[str, int], ratio: int) -> set[tuple]:
    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    neighbours = {w: [v for v in counts if near(w, v)] for w in counts}
    forms = {}
    for word, others in neighbours.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= ratio * counts[word] else None
    rows = set()
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        total = counts[form] if form else None
        rows.add((word, form, root, counts[word], len(neighbours[word]), total))
    return rows


def test_spelling_variants_equal_all_pairs(spark, many_ranges):
    draw = random.Random(5)
    words = ["".join(draw.choices("abé", k=draw.randint(3, 6))) for _ in range(150)]
    counts = Counter({w: draw.choice([1, 2, 3, 11, 60]) for w in words})
    counts |= {"z" * 3000: 2, "z" * 2999: 9, "chain": 1, "chains": 3, "chainss": 9}
    tokens = [w for w, n in counts.items() for _ in range(n)]
    draw.shuffle(tokens)
    texts = [" ".join(tokens[n::7]).replace("ab", "AB") for n in range(7)] + [None, "", "1 2 -"]
    docs = spark.createDataFrame([(t, "old", 1) for t in texts], "text string, word string, n int")
    found = spelling_variants.spelling_variants(docs, shortest=3, least=2, ratio=3)
    expected = plain_variants({w: n for w, n in counts.items() if n >= 2}, 3)
    assert {tuple(row) for row in found.collect()} == expected
    assert any(row[1] and row[2] != row[1] for row in expected)
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0


def plain_tree(turns: dict[int, tuple]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, path in turns.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
    leaves, saved, rows = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        ids, below = members[path], children[path]
        leaves[path] = sum(leaves[c] for c in below) or 1
        own = (len(ids) - 1) * len(path[-1][1].encode()) if path else 0
        saved[path] = own + sum(saved[c] for c in below)
        ends = ",".join(str(c) for c in sorted(ids) if turns[c] == path)
        parent = min(members[path[:-1]]) if path else -1
        digest = sha256(ends.encode()).hexdigest() if ends else ""
        totals = (len(ids), len(below), leaves[path], saved[path], digest)
        rows.append((len(path), min(ids), parent, *totals))
    return sorted(rows)


def test_conversation_tree_equals_a_plain_one(spark, many_ranges, monkeypatch):
    monkeypatch.setattr(conversation_tree, "IDS_PER_ROW", 3)
    draw = random.Random(8)
    says = [("user", "hi"), ("user", ""), ("", "hi"), ("bot", "ü" * 5)]
    turns = {n: tuple(draw.choices(says, k=draw.randint(0, 5))) for n in range(300)}
    turns |= {n: (says[0],) * 120 for n in range(300, 340)}
    turns |= {340: (says[0],) * 119 + (says[3],)}
    rows = [
        (c, None if n == 0 else n, r or None, t or None, "x")
        for c, path in turns.items()
        for n, (r, t) in enumerate(path)
    ]
    draw.shuffle(rows)
    rows.append((None, 1, "user", "no conversation", "x"))
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in turns], "conv_id long")
    names = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    found = conversation_tree.conversation_tree(table, ids).fillna({"parent_conv_id": -1, "ends_sha256": ""})
    assert sorted(map(tuple, found.select(*names, "ends_sha256").collect())) == plain_tree(turns)
    assert conversation_tree.conversation_tree(table.limit(0)).count() == 0


def test_nearest_vectors_find_most_true_neighbours(spark):
    draw = np.random.default_rng(4)
    rows = draw.standard_normal((1500, 16)) + 2 * draw.standard_normal((12, 16))[np.arange(1500) % 12]
    rows[200:500] = rows[200]  # copies of one vector
    values = [*rows.tolist(), None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    table = spark.createDataFrame(
        [(n, v, 1, 0.5) for n, v in enumerate(values)], "vec_id long, embedding array<double>, rank int, score double"
    )
    found = nearest_vectors.nearest_vectors(table, F.col("vec_id") % 10 == 0, top=7).toPandas()
    met = wanted = 0
    for query, own in found.groupby("query_id"):
        scores = rows @ rows[query]
        order = [n for n in np.lexsort((np.arange(1500), -scores)) if n != query][:7]
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 8)) and query not in own["vec_id"].tolist()
        assert np.allclose(own["score"], scores[own["vec_id"]])
        if 200 <= query < 500:
            assert own["score"].nunique() > 1 or own["vec_id"].is_monotonic_increasing
        met += len(set(order) & set(own["vec_id"]))
        wanted += 7
    assert found["query_id"].nunique() == 150
    assert met / wanted >= 0.9


def test_nearest_vectors_of_small_tables(spark):
    schema = "vec_id long, embedding array<float>"
    table = spark.createDataFrame([(n, [1.0, float(n)]) for n in range(4)], schema)
    few = nearest_vectors.nearest_vectors(table, F.col("vec_id") == 2)
    assert [tuple(r) for r in few.orderBy("rank").collect()] == [(2, 1, 3, 7.0), (2, 2, 1, 3.0), (2, 3, 0, 1.0)]
    assert nearest_vectors.nearest_vectors(table, F.lit(False)).count() == 0
    assert nearest_vectors.nearest_vectors(table.limit(0), F.lit(True)).count() == 0
    alone = nearest_vectors.nearest_vectors(table.limit(1), F.lit(True))
    assert alone.count() == 0
