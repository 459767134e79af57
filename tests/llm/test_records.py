"""Vectors, links and web archives on small rows made up here."""

from __future__ import annotations

import os

import numpy as np
import pytest

from smokesignal.llm import linked, vector_copies, web_archive
from smokesignal.session import new_work_dir


def test_components_of_chains_stars_and_loops(spark):
    links = [(n, n + 1) for n in range(100, 140)] + [(7, n) for n in range(8, 30)]
    links += [(1, 1), (2, 3), (3, 2), (None, 4)]
    rows = spark.createDataFrame(links, "a long, b long")
    got = {r.id: r.component_id for r in linked.components(rows).collect()}
    expected = {n: 100 for n in range(100, 141)} | {n: 7 for n in range(7, 30)} | {2: 2, 3: 2}
    assert got == expected
    assert linked.components(rows.limit(0)).count() == 0


def test_vector_links_equal_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((6, 8))
    vectors = [(centres[n % 6] + 0.18 * draw.standard_normal(8)).tolist() for n in range(150)]
    vectors += [vectors[0]] * 5 + [[0.0] * 8, None, [1.0, None] * 4, [float("nan")] * 8, [1.0, 2.0]]
    rows = [(n, v, n % 2 if n != 10 else None) for n, v in enumerate(vectors)]
    usable = {
        n: np.array(v) / np.linalg.norm(v)
        for n, v, label in rows
        if v and label is not None and None not in v and np.isfinite(v).all() and any(v)
    }
    near = {
        n: [m for m, w in usable.items()
            if m != n and m % 2 == n % 2 and len(v) == len(w) and v @ w >= 0.93]
        for n, v in usable.items()
    }
    root = {n: n for n, _, _ in rows}
    for _ in range(20):
        for n, others in near.items():
            root[n] = min([root[n], *(root[m] for m in others)])
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in vector_copies.vector_copies(table).collect()}
    assert sum(map(len, near.values())) > 100
    for n, _, _ in rows:
        assert (got[n].n_links, got[n].component_id) == (len(near.get(n, [])), root[n])


@pytest.fixture()
def archived(spark):
    pages = [(1, "http://a", "same"), (2, "http://b", "same"), (3, None, None), (4, "", ""), (5, "u", "é" * 9000)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = new_work_dir(spark, "archives")
    os.makedirs(folder.removeprefix("file:"))
    marked = web_archive.mark_revisits(rows, "page_id", "html")
    return pages, web_archive.write_archives(marked, folder)


def test_archives_give_the_pages_back(archived):
    pages, archives = archived
    got = {int(r.record_id): r for r in web_archive.read_archives(archives).collect()}
    assert [got[n].record_type for n in range(1, 6)] == [
        "response", "revisit", "response", "revisit", "response",
    ]
    assert (got[2].refers_to, got[4].refers_to) == ("1", "3")
    for number, _, html in pages:
        assert got[number].problem is None
        assert got[number].payload_bytes == len((html or "").encode())
        if got[number].record_type == "response":
            assert bytes(got[number].payload) == (html or "").encode()


def test_damaged_archives_are_reported(archived):
    _, archives = archived
    for row in archives.collect():
        path = row.path.removeprefix("file:")
        with open(path, "r+b") as file:
            assert int.from_bytes(file.read(4), "little") == web_archive.DICTIONARY_FRAME
            file.truncate(os.path.getsize(path) - 3)
    problems = [r.problem for r in web_archive.read_archives(archives).collect()]
    assert sum(p is not None for p in problems) == archives.count()


def test_vectors_visit_few_cells_at_every_size():
    draw = np.random.default_rng(1)
    rows = draw.standard_normal((1700, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    reach = np.sqrt(2 - 2 * 0.93)
    for most in (3, 13, 123, 500):
        pivots = vector_copies.choose_pivots(rows[: most + 1024], most, reach)
        _, row, _ = vector_copies.visited_cells(rows[600:], pivots, reach)
        assert 1 + len(row) / 1100 < vector_copies.MOST_VISITS * 1.2
