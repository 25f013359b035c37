"""Searches and codes of embeddings against plain versions, on made-up vectors with odd rows."""

import hashlib
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from freshet.llm import vector_codes, vector_search
from freshet.llm.vectors import LARGEST, squared_distances

SCHEMA = "vec_id long, embedding array<float>, label int, page string, region int"


def made_up_rows(n, width=8):
    """Clusters, a vector with many copies, ties, and rows that take no part."""
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(6, width))
    vectors = middles[rng.integers(0, 6, n)] + 0.1 * rng.normal(size=(n, width))
    vectors[rng.random(n) < 0.3] = middles[0]
    rows = [(i, v.tolist(), i % 5 or None, "x", 1) for i, v in enumerate(vectors.astype(np.float32))]
    odd = [None, [], [1.0] * 3, [None] + [0.5] * (width - 1), [float("nan")] * width, [float("inf")] * width, [1e30] * width]
    return rows + [(n + 20 * i, v, None, None, None) for i, v in enumerate(odd)]


def whole_numbers(rows, scale, width=8):
    kept = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    values = np.array([list(r[1]) + [0.0] * (width - len(r[1])) for r in kept], float)
    return kept, np.clip(np.floor(scale * values), -LARGEST, LARGEST).astype(np.int64)


@pytest.mark.parametrize("n", [12, 900])
def test_search_equals_all_comparisons(spark, monkeypatch, n):
    monkeypatch.setattr(vector_search, "PAGE", 64)
    monkeypatch.setattr(vector_search, "BLOCK", 16)
    monkeypatch.setattr(vector_search, "TASK_PAGES", 3)
    monkeypatch.setattr(vector_search, "SAMPLE", 100)
    rows = made_up_rows(n)
    kept, vectors = whole_numbers(rows, vector_search.SCALE)
    expected = set()
    for query, own in zip(kept, vectors, strict=True):
        if query[0] % 20 == 0:
            others = sorted((-int(v @ own), r[0]) for r, v in zip(kept, vectors, strict=True) if r[0] != query[0])
            expected |= {(query[0], i + 1, other, -score) for i, (score, other) in enumerate(others[:20])}
    found = vector_search.search(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_search_passes_over_pages_that_cannot_hold_results():
    queries = np.array([[100, 0], [99, 1]])
    block = vector_search._Block(np.array([1, 2]), queries, np.array([9000, 9000]), 1)
    page = vector_search.rows_of(vector_search.PAGES, [(0, [-50, 0], 2.0, 2704.0, [3], [-50, 0], [0.0], [1], [-50, 0], [0.0], [2500.0])])
    block.compare = None
    block.meet({name: page[name][0] for name in page.column_names})
    assert block.settle().size == 0


def test_codes_equal_plain_rounds(spark):
    rows = made_up_rows(1500)
    rows.append(rows[700])
    kept, vectors = whole_numbers(rows, vector_codes.SCALE)
    order = sorted(range(len(kept)), key=lambda i: (kept[i][0], kept[i][1]))
    parts = vectors.reshape(len(kept), 4, -1).transpose(1, 0, 2)
    books = parts[:, order[:256]].copy()
    distances = lambda p: ((parts[p][:, None] - books[p]) ** 2).sum(axis=2)
    for _ in range(4):
        for p, nearest in enumerate([distances(p).argmin(axis=1) for p in range(4)]):
            for entry in np.unique(nearest):
                own = parts[p][nearest == entry]
                books[p, entry] = own.sum(axis=0) // len(own)
    codes = np.stack([distances(p).argmin(axis=1) for p in range(4)], axis=1).astype(np.uint8)
    errors = sum(distances(p).min(axis=1) for p in range(4)).tolist()
    by_label = {label: sum(e for r, e in zip(kept, errors, strict=True) if r[2] == label) for label in {r[2] for r in kept}}
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    expected = sorted((r[0], c.tobytes().hex(), e, by_label[r[2]], digest) for r, c, e in zip(kept, codes, errors, strict=True))
    assert sorted(tuple(r) for r in vector_codes.compressed(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()) == expected


def test_without_vectors_there_is_no_result(spark):
    none = spark.createDataFrame([(1, None, 1, "", 0)], SCHEMA)
    assert vector_codes.compressed(none).count() == 0
    assert vector_search.search(none, F.lit(True)).count() == 0
    assert vector_search.search(none.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("width, bits", [(2, 3), (3, 2), (4, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(width, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=width)))
    along = cells[np.argsort(vector_codes.hilbert_keys(cells, bits))]
    assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def test_short_lists_hold_the_nearest_entry():
    rng = np.random.default_rng(2)
    rows, entries = rng.integers(-9, 9, (40, 3)), rng.integers(-9, 9, (12, 3))
    chosen = vector_codes.short_lists(rows.min(axis=0)[None], rows.max(axis=0)[None], entries)[0]
    distances = squared_distances(rows, entries)
    assert chosen[distances.argmin(axis=1)].all()
    assert vector_codes.short_lists(rows[:1], rows[:1], entries).sum() == (distances[0] == distances[0].min()).sum()
