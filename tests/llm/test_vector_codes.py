import numpy as np
import pytest
from pyspark.sql import functions as F

from lendscope.llm import vector_codes


def _plain(rows, parts, entries, rounds):
    """K-means over all parts, each compared with every entry."""
    points = np.floor(256 * np.array([vector for _, vector in rows])).astype(np.int64).reshape(len(rows), parts, -1)
    books = points[np.argsort([i for i, _ in rows], kind="stable")[:entries]].swapaxes(0, 1).copy()
    for again in range(rounds + 1):
        gaps = ((points[:, :, None] - books) ** 2).sum(3)
        codes = gaps.argmin(2)
        if again < rounds:
            for part in range(parts):
                for entry in set(codes[:, part]):
                    own = points[codes[:, part] == entry, part]
                    books[part, entry] = [int(x) // len(own) for x in own.sum(0)]
    return {i: (code.tolist(), int(gap.min(1).sum())) for (i, _), code, gap in zip(rows, codes, gaps)}, books


def test_trees_find_the_nearest_entry():
    chance = np.random.default_rng(3)
    clustered = (chance.integers(-900, 900, (30, 3))[chance.integers(0, 30, 3000)] + chance.integers(-9, 9, (3000, 3)))
    for points in (clustered, chance.integers(-3, 3, (2000, 2)), np.ones((500, 4), int), chance.integers(0, 9, (1, 2))):
        tree = vector_codes.build(points)
        assert sorted(tree.order) == list(range(len(points)))
        entries = points[:40]
        nearest = ((points[:, None] - entries) ** 2).sum(2).argmin(1)
        assert (vector_codes._assign(tree, points, entries) == nearest).all()
        count, total = vector_codes._totals(tree, points, entries)
        assert (count == np.bincount(nearest, minlength=len(entries))).all() and (total.sum(0) == points.sum(0)).all()
    whole = vector_codes.owned(vector_codes.build(clustered), clustered, clustered[:40])[0]
    assert sum((end - start).sum() for start, end, _ in whole) > 1000


@pytest.mark.parametrize("block", [50, vector_codes.BLOCK])
def test_codes_equal_plain_k_means(spark, monkeypatch, block):
    monkeypatch.setattr(vector_codes, "BLOCK", block)
    chance = np.random.default_rng(5)
    rows = [(i, chance.standard_normal(8).tolist()) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(150)]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, []), (905, [1.0] * 4), (-1, [1e30] * 8)]
    table = spark.createDataFrame([(i, x, i % 7, "clash") for i, x in rows + odd], "vec_id long, embedding array<double>, label int, code string")
    codes, books = vector_codes.compress(table.repartition(5), parts=4, entries=10)
    expected, expected_books = _plain(rows, 4, 10, 2)
    assert {row.vec_id: (row.code, row.error) for row in codes.collect()} == expected
    assert (books == expected_books).all() and codes.where(F.col("label") != F.col("vec_id") % 7).isEmpty()


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, -0.5]), (None, [0.5, 0.25])], "vec_id long, embedding array<float>")
    codes, books = vector_codes.compress(table, parts=2)
    assert sorted(row.code for row in codes.collect()) == [[0, 0], [0, 1]] and books.tolist() == [[[128], [128]], [[-128], [64]]]
    codes, books = vector_codes.compress(table.limit(0))
    assert codes.count() == 0 and not books.size
    with pytest.raises(ValueError):
        vector_codes.compress(table, parts=3)
