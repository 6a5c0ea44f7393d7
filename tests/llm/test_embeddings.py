"""Whitening and near-duplicate embeddings against numpy on small rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ridecohort.llm import embedding_duplicates as duplicates
from ridecohort.llm.whitening import fit_whitening, leading_eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, near string, component int"
ODD = [None, [], [0.0] * 16, [math.nan] * 16, [math.inf] + [0.1] * 15, [None] + [0.1] * 15]


def table(spark, vectors, labels=None, odd=()):
    rows = [(i, [float(c) for c in v], 1 if labels is None else int(labels[i]), "clashing", 7) for i, v in enumerate(vectors)]
    rows += [(len(rows) + i, v, 1, None, None) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, SCHEMA)


def turned(rng, rows, cosine):
    """Unit vectors at the given cosine to the unit ``rows``, in random directions."""
    side = rng.standard_normal(rows.shape)
    side -= (side * rows).sum(1, keepdims=True) * rows
    return cosine * rows + math.sqrt(1 - cosine**2) * side / np.linalg.norm(side, axis=1, keepdims=True)


def unit(rng, count, width):
    rows = rng.standard_normal((count, width))
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def brute_force(vectors, labels, cosine=0.93):
    """Links of each vector, and the smallest place that they lead to."""
    rows = np.array(vectors, np.float32).astype(float)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    linked = (rows @ rows.T >= cosine) & (labels[:, None] == labels)
    group = np.arange(len(rows))
    while True:
        least = np.where(linked, group, len(rows)).min(1)
        if (least == group).all():
            return linked.sum(1) - 1, group
        group = least


def test_copies_are_linked_as_by_brute_force(spark):
    rng = np.random.default_rng(1)
    base = unit(rng, 6, 16)
    groups = [turned(rng, np.repeat(b[None], size, 0), c) for b, size, c in zip(base, (150, 40, 40, 5, 2, 2), (0.995, 0.985, 0.999, 0.99, 0.97, 1.0))]
    vectors = np.concatenate([*groups, unit(rng, 150, 16), groups[0][:20], 3 * groups[1][:5]])
    labels = rng.choice([1, 1, 1, 2], len(vectors))
    found = duplicates.embedding_duplicates(table(spark, vectors, labels, ODD)).toPandas().sort_values("vec_id")
    links, group = brute_force(vectors, labels)
    some = len(vectors)
    assert (found.n_links[:some] <= links).all()
    assert found.n_links[:some].sum() >= 0.99 * links.sum()
    same = found.n_links[:some].to_numpy() == links
    assert same.mean() > 0.97 and (found.component_id[:some].to_numpy() == group).mean() > 0.97
    assert (found.n_links[some:] == 0).all() and found.kept[some:].all()
    assert (found.kept == (found.vec_id == found.component_id)).all()


def test_members_of_classes_that_lie_at_the_limit_are_compared_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "BLOCK_ROWS", 7)
    rng = np.random.default_rng(2)
    one = unit(rng, 1, 16)
    two = turned(rng, one, 0.94)
    vectors = np.concatenate([turned(rng, np.repeat(x, 40, 0), 0.995) for x in (one, two)])
    labels = np.ones(len(vectors), int)
    found = duplicates.embedding_duplicates(table(spark, vectors)).toPandas().sort_values("vec_id")
    links, group = brute_force(vectors, labels)
    assert 40 < links.mean() < 79
    assert found.n_links.tolist() == links.tolist() and found.component_id.tolist() == group.tolist()


@pytest.mark.parametrize("cosine", [0.931, 0.95, 0.98])
def test_nine_tenths_of_the_links_right_at_the_limit_are_found(spark, cosine):
    rng = np.random.default_rng(3)
    rows = unit(rng, 400, 64)
    found = duplicates.embedding_duplicates(table(spark, np.concatenate([rows, turned(rng, rows, cosine)])))
    assert found.filter("n_links > 0").count() >= 0.9 * 800


def test_no_vectors_no_links(spark):
    assert duplicates.embedding_duplicates(table(spark, [])).count() == 0
    alone = spark.createDataFrame([(None, [1.0], 1), (4, [1.0], None), (5, [1.0], 2), (5, [1.0], 2)], "vec_id long, embedding array<float>, label int")
    assert sorted(map(str, duplicates.embedding_duplicates(alone).collect())) == sorted(
        map(str, spark.createDataFrame([(None, 0, None, True), (4, 0, 4, True), (5, 0, 5, True), (5, 0, 5, True)], "vec_id long, n_links long, component_id long, kept boolean").collect())
    )


def test_eigenvectors_of_close_and_repeated_eigenvalues():
    rng = np.random.default_rng(4)
    for width, values in ((200, np.linspace(1, 1.2, 200)), (150, np.repeat([5.0, 2.0, 0.0], 50)), (5, np.arange(5.0)), (3, np.zeros(3))):
        turn = np.linalg.qr(rng.standard_normal((width, width)))[0]
        matrix = (turn * values) @ turn.T
        found, vectors = leading_eigenvectors(lambda x: matrix @ x, width, 8)
        count = min(8, width)
        assert np.allclose(found, np.sort(values)[::-1][:count], atol=1e-12)
        assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-12
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * max(1, found[0])


def test_whitened_rows_equal_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((300, 16)) * np.linspace(0.2, 1, 16)).astype(np.float32)
    found = whiten(table(spark, vectors, odd=[x for x in ODD if x != [0.0] * 16])).toPandas().sort_values(["component", "vec_id"])
    x = np.floor(1024 * vectors.astype(float)).astype(int) + 100_000
    values, components = np.linalg.eigh(np.cov(x.T, bias=True))
    assert found.groupby("component").size().tolist() == [300] * 8 and (found.n == 300).all()
    for number, rows in found.groupby("component"):
        white = (x - x.mean(0)) @ components[:, -number] / math.sqrt(values[-number])
        assert min(np.abs(rows.whitened - sign * white).max() for sign in (1, -1)) < 1e-9
        assert np.allclose(rows.explained, values[-number] / values.sum(), rtol=1e-10)
        assert rows.deviation.tolist() == np.square(300 * x - x.sum(0)).sum(1).tolist()
    assert found.identity_error.nunique() == 1 and found.identity_error.iloc[0] < 1e-12


def test_whitening_without_variance_or_rows(spark):
    assert whiten(table(spark, [], odd=ODD[:2])).count() == 0
    same = whiten(table(spark, [[0.5, 0.25]] * 3)).toPandas()
    assert len(same) == 6 and same.whitened.isna().all() and (same.deviation == 0).all() and (same.identity_error == 0).all()
    one, none = fit_whitening(table(spark, [[0.5, 0.25], [1, 0.25]])).variances
    assert abs(one / 256**2 - 1) < 1e-12 and none == 0
