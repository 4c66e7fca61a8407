"""Whitening compared with an exact decomposition in memory."""

from __future__ import annotations

import numpy as np
import pytest

from quayside.llm.whitening import GRID, OFFSET, bidiagonalise, whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, vector string"


def made(spark, rows):
    return spark.createDataFrame([(k, None if v is None else [None if c is None else float(c) for c in v], "x") for k, v in rows], SCHEMA)


def test_whitened_numbers_equal_those_of_an_exact_decomposition(spark):
    random = np.random.default_rng(3)
    values = (random.normal(size=(300, 7)) @ random.normal(size=(7, 7))).astype(np.float32)
    rows = [*enumerate(values), (900, values[5]), (901, values[5]), (902, None), (903, [1, None] * 3 + [1]),
            (904, [float("nan")] * 7), (905, [float("-inf")] * 7), (906, [1, 2]), (907, [])]
    found, model = whiten(made(spark, rows), components=4)
    found = {r["vec_id"]: r for r in found.collect()}
    assert set(found) == {*range(300), 900, 901}

    grid = np.floor(values.astype(float) * GRID).astype(np.int64) + OFFSET
    fit = np.unique(grid, axis=0)
    centred = fit - fit.mean(0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    want = (grid - fit.mean(0)) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    got = np.array([found[k]["whitened"] for k in range(300)])
    signs = np.sign((want * got).sum(0))
    assert np.abs(got * signs - want).max() < 1e-8
    assert found[900]["whitened"] == found[5]["whitened"]
    assert np.allclose(model.variances / model.total, variances[::-1][:4] / variances.sum())
    assert model.count == len(fit) and model.identity_error < 1e-9

    sums = [int(s) for s in fit.sum(0)]
    for k in (0, 17, 299):
        assert found[k]["deviation"] == sum((len(fit) * int(x) - s) ** 2 for x, s in zip(grid[k], sums))


def test_equal_and_missing_variances():
    random = np.random.default_rng(4)
    turned, _ = np.linalg.qr(random.normal(size=(9, 9)))
    squares = turned @ np.diag([4.0, 4, 4, 2, 1, 1, 0, 0, 0]) @ turned.T
    directions, values = bidiagonalise(lambda z: squares @ z, 9, 9)
    assert np.allclose(values**2, [4, 4, 4, 2, 1, 1, 0, 0, 0], atol=1e-12)
    assert np.allclose(directions @ squares @ directions.T, np.diag([4, 4, 4, 2, 1, 1, 0, 0, 0]), atol=1e-12)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1, 2])], [(1, [1, 2]), (2, [1, 2])]])
def test_without_two_different_vectors_there_are_no_rows(spark, rows):
    found, model = whiten(made(spark, rows))
    assert found.collect() == [] and model is None


def test_dimensions_without_variance_give_no_component(spark):
    found, model = whiten(made(spark, [(k, [k, 2 * k, 5]) for k in range(5)]))
    assert len(model.variances) == 1
    assert np.allclose([r["whitened"][0] ** 2 for r in found.orderBy("vec_id").collect()], [2, 0.5, 0, 0.5, 2])


def test_report_over_a_folder(spark, folder_odd):
    rows = whitened_embeddings(spark, folder_odd)
    assert rows.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    values = rows.toPandas()
    assert sorted(values["component"].unique()) == list(range(1, 17))
    assert (values["identity_error"] < 1e-6).all() and values.notna().all().all()
