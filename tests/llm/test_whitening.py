"""Whitening against an eigendecomposition of the covariance matrix."""

import math

import numpy as np
from pyspark.sql import functions as F

from driftline.llm import jobs, whitening


def _expected(vectors, components):
    """Distinct grid vectors' mean, directions and deviations by numpy."""
    grid = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    distinct = np.unique(grid, axis=0)
    centred = distinct - distinct.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(distinct))
    order = np.argsort(-values)[:components]
    return grid, distinct, values[order], directions[:, order], values.sum()


def test_whitened_embeddings_of_the_odd_tables(spark, odd):
    table = spark.read.parquet(f"{odd}/embeddings.parquet")
    column = next(f.name for f in table.schema if f.dataType.typeName() == "array")
    usable = [r for r in table.collect() if r[column] and all(v is not None and math.isfinite(v) for v in r[column])]
    grid, distinct, values, directions, trace = _expected(np.array([r[column] for r in usable]), 16)
    n, sums = len(distinct), distinct.sum(0)
    want = (grid - sums / n) @ directions / np.sqrt(values)
    got = jobs.whitened_embeddings(spark, odd).toPandas()
    assert len(got) == 16 * len(usable)
    assert got.identity_error.max() < 1e-9 and set(got.n) == {n}
    rows = got.pivot_table(index="vec_id", columns="component", values="whitened")
    signs = None
    for row, expected, point in zip(usable, want, grid):
        found = rows.loc[row.vec_id].to_numpy()
        signs = np.sign(found * expected) if signs is None else signs
        assert np.allclose(found * signs, expected, atol=1e-8)
    spread = got.drop_duplicates("vec_id").set_index("vec_id").deviation
    assert all(spread[r.vec_id] == sum(int(v) ** 2 for v in n * p - sums) for r, p in zip(usable, grid))
    explained = got.drop_duplicates("component").set_index("component").explained.sort_index()
    assert np.allclose(explained, values / trace, rtol=1e-9)


def test_unusable_vectors_have_no_point(spark):
    rows = [(None,), ([],), ([1.0, None],), ([float("nan"), 0.0],), ([float("inf"), 0.0],), ([1e300, 0.0],), ([0.5, -0.01],)]
    points = spark.createDataFrame(rows, "v array<double>").select(whitening.on_grid("v").alias("p"))
    found = [r.p for r in points.collect()]
    assert found[:-1] == [None] * 6 and np.frombuffer(found[-1], "<i8").tolist() == [1_000_032, 999_999]


def test_equal_deviations_and_flat_directions(spark):
    # Two directions share a deviation, one has less, and one has none.
    corners = [[a, b, c, 7.0] for a in (-4.0, 4.0) for b in (-4.0, 4.0) for c in (-1.0, 1.0)]
    table = spark.createDataFrame([(v,) for v in corners * 3], "embedding array<double>")
    fit = whitening.fit_whitening(table.select(whitening.on_grid()))
    assert fit.n == 8 and np.allclose(fit.deviations, [256, 256, 64]) and fit.identity_error < 1e-12


def test_no_fit_without_different_vectors(spark):
    table = spark.createDataFrame([([1.0, 2.0],)] * 3, "embedding array<double>").select(whitening.on_grid().alias("p"))
    assert whitening.fit_whitening(table) is None and whitening.fit_whitening(table.where(F.lit(False))) is None
