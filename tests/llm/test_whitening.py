import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm.whitening import eigenvectors, fitted_whitening, squared_deviation, whitened_embeddings


def _vectors(spark, rows, kind="array<double>"):
    return spark.createDataFrame([(r,) for r in rows], f"v {kind}")


def test_equals_an_eigendecomposition_far_from_the_origin(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 7)) @ rng.normal(size=(7, 7)) + 1e6
    df = _vectors(spark, x.tolist()).repartition(5)
    fit = fitted_whitening(df, 4)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    got = np.array([r[1] for r in df.select("v", fit.apply(F.col("v"))).orderBy("v").collect()])
    want = want[np.lexsort(x.T[::-1])]
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-7)
    assert np.allclose(fit.explained, values[:-5:-1] / values.sum())
    assert fit.identity_error(df) < 1e-9


@pytest.mark.parametrize("gaps", [[0, 0, 0, 1], [0, 1e-9, 2e-9, 1], [0, 1e-6, 2e-6, 3e-6], [0, 1e-4, 1, 1 + 1e-12]])
def test_close_eigenvalues_are_told_apart(gaps):
    rng = np.random.default_rng(2)
    q, _ = np.linalg.qr(rng.normal(size=(30, 30)))
    planted = np.concatenate([5 + np.array(gaps), rng.uniform(0, 3, 26)])
    a = (q * planted) @ q.T
    a = (a + a.T) / 2
    values, x = eigenvectors(a)
    assert np.allclose(values, np.sort(planted)[::-1], atol=1e-13)
    assert np.abs(x.T @ x - np.eye(30)).max() < 1e-14
    assert np.abs(a @ x - x * values).max() < 1e-14


def test_null_short_repeated_and_constant_vectors(spark):
    rows = [[1.0, 0.0, 7.0], [1.0, 0.0, 7.0], [3.0], None, [5.0, 0.0, 7.0]]
    fit = fitted_whitening(_vectors(spark, rows), 3)
    assert fit.n == 4 and fit.sums == [10.0, 0.0, 21.0]
    assert len(fit.explained) == 2  # the second dimension never varies
    assert fitted_whitening(_vectors(spark, [[2.0, 3.0]] * 4), 3) is None
    assert fitted_whitening(_vectors(spark, [None]), 3) is None
    got = _vectors(spark, rows).select(fit.apply(F.col("v"))).collect()
    assert [r[0] is None for r in got] == [False, False, False, True, False]


def test_squared_deviation_is_exact(spark):
    rows = [[10**12, 1], [3, 5], [8, -10**11]]
    df = _vectors(spark, rows, "array<bigint>")
    fit = fitted_whitening(df, 2)
    sums = [sum(r[k] for r in rows) for k in range(2)]
    want = sorted(sum((3 * r[k] - sums[k]) ** 2 for k in range(2)) for r in rows)
    assert sorted(int(r[0]) for r in df.select(squared_deviation(F.col("v"), fit)).collect()) == want


def test_embeddings_with_odd_rows_and_other_columns(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 0.25], 9), (2, [0.1, -0.3], 9), (3, None, 9), (4, [nan, 0.0], 9), (5, [0.0, inf], 9), (6, [None, 1.0], 9),
            (None, [0.7, 0.7], 9), (2, [0.1, -0.3], 9)]
    schema = "vec_id long, embedding array<float>, n long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/a/embeddings.parquet")
    got = whitened_embeddings(spark, f"{tmp_path}/a").collect()
    assert sorted((r["vec_id"] or 0, r["component"]) for r in got) == [(0, 1), (0, 2), (1, 1), (1, 2), (2, 1), (2, 1), (2, 2), (2, 2)]
    assert {r["n"] for r in got} == {4} and got[0]["identity_error"] < 1e-12
    x = np.floor(64 * np.array([[0.5, 0.25], [0.1, -0.3], [0.7, 0.7], [0.1, -0.3]], dtype=np.float32).astype(float)) + 1e6
    assert {r["deviation"] for r in got if r["vec_id"] == 1} == {int(((4 * x[0] - x.sum(axis=0)) ** 2).sum())}
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/b/embeddings.parquet")
    assert whitened_embeddings(spark, f"{tmp_path}/b").collect() == []
