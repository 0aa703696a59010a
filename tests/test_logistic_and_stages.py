"""The quasi-Newton solver against plain Newton steps, and chains of stages as one saved model."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from larkspur.operators import logistic as L
from larkspur.operators.stages import SCALINGS, ArrayLogistic, ArrayProjector, ArrayScaler, scaling
from larkspur.plans import digits


def newton(x, y, c, steps=60):
    """Weights, then the free intercept, of a binary model with an L2 penalty."""
    z = np.hstack([x, np.ones((len(x), 1))])
    penalty = np.diag(np.append(np.full(x.shape[1], 1 / (c * len(x))), 0.0))
    w = np.zeros(z.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-z @ w))
        gradient = z.T @ (p - y) / len(y) + penalty @ w
        w -= np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]) / len(y) + penalty, gradient)
    return w


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(240, 3)), 6)
    y = (x[:, 0] * x[:, 1] + x[:, 2] + rng.normal(size=240) > 0).astype(int)
    rows = [(i, v.tolist(), int(t), i % 4) for i, (v, t) in enumerate(zip(x, y, strict=True))]
    return x, y, spark.createDataFrame(rows, "id long, features array<double>, label int, fold int").repartition(3)


def test_every_model_converges_to_the_exact_minimum(points):
    x, y, table = points
    blocks = L.packed_blocks(table, "features", "label", "fold")
    models = [L.Model(3, c=c, tol=1e-7, degree=d, held_out=f, shift=0.5, factor=2.0) for c in (0.01, 10.0) for d in (1, 2) for f in (None, 1)]
    L.fit_models(blocks, models)
    z = (x - 0.5) * 2
    products = np.array([z[:, i] * z[:, j] for i in range(3) for j in range(i, 3)]).T
    for m in models:
        used = np.arange(len(y)) % 4 != m.held_out if m.held_out is not None else slice(None)
        expected = newton((z if m.degree == 1 else np.hstack([z, products]))[used], y[used], m.c)
        assert np.allclose(m.params, expected, atol=1e-4)
    right = L.held_out_accuracy(blocks, [m for m in models if m.held_out])
    held = np.arange(len(y)) % 4 == 1
    assert right == [np.mean(m.predict(x[held]) == y[held]) for m in models if m.held_out]


def test_gradients_of_many_classes():
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(20, 4)), rng.integers(0, 3, 20).astype(float)
    model = L.Model(4, classes=3, params=rng.normal(size=15), components=rng.normal(size=(4, 4)))
    loss, *slope = model.gradient(x, y)
    for i in range(15):
        moved = L.Model(4, classes=3, params=model.params + 1e-6 * (np.arange(15) == i), components=model.components)
        assert (moved.gradient(x, y)[0] - loss) / 1e-6 == pytest.approx(slope[i], abs=1e-3)


def test_scalings():
    lo, hi, mean, deviation = [0.0, -4.0, 7.0], [2.0, 2.0, 7.0], [1.0, 0.0, 7.0], [0.5, 2.0, 0.0]
    scaled = {kind: ((np.array([1.0, 2.0, 7.0]) - scaling(kind, lo, hi, mean, deviation)[0]) * scaling(kind, lo, hi, mean, deviation)[1]).tolist() for kind in SCALINGS}
    assert scaled == {"minmax": [0.5, 1.0, 0.0], "maxabs": [0.5, 0.5, 1.0], "standard": [0.0, 1.0, 0.0]}


def test_a_chain_is_saved_and_loaded_as_one_model(points, scratch):
    _, _, table = points
    chain = Pipeline(stages=[ArrayScaler(kind="standard"), ArrayProjector(k=2), ArrayLogistic(c=10.0)]).fit(table)
    chain.write().overwrite().save(f"{scratch}/chain")
    predicted = {r.id: r.predicted for r in chain.transform(table).collect()}
    assert {r.id: r.predicted for r in PipelineModel.load(f"{scratch}/chain").transform(table).collect()} == predicted
    assert chain.stages[0].explainParams() and len(set(predicted.values())) == 2
    assert chain.transform(table.limit(0)).count() == 0


def test_stage_search_saves_the_best_chain(spark, small, scratch):
    found = digits.digit_stage_search(spark, small, out=scratch).collect()
    assert len(found) == 6 and sum(r.chosen for r in found) == 1
    assert next(r for r in found if r.chosen).mean_accuracy == max(r.mean_accuracy for r in found)
    assert spark.read.parquet(f"{scratch}/reload_check").first().reload_equal
    test = digits.valid_images(spark, small).where(F.col("split") == "test")
    assert spark.read.parquet(f"{scratch}/predictions").count() == test.count()
