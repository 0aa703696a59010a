"""Penalised logistic regression by quasi-Newton steps, many models at once.

Rows are packed into matrix blocks once.  Every pass over the blocks returns the loss and
the gradient of all models that haven't converged, so the folds and settings of a
search cost as many passes as the slowest single fit.  Each model may scale, project and
square the rows in its own way; that happens inside the tasks, and products of features
are never written out: their weights form a matrix ``Q``, and a row's score is ``z'Qz``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.session import work_dir

#: Bytes of a block's matrix, of the blocks of one task, and gradient values that are summed as one vector.
BLOCK_BYTES = 4_000_000
TASK_BYTES = 4_000_000
CHUNK = 65_536
#: Pairs of steps and gradient changes that a model remembers.
MEMORY = 6


@dataclass
class Model:
    """One logistic model: which rows it learns from, how it sees them, and its weights.

    ``used`` picks features, such as those that aren't constant; ``shift`` and ``factor``
    scale them, ``components`` (columns) project them.  With
    ``classes`` of 1 the target is 0 or 1, otherwise a class number.  ``degree`` 2 adds all
    products of two features, for models of one output.  The penalty is
    ``|w|² / (2 C n)`` beside the mean loss; the intercept goes free.
    """

    width: int
    classes: int = 1
    c: float = 1.0
    tol: float = 1e-4
    degree: int = 1
    held_out: int | None = None
    used: np.ndarray | None = None
    shift: np.ndarray | float = 0.0
    factor: np.ndarray | float = 1.0
    components: np.ndarray | None = None
    params: np.ndarray = field(default=None, repr=False)

    def __post_init__(self):
        if self.degree == 2 and self.classes > 1:
            raise ValueError("products of features need a model of one output")
        self.inner = self.components.shape[1] if self.components is not None else self.width if self.used is None else len(self.used)
        if self.params is None:
            self.params = np.zeros((self.inner + 1) * self.classes + (self.inner * (self.inner + 1) // 2 if self.degree == 2 else 0))

    def products(self) -> np.ndarray:
        """Which entries of a square matrix stand for products of features, each taken once."""
        return np.triu(np.ones((self.inner, self.inner), bool))

    def seen(self, x: np.ndarray) -> np.ndarray:
        z = ((x if self.used is None else x[:, self.used]) - self.shift) * self.factor
        return z if self.components is None else z @ self.components

    def parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Weights, product weights and intercepts."""
        cut = self.inner * self.classes
        return self.params[:cut].reshape(self.inner, self.classes), self.params[cut : len(self.params) - self.classes], self.params[-self.classes :]

    def scores(self, z: np.ndarray) -> np.ndarray:
        weights, products, intercept = self.parts()
        out = z @ weights + intercept
        if len(products):
            square = np.zeros((self.inner, self.inner))
            square[self.products()] = products
            out[:, 0] += np.einsum("ij,ij->i", z @ square, z)
        return out

    def predict(self, x: np.ndarray) -> np.ndarray:
        out = self.scores(self.seen(x))
        return out.argmax(1) if self.classes > 1 else (out[:, 0] > 0).astype(int)

    def gradient(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Summed loss, then the gradient of each parameter, without penalty."""
        z = self.seen(x)
        out = self.scores(z)
        if self.classes > 1:
            top = out.max(1, keepdims=True)
            e = np.exp(out - top)
            total = e.sum(1, keepdims=True)
            rows = np.arange(len(y))
            loss = (np.log(total) + top)[:, 0].sum() - out[rows, y.astype(int)].sum()
            rest = e / total
            rest[rows, y.astype(int)] -= 1
        else:
            loss = np.logaddexp(0, out[:, 0]).sum() - out[:, 0] @ y
            rest = 0.5 * (1 + np.tanh(out / 2)) - y[:, None]
        products = (z.T @ (z * rest))[self.products()] if self.degree == 2 else np.zeros(0)
        return np.concatenate([[loss], (z.T @ rest).ravel(), products, rest.sum(0)])


def quasi_newton(w: np.ndarray, tol: float):
    """Limited-memory BFGS as a generator: yields points, is sent their value and gradient, returns the minimum.

    Ends when no entry of the gradient exceeds ``tol``, or when no step lowers the value any more.
    """
    value, slope = yield w
    steps = []
    while np.abs(slope).max(initial=0.0) > tol:
        way, used = -slope, []
        for s, y, rho in reversed(steps):
            a = rho * (s @ way)
            used.append(a)
            way = way - a * y
        if steps:
            s, y, rho = steps[-1]
            way = way / (rho * (y @ y))
        for (s, y, rho), a in zip(steps, reversed(used), strict=True):
            way = way + (a - rho * (y @ way)) * s
        down, size = slope @ way, 1.0 if steps else 1.0 / max(1.0, float(np.linalg.norm(slope)))
        while True:
            new = w + size * way
            new_value, new_slope = yield new
            if new_value <= value + 1e-4 * size * down + 1e-13 * abs(value):
                break
            size /= 2
            if size < 1e-10:
                return w
        s, y = new - w, new_slope - slope
        if s @ y > 1e-14 * (y @ y):
            steps = [*steps[1 - MEMORY :], (s, y, 1.0 / (s @ y))]
        w, value, slope = new, new_value, new_slope
    return w


def packed_blocks(rows: DataFrame, features: str, target: str, fold: str | None = None) -> DataFrame:
    """Rows as stored matrix blocks, for :func:`fit_models` and :func:`held_out_accuracy`."""

    def pack(batches):
        for batch in batches:
            x = np.stack(batch["x"].to_numpy()).astype(float) if len(batch) else np.zeros((0, 1))
            size = max(1, BLOCK_BYTES // (8 * x.shape[1]))
            for at in range(0, len(x), size):
                part = slice(at, at + size)
                yield pd.DataFrame({"x": [x[part].tobytes()], "y": [batch["y"].to_numpy(float)[part].tobytes()], "fold": [batch["fold"].to_numpy(np.int64)[part].tobytes()]})

    narrow = rows.select(F.col(features).alias("x"), F.col(target).cast("double").alias("y"), (F.col(fold) if fold else F.lit(-1)).cast("long").alias("fold"))
    path = f"{work_dir(rows.sparkSession, 'blocks')}/rows"
    # Every task sends a gradient per model, so tasks shouldn't be smaller than they need to be.
    size = narrow.select(F.sum(8.0 * F.size("x"))).first()[0] or 0
    narrow.repartition(math.ceil(size / TASK_BYTES) or 1).mapInPandas(pack, "x binary, y binary, fold binary").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _opened(batch: pd.DataFrame):
    for x, y, fold in zip(batch["x"], batch["y"], batch["fold"], strict=True):
        y = np.frombuffer(y)
        yield np.frombuffer(x).reshape(len(y), -1), y, np.frombuffer(fold, np.int64)


def _sums(blocks: DataFrame, models: dict[int, Model], values) -> dict[int, np.ndarray]:
    """Per model, the sum over all blocks of ``values(model, x, y, fold)``; summed by Spark in chunks."""

    def run(batches):
        total = {}
        for batch in batches:
            for x, y, fold in _opened(batch):
                for i, model in models.items():
                    found = values(model, x, y, fold)
                    total[i] = total[i] + found if i in total else found
        for i, sums in total.items():
            for at in range(0, len(sums), CHUNK):
                yield pd.DataFrame({"model": [i], "at": [at], "values": [sums[at : at + CHUNK]]})

    parts = blocks.mapInPandas(run, "model int, at int, values array<double>")
    summed = parts.groupBy("model", "at").agg(vector_to_array(Summarizer.sum(array_to_vector("values"))).alias("values"))
    found = {}
    table = summed.toArrow().sort_by("at")
    for i, values in zip(table["model"].to_pylist(), table["values"], strict=True):
        found.setdefault(i, []).append(values.values.to_numpy())
    return {i: np.concatenate(found[i]) for i in found}


def _learned(model: Model, x, y, fold) -> np.ndarray:
    mine = slice(None) if model.held_out is None else fold != model.held_out
    return np.append(model.gradient(x[mine], y[mine]), len(y[mine]))


def fit_models(blocks: DataFrame, models: list[Model]) -> list[Model]:
    """Fit all models until each meets its own ``tol``; a model without rows keeps zero weights."""
    solvers = {i: quasi_newton(m.params, m.tol) for i, m in enumerate(models)}
    for solver in solvers.values():
        next(solver)
    while solvers:
        sums = _sums(blocks, {i: models[i] for i in solvers}, _learned)
        for i in list(solvers):
            model = models[i]
            if i not in sums or not sums[i][-1]:
                del solvers[i]
                continue
            n, found = sums[i][-1], sums[i][:-1]
            free = np.append(np.ones(len(model.params) - model.classes), np.zeros(model.classes)) * model.params / (model.c * n)
            try:
                model.params = solvers[i].send((found[0] / n + free @ model.params / 2, found[1:] / n + free))
            except StopIteration as done:
                model.params = done.value
                del solvers[i]
    return models


def _hits(model: Model, x, y, fold) -> np.ndarray:
    mine = fold == model.held_out
    return np.array([(model.predict(x[mine]) == y[mine]).sum(), mine.sum()], float)


def held_out_accuracy(blocks: DataFrame, models: list[Model]) -> list[float | None]:
    """Each model's share of right predictions on the fold that it didn't learn from; null without rows."""
    sums = _sums(blocks, dict(enumerate(models)), _hits)
    return [float(sums[i][0] / sums[i][1]) if i in sums and sums[i][1] else None for i in range(len(models))]
