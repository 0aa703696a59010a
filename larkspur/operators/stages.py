"""Preparation and classification stages for ``pyspark.ml.Pipeline``, on array features.

A chain of these, of MLlib's own stages or of both is fitted, saved and loaded as one
``PipelineModel``.  Fitted stages keep their arrays as parameters, so ``explainParams``
lists them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.operators import decomposition as DC
from larkspur.operators import features as FT
from larkspur.operators import logistic as L

SCALINGS = ("minmax", "maxabs", "standard")


def scaling(kind: str, lo, hi, mean, deviation) -> tuple[np.ndarray, np.ndarray]:
    """What to subtract from each feature and what to multiply it by; constant columns become 0 or keep their value."""
    lo, hi, mean, deviation = map(np.asarray, (lo, hi, mean, deviation))
    if kind == "minmax":
        return lo, 1.0 / np.where(hi > lo, hi - lo, 1.0)
    if kind == "maxabs":
        top = np.maximum(abs(lo), abs(hi))
        return np.zeros(len(lo)), 1.0 / np.where(top > 0, top, 1.0)
    if kind == "standard":
        flat = (deviation == 0) | (hi == lo)
        return mean, np.where(flat, 0.0, 1.0 / np.where(flat, 1.0, deviation))
    raise ValueError(f"unknown scaling {kind!r}, expected one of {SCALINGS}")


class _Stage(HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, inputCol: str = "features", outputCol: str = "features", **values):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol, **values)

    def _fitted(self, kind: type, **values):
        made = kind(self.getInputCol(), self.getOutputCol(), **values)
        return made._resetUid(self.uid)


def _numbers(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc, TypeConverters.toListFloat)


class ArrayScaler(_Stage, Estimator):
    """Scales every feature by its training values: ``minmax``, ``maxabs`` or ``standard``."""

    kind = Param(Params._dummy(), "kind", "one of " + ", ".join(SCALINGS), TypeConverters.toString)

    def _fit(self, dataset: DataFrame) -> "ArrayScalerModel":
        column = self.getInputCol()
        _, mean, covariance = DC.covariance(dataset, column)
        shift, factor = scaling(self.getOrDefault(self.kind), *FT.minmax_arrays(dataset, column), mean, np.sqrt(np.diag(covariance)))
        return self._fitted(ArrayScalerModel, shift=shift.tolist(), factor=factor.tolist())


class ArrayScalerModel(_Stage, Model):
    shift = _numbers("shift", "subtracted from each feature")
    factor = _numbers("factor", "multiplied with each feature")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        shifted = F.zip_with(self.getInputCol(), F.lit(self.getOrDefault(self.shift)), lambda x, s: x - s)
        return dataset.withColumn(self.getOutputCol(), F.zip_with(shifted, F.lit(self.getOrDefault(self.factor)), lambda x, f: x * f))


class ArrayProjector(_Stage, Estimator):
    """Projects features on their ``k`` leading principal directions, without centring."""

    k = Param(Params._dummy(), "k", "number of directions", TypeConverters.toInt)

    def _fit(self, dataset: DataFrame) -> "ArrayProjectorModel":
        _, _, covariance = DC.covariance(dataset, self.getInputCol())
        directions = [v for _, _, v in DC.principal_components(covariance, self.getOrDefault(self.k))]
        return self._fitted(ArrayProjectorModel, directions=np.ravel(directions).tolist(), k=len(directions))


def _by_matrix(out: str, kind: str, column, compute):
    """A column computed from the matrix of a batch's features."""

    @F.pandas_udf(kind)
    def run(values: pd.Series) -> pd.Series:
        return pd.Series(list(compute(np.stack(values.to_numpy()))) if len(values) else [])

    return run(column).alias(out)


class ArrayProjectorModel(_Stage, Model):
    k = Param(Params._dummy(), "k", "number of directions", TypeConverters.toInt)
    directions = _numbers("directions", "the directions, one after the other")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        matrix = np.reshape(self.getOrDefault(self.directions), (self.getOrDefault(self.k), -1)).T
        return dataset.withColumn(self.getOutputCol(), _by_matrix("x", "array<double>", F.col(self.getInputCol()), lambda x: x @ matrix))


class ArrayLogistic(_Stage, HasLabelCol, Estimator):
    """Multinomial logistic regression with an L2 penalty, fitted until the gradient meets ``tol``."""

    classes = Param(Params._dummy(), "classes", "number of classes", TypeConverters.toInt)
    c = Param(Params._dummy(), "c", "inverse strength of the penalty", TypeConverters.toFloat)
    tol = Param(Params._dummy(), "tol", "largest entry of the final gradient", TypeConverters.toFloat)

    def __init__(self, inputCol: str = "features", outputCol: str = "predicted", labelCol: str = "label", classes: int = 2, c: float = 1.0, tol: float = 1e-4):
        super().__init__(inputCol, outputCol, labelCol=labelCol, classes=classes, c=c, tol=tol)

    def _fit(self, dataset: DataFrame) -> "ArrayLogisticModel":
        first = dataset.select(F.size(self.getInputCol())).first()
        model = L.Model(first[0] if first else 0, self.getOrDefault(self.classes), self.getOrDefault(self.c), self.getOrDefault(self.tol))
        L.fit_models(L.packed_blocks(dataset, self.getInputCol(), self.getLabelCol()), [model])
        return self._fitted(ArrayLogisticModel, classes=model.classes, weights=model.params.tolist())


class ArrayLogisticModel(_Stage, Model):
    classes = Param(Params._dummy(), "classes", "number of classes", TypeConverters.toInt)
    weights = _numbers("weights", "weights by feature and class, then intercepts")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        classes, params = self.getOrDefault(self.classes), np.array(self.getOrDefault(self.weights))
        model = L.Model(len(params) // classes - 1, classes, params=params)
        return dataset.withColumn(self.getOutputCol(), _by_matrix("y", "int", F.col(self.getInputCol()), model.predict))
