"""The scalers as ``pyspark.ml`` stages, so they fit in a ``Pipeline``.

``fit`` computes the statistics on the DataFrame it is given (the training
rows) and the fitted model applies them to any DataFrame, so test rows
never influence them. The fitted numbers are stored as a JSON parameter,
which lets pipelines with these stages be saved and loaded like built-in
ones.
"""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from .scale import RobustScalerModel, StandardScalerModel, fit_robust, fit_standard


class _HasStats(Params):
    stats = Param(Params._dummy(), "stats", "fitted statistics as JSON", TypeConverters.toString)

    def _stats(self) -> dict:
        return json.loads(self.getOrDefault(self.stats))


class ColumnRobustScaler(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Robust scaling of ``inputCols`` in place: ``(x - median) / IQR``, IQR 0 divides by 1."""

    exact = Param(Params._dummy(), "exact", "exact (True) or sketch quartiles", TypeConverters.toBoolean)

    def __init__(self, inputCols: list[str] | None = None, exact: bool = True):
        super().__init__()
        self._setDefault(exact=True)
        if inputCols is not None:
            self._set(inputCols=inputCols)
        self._set(exact=exact)

    def _fit(self, dataset: DataFrame) -> "ColumnRobustScalerModel":
        fitted = fit_robust(dataset, self.getInputCols(), self.getOrDefault(self.exact))
        model = ColumnRobustScalerModel()
        model._set(inputCols=self.getInputCols())
        model._set(stats=json.dumps({"centre": fitted.centre, "divisor": fitted.divisor}))
        return model


class ColumnRobustScalerModel(Model, HasInputCols, _HasStats, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted :class:`ColumnRobustScaler`."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        s = self._stats()
        return RobustScalerModel(s["centre"], s["divisor"]).transform(dataset)


class ColumnStandardScaler(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Division of ``inputCols`` by their sample deviation, in place, without centring."""

    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=inputCols)

    def _fit(self, dataset: DataFrame) -> "ColumnStandardScalerModel":
        fitted = fit_standard(dataset, self.getInputCols())
        model = ColumnStandardScalerModel()
        model._set(inputCols=self.getInputCols())
        model._set(stats=json.dumps({"stddev": fitted.stddev}))
        return model


class ColumnStandardScalerModel(Model, HasInputCols, _HasStats, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted :class:`ColumnStandardScaler`."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return StandardScalerModel(self._stats()["stddev"]).transform(dataset)
