"""Fitted column scalers and encoders as Spark ML stages.

Each estimator learns its state from training rows with one aggregate and
returns a model that applies that state as plain column expressions, so the
transform stays inside whole-stage code generation.  The state is stored in
params, which makes the models persistable with ``save``/``load`` and usable
in a ``Pipeline``.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class _HasInputCols(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns to transform", typeConverter=TypeConverters.toListString)

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)


class _MinMaxState(_HasInputCols):
    mins = Param(Params._dummy(), "mins", "fitted minimum per column", typeConverter=TypeConverters.toListFloat)
    maxs = Param(Params._dummy(), "maxs", "fitted maximum per column", typeConverter=TypeConverters.toListFloat)


class MinMaxScaler(Estimator, _HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Scale columns in place to [0, 1] with bounds fitted on the given rows."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "MinMaxScalerModel":
        cols = self.getInputCols()
        row = dataset.agg(*[F.min(c).alias(f"min_{i}") for i, c in enumerate(cols)],
                          *[F.max(c).alias(f"max_{i}") for i, c in enumerate(cols)]).first()
        mins = [float(row[f"min_{i}"]) for i in range(len(cols))]
        maxs = [float(row[f"max_{i}"]) for i in range(len(cols))]
        return MinMaxScalerModel(inputCols=cols, mins=mins, maxs=maxs)


class MinMaxScalerModel(Model, _MinMaxState, DefaultParamsReadable, DefaultParamsWritable):
    """(v - min) / (max - min), 0 when max = min; ``inverse`` undoes it."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, mins: list[float] | None = None,
                 maxs: list[float] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def bounds(self, col: str) -> tuple[float, float]:
        i = self.getInputCols().index(col)
        return self.getOrDefault(self.mins)[i], self.getOrDefault(self.maxs)[i]

    def scale(self, col: str, value: Column) -> Column:
        lo, hi = self.bounds(col)
        if hi == lo:
            return F.lit(0.0)
        return (value.cast("double") - F.lit(lo)) / F.lit(hi - lo)

    def inverse(self, col: str, scaled: Column) -> Column:
        lo, hi = self.bounds(col)
        return scaled * F.lit(hi - lo) + F.lit(lo)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({c: self.scale(c, F.col(c)) for c in self.getInputCols()})


class _StandardState(_HasInputCols):
    means = Param(Params._dummy(), "means", "fitted mean per column", typeConverter=TypeConverters.toListFloat)
    sds = Param(Params._dummy(), "sds", "fitted standard deviation per column", typeConverter=TypeConverters.toListFloat)
    ddof = Param(Params._dummy(), "ddof", "1 for the sample sd, 0 for the population sd", typeConverter=TypeConverters.toInt)


class Standardizer(Estimator, _StandardState, DefaultParamsReadable, DefaultParamsWritable):
    """Centre and divide by the fitted sd (sample by default); 0 when the sd is 0."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, ddof: int = 1):
        super().__init__()
        self._setDefault(ddof=1)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "StandardizerModel":
        cols = self.getInputCols()
        sd = F.stddev_samp if self.getOrDefault(self.ddof) == 1 else F.stddev_pop
        row = dataset.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                          *[sd(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
        means = [float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(len(cols))]
        sds = [float(row[f"s{i}"]) if row[f"s{i}"] is not None else 0.0 for i in range(len(cols))]
        return StandardizerModel(inputCols=cols, means=means, sds=sds, ddof=self.getOrDefault(self.ddof))


class StandardizerModel(Model, _StandardState, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, means: list[float] | None = None,
                 sds: list[float] | None = None, ddof: int = 1):
        super().__init__()
        self._set(**self._input_kwargs)

    def moments(self, col: str) -> tuple[float, float]:
        i = self.getInputCols().index(col)
        return self.getOrDefault(self.means)[i], self.getOrDefault(self.sds)[i]

    def scale(self, col: str, value: Column) -> Column:
        mean, sd = self.moments(col)
        if sd == 0:
            return F.when(value.isNotNull(), F.lit(0.0))
        return (value.cast("double") - F.lit(mean)) / F.lit(sd)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({c: self.scale(c, F.col(c)) for c in self.getInputCols()})


class _DummyState(_HasInputCols):
    levels = Param(Params._dummy(), "levels", "sorted training levels per column", typeConverter=TypeConverters.identity)
    dropFirst = Param(Params._dummy(), "dropFirst", "drop the first level (k - 1 indicators)",
                      typeConverter=TypeConverters.toBoolean)


class DummyEncoder(Estimator, _DummyState, DefaultParamsReadable, DefaultParamsWritable):
    """Indicators ``<col>_<level>`` for the sorted levels seen in training, the first dropped by default."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, dropFirst: bool = True):
        super().__init__()
        self._setDefault(dropFirst=True)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "DummyEncoderModel":
        cols = self.getInputCols()
        # Distinct levels per column: bounded by the category cardinality, not by rows.
        row = dataset.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in cols]).first()
        levels = {c: [str(v) for v in row[c]] for c in cols}
        return DummyEncoderModel(inputCols=cols, levels=levels, dropFirst=self.getOrDefault(self.dropFirst))


class DummyEncoderModel(Model, _DummyState, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, levels: dict | None = None, dropFirst: bool = True):
        super().__init__()
        self._set(**self._input_kwargs)

    def indicator_columns(self) -> list[tuple[str, str, str]]:
        """(output name, column, level) in column then level order."""
        out = []
        drop = self.getOrDefault(self.dropFirst)
        levels = self.getOrDefault(self.levels)
        for c in self.getInputCols():
            lv = levels[c][1:] if drop else levels[c]
            out.extend((f"{c}_{level}", c, level) for level in lv)
        return out

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({
            name: F.when(F.col(c).isNull(), F.lit(None).cast("int")).otherwise((F.col(c) == F.lit(level)).cast("int"))
            for name, c, level in self.indicator_columns()
        })
